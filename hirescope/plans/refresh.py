"""Stored tables: append, stage, and run daily refreshes replay-safely.

Layout under a warehouse folder::

    raw_jobs/ skill_trends/ market_metrics/   collected_date=D/run_id=R/part-*.parquet
    staged/<stage>/run_date=R/                per-run stage outputs (raw, cleaned, skills, metrics, loaded)
    quarantine/run_date=R/                    payloads that yielded nothing, with the reason
    runs/run_date=R/                          rows appended per table; written last, marks a run complete

Every write replaces only the partitions it produces (dynamic partition
overwrite), and the partitions a run writes are a function of its inputs,
so replaying a run -- after a stop at any point -- leaves each table as one
clean run would. A run's rows are staged and read back before they are
appended, which cuts the lineage (a lost executor recomputes from the
staged files, not from the raw payloads) and lets the dedup read the same
table it appends to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from hirescope import session
from hirescope.functions import fields
from hirescope.plans import audit, backfill, run
from hirescope.plans.sources import listing_cards, union_sources
from hirescope.sources import payloads as landed, tables

RUNS_SCHEMA = StructType([StructField("run_date", DateType()), StructField("table_name", StringType()),
                          StructField("rows_appended", LongType()), StructField("landed_batch", LongType())])
TABLES = ["raw_jobs", "skill_trends", "market_metrics"]


class Warehouse:
    """Stored tables, staged outputs and run markers under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _read(self, path: str, schema: StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    # Stored tables ---------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """A stored table with its partition columns; empty when missing."""
        schema, _, _ = tables.STORED[name]
        full = StructType(schema.fields + [StructField("collected_date", DateType()),
                                           StructField("run_id", StringType())])
        return self._read(self.path(name), full)

    def _overwrite(self, df: DataFrame, path: str, by: list[str], runs: list | DataFrame, sort: list[str] = ()) -> None:
        """Write ``df`` partitioned by ``by``, the last of which names the run.

        A run that is redone replaces its partitions; those that its new rows
        no longer reach are overwritten with no rows. Rebalancing clusters
        each partition into few tasks, so a task does not write a small file
        into every day it holds, while adaptive execution still splits a day
        too large for one task.
        """
        keys = StructType([df.schema[c] for c in by])
        old = {tuple(r) for r in self._read(path, keys).where(F.col(by[-1]).isin(runs)).distinct().collect()} if runs else set()
        if old:
            df = session.stored(df, "redone")
            old -= {tuple(r) for r in df.select(*by).distinct().collect()}
        out = df.hint("rebalance", *by)
        if sort:
            out = out.sortWithinPartitions(*by, *sort)
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path))
        for values in old:
            part = "/".join(f"{c}={v}" for c, v in zip(by, values))
            df.drop(*by).limit(0).coalesce(1).write.mode("overwrite").parquet(f"{path}/{part}")

    def append(self, df: DataFrame, name: str, run_id: F.Column, runs: list[str] = ()) -> None:
        """Append rows to a stored table, partitioned by UTC day of
        ``collected_at`` and run, sorted within files by the cluster columns.
        A replay replaces the partitions of its ``runs``; an empty batch
        writes no partition."""
        schema, required, cluster = tables.STORED[name]
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], run_id.alias("run_id"))
        run.check_required(rows, required)
        self._overwrite(rows.withColumn("collected_date", fields.utc_day(F.col("collected_at"))), self.path(name),
                        ["collected_date", "run_id"], list(runs), cluster)

    # Staged outputs ----------------------------------------------------------
    def stage(self, df: DataFrame, stage: str, dates: list[dt.date] | DataFrame) -> DataFrame:
        """Write a stage's output per run date (replacing only those dates) and
        read back the rows of ``dates``, whose partitions alone are read."""
        path = self.path("staged", stage)
        self._overwrite(df, path, ["run_date"], dates)
        return self._read(path, _move_last(df.schema, "run_date")).where(F.col("run_date").isin(dates))

    def staged(self, stage: str, schema: StructType, run_date: dt.date | None = None) -> DataFrame:
        out = self._read(self.path("staged", stage), schema)
        return out if run_date is None else out.where(F.col("run_date") == F.lit(run_date))

    def quarantine(self, payloads: DataFrame, dates: list[dt.date] | DataFrame) -> DataFrame:
        """Write the payloads that cannot yield postings, with the reason, as a
        side table, and read back those of ``dates``."""
        failed, path = landed.quarantine_failed_payloads(payloads), self.path("quarantine")
        self._overwrite(failed, path, ["run_date"], dates)
        stored = self._read(path, _move_last(failed.schema, "run_date"))
        return stored.where(F.col("run_date").isin(dates)).select(failed.columns)

    # Run markers ---------------------------------------------------------------
    def runs(self) -> DataFrame:
        return self._read(self.path("runs"), _move_last(RUNS_SCHEMA, "run_date"))

    def mark(self, counts: DataFrame, landed_batch: int | None = None) -> None:
        """Record completed runs, and the last landed batch that they cover."""
        (counts.select("table_name", "rows_appended", F.lit(landed_batch).cast("long").alias("landed_batch"), "run_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_date").parquet(self.path("runs")))


def _move_last(schema: StructType, name: str) -> StructType:
    """Parquet partition columns come last when read back."""
    return StructType([f for f in schema.fields if f.name != name] + [schema[name]])


def load_history(spark: SparkSession, root: str, wh: Warehouse, before: dt.date | None = None,
                 exclude: dt.date | None = None) -> DataFrame:
    """Load history: the shipped posting history plus raw_jobs rows of other runs."""
    stored = wh.table("raw_jobs")
    if before is not None:
        stored = stored.where(F.col("run_id") < F.lit(before.isoformat()))
    if exclude is not None:
        stored = stored.where(F.col("run_id") != F.lit(exclude.isoformat()))
    shipped = tables.read(spark, root, "posting_history").select(
        "job_id", "collected_at", fields.utc_day(F.col("collected_at")).alias("collected_date"))
    return shipped.unionByName(stored.select("job_id", "collected_at", "collected_date"))


def _counts(run_dates: DataFrame, **parts: DataFrame) -> DataFrame:
    """(run_date, table_name, rows_appended) for every run date and table, zeros included."""
    out = None
    for name, df in parts.items():
        c = (run_dates.join(df.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows_appended")), "run_date", "left")
             .select("run_date", F.lit(name).alias("table_name"),
                     F.coalesce(F.col("rows_appended"), F.lit(0)).cast("long").alias("rows_appended")))
        out = c if out is None else out.unionByName(c)
    return out


def refresh_runs(spark: SparkSession, root: str, wh: Warehouse, payloads: DataFrame,
                 run_dates: DataFrame, landed_batch: int | None = None) -> DataFrame:
    """Run the daily refresh for a set of run dates in one plan, writing every
    stored table once. Completed runs among them are redone; none may follow
    the first of ``run_dates`` without being one of them."""
    # Run dates are one row per day: a small, bounded list, fixed here so
    # later steps see the same set even while markers are being written.
    dates = sorted(r[0] for r in run_dates.distinct().collect())
    if not dates:
        return wh.runs().limit(0).select("run_date", "table_name", "rows_appended")
    first = dates[0]
    run_dates = spark.createDataFrame([(d,) for d in dates], "run_date date")
    pages = tables.read(spark, root, "listing_pages")
    hits = tables.read(spark, root, "hn_search_hits")
    items = tables.read(spark, root, "hn_items")
    payloads = payloads.join(run_dates, "run_date", "left_semi")
    wh.quarantine(payloads, dates)
    batch = backfill.union_all_runs(payloads, pages, hits, items, run_dates)
    cleaned = wh.stage(run.clean_postings(batch), "cleaned", dates)
    skill, market = backfill.snapshots(cleaned, len(dates))
    skill = wh.stage(skill, "skills", dates)
    market = wh.stage(market, "metrics", dates)
    # A load before the first run's 7-day window blocks no candidate, so
    # older history is never read.
    history = run.recent_loads(load_history(spark, root, wh, before=first), fields.utc(first + dt.timedelta(days=1)))
    loaded = wh.stage(backfill.loads(cleaned, history), "loaded", dates)
    run_id = F.date_format(F.col("run_date"), "yyyy-MM-dd")
    ids = [d.isoformat() for d in dates]
    wh.append(skill, "skill_trends", run_id, ids)
    wh.append(market, "market_metrics", run_id, ids)
    wh.append(loaded, "raw_jobs", run_id, ids)
    counts = _counts(run_dates, raw_jobs=loaded, skill_trends=skill, market_metrics=market)
    wh.mark(counts, landed_batch)
    return wh.runs().join(run_dates, "run_date", "left_semi").select("run_date", "table_name", "rows_appended")


def pending_runs(payloads: DataFrame, wh: Warehouse) -> DataFrame:
    """Run dates from the first incomplete one on (a stop resumes there)."""
    done = wh.runs().select("run_date").distinct()
    all_runs = backfill.runs_in(payloads)
    first_open = all_runs.join(done, "run_date", "left_anti").agg(F.min("run_date")).first()[0]
    if first_open is None:
        return all_runs.limit(0)
    return backfill.runs_in(payloads, first_open)


def backfill_history(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    """Every run date in order, resuming at the first incomplete one."""
    payloads = tables.read(spark, root, "payloads")
    refresh_runs(spark, root, wh, payloads, pending_runs(payloads, wh))
    return wh.runs().select("run_date", "table_name", "rows_appended")


def daily_refresh(spark: SparkSession, root: str, wh: Warehouse, run_date: dt.date,
                  as_of: dt.datetime | None = None) -> DataFrame:
    """One run end to end, with its counts per stage staged as ``audit``. A
    completed run is not redone: its recorded counts are returned, so a replay
    never stores a row twice."""
    done = wh.runs().where(F.col("run_date") == F.lit(run_date))
    if done.limit(1).count() > 0:
        return done.select("table_name", "rows_appended")
    as_of = fields.utc(as_of) if as_of else fields.utc(run_date + dt.timedelta(days=1))
    payloads = tables.read(spark, root, "payloads")
    pages = tables.read(spark, root, "listing_pages")
    hits = tables.read(spark, root, "hn_search_hits")
    items = tables.read(spark, root, "hn_items")
    wh.quarantine(payloads.where(F.col("run_date") == F.lit(run_date)), [run_date])
    tag = F.lit(run_date)
    run_dates = spark.createDataFrame([(run_date,)], "run_date date")
    batch = wh.stage(union_sources(payloads, pages, hits, items, run_date).withColumn("run_date", tag), "raw", [run_date])
    cleaned = wh.stage(run.clean_postings(batch).withColumn("run_date", tag), "cleaned", [run_date])
    skill = wh.stage(run.skill_trends_snapshot(cleaned, as_of).withColumn("run_date", tag), "skills", [run_date])
    market = wh.stage(run.market_metrics_snapshot(cleaned, as_of).withColumn("run_date", tag), "metrics", [run_date])
    history = load_history(spark, root, wh, exclude=run_date)
    counted = audit.run_audit(payloads.where(F.col("run_date") == tag), listing_cards(pages, payloads, run_date),
                              cleaned, history, as_of, skill, market)
    wh.stage(counted.withColumn("run_date", tag), "audit", [run_date])
    loaded = wh.stage(run.load_raw_jobs(cleaned, history, as_of).withColumn("run_date", tag), "loaded", [run_date])
    rid = F.lit(run_date.isoformat())
    wh.append(skill, "skill_trends", rid)
    wh.append(market, "market_metrics", rid)
    wh.append(loaded, "raw_jobs", rid)
    wh.mark(_counts(run_dates, raw_jobs=loaded, skill_trends=skill, market_metrics=market))
    return wh.runs().where(F.col("run_date") == tag).select("table_name", "rows_appended")
