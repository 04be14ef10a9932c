"""One daily run: clean, snapshot, deduplicate, validate.

These plans are pure DataFrame-to-DataFrame steps; ``hirescope.plans.refresh``
wires them to stored tables. The batch is keyed by the row key
``(source_rank, seq, pos)`` from ``union_sources``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions import fields, text
from hirescope.operators import metrics, skills
from hirescope.sources.tables import RAW_JOBS

ROW_KEY = ["source_rank", "seq", "pos"]
RAW_COLUMNS = [f.name for f in RAW_JOBS.fields]
REQUIRED = ["job_id", "source", "company", "title", "collected_at"]
DESCRIPTION_LIMIT = 10_000


def row_key():
    return F.struct(*[F.col(c) for c in ROW_KEY])


def clean_postings(batch: DataFrame, lemmas: dict[str, str] | None = None) -> DataFrame:
    """Every posting with ``cleaned_description``; the row count never changes."""
    return batch.withColumn("cleaned_description", text.clean_description(F.col("description"), lemmas))


def _single_run(batch: DataFrame) -> DataFrame:
    return batch.withColumn("_run", F.lit(1))


def skill_trends_snapshot(cleaned: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One run's skill snapshot, stamped with ``as_of``; duplicates included."""
    snap = skills.skill_trends(_single_run(cleaned), ["_run"], runs=1)
    return stamp(snap.drop("_run"), as_of)


def market_metrics_snapshot(cleaned: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One run's market snapshot per source, stamped with ``as_of``."""
    snap = metrics.market_metrics(_single_run(cleaned), ["_run"], row_key())
    return stamp(snap.drop("_run"), as_of)


def stamp(snapshot: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Give every row of a snapshot one shared run timestamp."""
    return snapshot.withColumn("collected_at", fields.ts_lit(as_of))


def dedup_in_run(batch: DataFrame) -> DataFrame:
    """Keep the row with the lowest row key per ``job_id``; null ids pass.

    One partial aggregation (``min`` of a struct led by the row key) keeps
    the whole first row, so a job id repeated across much of the batch is
    combined map-side and never lands in a single task.
    """
    others = [c for c in batch.columns if c not in ROW_KEY and c != "job_id"]
    first = (batch.where(F.col("job_id").isNotNull())
             .groupBy("job_id")
             .agg(F.min(F.struct(*ROW_KEY, *others)).alias("r"))
             .select("job_id", *[F.col("r")[c].alias(c) for c in ROW_KEY + others]))
    return first.select(*batch.columns).unionByName(batch.where(F.col("job_id").isNull()))


def recent_loads(history: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """History rows loaded at or after ``as_of - days`` (no upper bound).

    When the history carries its ``collected_date`` partition column, the
    same bound on it skips older day partitions.
    """
    start = fields.utc(as_of) - dt.timedelta(days=days)
    recent = history.where(F.col("collected_at") >= fields.ts_lit(start))
    if "collected_date" in history.columns:
        recent = recent.where(F.col("collected_date") >= F.lit(start.date()))
    return recent


def recent_ids(history: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Distinct job ids loaded at or after ``as_of - days`` (no upper bound)."""
    return recent_loads(history, as_of, days).select("job_id").distinct()


def dedup_across_runs(batch: DataFrame, history: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Drop rows whose ``job_id`` was loaded within ``days`` before ``as_of``.

    A left anti join against the recent ids; the id set stays distributed
    (never collected), and adaptive execution picks the join strategy.
    """
    return batch.join(recent_ids(history, as_of, days), "job_id", "left_anti")


def validate_postings(batch: DataFrame) -> DataFrame:
    """Drop null ids and cut descriptions to 10,000 characters (code points)."""
    return (batch.where(F.col("job_id").isNotNull())
            .withColumn("description", F.substring(F.col("description"), 1, DESCRIPTION_LIMIT)))


def check_required(df: DataFrame, required: list[str] = REQUIRED) -> None:
    """Fail when a REQUIRED column holds a null, naming the column (one pass)."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
    bad = [c for c in required if row and row[c]]
    if bad:
        raise ValueError(f"required column(s) {', '.join(bad)} hold null values")


def load_raw_jobs(cleaned: DataFrame, history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The rows a run appends to ``raw_jobs``: in-run dedup, 7-day dedup
    against history, validation; the 16 stored columns plus the row key."""
    kept = validate_postings(dedup_across_runs(dedup_in_run(cleaned), history, as_of))
    return kept.select(*ROW_KEY, *RAW_COLUMNS)
