"""What one run took in, changed and stored, as counts per stage."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.rules import SOURCE_RANK
from hirescope.plans import run
from hirescope.sources import payloads as landed


def run_audit(payloads: DataFrame, cards: DataFrame, cleaned: DataFrame, history: DataFrame, as_of: dt.datetime,
              skill: DataFrame, market: DataFrame) -> DataFrame:
    """``(stage, measure, n)`` of the run with these payloads, listing cards and cleaned postings.

    ``history`` holds the loads of other runs; ``skill`` and ``market`` are the run's snapshots.
    """
    in_run = run.dedup_in_run(cleaned)
    across = run.dedup_across_runs(in_run, history, as_of)
    good = landed.classify_payloads(payloads).where(F.col("reason").isNull() & F.col("source").isin(landed.BOARD_SOURCES))

    def one(stage: str, measure: str, df: DataFrame, value: Column | None = None) -> DataFrame:
        value = F.count(F.lit(1)) if value is None else value
        return df.agg(F.coalesce(value, F.lit(0)).cast("long").alias("n")).select(
            F.lit(stage).alias("stage"), F.lit(measure).alias("measure"), "n")

    def by_source(prefix: str, sources: Iterable[str], df: DataFrame, value: Column) -> DataFrame:
        """A line for every source, also for those that nothing came from."""
        names = df.sparkSession.createDataFrame([(s,) for s in sources], "source string")
        return names.join(df.groupBy("source").agg(value.cast("long").alias("n")), "source", "left").select(
            F.lit("extract").alias("stage"), F.concat(F.lit(prefix), F.col("source")).alias("measure"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))

    def removed(before: DataFrame, after: DataFrame) -> DataFrame:
        return before.select(F.lit(1).alias("d")).unionByName(after.select(F.lit(-1).alias("d")))

    return reduce(DataFrame.unionByName, [
        by_source("jobs_", SOURCE_RANK, cleaned, F.count(F.lit(1))),
        by_source("boards_", landed.BOARD_SOURCES, good, F.count_distinct("board_token")),
        one("extract", "failed_payloads", landed.quarantine_failed_payloads(payloads)),
        one("clean", "with_text", cleaned.where(F.col("cleaned_description") != "")),
        one("yc", "enriched", cards.where(F.col("enriched"))),
        one("load", "in_run_duplicates", removed(cleaned, in_run), F.sum("d")),
        one("load", "recent_duplicates", removed(in_run, across), F.sum("d")),
        one("load", "null_ids", across.where(F.col("job_id").isNull())),
        one("load", "raw_jobs", run.validate_postings(across)),
        one("load", "skill_trends", skill),
        one("load", "market_metrics", market),
    ])
