"""Different companies and postings over any stretch of days, from one small summary a day.

A summary holds two HyperLogLog sketches of at most 16 kB. Sketches can be
merged, and merging the same rows twice changes nothing. So late or repeated
loads are added to their day without reading its earlier postings, and a
window of any length is the merged sketches of its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import session
from hirescope.functions.fields import utc_day
from hirescope.operators.reports import normalize_key

# 2 ** 14 registers: a standard error of 0.8 %.
SKETCH_SIZE = 14
_SCHEMA = "companies binary, postings binary, day date"


def daily_summaries(postings: DataFrame) -> DataFrame:
    """``(companies, postings, day)``: the sketches of each UTC day's loads."""
    return postings.groupBy(utc_day(F.col("collected_at")).alias("day")).agg(
        F.hll_sketch_agg(normalize_key(F.col("company")), SKETCH_SIZE).alias("companies"),
        F.hll_sketch_agg("job_id", SKETCH_SIZE).alias("postings")).select("companies", "postings", "day")


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(path)


def add_loads(postings: DataFrame, path: str) -> DataFrame:
    """Adds newly loaded postings to the summaries stored under ``path``, one partition a day, and returns all."""
    spark = postings.sparkSession
    new = session.stored(daily_summaries(postings), "day-summaries")
    new.limit(0).write.mode("append").partitionBy("day").parquet(path)
    earlier = stored_summaries(spark, path).join(new.select("day"), "day", "left_semi")
    merged = new.unionByName(earlier).groupBy("day").agg(*[F.hll_union_agg(c).alias(c) for c in ("companies", "postings")])
    (session.stored(merged, "merged-summaries").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
    return stored_summaries(spark, path)


def employers_by_window(summaries: DataFrame, windows: Sequence[int] = (1, 7, 90)) -> DataFrame:
    """``(window_days, day, companies, postings)`` for each window that ends on a day from the first to the latest load."""
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("latest"))
    lengths = F.explode(F.array(*map(F.lit, windows))).alias("window_days")
    days = span.where("first is not null").select(F.explode(F.sequence("first", "latest")).alias("day")).select("day", lengths)
    covered = (summaries.select("*", lengths)
               .select("window_days", "companies", "postings",
                       F.explode(F.sequence("day", F.date_add("day", F.col("window_days") - 1))).alias("day"))
               .groupBy("window_days", "day")
               .agg(*[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("companies", "postings")]))
    return days.join(covered, ["window_days", "day"], "left").select(
        "window_days", "day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("companies", "postings")])
