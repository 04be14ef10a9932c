"""Input tables and stored-table schemas.

Every table is read with an explicit schema so a dirty file can never change
a column's type. ``root`` is a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``, a file or a partitioned directory).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


PAYLOADS = _schema(
    ("payload_seq", LongType()), ("source", StringType()), ("board_token", StringType()),
    ("url", StringType()), ("status", IntegerType()), ("body", StringType()),
    ("fetched_at", TimestampType()), ("run_date", DateType()),
)

LISTING_PAGES = _schema(
    ("page_seq", LongType()), ("url", StringType()), ("category", StringType()),
    ("page_no", IntegerType()), ("html", StringType()), ("fetched_at", TimestampType()),
)

HN_SEARCH_HITS = _schema(
    ("search_id", LongType()), ("rank", IntegerType()), ("story_id", LongType()),
    ("title", StringType()), ("author", StringType()), ("created_at", TimestampType()),
    ("fetched_at", TimestampType()),
)

HN_ITEMS = _schema(
    ("id", LongType()), ("type", StringType()), ("author", StringType()),
    ("posted_at", TimestampType()), ("parent", LongType()), ("title", StringType()),
    ("text", StringType()), ("kids", ArrayType(LongType())), ("deleted", BooleanType()),
    ("dead", BooleanType()), ("fetched_at", TimestampType()),
)

# Stored tables. raw_jobs REQUIRED columns: job_id, source, company, title, collected_at.
RAW_JOBS = _schema(
    ("job_id", StringType()), ("source", StringType()), ("company", StringType()),
    ("title", StringType()), ("description", StringType()), ("cleaned_description", StringType()),
    ("salary_min", LongType()), ("salary_max", LongType()), ("currency", StringType()),
    ("location", StringType()), ("remote", BooleanType()), ("company_stage", StringType()),
    ("yc_batch", StringType()), ("equity", StringType()), ("url", StringType()),
    ("collected_at", TimestampType()),
)

SKILL_TRENDS = _schema(
    ("skill", StringType()), ("category", StringType()), ("frequency", LongType()),
    ("tfidf_score", DoubleType()), ("avg_salary", DoubleType()), ("num_jobs", LongType()),
    ("collected_at", TimestampType()),
)

MARKET_METRICS = _schema(
    ("source", StringType()), ("role_category", StringType()), ("total_jobs", LongType()),
    ("avg_salary", DoubleType()), ("median_salary", DoubleType()), ("remote_pct", DoubleType()),
    ("top_skills", StringType()), ("collected_at", TimestampType()),
)

# Stored-table layout: schema, REQUIRED columns and clustering columns.
STORED = {
    "raw_jobs": (RAW_JOBS, ["job_id", "source", "company", "title", "collected_at"],
                 ["source", "company_stage"]),
    "skill_trends": (SKILL_TRENDS, ["skill", "category", "frequency", "tfidf_score", "num_jobs",
                                    "collected_at"], ["category"]),
    "market_metrics": (MARKET_METRICS, ["source", "role_category", "total_jobs", "collected_at"],
                       ["source", "role_category"]),
}

# The history tables shipped with a deployment have the stored layouts.
INPUTS = {
    "payloads": PAYLOADS,
    "listing_pages": LISTING_PAGES,
    "hn_search_hits": HN_SEARCH_HITS,
    "hn_items": HN_ITEMS,
    "posting_history": RAW_JOBS,
    "skill_history": SKILL_TRENDS,
    "metric_history": MARKET_METRICS,
}

POSTING_COLUMNS = [f.name for f in RAW_JOBS.fields if f.name != "cleaned_description"]


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table with its fixed schema."""
    return spark.read.schema(INPUTS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")
