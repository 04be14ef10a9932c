"""Shared helpers of the query entry points: table loading and defaults.

A query entry point takes ``(spark, root)``, where ``root`` is a folder of
input tables, plus keyword parameters. Parameters left out take defaults
derived from the data (for example ``as_of`` defaults to the start of the
day after the latest load), so a fresh deployment gets sensible reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import session
from hirescope.functions.fields import as_date, utc, utc_day
from hirescope.plans.refresh import Warehouse
from hirescope.sources import tables


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.read(spark, root, name)


def open_warehouse(spark: SparkSession, folder: str | None, name: str) -> Warehouse:
    """The stored tables in ``folder``, or else in a fresh one under the checkpoint folder."""
    return Warehouse(spark, folder or session.work_dir(spark, name))


def latest_day(df: DataFrame, ts: str = "collected_at") -> dt.date | None:
    """The latest UTC day of a timestamp column (one scalar aggregate)."""
    row = df.agg(F.max(utc_day(F.col(ts))).alias("d")).first()
    return row["d"] if row else None


def day_after_latest(df: DataFrame, ts: str = "collected_at") -> dt.datetime:
    """Start of the day after the latest load: the ``as_of`` of "now"."""
    day = latest_day(df, ts) or dt.date(1970, 1, 1)
    return utc(day + dt.timedelta(days=1))


def resolve_as_of(as_of, *frames: DataFrame) -> dt.datetime:
    if as_of is not None:
        return utc(as_of)
    return max(day_after_latest(f) for f in frames)


def resolve_day(day, df: DataFrame, ts: str = "collected_at") -> dt.date:
    if day is not None:
        return as_date(day)
    return latest_day(df, ts) or dt.date(1970, 1, 1)
