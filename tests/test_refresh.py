"""Stored tables and runs: appends replay safely, staged dates replace only
themselves, and the backfill and streaming refresh agree and survive a stop."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from hirescope.plans import refresh as plans
from hirescope.sources import tables


def multiset(df, columns=None):
    """Rows as a sorted list, floats rounded to 9 places (sums may differ in the last bit)."""
    cols = columns or [c for c in df.columns if c not in ("run_id", "collected_date")]
    rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect()]
    return sorted(rows, key=repr)


def test_append_replay_replaces_and_empty_writes_nothing(spark, small, scratch):
    wh = plans.Warehouse(spark, scratch)
    batch = tables.read(spark, small, "posting_history")
    wh.append(batch, "raw_jobs", F.lit("r1"))
    wh.append(batch, "raw_jobs", F.lit("r1"))
    stored = wh.table("raw_jobs")
    assert multiset(stored) == multiset(batch.select(*[c for c in stored.columns if c in batch.columns]))
    days = {r[0] for r in stored.select("collected_date").distinct().collect()}
    assert days == {r[0] for r in batch.select(F.to_date("collected_at")).distinct().collect()}
    before = sorted(os.listdir(os.path.join(scratch, "raw_jobs")))
    wh.append(batch.limit(0), "raw_jobs", F.lit("r2"))
    assert sorted(os.listdir(os.path.join(scratch, "raw_jobs"))) == before
    assert stored.count() == batch.count()


def test_stage_replaces_only_its_dates(spark, scratch):
    wh = plans.Warehouse(spark, scratch)
    d1, d2 = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
    first = spark.createDataFrame([(1, "a", d1), (2, "b", d1), (3, "c", d2)], "pos int, v string, run_date date")
    wh.stage(first, "raw", first.select("run_date").distinct())
    again = spark.createDataFrame([(9, "z", d2)], "pos int, v string, run_date date")
    wh.stage(again, "raw", again.select("run_date").distinct())
    schema = plans._move_last(first.schema, "run_date")
    assert multiset(wh.staged("raw", schema)) == [(1, "a", d1), (2, "b", d1), (9, "z", d2)]
    assert wh.staged("missing", schema).count() == 0


def test_backfill_equals_days_run_one_at_a_time(spark, small, tmp_path):
    payloads = tables.read(spark, small, "payloads")
    dates = sorted(r[0] for r in payloads.select("run_date").distinct().collect())[:3]
    together = plans.Warehouse(spark, str(tmp_path / "together"))
    plans.refresh_runs(spark, small, together, payloads, payloads.select("run_date").where(F.col("run_date") <= dates[-1]))
    apart = plans.Warehouse(spark, str(tmp_path / "apart"))
    for d in dates:
        plans.daily_refresh(spark, small, apart, d)
    for t in plans.TABLES:
        assert multiset(apart.table(t)) == multiset(together.table(t))
