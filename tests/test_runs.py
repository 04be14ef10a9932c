"""One run's steps: in-run dedup, the 7-day cross-run dedup and validation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirescope.plans import run

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 2, 2, tzinfo=UTC)
COLUMNS = ("source_rank int, seq bigint, pos int, job_id string, source string, company string, title string, "
           "description string, collected_at timestamp")


def batch(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def posting(rank, seq, pos, job_id, description="d"):
    return (rank, seq, pos, job_id, "greenhouse", "Acme", "Engineer", description, AS_OF - dt.timedelta(hours=3))


def test_dedup_in_run_keeps_lowest_row_key(spark):
    rows = [posting(1, 5, 2, "a"), posting(1, 5, 1, "a"), posting(0, 9, 0, "a"), posting(4, 1, 0, "b"),
            posting(2, 3, 0, None), posting(2, 3, 1, None), posting(1, 5, 0, "A")]
    df = batch(spark, rows)
    once = run.dedup_in_run(df.repartition(7))
    keys = sorted((r.source_rank, r.seq, r.pos, r.job_id) for r in once.collect())
    assert keys == [(0, 9, 0, "a"), (1, 5, 0, "A"), (2, 3, 0, None), (2, 3, 1, None), (4, 1, 0, "b")]
    twice = sorted((r.source_rank, r.seq, r.pos, r.job_id) for r in run.dedup_in_run(once.coalesce(1)).collect())
    assert twice == keys


def test_dedup_across_runs_window_edges(spark):
    df = batch(spark, [posting(1, 1, 0, "edge"), posting(1, 1, 1, "older"), posting(1, 1, 2, "later"),
                       posting(1, 1, 3, "new"), posting(1, 1, 4, "Edge ")])
    start = AS_OF - dt.timedelta(days=7)
    history = spark.createDataFrame([("edge", start), ("older", start - dt.timedelta(microseconds=1)),
                                     ("later", AS_OF + dt.timedelta(days=3))], "job_id string, collected_at timestamp")
    kept = sorted(r.job_id for r in run.dedup_across_runs(df, history, AS_OF).collect())
    assert kept == ["Edge ", "new", "older"]


def test_validate_cuts_by_code_points_and_drops_null_ids(spark):
    long_text = "\U0001F600" * 10_005
    df = batch(spark, [posting(1, 1, 0, "a", long_text), posting(1, 1, 1, None), posting(1, 1, 2, "c", None)])
    out = {r.job_id: r.description for r in run.validate_postings(df).collect()}
    assert sorted(out) == ["a", "c"]
    assert len(out["a"]) == 10_000 and out["c"] is None


def test_required_columns_fail_the_run(spark):
    df = batch(spark, [posting(1, 1, 0, "a")]).withColumn("company", F.lit(None).cast("string"))
    with pytest.raises(ValueError, match="company"):
        run.check_required(df, ["job_id", "company"])
