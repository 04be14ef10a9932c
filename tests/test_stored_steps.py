"""The single steps of a run store what they return, and running them again changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirescope.jobs import ingest
from hirescope.plans.refresh import Warehouse


def rows(df):
    return sorted(map(str, df.collect()))


def test_snapshots_and_load_are_appended_once(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    for _ in range(2):
        loaded = ingest.load_raw_jobs(spark, small, warehouse=scratch)
        market = ingest.market_metrics_snapshot(spark, small, warehouse=scratch)
        assert loaded.count() > 0 and market.count() > 0
        assert rows(wh.table("raw_jobs").select(loaded.columns)) == rows(loaded)
        assert rows(wh.table("market_metrics").select(market.columns)) == rows(market)


def test_skill_snapshot_is_appended(spark, small, scratch):
    skills = ingest.skill_trends_snapshot(spark, small, warehouse=scratch)
    assert rows(Warehouse(spark, scratch).table("skill_trends").select(skills.columns)) == rows(skills)


def test_failed_responses_are_kept_aside(spark, small, scratch):
    postings = ingest.ingest_board_postings(spark, small, warehouse=scratch)
    assert rows(spark.read.parquet(f"{scratch}/staged/boards").select(postings.columns)) == rows(postings)
    columns = ["payload_seq", "source", "board_token", "run_date", "status", "reason"]
    # Collected here, as the next call replaces these files.
    failed = rows(spark.read.parquet(f"{scratch}/quarantine").select(columns))
    again = ingest.quarantine_failed_payloads(spark, small, warehouse=scratch)
    assert failed and rows(again.select(columns)) == failed


def test_null_company_fails_the_validation(spark, small, monkeypatch):
    clean = ingest.cleaned_run
    monkeypatch.setattr(ingest, "cleaned_run", lambda *a: clean(*a).withColumn("company", F.lit(None).cast("string")))
    with pytest.raises(ValueError, match="company"):
        ingest.validate_postings(spark, small)
