"""Plan shape: single scans, no Python in the skill path, partition pruning
and the bounded vocabulary broadcast."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from hirescope.jobs import history, ingest
from hirescope.plans import run

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_board_ingestion_scans_payloads_once(spark, small):
    plan = plan_of(ingest.ingest_board_postings(spark, small))
    assert plan.count("FileScan parquet") == 1


def test_skill_snapshot_stays_in_the_jvm(spark, small):
    plan = plan_of(history.skill_trends_by_day(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_skill_snapshot_shuffles_texts_once(spark, small):
    """Every reader scans the written distinct texts; no reader reshuffles
    them, and per-document steps use the table's (run, doc) buckets."""
    plan = plan_of(history.skill_trends_by_day(spark, small))
    assert "posting_history" not in plan
    assert "Exchange hashpartitioning(day#" in plan
    assert not any("Exchange hashpartitioning" in line and "doc#" in line for line in plan.split("\n"))


def test_recent_loads_prune_day_partitions(spark, scratch):
    path = os.path.join(scratch, "loads")
    rows = [("a", dt.datetime(2026, 1, 1, 5)), ("b", dt.datetime(2026, 1, 9, 5)), ("c", dt.datetime(2026, 1, 10, 1))]
    (spark.createDataFrame(rows, "job_id string, collected_at timestamp")
     .withColumn("collected_date", F.to_date("collected_at"))
     .write.partitionBy("collected_date").parquet(path))
    stored = spark.read.parquet(path)
    ids = run.recent_ids(stored, dt.datetime(2026, 1, 11, tzinfo=dt.timezone.utc))
    assert sorted(r.job_id for r in ids.collect()) == ["b", "c"]
    plan = plan_of(ids)
    assert "PartitionFilters: [isnotnull(collected_date" in plan and "collected_date#" in plan.split("PartitionFilters")[1]


def test_recent_scan_prunes_day_partitions(spark, small):
    plan = plan_of(history.scan_recent(spark, small))
    assert "collected_date#" in plan.split("PartitionFilters")[1].split("]")[0]


def _corpus(spark):
    texts = ["python spark data", "python data pipelines", "spark streaming jobs", "data jobs python"]
    return spark.createDataFrame([(1, t) for t in texts], "run int, cleaned_description string")


class _FakeContext:
    def __init__(self, master="local[2]"):
        self.folder, self.master = None, master

    def setCheckpointDir(self, folder):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder


class _FakeConf:
    def get(self, key, default=None):
        return default


class _FakeSession:
    def __init__(self):
        self.sparkContext = _FakeContext()
        self.conf = _FakeConf()


def test_checkpoint_folder_without_a_session_setting():
    from hirescope import session
    fake = _FakeSession()
    first = session.checkpoint_dir(fake)
    assert first and os.path.isdir(first)
    assert session.checkpoint_dir(fake) == first


def test_a_cluster_needs_a_shared_checkpoint_folder():
    import pytest
    from hirescope import session
    fake = _FakeSession()
    fake.sparkContext = _FakeContext("spark://head:7077")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_dir(fake)
