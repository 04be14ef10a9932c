"""Payloads that land after their run was processed, compared with one backfill over all of them."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirescope.plans.refresh import Warehouse
from hirescope.sources import payloads as landed


def test_search_hits_with_repeated_keys(spark):
    body = '{"hits":[{"url":"/a","salary_min":1,"salary_min":2}]}'  # made up for the test
    df = spark.createDataFrame([(1, "yc_wats", "https://x.algolia.net", 200, body)], "payload_seq long, source string, url string, status int, body string")
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    hit, = landed.flatten_search_hits(df.withColumn("run_date", F.current_date())).collect()
    assert (hit.url, hit.salary_min) == ("/a", 2)


def test_repeated_json_keys_keep_the_board(spark):
    row = (1, "greenhouse", "acme", "u", 200, '{"jobs":[{"id":1,"id":2}]}')  # made up for the test
    df = spark.createDataFrame([row], "payload_seq long, source string, board_token string, url string, status int, body string")
    df = df.withColumns({"fetched_at": F.current_timestamp(), "run_date": F.current_date()})
    assert landed.quarantine_failed_payloads(df).count() == 0
    assert landed.board_job_elements(df).select(F.col("job").cast("string")).first()[0] == '{"id":2}'
