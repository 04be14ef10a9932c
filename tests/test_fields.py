"""Posting fields: ids, names, links, remote flag, role and seniority labels."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from conftest import evaluate
from hirescope.functions import fields


def test_job_id_is_md5_prefix(spark):
    df = spark.createDataFrame([("acme", "12345"), ("acme", None)], "b string, i string")
    got = [r[0] for r in df.select(fields.job_id("gh_", F.col("b"), F.col("i"))).collect()]
    assert got == ["gh_" + hashlib.md5(b"acme-12345").hexdigest()[:12], "gh_" + hashlib.md5(b"acme-").hexdigest()[:12]]


def test_company_from_board(spark):
    assert evaluate(spark, fields.company_from_board, ["dbt-labs", "ACME", "open-AI-lab"]) == [
        "Dbt Labs", "Acme", "Open Ai Lab"]


def test_batch_tag_split(spark):
    labels = ["Vitallo (S25)", "Grotallo Robotics (W25) ", "Lower (s24)", "Plain", "A (F24) B"]
    assert evaluate(spark, fields.batch_tag, labels) == ["S25", "W25", "", "", "F24"]
    assert evaluate(spark, fields.company_without_batch, labels) == [
        "Vitallo", "Grotallo Robotics", "Lower (s24)", "Plain", "AB"]


def test_absolutize(spark):
    assert evaluate(spark, fields.absolutize, ["/jobs/1", "https://x.example/1", "", "Http/x"]) == [
        "https://listings.example.org/jobs/1", "https://x.example/1", "", "https://listings.example.orgHttp/x"]


def test_mentions_remote_whole_word(spark):
    assert evaluate(spark, fields.mentions_remote, ["Remote-US", "remoteness", "NYC (REMOTE)", None, ""]) == [
        True, False, True, False, False]


def test_ashby_location(spark):
    df = spark.createDataFrame([("Berlin", True), ("", True), ("Remote - EU", True), ("Paris", False),
                                (None, None)], "loc string, r boolean")
    got = [r[0] for r in df.select(fields.ashby_location(F.col("loc"), F.col("r"))).collect()]
    assert got == ["Berlin (Remote)", "Remote", "Remote - EU", "Paris", ""]


def test_role_category_first_match_by_substring(spark):
    df = spark.createDataFrame([("iOS Engineer", "build apps"), ("Data Engineer", "etl pipelines"),
                                ("Chef", None), (None, "rapid growth")], "t string, d string")
    got = [r[0] for r in df.select(fields.role_category(F.col("t"), F.col("d"))).collect()]
    assert got == ["frontend", "data_eng", None, "backend"]


def test_seniority(spark):
    assert evaluate(spark, fields.seniority, ["Sr. Data Engineer", "Staffing Lead", "Engineer", None,
                                              "Engineering Intern"]) == ["senior", "staff", None, None, "intern"]


def test_software_role_filter(spark):
    df = spark.createDataFrame([("Senior Software Engineer", None), ("Account Executive", "Engineering"),
                                ("Account Executive", "Sales"), (None, None), ("VP of Eng", None)],
                               "t string, d string")
    with_dept = [r[0] for r in df.select(fields.software_role(F.col("t"), F.col("d"))).collect()]
    title_only = [r[0] for r in df.select(fields.software_role(F.col("t"))).collect()]
    assert with_dept == [True, True, False, False, True]
    assert title_only == [True, False, False, False, True]


def test_utc_day_and_week_ignore_session_zone(spark):
    df = spark.createDataFrame([("2026-01-11 23:59:59",), ("2026-01-12 00:00:00",)], "s string").select(
        F.to_utc_timestamp(F.to_timestamp("s"), "UTC").alias("t"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = df.select(fields.utc_day(F.col("t")).cast("string"), fields.utc_week(F.col("t")).cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [tuple(r) for r in rows] == [("2026-01-11", "2026-01-05"), ("2026-01-12", "2026-01-12")]
