"""Salary readers: one rule per way a source states pay."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import evaluate
from hirescope.functions import salary


def pairs(rows):
    return [None if r is None else (r["salary_min"], r["salary_max"]) for r in rows]


def test_from_range(spark):
    got = pairs(evaluate(spark, salary.from_range, [
        "Pay: $150K - $200K plus equity",
        "$200,000 to $150,000",
        "$120k–$140k",
        "$5 - $9",
        "$150,000",
        "no pay stated",
        None,
        "$,, - $100,000",
        "$90K - $2,000,000",
    ]))
    assert got == [(150000, 200000), (150000, 200000), (120000, 140000), None, None, None, None, None, None]


def test_from_range_slash_only_for_comments(spark):
    text = ["$100k/$120k"]
    assert pairs(evaluate(spark, lambda c: salary.from_range(c, allow_slash=True), text)) == [(100000, 120000)]
    assert pairs(evaluate(spark, salary.from_range, text)) == [None]


def test_from_amounts_takes_extremes(spark):
    got = pairs(evaluate(spark, salary.from_amounts, [
        "Base $120,000 - $150,000, bonus $20,000",
        "$150K",
        "$ 95,000",
        "$,,,",
        "$99999999999999999999999",
        None,
    ]))
    assert got == [(20000, 150000), None, (95000, 95000), None, None, None]


def test_from_label_in_text_order(spark):
    got = pairs(evaluate(spark, salary.from_label, [
        "$200,000 to $150,000",
        "$212K – $262K",
        "$90K",
        "0.5% - 1.0%",
        "",
    ]))
    assert got == [(200000, 150000), (212000, 262000), (90000, 90000), None, None]


def test_from_metadata_first_counting_field(spark):
    rows = [
        [{"name": "Team", "value": "120000"}, {"name": "Salary Range", "value": "$130,000 - $160,000"}],
        [{"name": "Compensation", "value": "5"}, {"name": "Pay band", "value": "[100000, 90000]"}],
        [{"name": "Salary", "value": None}],
        None,
    ]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)],
                               "i int, m array<struct<name:string,value:string>>")
    got = pairs([r[0] for r in df.orderBy("i").select(salary.from_metadata(F.col("m"))).collect()])
    assert got == [(130000, 160000), (90000, 100000), None, None]


def test_midpoint_needs_both_non_zero(spark):
    df = spark.createDataFrame([(100, 200), (0, 200), (None, 200), (300, 100)], "a bigint, b bigint")
    got = [r[0] for r in df.select(salary.midpoint(F.col("a"), F.col("b"))).collect()]
    assert got == [150.0, None, None, 200.0]


def test_from_json_ld(spark):
    got = evaluate(spark, salary.from_json_ld, [
        '<script type="application/ld+json">{"baseSalary": {"value": {"minValue": 150000,\n "maxValue": 190000}}}</script>',
        '{"minValue": 150000}',
        "<html></html>",
    ])
    assert got == ["$150000 - $190000", "", ""]
