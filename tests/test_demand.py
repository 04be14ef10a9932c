"""Skill demand by company and by pair, with counts worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from hirescope.operators import demand

POSTINGS = [
    ("a1", "Acme", "python sql"),
    ("a1", "Acme", "python sql"),        # stored twice
    ("a1", "Acme", "python sql docker"),  # loaded again with another text
    ("a2", "Acme", "python"),
    ("a3", "Acme", "gardening"),
    ("b1", "Beta", "sql"),
    ("c1", "Gamma", None),
]


@pytest.fixture()
def postings(spark):
    return spark.createDataFrame(POSTINGS, "job_id string, company string, cleaned_description string")


def test_company_skill_profile(postings):
    found = [(r.company, r["rank"], r.skill, r.jobs, r.company_jobs, round(r.share, 4))
             for r in demand.company_skill_profile(postings).orderBy("company", "rank").collect()]
    assert found == [("Acme", 1, "python", 2, 3, 0.6667), ("Acme", 2, "docker", 1, 3, 0.3333),
                     ("Acme", 3, "sql", 1, 3, 0.3333), ("Beta", 1, "sql", 1, 1, 1.0)]


def test_skill_pairs(postings):
    found = {(r.skill_a, r.skill_b): (r.jobs_a, r.jobs_b, r.jobs_both, r.lift)
             for r in demand.skill_pairs(postings).collect()}
    # Five postings: docker in one, python in two, sql in two.
    assert found == {("docker", "python"): (1, 2, 1, 2.5), ("docker", "sql"): (1, 2, 1, 2.5),
                     ("python", "sql"): (2, 2, 1, 1.25)}


def test_no_postings(postings):
    assert demand.company_skill_profile(postings.limit(0)).count() == 0
    assert demand.skill_pairs(postings.limit(0)).count() == 0


def test_profile_reads_the_last_week(spark, scratch):
    from hirescope.jobs import history
    from hirescope.sources import tables

    now = dt.datetime(2026, 2, 10, 12, tzinfo=dt.timezone.utc)
    rows = [{"job_id": name, "source": "lever", "company": "Acme", "title": "Engineer", "cleaned_description": "python",
             "collected_at": now - age} for name, age in [
                 ("new", dt.timedelta(0)), ("edge", dt.timedelta(days=7)), ("old", dt.timedelta(days=7, seconds=1))]]
    spark.createDataFrame(rows, tables.RAW_JOBS).write.parquet(f"{scratch}/posting_history.parquet")
    row, = history.company_skill_profile(spark, scratch).collect()
    assert (row.skill, row.jobs, row.company_jobs) == ("python", 2, 2)
