"""Posting lifetimes over small stored histories with copies and reloads."""

from __future__ import annotations

import datetime as dt

from hirescope.operators import reports

SCHEMA = "job_id string, source string, company string, title string, collected_at timestamp"


def test_lifetimes_count_loads_once_per_time_and_take_the_latest_names(spark):
    t0 = dt.datetime(2026, 1, 5, 23, 30)
    rows = [
        ("gh_1", "greenhouse", "Acme", "Engineer", t0),
        ("gh_1", "greenhouse", "Acme", "Engineer", t0),            # the same load written twice
        ("gh_1", "greenhouse", "ACME", "Senior Engineer", t0 + dt.timedelta(days=7, hours=1)),
        ("lv_2", "lever", "Beta", "Analyst", t0 + dt.timedelta(hours=1)),
        ("hn_3", "hackernews", "Gamma", "", t0),
    ]
    got = {r.job_id: r for r in reports.posting_lifetimes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {"gh_1", "lv_2", "hn_3"}
    a = got["gh_1"]
    assert (a.loads, a.open_days, a.company, a.title) == (2, 8, "ACME", "Senior Engineer")
    assert a.first_loaded == t0 and a.last_loaded == t0 + dt.timedelta(days=7, hours=1)
    b = got["lv_2"]
    assert (b.loads, b.open_days, b.source) == (1, 0, "lever")
    assert got["hn_3"].title == ""


def test_lifetimes_match_a_brute_force_count(spark, small):
    from hirescope.jobs import history
    df = history._postings(spark, small)
    rows = df.select("job_id", "collected_at").collect()
    loads: dict[str, set] = {}
    for r in rows:
        loads.setdefault(r.job_id, set()).add(r.collected_at)
    got = {r.job_id: r.loads for r in history.posting_lifetimes(spark, small).collect()}
    assert got == {k: len(v) for k, v in loads.items()}
