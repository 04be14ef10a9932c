"""Pay, similar postings and hiring flow against plain Python over small made-up histories."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from hirescope.operators import employers, flow, pay, similar
from hirescope.sources import tables

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 1, tzinfo=UTC)


def _frame(spark, rows):
    names = [f.name for f in tables.RAW_JOBS]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], tables.RAW_JOBS)


# Similar postings -------------------------------------------------------------

def _plain_similar(texts, k):
    docs = {i: t.split() for i, t in texts.items() if t and t.strip()}
    terms = {i: Counter(w + [f"{a} {b}" for a, b in zip(w, w[1:])]) for i, w in docs.items()}
    df, total = Counter(t for c in terms.values() for t in c), Counter()
    for c in terms.values():
        total.update(c)
    kept = sorted((t for t in df if 2 <= df[t] <= 0.85 * len(docs)), key=lambda t: (-total[t], t))[:300]
    idf = {t: math.log((1 + len(docs)) / (1 + df[t])) + 1 for t in kept}
    vectors = {i: {t: n * idf[t] for t, n in c.items() if t in idf} for i, c in terms.items()}
    for i, v in vectors.items():
        norm = math.sqrt(sum(x * x for x in v.values()))
        vectors[i] = {t: x / norm for t, x in v.items()}
    out = {}
    for i, v in vectors.items():
        found = sorted((-round(sum(x * o.get(t, 0) for t, x in v.items()), 9), j) for j, o in vectors.items() if i != j)
        out[i] = [(j, -s) for s, j in found if s < 0][:k]
    return out


@pytest.mark.parametrize("block_texts", [similar.BLOCK_TEXTS, 12])
def test_similar_postings_match_all_pairs(spark, block_texts):
    rng = random.Random(1)
    kinds = [[f"{c}{i}x" for i in range(12)] for c in "abcd"]
    texts = {f"j{i:03}": " ".join(rng.choices(rng.choice(kinds) + ["common"], k=rng.randrange(3, 15))) for i in range(90)}
    texts |= {f"copy{i}": texts["j005"] for i in range(9)} | {"null": None, "blank": "  ", "alone": "nothing shared here"}
    df = spark.createDataFrame(list(texts.items()), "job_id string, cleaned_description string")
    got = defaultdict(list)
    for r in similar.similar_postings(df, 5, block_texts).orderBy("job_id", "rank").collect():
        got[r.job_id].append((r["rank"], r.similar_job_id, round(r.similarity, 6)))
    expected = {i: [(n, j, round(s, 6)) for n, (j, s) in enumerate(v, 1)] for i, v in _plain_similar(texts, 5).items() if v}
    assert dict(got) == expected
    assert similar.similar_postings(df.limit(0)).count() == 0


# Pay --------------------------------------------------------------------------

def _salaries(spark, n=1500):
    rng = random.Random(2)
    rows, levels = [], {"Senior Engineer": 90_000, "Junior Engineer": 20_000, "Engineer": 50_000}
    for i in range(n):
        title = rng.choice(list(levels))
        text = " ".join(rng.sample(["python", "sql", "docker", "gardening", "rust"], 3))
        mid = levels[title] + 7000 * ("python" in text) + rng.randrange(-900, 900)
        known = rng.random() < 0.7
        rows.append({"job_id": f"p{i}", "source": rng.choice(["lever", "ashby"]), "company": "c", "title": title, "cleaned_description": text,
                     "salary_min": mid - 500 if known else None, "salary_max": mid + 500 if known else 0, "collected_at": START})
    return rows


def test_premium_equals_a_direct_solution(spark):
    rows = _salaries(spark, 400)
    got = {r.skill: r for r in pay.skill_pay_premium(_frame(spark, rows)).collect()}
    known = [r for r in rows if r["salary_min"]]
    y = np.array([(r["salary_min"] + r["salary_max"]) / 2 for r in known])
    tests = {s: [s in r["cleaned_description"] for r in known] for s in got}
    from pyspark.sql import functions as F
    from hirescope.functions import fields
    labels = {r.job_id: r for r in _frame(spark, known).select(
        "job_id", fields.seniority(F.col("title")).alias("l"), fields.role_category(F.col("title"), F.col("cleaned_description")).alias("r"), "source").collect()}
    for column in ("l", "r", "source"):
        values = [labels[r["job_id"]][column] for r in known]
        tests |= {(column, v): [x == v for x in values] for v in set(values) - {None}}
    x = np.array(list(tests.values()), float).T
    # Added rows of zeros and ones state the penalty; the intercept has none.
    full = np.vstack([np.hstack([np.ones((len(x), 1)), x]), np.hstack([np.zeros((x.shape[1], 1)), np.eye(x.shape[1])])])
    worth = np.linalg.lstsq(full, np.concatenate([y, np.zeros(x.shape[1])]), rcond=None)[0][1:]
    assert {"python", "sql", "docker", "rust"} <= set(got) and "gardening" not in got
    for name, value in zip(tests, worth):
        if name in got:
            with_it = np.array(tests[name])
            assert got[name].premium == pytest.approx(value, abs=1e-4) and got[name].jobs == with_it.sum()
            assert got[name].raw_gap == pytest.approx(y[with_it].mean() - y[~with_it].mean())
    assert pay.skill_pay_premium(_frame(spark, [])).count() == 0


def test_estimates_never_see_their_own_salary(spark):
    rows = _salaries(spark)
    got = {r.job_id: r for r in pay.estimate_missing_salaries(_frame(spark, rows)).collect()}
    known = {i: r.salary_mid for i, r in got.items() if r.salary_mid is not None}
    assert len(got) == len(rows) and all(min(known.values()) <= r.estimate <= max(known.values()) for r in got.values())
    median = np.median(list(known.values()))
    error = np.mean([abs(got[i].estimate - y) for i, y in known.items()])
    assert error < 0.5 * np.mean([abs(median - y) for y in known.values()])
    changed = [r | {"salary_min": 10 ** 7, "salary_max": 10 ** 7} if r["job_id"] == "p3" else r for r in rows]
    again = {r.job_id: r.estimate for r in pay.estimate_missing_salaries(_frame(spark, changed)).collect()}
    assert again["p3"] == got["p3"].estimate


# What opens and closes ----------------------------------------------------------

def test_board_flow_skips_failed_runs(spark):
    def fetch(seq, day, ids, status=200):  # made-up board for the test
        body = json.dumps({"jobs": [{"id": i, "title": "Data Engineer" if i < 50 else "Chef"} for i in ids]}) if status == 200 else "<h1>"
        at = START + dt.timedelta(days=day)
        return (seq, "greenhouse", "acme", "u", status, body, at, at.date())

    rows = [fetch(1, 0, [1, 2, 60]), fetch(2, 1, [], 500), fetch(3, 2, [2, 3]), fetch(3, 2, [2, 3]), fetch(4, 2, [4]),
            fetch(5, 4, []), fetch(6, 5, [2]), fetch(7, 5, [1], 404)]
    got = flow.board_hiring_flow(spark.createDataFrame(rows, tables.PAYLOADS)).orderBy("run_date").collect()
    assert [(r.run_date.day, r.open_jobs, r.opened, r.closed) for r in got] == [
        (1, 2, None, None), (3, 3, 2, 1), (5, 0, 0, 3), (6, 1, 1, 0)]


def _history(seed, n=300):
    rng = random.Random(seed)
    rows = [{"job_id": f"j{rng.randrange(60)}", "source": rng.choice(["a", "b"]), "company": rng.choice(["Acme", "ACME ", "Beta", "Gamma"]), "title": "t",
             "collected_at": START + dt.timedelta(days=rng.choice([0, 5, 40]) + rng.randrange(20), hours=rng.randrange(24))} for _ in range(n)]
    return rows + rows[:20]


def test_open_postings_match_a_count_for_every_day(spark):
    rows = _history(3, 70) + [{"job_id": "late", "source": "c", "company": "x", "title": "t", "collected_at": START + dt.timedelta(days=70)}]
    open_on = defaultdict(set)
    for r in rows:
        for k in range(8):
            open_on[r["source"], r["collected_at"].date() + dt.timedelta(days=k)].add(r["job_id"])
    expected, latest = [], max(r["collected_at"].date() for r in rows)
    for s in "abc":
        day = first = min(r["collected_at"].date() for r in rows if r["source"] == s)
        while day <= latest:
            now, before = open_on[s, day], open_on[s, day - dt.timedelta(days=1)] if day > first else set()
            expected.append((s, day, len(now), len(now - before), len(before - now)))
            day += dt.timedelta(days=1)
    assert sorted(map(tuple, flow.open_postings_by_day(_frame(spark, rows)).collect())) == expected


def test_employer_windows_from_summaries(spark, scratch):
    rows = _history(4)
    df = _frame(spark, rows)
    half = df.where(F.hour("collected_at") < 12)
    employers.add_loads(half, f"{scratch}/days")
    stored = employers.add_loads(df, f"{scratch}/days")  # rows that are there already, and late ones
    days = [r["collected_at"].date() for r in rows]
    got = {(r.window_days, r.day): (r.companies, r.postings) for r in employers.employers_by_window(stored, (1, 7, 90)).collect()}
    assert len(got) == 3 * ((max(days) - min(days)).days + 1)
    for (n, day), (companies, postings) in got.items():
        inside = [r for r in rows if 0 <= (day - r["collected_at"].date()).days < n]
        for found, exact in ((companies, len({r["company"].strip().lower() for r in inside})), (postings, len({r["job_id"] for r in inside}))):
            assert abs(found - exact) <= max(1, 0.05 * exact) and (exact or not found)
