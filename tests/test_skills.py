"""Skill matching and TF-IDF, checked against a brute-force computation."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from hirescope.functions import text


CORPUS = [
    "python spark data pipelines",
    "python spark data pipelines",
    "react frontend typescript react",
    "spark kafka streaming data",
    "python django web apis",
    "   ",
    "data data data python",
    "rust systems low latency",
]


def brute_force(texts, max_features=300, min_df=2, max_df=0.85):
    docs = []
    for t in texts:
        if t is None or not t.strip():
            continue
        tokens = re.findall(r"\w\w+", t.lower())
        docs.append(Counter(tokens + [a + " " + b for a, b in zip(tokens, tokens[1:])]))
    n = len(docs)
    df = Counter(term for d in docs for term in d)
    total = Counter()
    for d in docs:
        total.update(d)
    kept = [t for t in df if min_df <= df[t] <= max_df * n]
    vocab = sorted(kept, key=lambda t: (-total[t], t))[:max_features]
    scores = {t: 0.0 for t in vocab}
    for d in docs:
        w = {t: d[t] * (math.log((1 + n) / (1 + df[t])) + 1) for t in vocab if t in d}
        norm = math.sqrt(sum(v * v for v in w.values()))
        for t, v in w.items():
            scores[t] += v / norm
    return {t: (df[t], total[t], scores[t] / n) for t in vocab}


@pytest.mark.parametrize("at_once", [1, 9, 1_000_000])
def test_terms_of_many_texts_are_summed_before_rows_are_made(monkeypatch, at_once):
    monkeypatch.setattr(text, "WORDS_AT_ONCE", at_once)
    texts = [(1, 2, "data data spark"), (2, 1, "data spark"), (1, 1, ""), (1, 3, "spark data data"), (None, 1, "data")]
    batch = pa.RecordBatch.from_pydict({
        "run": pa.array([r for r, _, _ in texts], pa.int32()), "m": pa.array([m for _, m, _ in texts], pa.int64()),
        "words": pa.array([t.split() for _, _, t in texts], pa.list_(pa.string()))})
    rows = [r for b in text.count_terms([batch]) for r in b.to_pylist()]
    df, total = Counter(), Counter()
    for r in rows:
        df[r["run"], r["term"]] += r["df"]
        total[r["run"], r["term"]] += r["total_tf"]
    assert df == {(1, "data"): 5, (1, "spark"): 5, (1, "data data"): 5, (1, "data spark"): 2, (1, "spark data"): 3,
                  (2, "data"): 1, (2, "spark"): 1, (2, "data spark"): 1, (None, "data"): 1}
    assert total == {**df, (1, "data"): 10}
    if at_once > 9:
        assert len(rows) == len(df)
