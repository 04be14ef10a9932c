"""Neighbours against brute force."""

from __future__ import annotations

import numpy as np

from hirescope.llm import neighbours


def _exact(ids, vectors, query_id, k):
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    score = unit @ unit[list(ids).index(query_id)]
    order = [i for i in np.lexsort((ids, -np.round(score, 12))) if ids[i] != query_id]
    return [(int(ids[i]), score[i]) for i in order[:k]]


def test_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 1500)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((4000, 64)) + 0.5 * rng.standard_normal((20, 64))[rng.integers(20, size=4000)]
    vectors[3000:3100] = vectors[:100]
    df = spark.createDataFrame([(i, v.tolist(), 1.0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, score double")
    got = neighbours.nearest(df, df.where("vec_id % 50 = 0")).collect()
    assert len(got) == 80 * 5
    found = {(r["query_id"], r["vec_id"]): r["score"] for r in got}
    exact = {(q, i): s for q in range(0, 4000, 50) for i, s in _exact(np.arange(4000), vectors, q, 5)}
    assert len(exact.keys() & found.keys()) >= 0.93 * len(exact)
    assert all(abs(exact[x] - found[x]) < 1e-12 for x in exact.keys() & found.keys())


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [1.0, None]), (6, []),
            (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, [-1.0, 0.0]), (10, [1.0, 0.0, 0.0]), (1, [2.0, 0.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id in (0, 3, 4, 5, 10)")).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 9, -1.0)]
    assert neighbours.nearest(df.limit(0), df).count() == 0
