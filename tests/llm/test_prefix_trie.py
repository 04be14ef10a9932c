"""The trie of shared beginnings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirescope.llm import prefix_trie, queries


def _plain(turns, ids):
    talks = {i: [] for i in ids if i is not None}
    for c, t, r, x in sorted((r for r in turns if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks.setdefault(c, []).append((r or "", x or ""))
    members = {}
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(tuple(talk[:d]), []).append(c)
    children = {k: sum(o[:-1] == k for o in members if len(o) == len(k) + 1) for k in members}
    rows = []
    for k, m in members.items():
        under = [o for o in members if o[:len(k)] == k]
        ends = ",".join(str(c) for c in sorted(m) if len(talks[c]) == len(k))
        rows.append((min(m), len(k), min(members[k[:-1]]) if k else None, len(m), children[k], sum(not children[o] for o in under),
                     sum((len(members[o]) - 1) * len(o[-1][1]) for o in under if o), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _talks():
    # Made-up turns for the test.
    rng = random.Random(6)
    turns = [(None, 0, "user", "lost"), (3, None, "user", None), (3, 0, None, "hé"), (3, 1, "user", "x")]
    for c in range(10, 130):
        n = rng.choice([0, 1, 2, 3, 5, 30 if c % 9 == 0 else 4])
        turns += [(c, t, rng.choice(["user", "assistant"]) if t > 2 else "user", rng.choice(["a", "bb", "çç"]) * (1 if t < 9 else 2)) for t in range(n)]
    rng.shuffle(turns)
    return turns, list(range(10, 130)) + [3, None, 500]


@pytest.mark.parametrize("block,step", [(prefix_trie.BLOCK_WEIGHT, 1000), (40, 4), (1, 2)])
def test_trie_matches_plain_one(spark, block, step):
    turns, ids = _talks()
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("a", F.lit("has the name of a column made inside"))
    rows = prefix_trie.prefixes(df, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    nodes = prefix_trie.trie(rows, block, step).drop("a", "b")
    expected = _plain(turns, ids)
    assert sorted(map(tuple, nodes.collect()), key=str) == sorted((r[:-1] for r in expected), key=str)


def test_digests_and_empty_table(spark):
    turns, ids = _talks()
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = queries.shared_beginnings(df, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert sorted(map(tuple, got), key=str) == _plain(turns, ids)
    assert queries.shared_beginnings(df.limit(0)).count() == 0


def test_subtree_sums_of_any_forest():
    rng = np.random.default_rng(3)
    for n in [1, 2, 3, 50, 400]:
        for shape in ("random", "chain", "star"):
            up = {"random": lambda i: rng.integers(-1, i), "chain": lambda i: i - 1, "star": lambda i: 0 if i else -1}[shape]
            parent = np.array([up(i) for i in range(n)])
            depth, weight, values = np.zeros(n, int), rng.integers(1, 5, n), rng.integers(0, 9, (n, 2))
            expected = values.copy()
            for i in range(n):
                depth[i] = depth[parent[i]] + 1 if parent[i] >= 0 else 0
            for i in reversed(range(n)):
                if parent[i] >= 0:
                    weight[parent[i]] += weight[i]
                    expected[parent[i]] += expected[i]
            mixed = rng.permutation(n)
            at = np.argsort(mixed)
            got = prefix_trie.subtree_sums(np.where(parent[mixed] < 0, -1, at[parent[mixed]]), depth[mixed], weight[mixed], values[mixed])
            assert (got == expected[mixed]).all()
