"""Removed bytes against a search of every string in every earlier document."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirescope.llm import substring_dedup


def _plain(docs, length):
    """The first document that has each string, then the bytes that earlier ones cover."""
    first = {}
    for i, t in sorted(docs):
        b = (t or "").encode()
        for k in range(len(b) - length + 1):
            first.setdefault(b[k:k + length], i)
    out = {}
    for i, t in docs:
        b = (t or "").encode()
        gone = np.zeros(len(b) + 2, bool)
        for k in range(len(b) - length + 1):
            if first[b[k:k + length]] < i:
                gone[k + 1:k + 1 + length] = True
        edges = np.flatnonzero(np.diff(gone))
        out[i] = (len(b), [(int(x), int(y)) for x, y in zip(edges[::2], edges[1::2])],
                  bytes(np.frombuffer(b, np.uint8)[~gone[1:-1]]))
    return out


def _corpus():
    rng = random.Random(4)
    draw = lambda n: "".join(rng.choice(["the ", "é", "ab", "tion ", "x", ", "]) for _ in range(n))
    passages = [draw(n) for n in (20, 25, 40, 200)] + ["=" * 90, "ab" * 60, "z" * 700]
    docs = [None, "", "short", "=" * 50, "=" * 49]
    for _ in range(120):
        docs.append("".join(rng.choice([draw(rng.randrange(60)), rng.choice(passages), rng.choice(passages)[3:]])
                            for _ in range(rng.randrange(1, 5))))
    docs += docs[20:30]
    order = list(range(len(docs)))
    rng.shuffle(order)
    return list(zip(order, docs))


@pytest.mark.parametrize("shard_bytes", [substring_dedup.SHARD_BYTES, 3000])
def test_removed_bytes(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", shard_bytes)
    docs = _corpus()
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, key int")
    got = {r["doc_id"]: (r["n_bytes"], [tuple(s) for s in r["removed"]], bytes(r["kept"]))
           for r in substring_dedup.remove_repeats(df).collect()}
    assert got == _plain(docs, 50)
    assert substring_dedup.remove_repeats(df.limit(0)).count() == 0


def test_the_plan_does_not_grow_with_the_documents(spark, capsys):
    """The driver keeps the plans of past queries, so none may hold something for each document."""
    lengths = []
    for n in (50, 5000):
        text = F.concat(F.lit("a passage that every document has " * 3), F.col("id"))
        docs = spark.range(n).select(F.col("id").alias("doc_id"), text.alias("text"))
        substring_dedup.remove_repeats(docs).explain(True)
        lengths.append(len(capsys.readouterr().out))
    assert lengths[1] < 1.5 * lengths[0]


def test_suffixes_and_prefixes():
    data = np.random.default_rng(0).integers(97, 99, 3000).astype(np.uint8)
    data[500:900] = data[1500:1900]
    raw = data.tobytes() + bytes(64)
    order, rank = substring_dedup.suffix_array(data, 50)
    assert [raw[i:i + 50] for i in order] == sorted(raw[i:i + 50] for i in range(len(data)))
    lcp = substring_dedup.common_prefixes(data, order, rank, 50)
    for i in range(1, len(order)):
        a, b = raw[order[i - 1]:len(data)][:50], raw[order[i]:len(data)][:50]
        assert lcp[i] == next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_prefixes_of_passages_longer_than_the_order():
    rng = random.Random(5)
    for _ in range(8):
        passages = ["".join(rng.choices("ab", k=rng.randrange(64, 77))) for _ in range(60)]
        text = "".join(rng.choice(passages) + "".join(rng.choices("abc", k=rng.randrange(1, 9))) for _ in range(500))
        data = np.frombuffer(text.encode(), np.uint8)
        order, rank = substring_dedup.suffix_array(data, 50)
        lcp = substring_dedup.common_prefixes(data, order, rank, 50)
        strings = [text[i:i + 50] for i in order]
        assert [int(n) for n in lcp[1:]] == [len(os.path.commonprefix(pair)) for pair in zip(strings, strings[1:])]


def test_shards_merge_by_string(monkeypatch):
    text = "".join(random.Random(1).choices("abcd", k=400)).encode()
    shards = [substring_dedup.Shard([text[:200]], np.array([5]), 50), substring_dedup.Shard([text[100:300]], np.array([3]), 50)]
    substring_dedup.merge(shards)
    assert list(np.flatnonzero(shards[0].covered())) == list(range(100, 151)) and not shards[1].covered().any()
