"""Packing against an exhaustive search for the fewest sequences, and token ids against the tokenizer."""

from __future__ import annotations

import math
import os
import random
import zlib
from functools import lru_cache

import numpy as np
import pytest

from hirescope.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def _fewest(lengths, capacity):
    @lru_cache(None)
    def search(rest, room):
        if not rest:
            return 0
        best = 1 + search(rest[1:], capacity - rest[0])
        for i, n in enumerate(rest):
            if n <= room and (i == 0 or n != rest[i - 1]):
                best = min(best, search(rest[:i] + rest[i + 1:], room - n))
        return best

    return search(tuple(sorted(lengths, reverse=True)), 0)


def _filled(plan, counts, capacity):
    """The sequences of a plan, checked to be without gaps and to hold every item."""
    spans, number = {}, np.zeros_like(counts)
    for length, sequence, each, offset, n in plan.rows:
        number[length] += n
        for k in range(n):
            spans.setdefault(sequence + k // each, []).append((offset + k % each * length, length))
    assert (number == counts).all() and sorted(spans) == list(range(plan.sequences))
    for s in spans.values():
        at = 0
        for offset, length in sorted(s):
            assert offset == at
            at += length
        assert at <= capacity


def test_reduction_keeps_a_best_packing():
    rng = random.Random(2)
    for _ in range(250):
        capacity = rng.choice([10, 17, 30])
        lengths = [rng.randrange(rng.choice([1, capacity // 3]), capacity + 1) for _ in range(rng.randrange(9))]
        counts = np.bincount(lengths, minlength=capacity + 1) if lengths else np.zeros(capacity + 1, int)
        plan = packing.Plan(counts, capacity)
        _filled(plan, counts, capacity)
        reduced = packing.Plan.__new__(packing.Plan)
        reduced.left, reduced.capacity, reduced.rows, reduced.sequences = counts.astype(np.int64), capacity, [], 0
        reduced.reduce()
        rest = [n for n in range(1, capacity + 1) for _ in range(reduced.left[n])]
        assert reduced.sequences + _fewest(rest, capacity) == _fewest(lengths, capacity)


def test_many_items_nearly_fill_their_sequences():
    counts = np.bincount(np.random.default_rng(1).zipf(1.3, 3_000_000) % 2048 + 1, minlength=2049)
    plan = packing.Plan(counts, 2048)
    assert plan.sequences <= 1.001 * math.ceil((counts * np.arange(2049)).sum() / 2048) and len(plan.rows) < 40_000


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
def test_packed_documents(spark):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    texts = [None, "", " ", "one word", "<|endoftext|>", "é" * 9] + [" ".join(rng.choices(["alpha", "bet", "x9", "çà", "."], k=rng.randrange(90))) for _ in range(150)]
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts + texts[:9])], "doc_id long, text string, length int").repartition(5)
    got = packing.pack_documents(df, TOKENIZER, capacity=32).collect()
    tokenizer, pieces, room = Tokenizer.from_file(TOKENIZER), {}, {}
    for r in got:
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and len(r["ids"]) == r["length"] and r["start"] == 32 * r["piece"]
        pieces.setdefault(r["doc_id"], []).append((r["piece"], r["ids"]))
        room.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, t in enumerate(texts + texts[:9]):
        parts = [p for _, p in sorted(pieces[i])]
        assert sum(parts, []) == tokenizer.encode(t or "", add_special_tokens=False).ids + [0] and all(len(p) == 32 for p in parts[:-1])
    for spans in room.values():
        ends = [0] + [a + b for a, b in sorted(spans)]
        assert [a for a, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 32
    assert len(room) <= 1 + math.ceil(sum(r["length"] for r in got) / 32 * 1.02)
    assert packing.pack_documents(df.limit(0), TOKENIZER).count() == 0
