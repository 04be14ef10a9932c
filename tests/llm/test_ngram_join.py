"""The n-gram join against all pairs, compared one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from hirescope.llm import ngram_join
from hirescope.llm.components import connected_components


def _plain(rows, words, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(words, len(w))
        sets[i] = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if w else set()
    root = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    return sorted((i, len(sets[i]), root[i]) for i in ids)


def _corpus(seed):
    rng = random.Random(seed)
    line = " ".join(f"common{i}" for i in range(30))
    texts = [None, "", " \n", "one", "ONE", "one two", "É a b", "é a b"]
    for _ in range(25):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([4, 9, 12, 20, 60, 150, 400]))]
        if rng.random() < 0.4:
            base[len(base) // 2:0] = line.split()
        texts.append(" ".join(base))
        for _ in range(rng.randrange(8)):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 5, 12])):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(3000)}"
            texts.append(rng.choice(["{}", "{} more", "\t{}"]).format(" ".join(copy)))
    return list(enumerate(texts))


@pytest.mark.parametrize("words,percent,block", [(3, 90, None), (5, 80, None), (5, 80, 400)])
def test_groups_match_all_pairs(spark, monkeypatch, words, percent, block):
    if block:  # every class is cut into chunks
        monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", block)
    rows = _corpus(words)
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, root int")
    got = ngram_join.near_duplicates(df, words=words, percent=percent).collect()
    assert sorted(map(tuple, got)) == _plain(rows, words, percent)


def test_empty_and_repeated(spark):
    df = spark.createDataFrame([(3, "a b c d"), (3, "a b c d"), (5, "A b c d"), (None, "a b c d")], "doc_id long, text string")
    got = ngram_join.near_duplicates(df).collect()
    assert sorted(map(str, map(tuple, got))) == ["(3, 1, 3)", "(3, 1, 3)", "(5, 1, 3)", "(None, 1, None)"]
    assert ngram_join.near_duplicates(df.limit(0)).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(129, 200), (7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert len(set(got[i] for i in range(41))) == 1 and len(set(got[i] for i in [*range(100, 130), 200])) == 1
    assert got[0] != got[100]


def test_rows_of_shared_keys_do_not_follow_the_number_of_tasks():
    """Three sets with 60 keys each, half of them shared, dealt to 1 or 20 tasks."""
    key = np.concatenate([np.arange(30), np.arange(30), np.arange(30)] + [np.arange(30) + 100 * i for i in (1, 2, 3)])
    owner = np.concatenate([np.repeat([1, 2, 3], 30)] * 2)

    def rows(tasks):
        out = []
        for task in range(tasks):
            mine = key % tasks == task
            batch = pa.RecordBatch.from_arrays([pa.array(key[mine]), pa.array(owner[mine])], ["key", "a"])
            out += [i for b in ngram_join._sharing_sets(iter([batch])) for i in b.column("set_id").to_pylist()]
        return sorted(out)

    assert rows(1) == rows(20) == [1] * 30 + [2] * 30 + [3] * 30
