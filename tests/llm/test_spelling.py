"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from hirescope.llm import spelling


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _plain(texts):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    near = {w: sorted((-counts[v], v) for v in counts if _near(w, v)) for w in counts}
    form = {w: v[0][1] if v and -v[0][0] >= 2 * counts[w] else None for w, v in near.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return sorted((w, str(form[w]), root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts)


def _texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abeiÉéßn", k=rng.randrange(4, 9))) for _ in range(60)]
    for w in words[:40]:
        at = rng.randrange(len(w))
        words += [w[:at] + w[at + 1:], w[:at] + rng.choice("abé") + w[at:], w[:at] + "z" + w[at + 1:]]
    texts = [None, "", "  ", "12 --", "Colour" * 3]
    # A chain of forms, each twice as frequent as the one before.
    texts += ["abcdefg " * 3, "abcdef " * 6, "abcde " * 12, "abcdx " * 24]
    return texts + [" ".join(rng.choices(words, k=rng.randrange(40))) + rng.choice([".", "-x", "7"]) for _ in range(120)]


def test_variants_match_all_pairs(spark):
    texts = _texts()
    df = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    got = [tuple(r[:1]) + (str(r["form"]),) + tuple(r[2:]) for r in spelling.spelling_variants(df).collect()]
    assert sorted(got) == _plain(texts)


def test_slices_keep_words_whole():
    run, text = re.compile("[a-z]+"), "ab cde, fghijkl m  no"
    for size in range(1, 25):
        parts = list(spelling.slices(text, run, size))
        assert "".join(parts) == text and [w for p in parts for w in run.findall(p)] == run.findall(text)


def test_no_texts(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_near_words_share_a_key():
    rng = random.Random(1)
    for _ in range(300):
        a = "".join(rng.choices("abcdefghijkß", k=rng.randrange(2, 30)))
        at, c = rng.randrange(len(a)), rng.choice("abcxyz")
        for b in (a[:at] + c + a[at + 1:], a[:at] + c + a[at:]):
            (own_a, keys_a), (own_b, keys_b) = (spelling.half_neighbourhoods([w]) for w in (a, b))
            assert own_a[0] in keys_b.compressed() or own_b[0] in keys_a.compressed()
            assert len(set(keys_b.compressed())) == len(keys_b.compressed())
