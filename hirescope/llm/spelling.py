"""Groups spelling variants of a corpus's words.

Two words are near when one inserted, deleted or replaced character turns one
into the other. Comparing all words is out of the question, so their letters
are hashed to a few symbols first. Words that are near have reduced forms that
are equal or near, and with so few symbols a reduced form's whole one-edit
neighbourhood can be written out. The neighbourhoods are joined with the
reduced vocabulary, and what meets there is compared in its original spelling.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import session

LETTERS = "A-Za-zÀ-ÿ"
# Symbols that letters are hashed to. More give longer neighbourhoods, fewer give more pairs to compare.
SYMBOLS = 8
# Base of the polynomial hash of reduced words. Words that meet by chance are told apart by their spelling.
BASE = 0x9E3779B97F4A7C15
# Characters searched at a time, and distinct words that a task counts before it passes them on.
SLICE_CHARS, COUNTED_WORDS = 1_000_000, 400_000


def slices(text: str, run: re.Pattern, size: int) -> Iterator[str]:
    """The text in pieces of ``size`` characters or a little more, cut only where no run of letters is."""
    at = 0
    while at < len(text):
        end = at + size
        if more := run.match(text, end):
            end = more.end()
        yield text[at:end]
        at = end


def count_words(docs: DataFrame, text: str = "text", shortest: int = 5, letters: str = LETTERS) -> DataFrame:
    """``(word, n)``: how often each run of letters occurs, A-Z in lower case.

    Runs under ``shortest`` characters are left out. Each task adds up its own
    words, so a word that fills the corpus is a few rows in the shuffle.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, words, seen = re.compile(f"[{letters}]+"), re.compile(f"[{letters}]{{{shortest},}}"), Counter()
        rows = lambda: pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})
        for batch in batches:
            for value in batch.column(0):
                for part in slices(value.as_py() or "", run, SLICE_CHARS):
                    seen.update(words.findall(part.encode().lower().decode()))
                if len(seen) > COUNTED_WORDS:
                    yield rows()
                    seen.clear()
        yield rows()

    return docs.select(F.col(text).alias("text")).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def half_neighbourhoods(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(own, keys)`` for words of one length: the hash of each reduced word, and those of strings around it.

    The strings are the reduced word, those with one letter less, and those
    with one letter replaced by a later symbol. The other half of the
    neighbourhood would find the same pairs again, from their other word.
    Repeated keys of a word are masked.
    """
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    symbol = codes.astype(np.uint64) % np.uint64(SYMBOLS)
    power = np.array([pow(BASE, i, 1 << 64) for i in range(codes.shape[1])], np.uint64)
    term = (symbol + np.uint64(1)) * power
    upto = np.cumsum(term, 1, dtype=np.uint64)
    own = upto[:, -1:]
    # Letters after a deleted one move up by one place.
    less = upto - term + (own - upto) * np.uint64(pow(BASE, -1, 1 << 64))
    later = [np.where(symbol + np.uint64(k) < SYMBOLS, own + np.uint64(k) * power, own) for k in range(1, SYMBOLS)]
    keys = np.sort(np.concatenate([own, less, *later], 1), 1)
    return own[:, 0], np.ma.array(keys, mask=np.diff(keys, prepend=~keys[:, :1]) == 0)


def _keyed(batches: Iterator[pa.RecordBatch], around: bool) -> Iterator[pa.RecordBatch]:
    """``(key, word, n, own)``: each word with its own key, or with all keys ``around`` it."""
    for batch in batches:
        length = pc.utf8_length(batch.column("word")).to_numpy()
        for size in np.unique(length):
            rows = np.flatnonzero(length == size)
            for at in range(0, len(rows), 2000):
                part = batch.take(pa.array(rows[at:at + 2000]))
                own, keys = half_neighbourhoods(part.column("word").to_pylist())
                row, column = np.nonzero(~np.ma.getmaskarray(keys)) if around else (np.arange(len(own)), None)
                key = keys.data[row, column] if around else own
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *part.take(pa.array(row)).columns, pa.array(key == own[row])],
                                                 ["key", "word", "n", "own"])


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: every pair of near words of ``words (word, n)``, in both orders."""
    around, other = (words.select("word", "n").mapInArrow(lambda b, x=x: _keyed(b, x), "key long, word string, n long, own boolean")
                     for x in (True, False))
    other = other.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = around.join(other, "key").where((~F.col("own") | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
    ends = [F.struct(F.col(a).alias("word"), F.col(f"{a}_n").alias("n"), F.col(b).alias("near"), F.col(f"{b}_n").alias("near_n"))
            for a, b in (("word", "near"), ("near", "word"))]
    return met.withColumnRenamed("n", "word_n").select(F.explode(F.array(*ends)).alias("p")).select("p.*")


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 5, least: int = 3, ratio: float = 2) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are runs of letters of ``shortest`` characters or more that occur
    ``least`` times or more in all texts. ``n_near`` counts the near words. The
    most frequent of them, of equals the first in code-point order, is the
    word's ``form`` if it is at least ``ratio`` (over 1) times as frequent.
    ``root`` follows the forms to the last one; a word without a form is its
    own. Null and empty texts have no words, repeated rows count again, and
    texts of any length are read whole.
    """
    words = session.stored(count_words(docs, text, shortest).where(F.col("n") >= least), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = session.stored(near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
                          .select("word", "n_near", F.when(-F.col("best.n") >= F.col("n") * ratio, F.col("best")).alias("best")), "near-words")
    roots = _last(near.where("best is not null").select("word", F.col("best.word").alias("root")))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", F.col("best.word").alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), (-F.col("best.n")).alias("form_n"))


def _last(steps: DataFrame) -> DataFrame:
    """``(word, root)``: where each word of ``steps`` leads in the end.

    Every round doubles the steps taken. Counts grow at every step, so there
    is no circle and a few rounds do.
    """
    while True:
        on = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = session.stored(steps.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if steps.where("moved").isEmpty():
            return steps.drop("moved")
        steps = steps.drop("moved")
