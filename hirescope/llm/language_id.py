"""Languages of texts, and of the parts of mixed texts.

Every word gets a score for each language from its letter trigrams, learned
from labelled documents. The script of a word narrows the candidates to the
languages that are written in it. A Viterbi pass then labels the words: it may
change language between any two, at the cost of a penalty, so single odd words
don't break a passage while a real change of language does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents that a model is learned from, about so many, and so many of each language at
# least. A language with fewer is learned from all of its documents.
SAMPLE_DOCS, LANGUAGE_DOCS = 20_000, 500
BUCKETS = 1 << 15
SWITCH_PENALTY = 12.0
# A script counts as a language's own from this share of its letters.
SCRIPT_SHARE = 0.01
UNDETERMINED = "und"

# First and last code point of the blocks whose letters belong to one script.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}


@lru_cache(1)
def _script_of() -> np.ndarray:
    """By code point: 0 for no letter, 1 for a letter of no listed script, else 2 and up."""
    out = np.fromiter((chr(i).isalpha() for i in range(0x110000)), np.uint8, 0x110000)
    for i, blocks in enumerate(SCRIPTS.values()):
        for first, last in blocks:
            out[first:last + 1] *= i + 2
    return out


@dataclass
class Letters:
    """The letters of several texts: what each word and trigram is made of."""
    trigram: np.ndarray      # bucket of the trigram around each letter
    word_start: np.ndarray   # index of each word's first letter
    script: np.ndarray       # of each word's first letter
    letter_script: np.ndarray
    begin: np.ndarray        # first and last character of each word in its text
    end: np.ndarray
    text_words: np.ndarray   # where each text's words start; one more entry at the end


def letters_of(texts: list[str | None]) -> Letters:
    # One text after the other, with a line break between; lower-cased character by character.
    joined = "\n".join(["", *[t or "" for t in texts], ""])
    low = joined.lower()
    if len(low) != len(joined):
        low = "".join(c.lower()[0] for c in joined)
    code = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), np.uint32)
    script = _script_of()[code]
    letter = script > 0
    code = np.where(letter, code, 0).astype(np.uint32)
    at = np.flatnonzero(letter)
    h = code[at - 1] * np.uint32(0x9E3779B1) + code[at] * np.uint32(0x85EBCA77) + code[at + 1] * np.uint32(0xC2B2AE3D)
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x27D4EB2F)
    first = np.flatnonzero(~letter[at - 1])
    last = at[np.append(first[1:] - 1, len(at) - 1)] if len(at) else at
    offsets = np.cumsum([1, *[len(t or "") + 1 for t in texts]])
    begins = at[first]
    text_words = np.searchsorted(begins, offsets)
    base = np.repeat(offsets[:-1], np.diff(text_words))
    return Letters((h >> np.uint32(17)).astype(np.int64), first, script[begins], script[at], begins - base, last + 1 - base, text_words)


class LanguageModel:
    """Log probabilities of trigrams for each language, and the scripts it uses."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        """``counts``: for each language how often each bucket and each script occur."""
        self.languages = sorted(counts)
        grams = np.array([counts[x][0] for x in self.languages], float).reshape(-1, BUCKETS)
        scripts = np.array([counts[x][1] for x in self.languages], float).reshape(-1, len(SCRIPTS) + 2)
        total = np.maximum(1, grams.sum(1, keepdims=True))
        # Unseen trigrams share what half an occurrence in each bucket would give.
        self.scores = np.log((grams + 0.5) / (total + 0.5 * BUCKETS)).astype(np.float32).T.copy()
        uses = scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(1, keepdims=True))
        self.used = uses.any(0)
        # A script that no language uses excludes none.
        self.candidates = (uses | ~self.used).T.copy()

    def label(self, scores: np.ndarray, penalty: float) -> np.ndarray:
        """The language of each word on the best path."""
        best = int(scores.sum(0).argmax())
        if scores.shape[1] == 1:
            return np.zeros(len(scores), int)
        # What any other languages could gain on the best single one, over any stretch of words.
        gain = np.delete(scores, best, 1).max(1) - scores[:, best]
        upto = np.concatenate([[0.0], np.cumsum(gain)])
        inner = (upto - np.minimum.accumulate(upto)).max()
        if inner <= 2 * penalty and max(upto.max(), upto[-1] - upto.min()) <= penalty:
            return np.full(len(scores), best)
        came = np.empty(scores.shape, int)
        value = np.zeros(scores.shape[1])
        stay = np.arange(scores.shape[1])
        for i, s in enumerate(scores):
            top = int(value.argmax())
            change = value[top] - penalty
            came[i] = np.where(value >= change, stay, top)
            value = np.maximum(value, change) + s
        path = np.empty(len(scores), int)
        at = int(value.argmax())
        for i in range(len(scores) - 1, -1, -1):
            path[i] = at
            at = came[i, at]
        return path

    def spans(self, texts: list[str | None], penalty: float) -> Iterator[list[tuple[int, int, str, int, int]]]:
        """For each text its stretches of one language: start, end, language, letters, and those of a script in use."""
        found = letters_of(texts)
        if not len(found.trigram) or not self.languages:
            yield from ([] for _ in texts)
            return
        scores = np.add.reduceat(self.scores[found.trigram], found.word_start, axis=0).astype(float)
        scores = np.where(self.candidates[found.script], scores, scores.min(1, keepdims=True) - 2 * penalty)
        size = np.diff(np.append(found.word_start, len(found.trigram)))
        used = np.add.reduceat(self.used[found.letter_script].astype(int), found.word_start)
        for a, b in zip(found.text_words[:-1], found.text_words[1:]):
            if a == b:
                yield []
                continue
            path = self.label(scores[a:b], penalty)
            cut = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [b - a]])
            yield [(int(found.begin[a + i]), int(found.end[a + j - 1]), self.languages[path[i]], int(size[a + i:a + j].sum()),
                    int(used[a + i:a + j].sum()))
                   for i, j in zip(cut[:-1], cut[1:])]


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = SAMPLE_DOCS,
          language_docs: int = LANGUAGE_DOCS) -> LanguageModel:
    """A model of every language in ``lang``, from a sample of about ``sample_docs`` documents.

    Rare languages are sampled at a higher rate: each is learned from about
    ``language_docs`` documents at least, or from all if it has fewer. The
    sample is drawn by a hash of the text, so it is the same on every run, and
    it always has the text with a language's smallest hash, however often
    texts repeat. Rows with a null language or without a letter teach nothing.
    What reaches the driver is bounded by the number of languages, not of
    documents.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"), F.min(place).alias("least")).collect()
    share = sample_docs / max(1, sum(r["n"] for r in sizes))
    upto = [(r["lang"], max(r["least"], int(min(1.0, max(share, language_docs / r["n"])) * (1 << 40)))) for r in sizes]
    upto = docs.sparkSession.createDataFrame(upto, "lang string, upto long")
    rows = rows.join(F.broadcast(upto), "lang").where(place <= F.col("upto")).select("text", "lang")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for frame in frames:
            for language, texts in frame.groupby("lang")["text"]:
                n = seen.setdefault(language, np.zeros(BUCKETS + len(SCRIPTS) + 2, np.int64))
                for at in range(0, len(texts), 200):
                    found = letters_of(list(texts.iloc[at:at + 200]))
                    n[:BUCKETS] += np.bincount(found.trigram, minlength=BUCKETS)
                    size = np.diff(np.append(found.word_start, len(found.trigram)))
                    n[BUCKETS:] += np.bincount(found.script, size, len(SCRIPTS) + 2).astype(np.int64)
        for language, n in seen.items():
            slot = np.flatnonzero(n)
            yield pd.DataFrame({"lang": language, "slot": slot, "n": n[slot]})

    total = rows.mapInPandas(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    counts = {}
    for language, own in total.toPandas().groupby("lang"):
        n = np.zeros(BUCKETS + len(SCRIPTS) + 2)
        n[own["slot"]] = own["n"]
        counts[language] = (n[:BUCKETS], n[BUCKETS:])
    return LanguageModel(counts)


def identify(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text",
             penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``(doc_id, lang_pred, score, spans, known)`` for every whole text.

    ``spans`` are the stretches of one language (``start``, ``end`` in
    characters from 0, end exclusive, and ``lang``). ``lang_pred`` is the
    language with the most letters, the first by name of equal ones, and
    ``score`` its share of all letters. ``known`` is the share of letters in
    scripts that some learned language uses; where it is 0, the label is only
    the nearest guess. A text that is null or has no letter gets ``und``, score
    and ``known`` 0 and no spans. Repeated rows stay.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                best, share, spans, known = [], [], [], []
                for found in model.spans(part.column("text").to_pylist(), penalty):
                    letters: dict[str, int] = {}
                    for _, _, language, n, _ in found:
                        letters[language] = letters.get(language, 0) + n
                    top = min(letters, key=lambda x: (-letters[x], x), default=UNDETERMINED)
                    best.append(top)
                    share.append(letters[top] / sum(letters.values()) if letters else 0.0)
                    spans.append([{"start": a, "end": b, "lang": x} for a, b, x, _, _ in found])
                    known.append(sum(f[4] for f in found) / sum(letters.values()) if letters else 0.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(best, pa.string()), pa.array(share, pa.float64()), pa.array(spans, span),
                     pa.array(known, pa.float64())],
                    ["doc_id", "lang_pred", "score", "spans", "known"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, "
                                "spans array<struct<start:int,end:int,lang:string>>, known double")
