"""Text column functions: HTML stripping, scrubbing, tokenising, cleaning.

All of these are built-in Spark expressions that stay inside whole-stage
code generation, except ``decode_entities``, which needs the standard HTML5
entity table and runs as a vectorised pandas UDF. ``count_terms`` and
``score_terms`` add up the words of many texts at a time, on Arrow batches.

Regular expressions use the ``(?U)`` flag so that ``\\s``, ``\\w`` and ``\\b``
follow Unicode, as the stored text is multilingual.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import html

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hirescope.functions import rules

# Code in this module runs inside Python tasks; ship it with the task so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words counted at a time, which bounds the memory of a task.
WORDS_AT_ONCE = 1_000_000


def strip_ws(col: Column) -> Column:
    """Remove Unicode white space from both ends (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def strip_html(col: Column) -> Column:
    """One line of text from board HTML: tags and named entities become a space,
    white space runs collapse to one space, ends are trimmed.

    Numeric references such as ``&#39;`` stay, and escaped markup is not
    decoded, so ``&lt;p&gt;Hi`` gives ``p Hi``. Null gives the empty string.
    """
    text = F.coalesce(col, F.lit(""))
    text = F.regexp_replace(text, r"<[^>]+>", " ")
    text = F.regexp_replace(text, r"&[a-zA-Z]+;", " ")
    text = F.regexp_replace(text, r"(?U)\s+", " ")
    return F.trim(text)


def scrub_text(col: Column) -> Column:
    """Lower-case ASCII words of a description, before tokenising.

    In order: lower-case; tags to a space; drop ``http(s)://`` and ``www.``
    runs; Markdown links to their label; delete every character other than
    ASCII letters, digits, ``+ # .`` and white space; collapse white space.
    Punctuation is deleted rather than spaced, so ``Python/Go`` becomes
    ``pythongo``. Null or empty gives ``''``.
    """
    text = F.lower(F.coalesce(col, F.lit("")))
    text = F.regexp_replace(text, r"<[^>]+>", " ")
    text = F.regexp_replace(text, r"(?U)https?://\S+", "")
    text = F.regexp_replace(text, r"(?U)www\.\S+", "")
    text = F.regexp_replace(text, r"\[([^\]]*)\]\([^)]*\)", "$1")
    text = F.regexp_replace(text, r"(?U)[^a-zA-Z0-9+#.\s]", "")
    text = F.regexp_replace(text, r"(?U)\s+", " ")
    return F.trim(text)


def tokenize(scrubbed: Column, stop_words: list[str] | None = None) -> Column:
    """Tokens of scrubbed text: white-space pieces with trailing periods
    removed, minus stop words and one-character tokens. Order and repeats
    are kept, so ``node.js`` and ``c++`` stay whole."""
    stop = rules.stop_words() if stop_words is None else sorted(set(stop_words))
    pieces = F.transform(F.split(scrubbed, " "), lambda t: F.regexp_replace(t, r"\.+$", ""))
    return F.filter(pieces, lambda t: (F.length(t) > 1) & ~t.isin(stop))


def lemmatize(tokens: Column, lemmas: dict[str, str] | None = None) -> Column:
    """Replace each token by its lemma from a caller's token-to-lemma table.

    The default table is empty, so skill names such as ``aws``, ``redis`` and
    ``kubernetes`` are never altered by a plural rule.
    """
    if not lemmas:
        return tokens
    keys = list(lemmas.keys())
    lemma_map = F.create_map(*[F.lit(x) for kv in ((k, lemmas[k]) for k in keys) for x in kv])
    return F.transform(tokens, lambda t: F.coalesce(F.try_element_at(lemma_map, t), t))


def clean_description(col: Column, lemmas: dict[str, str] | None = None,
                      stop_words: list[str] | None = None) -> Column:
    """``cleaned_description``: scrubbed, tokenised, lemmatised, joined by spaces."""
    return F.array_join(lemmatize(tokenize(scrub_text(col), stop_words), lemmas), " ")


@F.pandas_udf(StringType())
def decode_entities(texts: pd.Series) -> pd.Series:
    """Decode all HTML character references (named, decimal and hex) as an
    HTML5 decoder does. Spark has no built-in for the entity table."""
    return texts.map(lambda s: html.unescape(s) if isinstance(s, str) else s)


def comments_to_text(col: Column) -> Column:
    """Plain text of forum HTML: decode entities first, then every tag
    (decoded ``<...>`` included) becomes a newline, then strip both ends.
    Inner white space and blank lines remain."""
    decoded = decode_entities(col)
    return strip_ws(F.regexp_replace(decoded, r"<[^>]+>", "\n"))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(*run, term, df, total_tf)`` of texts given as ``(*run, m, words)``, to be summed per run and term.

    Terms are words and adjacent pairs joined by a space. ``m`` is how often a
    text occurs. Words and pairs are numbered, so that counting them sorts
    numbers and a string is made only once per run and term of a slice.
    """
    for batch in _slices(batches):
        run, a_row_of = _runs(batch)
        doc, term, tf, names = _terms_of_texts(batch)
        m = batch.column("m").to_numpy()[doc]
        found, at = np.unique(run[doc] * len(names) + term, return_inverse=True)
        df, total = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
        np.add.at(df, at, m)
        np.add.at(total, at, m * tf)
        run, term = np.divmod(found, max(len(names), 1))
        yield from _per_run(batch, a_row_of[run], {"term": names.take(pa.array(term)), "df": pa.array(df), "total_tf": pa.array(total)})


def score_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(*run, term, score)`` of texts given as ``(*run, m, words, vocabulary)``, to be summed per run and term.

    ``vocabulary`` holds the ``term`` and ``idf`` of the run's terms. A text's
    weights ``tf * idf`` are divided by their L2 norm; the score adds them up.
    """
    for batch in _slices(batches):
        run, a_row_of = _runs(batch)
        doc, term, tf, names = _terms_of_texts(batch)
        lists = batch.column("vocabulary").take(pa.array(a_row_of))
        kept, owner = lists.flatten(), np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
        number = pc.fill_null(pc.index_in(kept.field("term"), value_set=names), -1).to_numpy().astype(np.int64)
        here = np.flatnonzero(number >= 0)
        here = here[np.argsort(owner[here] * len(names) + number[here])]
        if not len(here):
            continue
        keys, wanted = owner[here] * len(names) + number[here], run[doc] * len(names) + term
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        known = keys[at] == wanted
        doc, at = doc[known], at[known]
        weight = tf[known] * kept.field("idf").to_numpy()[here][at]
        weight /= np.sqrt(np.bincount(doc, weight * weight, len(batch)))[doc]
        score = np.bincount(at, weight * batch.column("m").to_numpy()[doc], len(here))
        yield from _per_run(batch, a_row_of[owner[here]], {"term": kept.field("term").take(pa.array(here)), "score": pa.array(score)})


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with about ``WORDS_AT_ONCE`` words together, or a single longer one."""
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column("words")).to_numpy())
        begin = 0
        while begin < len(ends):
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + WORDS_AT_ONCE, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def _run_columns(batch: pa.RecordBatch) -> list[str]:
    return [c for c in batch.schema.names if c not in ("m", "words", "vocabulary")]


def _runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Each text's run as a number from 0, and a row of every run."""
    run = np.zeros(len(batch), np.int64)
    for c in _run_columns(batch):
        code = batch.column(c).dictionary_encode("encode").indices.to_numpy()
        run = np.unique(run * len(batch) + code, return_inverse=True)[1]
    return run, np.unique(run, return_index=True)[1]


def _terms_of_texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """``(text, term, tf)``, with terms as places in the list of names that comes last."""
    lists = batch.column("words")
    coded = lists.flatten().dictionary_encode()
    words, word = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(batch)), pc.list_value_length(lists).to_numpy())
    # A pair is numbered by both words, a single word by itself and zero.
    paired, base = np.flatnonzero(doc[1:] == doc[:-1]), len(words) + 1
    terms, term = np.unique(np.concatenate([word * base, word[paired] * base + word[paired + 1] + 1]), return_inverse=True)
    found, tf = np.unique(np.concatenate([doc, doc[paired]]) * len(terms) + term, return_counts=True)
    first, second = np.divmod(terms, base)
    single = words.take(pa.array(first))
    pairs = pc.binary_join_element_wise(single, words.take(pa.array(second - 1, mask=second == 0)), " ")
    return *np.divmod(found, max(len(terms), 1)), tf, pc.coalesce(pairs, single)


def _per_run(batch: pa.RecordBatch, rows: np.ndarray, columns: dict[str, pa.Array]) -> Iterator[pa.RecordBatch]:
    """The columns with the run of the given rows before them."""
    runs = {c: batch.column(c).take(pa.array(rows)) for c in _run_columns(batch)}
    out = pa.RecordBatch.from_pydict(runs | columns)
    for at in range(0, len(out), 100_000):
        yield out.slice(at, 100_000)
