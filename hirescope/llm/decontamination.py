"""Benchmark passages in training documents, found by winnowing.

Both sides hash every run of ``gram`` words and keep the smallest hash of each
sliding window. The window is sized so that two texts that share ``span``
words always keep a common hash. Document hashes that no benchmark item has
are dropped inside the document by a bit set; the rest are joined to the
benchmark and extended word by word to the whole shared passage, which also
removes hash collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import session
from hirescope.llm.bitsets import MAX_WORDS, BloomFilter
from hirescope.llm.url_filter import LOWER, UPPER

SPAN_WORDS = 10
GRAM_WORDS = 5
# Benchmark fingerprints up to this number (about 200 bytes each) are broadcast.
BROADCAST_ROWS = 200_000
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case; none for null."""
    low = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(low, NOT_A_WORD), "")


def _starts(words: Column, size: Column | int) -> Column:
    """First positions (from 1) of every run of ``size`` words."""
    n = F.size(words) - size + 1
    return F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def _gram(words: Column, at: Column, size: int) -> Column:
    return F.xxhash64(F.slice(words, at, size))


def _kept(words: Column, at: Column, gram: int, window: int) -> Column:
    """Is the hash at this position the smallest of some window of hashes?"""
    n = F.size(words) - gram + 1
    own = _gram(words, at, gram)

    def smallest(first: Column) -> Column:
        others = F.sequence(first, F.least(first + window - 1, n))
        return F.forall(others, lambda j: _gram(words, j, gram) >= own)

    return F.exists(F.sequence(F.greatest(at - window + 1, F.lit(1)), F.least(at, F.greatest(n - window + 1, F.lit(1)))),
                    smallest)


def _context(words: Column, at: Column, size: int, reach: int) -> Column:
    """The run at a position with up to ``reach`` words on either side, nearest first."""
    first = F.greatest(at - reach, F.lit(1))
    return F.struct(
        F.lit(size).alias("size"), _gram(words, at, size).alias("hash"), at.alias("at"),
        F.slice(words, at, size).alias("core"),
        F.reverse(F.slice(words, first, at - first)).alias("before"),
        F.slice(words, at + size, reach).alias("after"))


def _same(a: Column, b: Column, reach: int) -> Column:
    """How many leading words two arrays have in common, ``reach`` at most."""
    equal = F.transform(F.sequence(F.lit(0), F.lit(reach - 1)),
                        lambda i: F.coalesce(F.get(a, i) == F.get(b, i), F.lit(False)))
    first = F.array_position(equal, False)
    return F.when(first == 0, reach).otherwise(first - 1).cast("int")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", span: int = SPAN_WORDS,
                   gram: int = GRAM_WORDS) -> DataFrame:
    """The benchmark passages in each document.

    One row per document: ``doc_id``, ``n_words``, ``spans`` (``start`` and
    ``end`` of every shared run in words from 0, end exclusive, sorted; they
    may overlap), ``n_hit`` (words inside any of them) and ``items`` (ids of
    the benchmark items they come from). A shared run has ``span`` words or
    more. An item with fewer words counts where it occurs whole; one with none
    never does. A null or empty text has no words. An item without an id marks
    words, but is not listed. A document row that is repeated gives one row.
    """
    window = span - gram + 1
    reach = span - gram
    items = session.stored(benchmark.select(F.col(item_id).alias("item_id"), words_of(F.col(item_text)).alias("words"))
                           .where(F.size("words") > 0), "benchmark-words")
    # At most span - 1 values: the lengths of items that are shorter than a span.
    short = sorted(r[0] for r in items.where(F.size("words") < span).select(F.size("words")).distinct().collect())
    w = F.col("words")
    long_grams = F.transform(F.filter(_starts(w, gram), lambda i: _kept(w, i, gram, window)),
                             lambda i: _context(w, i, gram, reach))
    contexts = F.when(F.size(w) >= span, long_grams)
    for size in short:
        contexts = contexts.when(F.size(w) == size, F.array(_context(w, F.lit(1), size, reach)))
    prints = session.stored(items.select("item_id", F.explode(contexts).alias("c")).select(
        "item_id", F.size("c.core").alias("size"), "c.hash", "c.core", "c.before", "c.after",
        F.lit(False).alias("whole")).withColumn("whole", F.col("size") != gram).union(
        # An item of exactly ``gram`` words looks like a fingerprint, but counts alone.
        items.where(F.size(w) == gram).select(
            "item_id", F.lit(gram), _gram(w, F.lit(1), gram), w, F.array().cast("array<string>"),
            F.array().cast("array<string>"), F.lit(True)))
        .groupBy("size", "hash", "core", "before", "after", "whole")
        .agg(F.collect_set("item_id").alias("items")), "benchmark-fingerprints")
    n_prints = prints.count()

    read = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("copy"),
                       words_of(F.col(text)).alias("words"))
    found = F.array().cast("array<struct<size:int,hash:bigint,at:int,core:array<string>,"
                           "before:array<string>,after:array<string>>>")
    for size in sorted({gram, *short}):
        keys = prints.where(F.col("size") == size).select("hash").distinct()
        bits = BloomFilter(keys, F.col("hash"), min(MAX_WORDS * 64, 1024 * max(1, n_prints)), 1)
        listed = F.filter(_starts(w, size), lambda i: bits.contains(_gram(w, i, size)))
        if size == gram and gram not in short:
            listed = F.filter(listed, lambda i: _kept(w, i, gram, window))
        found = F.concat(found, F.transform(listed, lambda i: _context(w, i, size, reach)))
    hits = (read.select("doc_id", "copy", F.size(w).alias("n_words"), found.alias("found"))
            .select("doc_id", "copy", "n_words", F.explode_outer("found").alias("f"))
            # Documents without a hit are spread over the join's partitions.
            .withColumns({"hash": F.coalesce("f.hash", F.xxhash64("doc_id")), "size": F.coalesce("f.size", F.lit(0))}))
    side = F.broadcast(prints) if n_prints <= BROADCAST_ROWS else prints
    joined = hits.join(side.withColumnRenamed("core", "item_core"), ["size", "hash"], "left")
    left, right = (_same(F.col(f"f.{x}"), F.col(x), reach) for x in ("before", "after"))
    joined = joined.select("doc_id", "copy", "n_words", "items", "whole", "size", F.col("f.at").alias("at"),
                           (F.col("f.core") == F.col("item_core")).alias("equal"),
                           left.alias("left"), right.alias("right"))
    whole = F.struct((F.col("at") - 1).alias("start"), (F.col("at") - 1 + F.col("size")).alias("end"))
    grown = F.struct((F.col("at") - 1 - F.col("left")).alias("start"),
                     (F.col("at") - 1 + F.col("size") + F.col("right")).alias("end"))
    run = (F.when(F.col("equal") & F.col("whole"), whole)
           .when(F.col("equal") & (F.col("left") + F.col("size") + F.col("right") >= span), grown))
    per_doc = (joined.withColumn("run", run)
               .groupBy("doc_id", "copy")
               .agg(F.first("n_words").alias("n_words"), F.sort_array(F.collect_set("run")).alias("spans"),
                    F.array_distinct(F.flatten(F.collect_set(F.when(F.col("run").isNotNull(), F.col("items")))))
                    .alias("items")))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    n_hit = F.aggregate("spans", start, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["reach"]))).alias("n"),
        F.greatest(a["reach"], s["end"]).alias("reach")), lambda a: a["n"])
    return per_doc.select("doc_id", "n_words", "spans", n_hit.alias("n_hit"), "items")
