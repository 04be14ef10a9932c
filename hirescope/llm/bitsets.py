"""Bloom filters as column expressions, and as a broadcast row.

The bits of a :class:`BloomFilter` travel inside the query plan as one array
literal, so testing a key needs neither a join nor a UDF. Its size is set by
the caller and never by the data; it is built with a grouped ``bit_or`` and
only its words reach the driver. :class:`Members` is for filters that grow
with a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import session

# Longest filter, in 64-bit words: 4 MB of bits.
MAX_WORDS = 1 << 19


class BloomFilter:
    """``n_bits`` bits with ``n_hashes`` positions a key; ``salt`` makes filters independent."""

    def __init__(self, keys: DataFrame, key: Column, n_bits: int, n_hashes: int, salt: int = 0):
        n_words = max(1, -(-n_bits // 64))
        if n_words > MAX_WORDS:
            raise ValueError(f"a filter of {n_words} words is over the limit of {MAX_WORDS}")
        self.n_bits, self.n_hashes, self.salt = n_words * 64, n_hashes, salt
        bit = F.explode(F.array(*[self._position(key, i) for i in range(n_hashes)])).alias("bit")
        rows = (keys.select(bit)
                .groupBy(F.shiftright("bit", 6).alias("word"))
                .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit").bitwiseAND(63).cast("int")))
                     .alias("v"))
                .collect())
        words = [0] * n_words
        for r in rows:
            words[r["word"]] = r["v"]
        # Folded into one constant when the query is optimised.
        self.words = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")

    def _position(self, key: Column, i: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(self.salt), F.lit(i)), F.lit(self.n_bits))

    def contains(self, key: Column) -> Column:
        """True for every key added, and for few others."""
        found = F.lit(True)
        for i in range(self.n_hashes):
            p = self._position(key, i)
            word = F.get(self.words, F.shiftright(p, 6).cast("int"))
            found = found & (F.getbit(word, p.bitwiseAND(63).cast("int")) == 1)
        return found


class Members:
    """Keeps or drops the rows whose key is among ``ids``, up to a few others, to shrink a table before a join.

    The bits are one stored row that every executor gets as a broadcast. Unlike
    a literal they are in no plan, whose texts the driver keeps for each query.
    There are 16 bits an id as far as the longest filter allows; beyond that
    more rows pass, which the join then drops.
    """

    HASHES = 4

    def __init__(self, ids: DataFrame, column: str):
        spark = ids.sparkSession
        n_words = min(MAX_WORDS, max(1, ids.count() // 4))
        self.n_bits = n_words * 64
        bit = F.explode(F.array(*[self._position(F.col(column), i) for i in range(self.HASHES)])).alias("bit")
        value = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit").bitwiseAND(63).cast("int"))
        words = (ids.select(bit).select(F.shiftright("bit", 6).alias("word"), value.alias("v"))
                 .unionByName(spark.range(n_words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("v")))
                 .groupBy("word").agg(F.bit_or("v").alias("v")))
        row = words.agg(F.array_sort(F.collect_list(F.struct("word", "v")))["v"].alias("__words"))
        self.row = F.broadcast(session.stored(row, "filter"))

    def _position(self, key: Column, i: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(i)), F.lit(self.n_bits))

    def _found(self, key: Column) -> Column:
        at = [self._position(key, i) for i in range(self.HASHES)]
        bits = [F.getbit(F.get("__words", F.shiftright(p, 6).cast("int")), p.bitwiseAND(63).cast("int")) == 1 for p in at]
        return reduce(lambda a, b: a & b, bits)

    def keep(self, rows: DataFrame, column: str) -> DataFrame:
        """The rows with a key among the ids, and few others."""
        return rows.join(self.row, self._found(rows[column]), "left_semi")

    def drop(self, rows: DataFrame, column: str) -> DataFrame:
        """The rows that :meth:`keep` leaves out."""
        return rows.join(self.row, self._found(rows[column]), "left_anti")
