"""Allow and block rules for URLs, tested through a Bloom filter cascade.

A rule names a host and a path prefix (``example.net/en/``). It covers the
host, all its subdomains and every path that starts with the prefix; of the
rules that cover a URL the longest decides. A URL can only match a rule
through one of a few keys: a suffix of its host joined to a prefix of its
path. The question is therefore which of those keys are listed, and a cascade
answers it exactly: its first filter encodes the listed keys, the second the
unlisted keys of the corpus that the first one wrongly contains, the third the
listed ones that the second wrongly contains, and so on until no error is
left. Because the errors are taken from every key that occurs in the corpus,
none can remain, and the URLs are judged without any join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import session
from hirescope.llm.bitsets import BloomFilter

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty for null or without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


class Cascade:
    """Exact membership of ``universe`` keys in ``listed``, as a chain of filters.

    Both are DataFrames with one column ``key``. The first filter is sized so
    that about as many unlisted keys slip through as there are listed ones;
    every later one halves what is left.
    """

    def __init__(self, universe: DataFrame, listed: DataFrame):
        inside = session.stored(listed.distinct(), "cascade-listed")
        outside = session.stored(universe.distinct().join(inside, "key", "left_anti"), "cascade-unlisted")
        self.levels: list[BloomFilter] = []
        encode, against = inside, outside
        n_encode, n_against = inside.count(), outside.count()
        while n_encode:
            rate = min(0.5, max(n_encode, 1) / max(n_against, 1))
            hashes = max(1, round(-math.log2(rate)))
            bits = math.ceil(1.45 * n_encode * hashes)
            level = BloomFilter(encode, F.col("key"), max(64, bits), hashes, salt=len(self.levels))
            self.levels.append(level)
            encode, against = against.where(level.contains(F.col("key"))), encode
            n_encode, n_against = encode.count(), n_encode

    def contains(self, key: Column) -> Column:
        found = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            passed = self.levels[i].contains(key)
            found = (passed & found) if i % 2 == 0 else (~passed | found)
        return found


def candidate_keys(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The keys of a URL that have the shape of some rule, longest first.

    A shape is a number of host labels and a length of the path prefix, so the
    array is as long as the rules have shapes, however many rules there are.
    """
    shapes = {(h.count(".") + 1, len(p)) for h, p in map(_split, rules)}
    keys = []
    for labels, size in sorted(shapes, reverse=True):
        suffix = F.substring_index(host, ".", -labels)
        fits = (F.size(F.split(host, "\\.")) >= labels) & (F.length(path) >= size) & (host != "")
        keys.append(F.when(fits, F.concat(suffix, F.substring(path, 1, size))))
    if not keys:
        return F.array().cast("array<string>")
    order = lambda a, b: F.length(b) - F.length(a)
    return F.array_sort(F.array_compact(F.array(*keys)), order)


def _split(rule: str) -> tuple[str, str]:
    host, slash, path = rule.partition("/")
    return host.lower(), slash + path


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url",
               default: str = "allow") -> DataFrame:
    """The rows of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` are pairs of an action (``allow`` or ``block``) and a rule. A
    URL that no rule covers, a null one and one without ``://`` get a null
    rule and the ``default`` verdict. Repeated rows stay. Columns of ``pages``
    that have one of the four names are replaced.
    """
    by_action = {a: [("".join(_split(r)),) for x, r in rules if x == a] for a in ("block", "allow")}
    if sum(map(len, by_action.values())) != len(rules):
        raise ValueError("a rule's action is allow or block")
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url))
    keys = candidate_keys(host, path, [r for _, r in rules])
    universe = session.stored(pages.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    cascades = {a: Cascade(universe, spark.createDataFrame(r, "key string")) for a, r in by_action.items() if r}

    def listed(action: str, key: Column) -> Column:
        return cascades[action].contains(key) if action in cascades else F.lit(False)

    out = pages.withColumns({"host": host, "path": path})
    keys = candidate_keys(F.col("host"), F.col("path"), [r for _, r in rules])
    rule = F.get(F.filter(keys, lambda k: listed("block", k) | listed("allow", k)), F.lit(0))
    out = out.withColumn("rule", rule)
    verdict = F.when(F.col("rule").isNull(), default).when(listed("block", F.col("rule")), "block").otherwise("allow")
    return out.withColumn("verdict", verdict)
