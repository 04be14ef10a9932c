"""Passwords, keys and tokens in text.

Three patterns find secrets by their form: values assigned to a telling name,
cloud access keys and long hexadecimal strings. A fourth search takes any long
run of key characters and slides a window over it, keeping the Shannon entropy
of the window up to date from character counts. Random strings stand out by
their entropy; harmless kinds of string are suppressed by an allow list.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, pattern, group that must be long enough, and its least length.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
# What a text must contain for its pattern to be worth a closer look.
HINTS = {
    "assign": r"(?i:passw|secret|token|api_?key)",
    "access": r"AKIA[A-Z0-9]{12}",
    "hex": r"[0-9a-f]{32}",
}


@dataclass(frozen=True)
class CharacterClass:
    """Runs of these characters are scanned; windows at or over ``bits`` count as random."""
    characters: str
    bits: float


# The fewer characters a random string draws from, the lower its entropy. The bounds of the
# two middle classes leave out about one random string of 20 characters in a hundred.
CLASSES = (CharacterClass("0-9a-fA-F", 3.1), CharacterClass("a-z0-9", 3.4), CharacterClass("A-Z0-9", 3.3),
           CharacterClass("A-Za-z0-9+/_-", 3.85))
WINDOW = 20
# Whole strings that are never secrets: words, numbers, and words joined by marks.
ALLOWED = (r"[A-Z]?[a-z]+", r"[A-Z]+", r"[0-9]+", r"(?:[A-Za-z]+[-_/+])+[A-Za-z]*")

SPAN = "struct<start:int,rank:int,kind:string,end:int>"
MATCH = "struct<start:int,end:int,value:string>"
# Results gathered in one list at a time.
BLOCK = 128


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _scan(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """All that ``step`` gives out while it goes through ``items``, as an array of ``kind``.

    A step takes the state and an item, and returns the next state and an array.
    Appending copies a list, so results are gathered in blocks: the time grows
    with the number of items, not with its square.
    """
    none = F.array().cast(f"array<{kind}>")

    def one(acc: Column, item: Column) -> Column:
        after, given = step(acc["state"], item)
        return F.struct(after.alias("state"), F.concat(acc["out"], given).alias("out"))

    def block(acc: Column, some: Column) -> Column:
        done = F.aggregate(some, F.struct(acc["state"].alias("state"), none.alias("out")), one)
        return _let(done, lambda d: F.struct(d["state"].alias("state"), F.concat(acc["out"], F.array(d["out"])).alias("out")))

    start = F.struct(state.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("out"))
    return _let(items, lambda all_: F.aggregate(
        F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / BLOCK).cast("int")), lambda i: F.slice(all_, i * BLOCK + 1, BLOCK)),
        start, block, lambda acc: F.flatten(acc["out"])))


def _span(start: Column, end: Column, rank: int = -1, kind: str = "") -> Column:
    return F.struct(start.cast("int").alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.cast("int").alias("end"))


def _found(text: Column, pattern: str, group: int, least: int) -> Column:
    """The leftmost non-overlapping matches whose ``group`` is long enough, with the text of that group.

    Each match is taken together with the text since the one before it, so
    the lengths of these pieces add up to positions.
    """
    gapped = F.lit(rf"\G(?s:(.*?))({pattern})")
    gap, match, value = (F.regexp_extract_all(text, gapped, F.lit(g)) for g in (1, 2, group + 2))
    items = F.arrays_zip(F.transform(gap, F.length).alias("gap"), F.transform(match, F.length).alias("size"), value.alias("value"))

    def add(at: Column, m: Column) -> tuple[Column, Column]:
        start, end = at + m["gap"], at + m["gap"] + m["size"]
        hit = F.struct(start.alias("start"), end.alias("end"), m["value"].alias("value"))
        return end, F.when(F.length(m["value"]) >= least, F.array(hit)).otherwise(F.array().cast(f"array<{MATCH}>"))

    return F.when(F.size(gap) > 0, _scan(items, F.lit(0), add, MATCH)).otherwise(F.array().cast(f"array<{MATCH}>"))


def _spans_of(matches: Column, rank: int, kind: str) -> Column:
    return F.transform(matches, lambda m: _span(m["start"], m["end"], rank, kind))


def _joined(spans: Column) -> Column:
    """The spans in order, with those that overlap made one."""
    def add(last: Column, s: Column) -> tuple[Column, Column]:
        same = s["start"] < last["end"]
        return (F.when(same, last.withField("end", F.greatest(last["end"], s["end"]))).otherwise(s),
                F.when(~same & (last["start"] >= 0), F.array(last)).otherwise(F.array().cast(f"array<{SPAN}>")))

    return _scan(F.concat(F.array_sort(spans), F.array(_span(*_end()))), _span(F.lit(-1), F.lit(-1)), add, SPAN)


def _apart(loose: Column, base: Column) -> Column:
    """The loose spans, which don't overlap each other, that overlap none of ``base`` either."""
    nothing = _span(F.lit(-1), F.lit(-1))

    def add(state: Column, s: Column) -> tuple[Column, Column]:
        # A loose span waits until the next one shows whether a base span begins inside it.
        wait, is_loose = state["wait"], s["rank"] == len(PATTERNS)
        clear = (wait["start"] >= 0) & (s["start"] >= wait["end"])
        after = F.struct(F.when(is_loose, state["reach"]).otherwise(F.greatest(state["reach"], s["end"])).alias("reach"),
                         F.when(is_loose & (s["start"] >= state["reach"]), s).otherwise(nothing).alias("wait"))
        return after, F.when(clear, F.array(wait)).otherwise(F.array().cast(f"array<{SPAN}>"))

    start = F.struct(F.lit(0).alias("reach"), nothing.alias("wait"))
    return _scan(F.concat(F.array_sort(F.concat(base, loose)), F.array(_span(*_end()))), start, add, SPAN)


def _end() -> tuple[Column, Column]:
    """A place after every text."""
    return F.lit(2**31 - 1), F.lit(2**31 - 1)


def _entropy_span(value: Column, window: int, bits: float) -> Column:
    """First and last character (from 1) of the windows with enough entropy; null without any.

    With c the count of each character, a window's entropy is
    log2(window) - sum(c * log2(c)) / window. Sliding by one character
    changes two counts, and so two terms of the sum.
    """
    def term(c: Column) -> Column:
        return F.when(c > 0, c * F.log2(c)).otherwise(0.0)

    def slide(s: Column, i: Column) -> Column:
        came = F.ascii(F.substr(value, i, F.lit(1)))
        went = F.when(i > window, F.ascii(F.substr(value, i - window, F.lit(1)))).otherwise(-1)
        less = F.when((went >= 0) & (went != came), F.get(s["counts"], went)).otherwise(0)
        more = F.get(s["counts"], came)
        total = s["total"] + F.when(went != came, term(more + 1) - term(more)).otherwise(0.0)
        total = total + F.when(less > 0, term(less - 1) - term(less)).otherwise(0.0)
        counts = F.transform(s["counts"], lambda c, j: c + (j == came).cast("int") - (j == went).cast("int"))
        high = (i >= window) & (F.log2(F.lit(float(window))) - total / window >= bits)
        return F.struct(counts.alias("counts"), total.alias("total"),
                        F.when(high, F.least(F.coalesce(s["first"], i), i - window + 1)).otherwise(s["first"])
                        .alias("first"),
                        F.when(high, i).otherwise(s["last"]).alias("last"))

    zero = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"),
                    F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), zero, slide,
                       lambda s: F.when(s["last"].isNotNull(), F.struct(s["first"].alias("first"), s["last"].alias("last"))))


def _random_strings(text: Column, rank: int, classes: Sequence[CharacterClass], window: int,
                    allowed: Sequence[str]) -> Column:
    """Random strings of any class; those that overlap are one."""
    none = F.array().cast(f"array<{SPAN}>")
    spans = none
    for c in classes:
        run = f"[{c.characters}]{{{window},}}"

        def suspect(s: Column) -> Column:
            return ~reduce(or_, [F.rlike(s["value"], F.lit(f"^(?:{a})$")) for a in allowed], F.lit(False))

        scored = F.transform(F.filter(_found(text, run, 0, window), suspect), lambda s: F.struct(
            s["start"].alias("start"), _entropy_span(s["value"], window, c.bits).alias("at")))
        random = F.transform(F.filter(scored, lambda s: s["at"].isNotNull()), lambda s: _span(
            s["start"] + s["at"]["first"] - 1, s["start"] + s["at"]["last"], rank, "entropy"))
        spans = F.concat(spans, F.when(text.rlike(run), random).otherwise(none))

    # Most texts have no run of any class, and are done after one look. Single characters match faster than ranges.
    every = [x for x in map(chr, range(128)) if any(re.match(f"[{c.characters}]", x) for c in classes)]
    any_run = f"[{''.join(map(re.escape, every))}]{{{window},}}"
    return F.when(text.rlike(any_run), _joined(spans)).otherwise(none)


def find_secrets(docs: DataFrame, text: str = "text", classes: Sequence[CharacterClass] = CLASSES,
                 window: int = WINDOW, allowed: Sequence[str] = ALLOWED, into: str = "secrets") -> DataFrame:
    """The rows of ``docs`` with a column ``into``: the secrets of the text.

    Each is a struct of ``start`` and ``end`` (characters from 0, end
    exclusive), ``kind`` and its ``rank`` (``assign``, ``access``, ``hex``,
    ``entropy``), sorted by start, then rank. An ``entropy`` span that overlaps
    one of the other kinds is left out. A null or empty text has none. Repeated
    rows stay, and an existing column of that name is replaced. The time for a
    very long text grows with its length.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast(f"array<{SPAN}>")
    base = F.concat(*[F.when(value.rlike(HINTS[kind]), _spans_of(_found(value, pattern, group, least), rank, kind)).otherwise(none)
                      for rank, (kind, pattern, group, least) in enumerate(PATTERNS)])
    loose = _random_strings(value, len(PATTERNS), classes, window, allowed)
    out = docs.select(F.struct("*").alias("row"), base.alias("base"), loose.alias("loose"))
    added = F.when((F.size("loose") > 0) & (F.size("base") > 0), _apart(F.col("loose"), F.col("base"))).otherwise(F.col("loose"))
    out = out.select("row", F.array_sort(F.concat("base", added)).alias("found"))
    return out.select(*[F.col(f"row.`{c}`") for c in docs.columns if c != into], out["found"].alias(into))


def redact(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with every secret, or run of overlapping ones, replaced by ``mark``."""
    # With four bytes to a character, a piece is found without reading the text before it.
    def pieces(wide: Column, spans: Column) -> Column:
        start = lambda i: F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        end = lambda s: F.least(s["start"], F.lit(2**29 - 1))
        return F.transform(F.concat(spans, F.array(_span(*_end()))), lambda s, i: F.decode(
            F.substring(wide, start(i) * 4 + 1, (end(s) - start(i)) * 4), "UTF-32"))

    cut = _let(F.struct(F.encode(text, "UTF-32").alias("wide"), _joined(secrets).alias("spans")),
               lambda t: F.array_join(pieces(t["wide"], t["spans"]), mark))
    return F.when(F.size(secrets) > 0, cut).otherwise(text)
