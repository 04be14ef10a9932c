"""Salary column functions.

Each source states pay differently, so each rule stays separate:

* ``from_metadata``: greenhouse custom fields, digit runs without a ``$``.
* ``from_range``: the first ``$a - $b`` range (ashby text, forum comment parts).
* ``from_amounts``: the extremes of every ``$`` amount (lever additional text).
* ``from_label``: the first two ``$`` amounts of a listing label, in text order.
* ``from_json_ld``: ``minValue``/``maxValue`` in a page's structured data.

All return a struct ``(salary_min BIGINT, salary_max BIGINT)`` of whole
dollars and are built from Spark array and regex expressions; malformed
amounts (a run of commas, a number too long for BIGINT) are skipped, never
raised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.rules import SALARY_CEILING, SALARY_FLOOR

_PAIR = "struct<salary_min:bigint,salary_max:bigint>"


def _to_long(run: Column) -> Column:
    """A digit-and-comma run as BIGINT, or null when it holds no usable number."""
    return F.regexp_replace(run, ",", "").try_cast("bigint")


def _in_bounds(n: Column) -> Column:
    return (n >= F.lit(SALARY_FLOOR)) & (n <= F.lit(SALARY_CEILING))


def pair(lo: Column, hi: Column) -> Column:
    return F.struct(lo.cast("bigint").alias("salary_min"), hi.cast("bigint").alias("salary_max"))


def null_pair() -> Column:
    return F.lit(None).cast(_PAIR)


def from_metadata(metadata: Column) -> Column:
    """Salary from an array of ``struct<name, value>`` custom fields.

    A field counts when its lower-cased name contains ``salary``,
    ``compensation`` or ``pay``. Its value text is searched for digit runs
    (commas allowed); numbers outside the plausible bounds are ignored. The
    first counting field with any number gives its least and greatest.
    """
    fields = F.filter(
        F.coalesce(metadata, F.array()),
        lambda f: F.lower(F.coalesce(f["name"], F.lit(""))).rlike("salary|compensation|pay"),
    )
    numbers = F.transform(
        fields,
        lambda f: F.filter(
            F.transform(
                F.regexp_extract_all(F.coalesce(f["value"], F.lit("")), F.lit(r"\d[\d,]*"), 0),
                _to_long,
            ),
            _in_bounds,
        ),
    )
    first = F.get(F.filter(numbers, lambda a: F.size(a) > 0), 0)
    return F.when(first.isNotNull(), pair(F.array_min(first), F.array_max(first))).otherwise(null_pair())


def range_pattern(allow_slash: bool = False) -> str:
    """``$a[k] sep $b[k]``; ``sep`` is a run of hyphen, en dash, em dash, ``t``, ``o``
    (and ``/`` for forum comments)."""
    sep = "\\-\u2013\u2014to" + ("/" if allow_slash else "")
    return r"(?U)\$\s*([\d,]+)\s*[kK]?\s*[" + sep + r"]+\s*\$\s*([\d,]+)\s*[kK]?"


def from_range(text: Column, allow_slash: bool = False) -> Column:
    """The first dollar range of a text fragment, or null.

    A ``k``/``K`` after a digit anywhere in the match multiplies each side
    below 1,000 by 1,000. Both sides must be plausible; the pair is sorted.
    """
    pattern = range_pattern(allow_slash)
    t = F.coalesce(text, F.lit(""))
    match = F.regexp_extract(t, pattern, 0)
    lo = _to_long(F.regexp_extract(t, pattern, 1))
    hi = _to_long(F.regexp_extract(t, pattern, 2))
    has_k = match.rlike(r"(?U)\d\s*[kK]")
    lo = F.when(has_k & (lo < 1000), lo * 1000).otherwise(lo)
    hi = F.when(has_k & (hi < 1000), hi * 1000).otherwise(hi)
    ok = (match != "") & _in_bounds(lo) & _in_bounds(hi)
    return F.when(ok, pair(F.least(lo, hi), F.greatest(lo, hi))).otherwise(null_pair())


def first_range(fragments: Column, allow_slash: bool = False) -> Column:
    """``from_range`` over an array of fragments; the first success wins."""
    found = F.filter(F.transform(fragments, lambda f: from_range(f, allow_slash)), lambda p: p.isNotNull())
    return F.get(found, 0)


def from_amounts(text: Column) -> Column:
    """Least and greatest plausible ``$`` amount in the text; ``K`` is not understood."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(?U)\$\s*([\d,]+)"), 1)
    kept = F.filter(F.transform(runs, _to_long), _in_bounds)
    return F.when(F.size(kept) > 0, pair(F.array_min(kept), F.array_max(kept))).otherwise(null_pair())


def from_label(text: Column) -> Column:
    """First two ``$`` amounts in text order; one amount fills both. Values
    under 1,000 are thousands. No bounds, no sorting."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(?U)\$\s*([\d,]+)\s*[kK]?"), 1)
    values = F.transform(
        F.filter(F.transform(runs, _to_long), lambda n: n.isNotNull()),
        lambda n: F.when(n < 1000, n * 1000).otherwise(n),
    )
    first = F.get(values, 0)
    second = F.coalesce(F.get(values, 1), first)
    return F.when(first.isNotNull(), pair(first, second)).otherwise(null_pair())


def from_json_ld(page: Column) -> Column:
    """``$min - $max`` from the first ``minValue`` number and the next
    ``maxValue`` number after it, across lines; ``''`` when either is missing."""
    pattern = r'(?sU)minValue"?:\s*(\d+(?:\.\d+)?).*?maxValue"?:\s*(\d+(?:\.\d+)?)'
    t = F.coalesce(page, F.lit(""))
    lo = F.regexp_extract(t, pattern, 1)
    hi = F.regexp_extract(t, pattern, 2)
    return F.when(lo != "", F.concat(F.lit("$"), lo, F.lit(" - $"), hi)).otherwise(F.lit(""))


def midpoint(salary_min: Column, salary_max: Column) -> Column:
    """``(min + max) / 2`` when both are non-null and non-zero, else null."""
    ok = salary_min.isNotNull() & salary_max.isNotNull() & (salary_min != 0) & (salary_max != 0)
    return F.when(ok, (salary_min.cast("double") + salary_max.cast("double")) / 2.0)


def currency(salary_min: Column) -> Column:
    """``USD`` when a non-zero minimum salary was found."""
    return F.when(salary_min.isNotNull() & (salary_min != 0), F.lit("USD"))
