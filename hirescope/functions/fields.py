"""Posting field functions: ids, names, links, remote flag, role and
seniority labels, the software-role filter and UTC calendar helpers.

All are built-in Spark expressions; rule sets are parameters with the
defaults from ``hirescope.functions.rules``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions import rules

_DAY_MICROS = 86_400_000_000


def job_id(prefix: str, *keys: Column) -> Column:
    """``prefix`` + the first 12 hex digits of the MD5 of the keys joined by
    ``-`` (UTF-8). A null key counts as the empty string."""
    joined = F.concat_ws("-", *[F.coalesce(k.cast("string"), F.lit("")) for k in keys])
    return F.concat(F.lit(prefix), F.substring(F.md5(joined), 1, 12))


def company_from_board(board_token: Column) -> Column:
    """Display name of a board token: hyphens become spaces, each word is
    capitalised (``dbt-labs`` gives ``Dbt Labs``)."""
    return F.initcap(F.translate(board_token, "-", " "))


_BATCH_TAG = r"\(([WSF][0-9]{2})\)"


def batch_tag(company_label: Column) -> Column:
    """The batch tag of a listing company label, such as ``S24``; ``''`` if none."""
    return F.regexp_extract(F.translate(company_label, "\u00a0", " "), _BATCH_TAG, 1)


def company_without_batch(company_label: Column) -> Column:
    """The company label without its batch tag and the white space around it."""
    text = F.translate(company_label, "\u00a0", " ")
    text = F.regexp_replace(text, r"(?U)\s*" + _BATCH_TAG + r"\s*", "")
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def absolutize(url: Column, base: str = rules.LISTING_SITE_BASE) -> Column:
    """Prefix the site base to a non-empty link that does not start with ``http``."""
    return F.when((url != "") & ~url.startswith("http"), F.concat(F.lit(base), url)).otherwise(url)


def mentions_remote(location: Column) -> Column:
    """True when the text holds the whole word ``remote`` in any case; never null."""
    return F.coalesce(location.rlike(r"(?iU)\bremote\b"), F.lit(False))


def ashby_location(location: Column, is_remote: Column) -> Column:
    """Ashby's location: a remote posting whose location lacks ``remote`` gets
    `` (Remote)`` appended, or becomes ``Remote`` when empty."""
    loc = F.coalesce(location, F.lit(""))
    needs = F.coalesce(is_remote, F.lit(False)) & ~F.lower(loc).contains("remote")
    return F.when(needs & (loc == ""), F.lit("Remote")).when(
        needs, F.concat(loc, F.lit(" (Remote)"))).otherwise(loc)


def _first_label(text: Column, keywords: dict[str, list[str]]) -> Column:
    expr = None
    for label, words in keywords.items():
        cond = None
        for w in words:
            c = text.contains(w)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def role_category(title: Column, cleaned: Column, keywords: dict[str, list[str]] | None = None) -> Column:
    """First role category whose keyword is a plain substring of lower-cased
    ``title + ' ' + cleaned_description``; null when none matches."""
    text = F.lower(F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(cleaned, F.lit(""))))
    return _first_label(text, rules.ROLE_KEYWORDS if keywords is None else keywords)


def seniority(title: Column, keywords: dict[str, list[str]] | None = None) -> Column:
    """First seniority level whose keyword is a substring of the lower-cased title."""
    text = F.lower(F.coalesce(title, F.lit("")))
    return _first_label(text, rules.SENIORITY_KEYWORDS if keywords is None else keywords)


def matches_any(text: Column, patterns: list[str]) -> Column:
    """Case-insensitive search for any of the patterns; null text never matches."""
    return F.coalesce(text.rlike("(?iU)" + "|".join(patterns)), F.lit(False))


def software_role(title: Column, department: Column | None = None,
                  title_patterns: list[str] | None = None,
                  dept_patterns: list[str] | None = None) -> Column:
    """Keep a posting whose title, or department when given, looks like software work."""
    keep = matches_any(title, rules.SOFTWARE_TITLE_PATTERNS if title_patterns is None else title_patterns)
    if department is not None:
        keep = keep | matches_any(department, rules.SOFTWARE_DEPT_PATTERNS if dept_patterns is None else dept_patterns)
    return keep


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def utc_week(ts: Column) -> Column:
    """The Monday (UTC) of a timestamp's ISO week."""
    days = F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int")
    return F.date_from_unix_date(days - F.pmod(days + F.lit(3), F.lit(7)))


def utc(value: dt.datetime | dt.date | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime, a date (its midnight) or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value.astimezone(dt.timezone.utc)
    return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP literal for a UTC instant."""
    return F.lit(utc(value)).cast("timestamp")


def as_date(value: dt.date | dt.datetime | str) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        return utc(value).date()
    return value
