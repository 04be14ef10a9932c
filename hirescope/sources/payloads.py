"""Landed HTTP responses: good/bad split, board job records and search hits.

A body is parsed once into Spark's VARIANT type (``try_parse_json``), and
fields are read with ``try_variant_get``. A malformed element, a JSON null
or a value of an unexpected type therefore only nulls that one field or
element; it never loses the rest of the board.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.rules import LISTING_SITE_BASE

BOARD_SOURCES = ["greenhouse", "ashby", "lever"]


def vget(v: Column, path: str, type_: str = "string") -> Column:
    """A field of a VARIANT value cast to ``type_``; null when absent, JSON null or not castable."""
    return F.try_variant_get(v, path, type_)


def unique_fetches(payloads: DataFrame, part: str | None = None, copy: str | None = None) -> DataFrame:
    """One row per ``payload_seq``; rows sharing it are stored copies.

    For rows that are parts of a response, it is one per ``payload_seq`` and
    ``part``, that of the greatest ``copy``.
    """
    if part is None:
        return payloads.dropDuplicates(["payload_seq"])
    rest = [c for c in payloads.columns if c not in ("payload_seq", part, copy)]
    return payloads.groupBy("payload_seq", part).agg(F.max_by(F.struct(*rest), copy).alias("row")).select("payload_seq", part, "row.*")


def _is_search(source: Column, url: Column) -> Column:
    return (source == "yc_wats") & F.lower(F.coalesce(url, F.lit(""))).contains("algolia")


def _search_hits_shape(v: Column) -> Column:
    """True when a search response holds ``results[].hits`` or top-level ``hits``."""
    results = vget(v, "$.results", "array<variant>")
    has_results_hits = F.exists(F.coalesce(results, F.array().cast("array<variant>")),
                                lambda r: vget(r, "$.hits", "array<variant>").isNotNull())
    return has_results_hits | vget(v, "$.hits", "array<variant>").isNotNull()


def parsed(rows: DataFrame) -> F.Column:
    """A response body as a VARIANT; of a repeated key the last value counts.

    Spark has only a session setting for that. Every reader of bodies comes
    through here, so that none depends on what ran before it.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(F.col("body"))


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Every distinct fetch of the board and search sources with a ``reason``:
    null for a good response, else the first failing check among
    ``http_status``, ``empty_body``, ``unparsable`` and ``wrong_shape``.
    Responses from non-search listing URLs are not classified. Bodies are
    judged where they are read; only the verdicts are shuffled."""
    rows = payloads.where(
        F.col("source").isin(BOARD_SOURCES) | _is_search(F.col("source"), F.col("url")))
    v = parsed(rows)
    shape_ok = (F.when(F.col("source").isin("greenhouse", "ashby"), vget(v, "$.jobs", "array<variant>").isNotNull())
                .when(F.col("source") == "lever", vget(v, "$", "array<variant>").isNotNull())
                .otherwise(_search_hits_shape(v)))
    reason = (F.when(F.coalesce(F.col("status"), F.lit(0)) != 200, F.lit("http_status"))
              .when(F.coalesce(F.col("body"), F.lit("")).rlike(r"(?U)^\s*$"), F.lit("empty_body"))
              .when(v.isNull(), F.lit("unparsable"))
              .when(~F.coalesce(shape_ok, F.lit(False)), F.lit("wrong_shape")))
    return unique_fetches(rows.select("payload_seq", "source", "board_token", "run_date", "status", reason.alias("reason")))


def quarantine_failed_payloads(payloads: DataFrame) -> DataFrame:
    """Fetches that cannot yield postings, with the reason."""
    return (classify_payloads(payloads).where(F.col("reason").isNotNull())
            .select("payload_seq", "source", "board_token", "run_date", "status", "reason"))


def good_board_payloads(payloads: DataFrame) -> DataFrame:
    """Status-200 board fetches with their body as VARIANT ``v``, null if it does not parse. Stored copies are still among them."""
    return (payloads.where(F.col("source").isin(BOARD_SOURCES) & (F.col("status") == 200))
            .transform(lambda rows: rows.withColumn("v", parsed(rows))))


def board_job_elements(payloads: DataFrame, wanted: Column | None = None) -> DataFrame:
    """One row per element of a board's job array, with its 0-based ``pos``
    and the element as VARIANT ``job``. Greenhouse and ashby wrap jobs in
    ``{"jobs": [...]}``; lever sends a bare array, and any other lever body
    gives no rows. Where ``wanted`` is given, a condition on ``source`` and
    ``job``, other elements are left out.

    Responses are parsed where they are read. One shuffle of their elements
    then drops stored copies and deals out the jobs of a board, so the text
    work that follows is not tied to its size. Unwanted elements go without
    their text."""
    good = good_board_payloads(payloads)
    jobs = F.when(F.col("source") == "lever", vget(F.col("v"), "$", "array<variant>")).otherwise(
        vget(F.col("v"), "$.jobs", "array<variant>"))
    fetch = ["source", "board_token", "fetched_at", "run_date"]
    # Copies are equal. Should they differ, one of those with most jobs counts, at every position the same.
    copy = F.struct(F.size(jobs), F.xxhash64(*fetch, "body"))
    # Worked out for each response before its jobs become rows.
    responses = good.select("payload_seq", *fetch, "v", copy.alias("copy"))
    elements = responses.select("payload_seq", *fetch, "copy", F.posexplode(jobs).alias("pos", "job"))
    if wanted is not None:
        elements = elements.withColumn("job", F.when(wanted, F.col("job")))
    unique = unique_fetches(elements, "pos", "copy").select("payload_seq", *fetch, "pos", "job")
    return unique if wanted is None else unique.where(F.col("job").isNotNull())


def ingest_board_payloads(payloads: DataFrame) -> DataFrame:
    """Board job elements with their raw JSON text."""
    return board_job_elements(payloads).select(
        "payload_seq", "pos", "source", "board_token", F.to_json(F.col("job")).alias("job"), "fetched_at")


def _positive(c: Column) -> Column:
    return F.when(c != 0, c)


def _non_empty(c: Column) -> Column:
    return F.when(c != "", c)


def _hit_fields(h: Column) -> Column:
    """Salary and link of one search hit or nested job; zero or empty is missing."""
    return F.struct(
        F.coalesce(_positive(vget(h, "$.salary_min", "bigint")), _positive(vget(h, "$.salaryMin", "bigint"))).alias("salary_min"),
        F.coalesce(_positive(vget(h, "$.salary_max", "bigint")), _positive(vget(h, "$.salaryMax", "bigint"))).alias("salary_max"),
        F.coalesce(_non_empty(vget(h, "$.url")), _non_empty(vget(h, "$.jobUrl"))).alias("url"))


def flatten_search_hits(payloads: DataFrame) -> DataFrame:
    """One row per job hit of intercepted search responses: each hit's nested
    ``jobs[]`` first, then the hit itself, numbered by ``hit_pos``."""
    rows = (unique_fetches(payloads.where(_is_search(F.col("source"), F.col("url")) & (F.col("status") == 200)))
            .transform(lambda rows: rows.withColumn("v", parsed(rows))).where(F.col("v").isNotNull()))
    v = F.col("v")
    results = vget(v, "$.results", "array<variant>")
    empty = F.array().cast("array<variant>")
    hits = F.when(results.isNotNull(),
                  F.flatten(F.transform(results, lambda r: F.coalesce(vget(r, "$.hits", "array<variant>"), empty)))
                  ).otherwise(F.coalesce(vget(v, "$.hits", "array<variant>"), empty))
    emitted = F.flatten(F.transform(hits, lambda h: F.concat(
        F.transform(F.coalesce(vget(h, "$.jobs", "array<variant>"), empty), _hit_fields),
        F.array(_hit_fields(h)))))
    return (rows.select("payload_seq", "run_date", F.posexplode(emitted).alias("hit_pos", "h"))
            .select("payload_seq", "hit_pos", "run_date", "h.salary_min", "h.salary_max", "h.url"))


def salary_lookup(hits: DataFrame, base: str = LISTING_SITE_BASE) -> DataFrame:
    """URL -> salary text per run date. A relative URL is stored under both
    forms; per (run_date, url) the last hit in fetch order wins."""
    usable = hits.where(F.col("salary_min").isNotNull() & F.col("url").isNotNull())
    text = F.concat(F.lit("$"), F.col("salary_min").cast("string"), F.lit(" - $"),
                    F.coalesce(F.col("salary_max"), F.col("salary_min")).cast("string"))
    keys = F.when(F.col("url").startswith("/"), F.array(F.col("url"), F.concat(F.lit(base), F.col("url")))).otherwise(
        F.array(F.col("url")))
    entries = usable.select("run_date", F.explode(keys).alias("url"), text.alias("salary"),
                            F.struct("payload_seq", "hit_pos").alias("_order"))
    return entries.groupBy("run_date", "url").agg(F.max_by("salary", "_order").alias("salary"))
