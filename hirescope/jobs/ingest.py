"""Queries over landed data: board payloads, listing pages, search hits and
the forum thread, up to one run's cleaned batch and its snapshots.

Each function takes ``(spark, root)`` and optional parameters.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions import fields, salary, text
from hirescope.functions.rules import LISTING_SITE_BASE
from hirescope.jobs.common import load, open_warehouse
from hirescope.operators import normalize as norm
from hirescope.plans import run, sources
from hirescope.plans.refresh import Warehouse, load_history
from hirescope.sources import listing, payloads as landed, thread

log = logging.getLogger(__name__)


def _payloads(spark, root):
    return load(spark, root, "payloads")


def latest_run_date(payloads: DataFrame) -> dt.date:
    row = payloads.agg(F.max("run_date").alias("d")).first()
    return row["d"] if row and row["d"] else dt.date(1970, 1, 1)


def run_dates(payloads: DataFrame) -> list[dt.date]:
    """The run dates of landed payloads in order, one a day."""
    return sorted(r[0] for r in payloads.where("run_date is not null").select("run_date").distinct().collect())


def _run_date(spark, root, run_date) -> dt.date:
    return fields.as_date(run_date) if run_date is not None else latest_run_date(_payloads(spark, root))


def _elements(spark, root, source=None):
    payloads = _payloads(spark, root)
    # Filtered first, so that only this source's bodies are shuffled.
    return landed.board_job_elements(payloads if source is None else payloads.where(F.col("source") == source))


# Landed board payloads ----------------------------------------------------------

def ingest_board_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One row per job element of good board responses, with its raw JSON."""
    return landed.ingest_board_payloads(_payloads(spark, root))


def quarantine_failed_payloads(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Landed responses that cannot yield postings, with the first failing reason, stored as a side table."""
    payloads = _payloads(spark, root)
    return open_warehouse(spark, warehouse, "quarantine").quarantine(payloads, run_dates(payloads))


def normalize_greenhouse(spark: SparkSession, root: str) -> DataFrame:
    return norm.normalize_greenhouse(_elements(spark, root, "greenhouse")).drop("source")


def normalize_ashby(spark: SparkSession, root: str) -> DataFrame:
    return norm.normalize_ashby(_elements(spark, root, "ashby")).drop("source")


def normalize_lever(spark: SparkSession, root: str) -> DataFrame:
    return norm.normalize_lever(_elements(spark, root, "lever")).drop("source")


def filter_software_roles(spark: SparkSession, root: str) -> DataFrame:
    """The role-filter decision for every board job element."""
    return norm.board_postings(_elements(spark, root), software_only=False).select(
        "payload_seq", "pos", "source", "kept")


def strip_html(spark: SparkSession, root: str) -> DataFrame:
    """Greenhouse ``content`` and ashby ``descriptionHtml`` reduced to one line."""
    el = _elements(spark, root).where(F.col("source").isin("greenhouse", "ashby"))
    html = F.when(F.col("source") == "greenhouse", landed.vget(F.col("job"), "$.content")).otherwise(
        landed.vget(F.col("job"), "$.descriptionHtml"))
    return el.select("payload_seq", "pos", text.strip_html(html).alias("text"))


def salary_from_metadata(spark: SparkSession, root: str) -> DataFrame:
    return norm.normalize_greenhouse(_elements(spark, root, "greenhouse")).select(
        "payload_seq", "pos", "salary_min", "salary_max")


def salary_from_amounts(spark: SparkSession, root: str) -> DataFrame:
    return norm.normalize_lever(_elements(spark, root, "lever")).select(
        "payload_seq", "pos", "salary_min", "salary_max")


def flag_remote(spark: SparkSession, root: str) -> DataFrame:
    """Remote flag and (ashby-amended) location of every board job element."""
    return norm.board_postings(_elements(spark, root), software_only=False).select(
        "payload_seq", "pos", "remote", "location")


def assign_job_ids(spark: SparkSession, root: str) -> DataFrame:
    return norm.board_postings(_elements(spark, root), software_only=False).select("payload_seq", "pos", "job_id")


def company_from_board(spark: SparkSession, root: str) -> DataFrame:
    """Display company names of ashby and lever board tokens."""
    return (_payloads(spark, root).where(F.col("source").isin("ashby", "lever"))
            .select("source", "board_token").distinct()
            .withColumn("company", fields.company_from_board(F.col("board_token"))))


def salary_from_range(spark: SparkSession, root: str) -> DataFrame:
    """First dollar range of ashby plain descriptions and of forum comment fragments."""
    ab = _elements(spark, root, "ashby").select(
        F.col("payload_seq").alias("source_key"), "pos", F.lit(0).alias("frag"),
        salary.from_range(F.translate(F.coalesce(landed.vget(F.col("job"), "$.descriptionPlain"), F.lit("")),
                                      "\u00a0\u200b", "  ")).alias("p"))
    comments = norm.normalize_hn(thread.comments_to_text(load(spark, root, "hn_items")))
    header = F.substring_index(F.col("plain"), "\n", 1)
    frags = F.concat(F.transform(F.split(header, r"\|"), text.strip_ws), F.array(F.col("plain")))
    hn = comments.select(F.col("id").alias("source_key"), F.lit(0).alias("pos"),
                         F.posexplode(frags).alias("frag", "f")).select(
        "source_key", "pos", "frag", salary.from_range(F.col("f"), allow_slash=True).alias("p"))
    return ab.unionByName(hn).select("source_key", "pos", "frag", "p.salary_min", "p.salary_max")


def ingest_board_postings(spark: SparkSession, root: str, run_date=None, warehouse: str | None = None) -> DataFrame:
    """Software postings of landed board responses (one run date, or all).

    They are staged as ``boards`` output, replacing that of the same dates, and
    responses that yield nothing go to the quarantine table.
    """
    d = fields.as_date(run_date) if run_date is not None else None
    payloads = _payloads(spark, root)
    if d is not None:
        payloads = payloads.where(F.col("run_date") == F.lit(d))
    dates = [d] if d is not None else run_dates(payloads)
    wh = open_warehouse(spark, warehouse, "boards")
    wh.quarantine(payloads, dates)
    return wh.stage(sources.ingest_board_postings(payloads, d), "boards", dates).drop("run_date")


# Listing pages and search hits -------------------------------------------------

def _pages(spark, root):
    return load(spark, root, "listing_pages")


def extract_listing_cards(spark: SparkSession, root: str) -> DataFrame:
    return listing.extract_listing_cards(_pages(spark, root)).select(
        "page_seq", "card_pos", "category", "page_no", "title", "url", "company", "location", "salary",
        "description")


def flatten_search_hits(spark: SparkSession, root: str) -> DataFrame:
    return landed.flatten_search_hits(_payloads(spark, root))


def salary_lookup(spark: SparkSession, root: str) -> DataFrame:
    return landed.salary_lookup(landed.flatten_search_hits(_payloads(spark, root)))


def dedup_cards_across_pages(spark: SparkSession, root: str) -> DataFrame:
    return sources.dedup_cards_across_pages(listing.extract_listing_cards(_pages(spark, root))).select(
        "page_seq", "card_pos", "url")


def enrich_card_salaries(spark: SparkSession, root: str) -> DataFrame:
    return sources.listing_cards(_pages(spark, root), _payloads(spark, root)).select(
        "page_seq", "card_pos", "salary", "enriched")


def _cards(spark, root):
    return listing.extract_listing_cards(_pages(spark, root))


def split_company_batch(spark: SparkSession, root: str) -> DataFrame:
    return _cards(spark, root).select("page_seq", "card_pos",
                                      fields.company_without_batch(F.col("company")).alias("company"),
                                      fields.batch_tag(F.col("company")).alias("batch"))


def absolutize_urls(spark: SparkSession, root: str) -> DataFrame:
    return _cards(spark, root).select("page_seq", "card_pos",
                                      fields.absolutize(F.col("url"), LISTING_SITE_BASE).alias("url"))


def salary_from_label(spark: SparkSession, root: str) -> DataFrame:
    cards = sources.listing_cards(_pages(spark, root), _payloads(spark, root))
    return cards.select("page_seq", "card_pos", salary.from_label(F.col("salary")).alias("p")).select(
        "page_seq", "card_pos", "p.salary_min", "p.salary_max")


def salary_from_json_ld(spark: SparkSession, root: str) -> DataFrame:
    return _pages(spark, root).select("page_seq", salary.from_json_ld(F.col("html")).alias("salary"))


def normalize_yc(spark: SparkSession, root: str) -> DataFrame:
    return sources.ingest_listing_postings(_pages(spark, root), _payloads(spark, root)).select(
        "page_seq", "card_pos", "job_id", "company", "yc_batch", "url", "salary_min", "salary_max", "remote",
        "currency")


def ingest_listing_postings(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Listing postings of one fetch day, or of every day (each day on its own)."""
    d = fields.as_date(day) if day is not None else None
    return sources.ingest_listing_postings(_pages(spark, root), _payloads(spark, root), d).select(
        "page_seq", "card_pos", "job_id", "source", "company", "title", "description", "salary_min",
        "salary_max", "currency", "location", "remote", "url", "yc_batch", "collected_at")


# Forum thread --------------------------------------------------------------------

def _hits(spark, root):
    return load(spark, root, "hn_search_hits")


def _items(spark, root):
    return load(spark, root, "hn_items")


def thread_comments(spark: SparkSession, root: str) -> DataFrame:
    return thread.thread_comments(_hits(spark, root), _items(spark, root)).drop("search_fetched_at")


def filter_live_comments(spark: SparkSession, root: str) -> DataFrame:
    return thread.filter_live_comments(thread.thread_comments(_hits(spark, root), _items(spark, root))).select(
        "search_id", "kid_pos", "item_id")


def comments_to_text(spark: SparkSession, root: str) -> DataFrame:
    return thread.comments_to_text(_items(spark, root))


def normalize_hn(spark: SparkSession, root: str) -> DataFrame:
    return norm.normalize_hn(thread.comments_to_text(_items(spark, root))).select(
        "id", "job_id", "company", "title", "location", "remote", "salary_min", "salary_max")


def ingest_thread_postings(spark: SparkSession, root: str, search_id: int | None = None) -> DataFrame:
    return sources.ingest_thread_postings(_hits(spark, root), _items(spark, root), search_id)


# One run -------------------------------------------------------------------------

def run_batch(spark: SparkSession, root: str, run_date: dt.date) -> DataFrame:
    return sources.union_sources(_payloads(spark, root), _pages(spark, root), _hits(spark, root),
                                 _items(spark, root), run_date)


def union_sources(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """One run's postings from all five sources in the fixed source order."""
    return run_batch(spark, root, _run_date(spark, root, run_date))


def clean_postings(spark: SparkSession, root: str, run_date=None, warehouse: str | None = None) -> DataFrame:
    """The run's postings with their cleaned description, staged as ``cleaned`` output."""
    cleaned = cleaned_run(spark, root, _run_date(spark, root, run_date), open_warehouse(spark, warehouse, "cleaned"))
    return cleaned.select(*run.ROW_KEY, "job_id", "cleaned_description")


def cleaned_run(spark: SparkSession, root: str, run_date: dt.date, wh: Warehouse | None = None) -> DataFrame:
    """The run's cleaned batch, staged once in the warehouse.

    Snapshots, dedup and validation each read the batch several times; the
    batch comes from HTML and JSON parsing in Python tasks, which Spark cannot
    share between plan branches, so it is written once and every branch reads
    the columns it needs (which also survives a lost executor).
    """
    wh = wh or open_warehouse(spark, None, "cleaned")
    batch = run.clean_postings(run_batch(spark, root, run_date))
    return wh.stage(batch.withColumn("run_date", F.lit(run_date)), "cleaned", [run_date])


def _append(wh: Warehouse, rows: DataFrame, stage: str, table: str, run_date: dt.date) -> DataFrame:
    """Stage a run's rows, append them to their stored table, and return them.

    Running it again replaces what the same run stored before.
    """
    staged = wh.stage(rows.withColumn("run_date", F.lit(run_date)), stage, [run_date])
    wh.append(staged, table, F.lit(run_date.isoformat()), [run_date.isoformat()])
    return staged.drop("run_date")


def default_as_of(run_date: dt.date) -> dt.datetime:
    """A run's time: the start of the day after its run date."""
    return fields.utc(run_date + dt.timedelta(days=1))


def skill_trends_snapshot(spark: SparkSession, root: str, run_date=None, as_of=None,
                          warehouse: str | None = None) -> DataFrame:
    """One run's skill snapshot, before any dedup, appended to ``skill_trends``."""
    d, wh = _run_date(spark, root, run_date), open_warehouse(spark, warehouse, "skills")
    as_of = fields.utc(as_of) if as_of else default_as_of(d)
    return _append(wh, run.skill_trends_snapshot(cleaned_run(spark, root, d, wh), as_of), "skills", "skill_trends", d)


def market_metrics_snapshot(spark: SparkSession, root: str, run_date=None, as_of=None,
                            warehouse: str | None = None) -> DataFrame:
    """One run's market snapshot, before any dedup, appended to ``market_metrics``."""
    d, wh = _run_date(spark, root, run_date), open_warehouse(spark, warehouse, "metrics")
    as_of = fields.utc(as_of) if as_of else default_as_of(d)
    return _append(wh, run.market_metrics_snapshot(cleaned_run(spark, root, d, wh), as_of), "metrics", "market_metrics", d)


def dedup_in_run(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    d = _run_date(spark, root, run_date)
    return run.dedup_in_run(cleaned_run(spark, root, d)).select(*run.ROW_KEY, "job_id")


def dedup_across_runs(spark: SparkSession, root: str, run_date=None, as_of=None) -> DataFrame:
    d = _run_date(spark, root, run_date)
    as_of = fields.utc(as_of) if as_of else default_as_of(d)
    kept = run.dedup_across_runs(run.dedup_in_run(cleaned_run(spark, root, d)),
                                 load(spark, root, "posting_history"), as_of)
    return kept.select(*run.ROW_KEY, "job_id")


def validate_postings(spark: SparkSession, root: str, run_date=None, as_of=None) -> DataFrame:
    d = _run_date(spark, root, run_date)
    as_of = fields.utc(as_of) if as_of else default_as_of(d)
    kept = run.load_raw_jobs(cleaned_run(spark, root, d), load(spark, root, "posting_history"), as_of)
    run.check_required(kept)
    return kept.select(*run.ROW_KEY, "job_id", F.length("description").cast("long").alias("description_chars"))


def load_raw_jobs(spark: SparkSession, root: str, run_date=None, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Append one run's new postings to ``raw_jobs``, and return them.

    The log reports how many of the run's postings were loaded, and how many
    left out because they repeat others or have no id.
    """
    d, wh = _run_date(spark, root, run_date), open_warehouse(spark, warehouse, "load")
    as_of = fields.utc(as_of) if as_of else default_as_of(d)
    cleaned = cleaned_run(spark, root, d, wh)
    kept = run.load_raw_jobs(cleaned, load_history(spark, root, wh, exclude=d), as_of)
    loaded = _append(wh, kept, "loaded", "raw_jobs", d)
    n = loaded.count()
    log.info("run %s: %d postings loaded, %d duplicates or without id left out", d, n, cleaned.count() - n)
    return loaded.select(*run.RAW_COLUMNS)
