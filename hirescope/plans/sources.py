"""Per-source posting plans: boards, listing pages and the hiring thread,
and their union into one run's batch in the fixed source order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions import fields
from hirescope.functions.text import comments_to_text
from hirescope.functions.rules import LISTING_SITE_BASE, SOURCE_RANK
from hirescope.operators.normalize import board_postings, normalize_hn, software_job, yc_postings
from hirescope.sources import listing, payloads as landed, thread

UNION_COLUMNS = ["source_rank", "seq", "pos", "job_id", "source", "company", "title", "description",
                 "salary_min", "salary_max", "currency", "location", "remote", "company_stage", "yc_batch",
                 "equity", "url", "collected_at"]


def ingest_board_postings(payloads: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Software postings of good greenhouse, ashby and lever responses."""
    if run_date is not None:
        payloads = payloads.where(F.col("run_date") == F.lit(run_date))
    out = board_postings(landed.board_job_elements(payloads, software_job()))
    return out.select("payload_seq", "pos", "run_date", "job_id", "source", "company", "title", "description",
                      "salary_min", "salary_max", "currency", "location", "remote", "url", "collected_at")


def dedup_cards_across_pages(cards: DataFrame) -> DataFrame:
    """Keep a URL only on the lowest page of its fetch (category and UTC day);
    all its repeats on that page stay."""
    first = cards.groupBy("category", "day", "url").agg(F.min("page_no").alias("page_no"))
    return cards.join(first, ["category", "day", "url", "page_no"], "left_semi")


def enrich_card_salaries(cards: DataFrame, lookup: DataFrame, base: str = LISTING_SITE_BASE) -> DataFrame:
    """Fill empty card salaries from the same day's search-index lookup,
    trying the card URL, then the site base + URL for relative links."""
    exact = lookup.select(F.col("run_date").alias("day"), "url", F.col("salary").alias("_exact"))
    absolute = lookup.select(F.col("run_date").alias("day"), F.col("url").alias("_abs_url"),
                             F.col("salary").alias("_abs"))
    joined = (cards.join(exact, ["day", "url"], "left")
              .withColumn("_abs_url", F.when(~F.col("url").startswith("http"), F.concat(F.lit(base), F.col("url"))))
              .join(absolute, ["day", "_abs_url"], "left"))
    found = F.coalesce(F.col("_exact"), F.col("_abs"))
    own = F.coalesce(F.col("salary"), F.lit(""))
    return (joined.withColumn("enriched", (own == "") & found.isNotNull())
            .withColumn("salary", F.when(own != "", own).otherwise(F.coalesce(found, F.lit(""))))
            .drop("_exact", "_abs", "_abs_url"))


def listing_cards(pages: DataFrame, payloads: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Deduplicated, salary-enriched listing cards of one fetch day (or all)."""
    if day is not None:
        pages = pages.where(fields.utc_day(F.col("fetched_at")) == F.lit(day))
        payloads = payloads.where(F.col("run_date") == F.lit(day))
    cards = dedup_cards_across_pages(listing.extract_listing_cards(pages))
    lookup = landed.salary_lookup(landed.flatten_search_hits(payloads))
    return enrich_card_salaries(cards, lookup)


def ingest_listing_postings(pages: DataFrame, payloads: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Listing-page postings with salaries filled from the search index."""
    return yc_postings(listing_cards(pages, payloads, day))


def ingest_thread_postings(hits: DataFrame, items: DataFrame, search_id: int | None = None) -> DataFrame:
    """Postings parsed from each search's thread comments (or one search's)."""
    if search_id is not None:
        hits = hits.where(F.col("search_id") == F.lit(search_id))
    live = thread.filter_live_comments(thread.thread_comments(hits, items))
    plain = live.withColumn("plain", comments_to_text(F.col("text")))
    return normalize_hn(plain, "plain", "item_id").select(
        "search_id", "item_id", "kid_pos", "job_id", "source", "company", "title", "description", "salary_min",
        "salary_max", "currency", "location", "remote", "url", F.col("search_fetched_at").alias("collected_at"))


def latest_search_by(hits: DataFrame, run_date: dt.date) -> DataFrame:
    """The search fetched last on or before the end of ``run_date`` (one row at most)."""
    end = fields.utc(run_date + dt.timedelta(days=1))
    rank0 = thread.thread_of_search(hits).where(F.col("search_fetched_at") < fields.ts_lit(end))
    return rank0.orderBy(F.desc("search_fetched_at"), F.desc("search_id")).limit(1).select("search_id")


def _rank(source: str) -> F.Column:
    return F.lit(SOURCE_RANK[source])


def union_sources(payloads: DataFrame, pages: DataFrame, hits: DataFrame, items: DataFrame,
                  run_date: dt.date) -> DataFrame:
    """One run's postings from all sources, UNION ALL, with the row key
    ``(source_rank, seq, pos)`` that fixes their order."""
    yc = ingest_listing_postings(pages, payloads, run_date).select(
        _rank("yc_wats").alias("source_rank"), F.col("page_seq").alias("seq"), F.col("card_pos").alias("pos"), "*")
    boards = ingest_board_postings(payloads, run_date).withColumn(
        "source_rank", F.when(F.col("source") == "greenhouse", _rank("greenhouse"))
        .when(F.col("source") == "ashby", _rank("ashby")).otherwise(_rank("lever"))) \
        .withColumn("seq", F.col("payload_seq"))
    search = latest_search_by(hits, run_date)
    hn = (ingest_thread_postings(hits.join(search, "search_id", "left_semi"), items)
          .select(_rank("hackernews").alias("source_rank"), F.col("kid_pos").cast("long").alias("seq"),
                  F.lit(0).alias("pos"), "*"))
    def shape(df: DataFrame) -> DataFrame:
        for c in ("company_stage", "yc_batch", "equity"):
            if c not in df.columns:
                df = df.withColumn(c, F.lit(None).cast("string"))
        return df.select(F.col("source_rank").cast("int"), F.col("seq").cast("long"), F.col("pos").cast("int"),
                         *UNION_COLUMNS[3:])

    return shape(yc).unionByName(shape(boards)).unionByName(shape(hn))
