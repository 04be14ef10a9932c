"""Queries over the stored history: postings, skill snapshots and market
snapshots. Each function takes ``(spark, root)`` and optional parameters and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions import fields, text
from hirescope.jobs.common import load, open_warehouse, resolve_as_of, resolve_day
from hirescope.operators import demand, metrics, reports, skills

KEY = ["job_id", "collected_at"]


def _row_order():
    """Row order inside a stored day: load time, then job id."""
    return F.struct(F.col("collected_at"), F.col("job_id"))


def _postings(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "posting_history")


def _by_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", fields.utc_day(F.col("collected_at")))


# Per-posting labels ---------------------------------------------------------

def match_skills(spark: SparkSession, root: str) -> DataFrame:
    """Taxonomy skills mentioned by each stored posting's cleaned description."""
    found = skills.match_skills(_postings(spark, root), KEY)
    return found.distinct()


def classify_roles(spark: SparkSession, root: str) -> DataFrame:
    """The first matching role category of each stored posting."""
    return (_postings(spark, root)
            .select(*KEY, fields.role_category(F.col("title"), F.col("cleaned_description")).alias("role"))
            .dropDuplicates(KEY))


def seniority_levels(spark: SparkSession, root: str) -> DataFrame:
    """The seniority level of each stored posting, from its title."""
    return (_postings(spark, root)
            .select(*KEY, fields.seniority(F.col("title")).alias("level"))
            .dropDuplicates(KEY))


def salary_midpoint(spark: SparkSession, root: str) -> DataFrame:
    """Each stored posting's salary midpoint."""
    return reports.salary_midpoints(_postings(spark, root)).dropDuplicates(KEY)


def scrub_text(spark: SparkSession, root: str) -> DataFrame:
    """Stored descriptions normalised to lower-case ASCII words."""
    return (_postings(spark, root).select(*KEY, text.scrub_text(F.col("description")).alias("text"))
            .dropDuplicates(KEY))


def tokenize_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Stop-word-free tokens of each stored description, order and repeats kept."""
    return (_postings(spark, root)
            .select(*KEY, text.tokenize(text.scrub_text(F.col("description"))).alias("tokens"))
            .dropDuplicates(KEY))


def clean_descriptions(spark: SparkSession, root: str, lemmas: dict[str, str] | None = None) -> DataFrame:
    """``cleaned_description`` recomputed from each stored description."""
    return (_postings(spark, root)
            .select(*KEY, text.clean_description(F.col("description"), lemmas).alias("cleaned_description"))
            .dropDuplicates(KEY))


# TF-IDF ----------------------------------------------------------------------

def _corpus(spark: SparkSession, root: str, day) -> tuple[DataFrame, object]:
    postings = _postings(spark, root)
    d = resolve_day(day, postings)
    corpus = _by_day(postings).where(F.col("day") == F.lit(d)).select("day", "cleaned_description")
    return corpus, d


def term_vocabulary(spark: SparkSession, root: str, day=None) -> DataFrame:
    """The TF-IDF vocabulary of one day's postings (default: the latest day)."""
    corpus, _ = _corpus(spark, root, day)
    return skills.term_vocabulary(corpus, ["day"]).select("term", "df", "total_tf")


def mean_tfidf(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Corpus-mean TF-IDF score of each vocabulary term of one day."""
    corpus, _ = _corpus(spark, root, day)
    return skills.mean_tfidf(corpus, ["day"]).select("term", "tfidf_score")


def emerging_terms(spark: SparkSession, root: str, day=None, n: int = 50) -> DataFrame:
    """High-scoring terms of one day that are not taxonomy skills."""
    corpus, _ = _corpus(spark, root, day)
    return skills.emerging_terms(skills.mean_tfidf(corpus, ["day"]), ["day"], n).select(
        "rank", "term", "tfidf_score", "df")


# Daily snapshots rebuilt from stored postings -----------------------------------

def skill_trends_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The skill snapshot of every day of stored postings."""
    return skills.skill_trends(_by_day(_postings(spark, root)), ["day"])


def skill_salary_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Skill frequency and mean salary per day, without TF-IDF."""
    return skills.skill_trends(_by_day(_postings(spark, root)), ["day"], with_tfidf=False).select(
        "day", "skill", "frequency", "avg_salary", "num_jobs")


def role_counts(spark: SparkSession, root: str) -> DataFrame:
    """Postings per role within each source and day, with the first sighting."""
    return (metrics.role_counts(_by_day(_postings(spark, root)), ["day"], _row_order())
            .select("day", "source", "role", "n", F.col("first.collected_at").alias("first_seen")))


def salary_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median salary midpoint per role category and day of stored postings."""
    return metrics.salary_by_role(_by_day(_postings(spark, root)), ["day"])


def top_roles(spark: SparkSession, root: str) -> DataFrame:
    """The five most common roles per source and day, as snapshot text."""
    postings = _by_day(_postings(spark, root))
    tops = metrics.top_roles(metrics.role_counts(postings, ["day"], _row_order()), ["day"])
    present = postings.select("day", F.coalesce(F.col("source"), F.lit("unknown")).alias("source")).distinct()
    return present.join(tops, ["day", "source"], "left")


def market_metrics_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The market snapshot per source for every day of stored postings."""
    return metrics.market_metrics(_by_day(_postings(spark, root)), ["day"], _row_order())


def market_metrics_approx_median(spark: SparkSession, root: str) -> DataFrame:
    """As ``market_metrics_by_day`` with an approximate median, for very large runs."""
    return metrics.market_metrics(_by_day(_postings(spark, root)), ["day"], _row_order(), approx_median=True).select(
        "day", "source", "total_jobs", "avg_salary", "median_salary", "remote_pct")


def metrics_by_role_week(spark: SparkSession, root: str) -> DataFrame:
    """Metrics per ISO week and role, with week totals and a grand total."""
    return metrics.metrics_by_role_week(_postings(spark, root), fields.utc_week(F.col("collected_at")))


# Whole-history summaries -------------------------------------------------------

def source_salary_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stored postings and mean minimum salary per source over all history."""
    return (_postings(spark, root).groupBy("source")
            .agg(F.count(F.lit(1)).alias("jobs"), F.avg("salary_min").alias("avg_salary_min"))
            .orderBy(F.desc("jobs"), F.asc("source")))


def dedup_history_loads(spark: SparkSession, root: str) -> DataFrame:
    """Stored postings written more than once, collapsed with their copy count."""
    postings = _postings(spark, root)
    return (postings.groupBy(*postings.columns).agg(F.count(F.lit(1)).alias("copies"))
            .select("job_id", "collected_at", "copies"))


def skill_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Each skill's change in frequency and share between snapshots."""
    return reports.skill_momentum(load(spark, root, "skill_history"))


def stamp_snapshot(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The earliest skill snapshot re-stamped with one shared run time."""
    history = load(spark, root, "skill_history")
    as_of = resolve_as_of(as_of, history)
    first = history.agg(F.min("collected_at").alias("collected_at"))
    rows = history.join(first, "collected_at", "left_semi").drop("collected_at")
    return rows.select("skill", "category", "frequency",
                       fields.ts_lit(as_of).alias("collected_at"))


# Recent-window reports -----------------------------------------------------------

def posting_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """First and last load, number of loads and days open of every stored posting."""
    return reports.posting_lifetimes(_postings(spark, root))


def skill_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Skills that postings ask for together, and how much more often than by chance."""
    return demand.skill_pairs(_postings(spark, root))


def company_skill_profile(spark: SparkSession, root: str, as_of=None, days: int = 7) -> DataFrame:
    """The skills each company asks for, over the ``days`` before ``as_of`` (default: the latest load)."""
    postings = _postings(spark, root)
    if as_of is None:
        as_of = postings.agg(F.max("collected_at")).first()[0]
    recent = reports.recent(postings, as_of, days) if as_of else postings
    return demand.company_skill_profile(recent)


def _recent_jobs(spark, root, as_of):
    postings = _postings(spark, root)
    as_of = resolve_as_of(as_of, postings)
    return reports.recent_jobs(postings, as_of)


def _recent_skills(spark, root, as_of):
    history = load(spark, root, "skill_history")
    as_of = resolve_as_of(as_of, history)
    return reports.recent_skill_trends(history, as_of)


def _latest_metrics(spark, root, as_of):
    history = load(spark, root, "metric_history")
    as_of = resolve_as_of(as_of, history)
    return reports.latest_metrics(history, as_of)


def scan_recent(spark: SparkSession, root: str, as_of=None, days: int = 7, warehouse: str | None = None) -> DataFrame:
    """Stored postings loaded within ``days`` before ``as_of``, read from the days that can hold any.

    They come from ``raw_jobs`` in ``warehouse``, which is partitioned by day.
    Without one, the posting history is first stored that way.
    """
    wh = open_warehouse(spark, warehouse, "recent")
    if warehouse is None:
        wh.append(_postings(spark, root), "raw_jobs", F.lit("history"))
    stored = wh.table("raw_jobs")
    return reports.recent(stored, resolve_as_of(as_of, stored), days, "collected_date").select(
        "job_id", "source", "company", "title", "salary_min", "salary_max", "location", "remote", "url",
        "collected_at")


def recent_jobs(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Distinct recently loaded postings with their latest load time."""
    return _recent_jobs(spark, root, as_of)


def recent_skill_trends(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per skill, the maximum of each measure over the last 7 days of snapshots."""
    return _recent_skills(spark, root, as_of).orderBy(F.desc("frequency"), F.asc("skill"))


def filter_skills(spark: SparkSession, root: str, as_of=None, category: str = "All") -> DataFrame:
    """Recent skill trends of one category, or all."""
    return reports.filter_skills(_recent_skills(spark, root, as_of), category).select(
        "skill", "category", "frequency")


def top_skills_by_frequency(spark: SparkSession, root: str, as_of=None, category: str = "All",
                            n: int = 20) -> DataFrame:
    """The n most frequent recent skills, optionally within one category."""
    return reports.top_skills_by_frequency(reports.filter_skills(_recent_skills(spark, root, as_of), category), n)


def top_skills_by_salary(spark: SparkSession, root: str, as_of=None, category: str = "All",
                         n: int = 20) -> DataFrame:
    """The n best-paid recent skills, optionally within one category."""
    return reports.top_skills_by_salary(reports.filter_skills(_recent_skills(spark, root, as_of), category), n)


def top_skills_per_category(spark: SparkSession, root: str, as_of=None, n: int = 50) -> DataFrame:
    """The 50 most frequent recent skills of each category."""
    return reports.top_skills_per_category(_recent_skills(spark, root, as_of), n)


def latest_postings(spark: SparkSession, root: str, as_of=None, n: int = 10) -> DataFrame:
    """The n most recently loaded distinct postings."""
    return reports.latest_postings(_recent_jobs(spark, root, as_of), n)


def explore_jobs(spark: SparkSession, root: str, as_of=None, source: str | None = None,
                 remote: str | None = None, search: str | None = None) -> DataFrame:
    """Recent postings filtered by source, remote status and a search pattern."""
    return reports.explore_jobs(_recent_jobs(spark, root, as_of), source, remote, search)


def source_stats(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Recent distinct postings per source and their whole-number remote share."""
    return reports.source_stats(_recent_jobs(spark, root, as_of))


def stage_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Recent distinct postings by company funding stage."""
    return reports.stage_counts(_recent_jobs(spark, root, as_of))


def top_hiring_companies(spark: SparkSession, root: str, as_of=None, n: int = 10) -> DataFrame:
    """Companies ranked by distinct recent postings."""
    return reports.top_hiring_companies(_recent_jobs(spark, root, as_of), n)


def cross_source_duplicates(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Recent (company, title) pairs listed by more than one source."""
    return reports.cross_source_duplicates(_recent_jobs(spark, root, as_of))


def salary_distribution(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Quartiles of recent salary midpoints per source."""
    return metrics.salary_distribution(_recent_jobs(spark, root, as_of))


def _shared_as_of(spark, root, as_of, *names):
    return resolve_as_of(as_of, *[load(spark, root, n) for n in names])


def overview_kpis(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Headline figures of the overview page."""
    as_of = _shared_as_of(spark, root, as_of, "posting_history", "skill_history")
    return reports.overview_kpis(_recent_jobs(spark, root, as_of), _recent_skills(spark, root, as_of))


def facet_values(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Distinct recent skill categories and posting sources, for filter menus."""
    as_of = _shared_as_of(spark, root, as_of, "posting_history", "skill_history")
    return reports.facet_values(_recent_skills(spark, root, as_of), _recent_jobs(spark, root, as_of))


def recent_market_metrics(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """All market snapshots of the last 7 days, newest first."""
    history = load(spark, root, "metric_history")
    return reports.recent_market_metrics(history, resolve_as_of(as_of, history))


def latest_metrics(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per source, the latest non-null value of each market metric column."""
    return _latest_metrics(spark, root, as_of)


def salary_by_source(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Mean and median salary per source as two chart series."""
    return reports.salary_by_source(_latest_metrics(spark, root, as_of))


def format_salary_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Latest snapshot salaries formatted for display."""
    return reports.format_salary_report(_latest_metrics(spark, root, as_of))


def source_overview(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Recent per-source counts and remote share with the latest snapshot salaries."""
    as_of = _shared_as_of(spark, root, as_of, "posting_history", "metric_history")
    return reports.source_overview(reports.source_stats(_recent_jobs(spark, root, as_of)),
                                   _latest_metrics(spark, root, as_of))

