"""Dashboard reports over the stored tables.

Each report reads a recent window (``collected_at >= as_of - days``, no
upper bound) and returns a lazy DataFrame. Top-k reports use ``orderBy``
+ ``limit``, which Spark runs as a per-partition top-k followed by a final
merge of at most k rows per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.fields import ts_lit, utc, utc_day
from hirescope.functions.salary import midpoint
from hirescope.operators.metrics import remote_share

RECENT_JOB_KEYS = ["job_id", "source", "company", "title", "salary_min", "salary_max", "location",
                   "remote", "company_stage", "yc_batch", "url"]

METRIC_COLUMNS = ["role_category", "total_jobs", "avg_salary", "median_salary", "remote_pct",
                  "top_skills", "collected_at"]


def window_start(as_of: dt.datetime, days: int = 7) -> dt.datetime:
    return utc(as_of) - dt.timedelta(days=days)


def recent(table: DataFrame, as_of: dt.datetime, days: int = 7, day_col: str | None = None) -> DataFrame:
    """Rows with ``collected_at >= as_of - days`` (inclusive, no upper bound).

    When the table is partitioned by a day column, name it as ``day_col``:
    the extra predicate on it lets Spark skip older partitions, which a
    timestamp predicate alone cannot do.
    """
    start = window_start(as_of, days)
    out = table.where(F.col("collected_at") >= ts_lit(start))
    if day_col is not None:
        out = out.where(F.col(day_col) >= F.lit(start.date()))
    return out


def recent_jobs(raw_jobs: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Distinct recent postings with their latest load time. A job whose
    attributes changed between loads appears once per distinct version."""
    return (recent(raw_jobs, as_of, days)
            .groupBy(*RECENT_JOB_KEYS).agg(F.max("collected_at").alias("collected_at")))


def recent_skill_trends(skill_trends: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Per (skill, category), the separate maximum of each measure over the
    window; the maxima may come from different snapshots."""
    return (recent(skill_trends, as_of, days)
            .groupBy("skill", "category")
            .agg(F.max("frequency").alias("frequency"), F.max("tfidf_score").alias("tfidf_score"),
                 F.max("avg_salary").alias("avg_salary"), F.max("num_jobs").alias("num_jobs"),
                 F.max("collected_at").alias("collected_at")))


def filter_skills(skills: DataFrame, category: str = "All") -> DataFrame:
    """One category (exact match), or every row for ``All``."""
    return skills if category == "All" else skills.where(F.col("category") == F.lit(category))


def ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by a total order, numbered from 1.

    ``orderBy().limit()`` runs as a per-partition top-n and a merge of at
    most ``n`` rows per partition; the numbering window then sees ``n`` rows.
    """
    return df.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_skills_by_frequency(skills: DataFrame, n: int = 20) -> DataFrame:
    return ranked(skills, [F.desc("frequency"), F.asc("skill")], n).select("rank", "skill", "category", "frequency")


def top_skills_by_salary(skills: DataFrame, n: int = 20) -> DataFrame:
    return ranked(skills.where(F.col("avg_salary").isNotNull()), [F.desc("avg_salary"), F.asc("skill")], n).select(
        "rank", "skill", "category", "avg_salary")


def top_skills_per_category(skills: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most frequent skills within each category."""
    w = Window.partitionBy("category").orderBy(F.desc("frequency"), F.asc("skill"))
    return (skills.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("category", "rank", "skill", "frequency"))


def skill_momentum(skill_trends: DataFrame) -> DataFrame:
    """Change of each skill's frequency and share from one snapshot to the next."""
    w = Window.partitionBy("skill").orderBy("collected_at")
    share = F.col("frequency") / F.col("num_jobs")
    return (skill_trends
            .select("skill", "collected_at", "frequency", share.alias("share"))
            .withColumn("prev_frequency", F.lag("frequency").over(w))
            .withColumn("share_delta", F.col("share") - F.lag("share").over(w))
            .select("skill", "collected_at", "frequency", "prev_frequency",
                    (F.col("frequency") - F.col("prev_frequency")).alias("delta"), "share", "share_delta"))


def latest_metrics(metrics: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Per source, the latest non-null value of each metric column over the window."""
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("collected_at"))).alias(c)
            for c in METRIC_COLUMNS]
    return recent(metrics, as_of, days).groupBy("source").agg(*aggs)


def recent_market_metrics(metrics: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    return recent(metrics, as_of, days).orderBy(F.desc("collected_at"), F.asc("source"))


def round_cents(x: Column) -> Column:
    """Two decimals, exact halves to even: ``rint(x * 100) / 100``."""
    return F.rint(x * 100.0) / 100.0


def salary_by_source(latest: DataFrame) -> DataFrame:
    """Mean and median per source as two chart series."""
    rows = latest.where(F.col("avg_salary").isNotNull()).select(
        "source", round_cents(F.col("avg_salary")).alias("avg_salary"),
        round_cents(F.col("median_salary")).alias("median_salary"))
    return (rows.unpivot(["source"], ["avg_salary", "median_salary"], "metric", "value")
            .orderBy("source", "metric"))


def _plain_decimal(x: Column) -> Column:
    return F.coalesce(round_cents(x).cast("string"), F.lit("N/A"))


def format_salary_report(latest: DataFrame) -> DataFrame:
    """Salaries as display text: two decimals, ``N/A`` for missing."""
    return latest.select("source", _plain_decimal(F.col("avg_salary")).alias("avg_salary"),
                         _plain_decimal(F.col("median_salary")).alias("median_salary"))


def source_stats(jobs: DataFrame) -> DataFrame:
    """Rows per source and the whole-number remote share (halves to even)."""
    return (jobs.groupBy("source")
            .agg(F.count(F.lit(1)).alias("total_jobs"),
                 F.rint(remote_share(F.col("remote"), F.count(F.lit(1)))).alias("remote_pct")))


def source_overview(stats: DataFrame, latest: DataFrame) -> DataFrame:
    """Every source-stats row with the latest snapshot salaries (left join; the
    metric side has one row per source)."""
    return stats.join(latest.select("source", "avg_salary", "median_salary"), "source", "left")


def overview_kpis(jobs: DataFrame, skills: DataFrame) -> DataFrame:
    """One row of headline figures. Built as a union of one-row partial
    aggregates and a final aggregate, so an empty window still yields a row."""
    stats = source_stats(jobs)
    parts = (jobs.agg(F.count(F.lit(1)).alias("total_jobs"), F.count_distinct("source").alias("sources"),
                      F.max("collected_at").alias("last_updated"))
             .unionByName(skills.agg(F.count_distinct("skill").alias("skills")), allowMissingColumns=True)
             .unionByName(stats.agg(F.avg("remote_pct").alias("remote_pct")), allowMissingColumns=True))
    return parts.agg(F.coalesce(F.max("total_jobs"), F.lit(0)).alias("total_jobs"),
                     F.coalesce(F.max("sources"), F.lit(0)).alias("sources"),
                     F.coalesce(F.max("skills"), F.lit(0)).alias("skills"),
                     F.rint(F.max("remote_pct")).alias("remote_pct"),
                     F.max("last_updated").alias("last_updated"))


def stage_counts(jobs: DataFrame) -> DataFrame:
    return (jobs.where(F.col("company_stage").isNotNull()).groupBy("company_stage")
            .agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), F.asc("company_stage")))


def facet_values(skills: DataFrame, jobs: DataFrame) -> DataFrame:
    """Sorted distinct categories and sources for filter menus."""
    cats = skills.select(F.lit("category").alias("facet"), F.col("category").alias("value"))
    srcs = jobs.select(F.lit("source").alias("facet"), F.col("source").alias("value"))
    return cats.unionByName(srcs).where(F.col("value").isNotNull()).distinct().orderBy("facet", "value")


def explore_jobs(jobs: DataFrame, source: str | None = None, remote: str | None = None,
                 search: str | None = None) -> DataFrame:
    """Recent postings filtered by source, remote status and a case-insensitive
    regular expression over company or title."""
    out = jobs
    if source:
        out = out.where(F.col("source") == F.lit(source))
    if remote == "remote":
        out = out.where(F.col("remote") == F.lit(True))
    elif remote == "onsite":
        out = out.where(F.col("remote") == F.lit(False))
    if search:
        pattern = "(?iu)" + search
        out = out.where(F.coalesce(F.col("company").rlike(pattern), F.lit(False))
                        | F.coalesce(F.col("title").rlike(pattern), F.lit(False)))
    return out.select("job_id", "company", "title", "source", "location", "remote", "salary_min",
                      "salary_max", "url", "collected_at")


def latest_postings(jobs: DataFrame, n: int = 10) -> DataFrame:
    return ranked(jobs, [F.desc("collected_at"), F.asc("job_id"), F.asc("url")], n).select(
        "rank", "job_id", "company", "title", "source", "location", "salary_min", "salary_max")


def top_hiring_companies(jobs: DataFrame, n: int = 10) -> DataFrame:
    """Companies by distinct recent job ids (pre-aggregated to one row per
    company and id before counting)."""
    per_company = (jobs.select("company", "job_id").distinct()
                   .groupBy("company").agg(F.count("job_id").alias("jobs")))
    return ranked(per_company, [F.desc("jobs"), F.asc("company")], n).select("rank", "company", "jobs")


def normalize_key(text: Column) -> Column:
    """Lower-cased text with white space runs collapsed to one space and trimmed."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def cross_source_duplicates(jobs: DataFrame) -> DataFrame:
    """(company, title) keys listed by at least two sources, with the
    sources and job ids. Distinct (key, source, job_id) rows are formed
    first, and only keys that pass the two-source test collect their ids."""
    keyed = (jobs.select(normalize_key(F.col("company")).alias("company_key"),
                         normalize_key(F.col("title")).alias("title_key"), "source", "job_id")
             .distinct())
    multi = (keyed.groupBy("company_key", "title_key")
             .agg(F.count_distinct("source").alias("_n"))
             .where(F.col("_n") >= 2).drop("_n"))
    return (keyed.join(multi, ["company_key", "title_key"], "left_semi")
            .groupBy("company_key", "title_key")
            .agg(F.array_sort(F.collect_set("source")).alias("sources"),
                 F.array_sort(F.collect_set("job_id")).alias("job_ids")))


def salary_midpoints(raw_jobs: DataFrame) -> DataFrame:
    return raw_jobs.select("job_id", "collected_at",
                           midpoint(F.col("salary_min"), F.col("salary_max")).alias("salary_mid"))


def with_day(df: DataFrame, ts: str = "collected_at", name: str = "day") -> DataFrame:
    return df.withColumn(name, utc_day(F.col(ts)))


def posting_lifetimes(raw_jobs: DataFrame) -> DataFrame:
    """How long each posting stays open: per ``job_id``, its first and last
    load time, the number of distinct loads (an open posting is loaded again
    about weekly; copies of one load count once), the whole UTC days between
    the first and the last load, and the company and title of the latest load.

    One grouped aggregation by ``job_id``; the distinct count is planned as a
    partial aggregation on (job_id, load time) first, so the copies of a
    heavily reloaded posting are combined inside each task.
    """
    at = F.col("collected_at")
    return (raw_jobs.groupBy("job_id")
            .agg(F.min("source").alias("source"),
                 F.max_by("company", at).alias("company"),
                 F.max_by("title", at).alias("title"),
                 F.min(at).alias("first_loaded"),
                 F.max(at).alias("last_loaded"),
                 F.count_distinct(at).alias("loads"))
            .withColumn("open_days", F.datediff(utc_day(F.col("last_loaded")), utc_day(F.col("first_loaded")))))
