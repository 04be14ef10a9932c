"""Which skills employers ask for: by company, and together.

A posting is a job id. Loading it again, or storing a row twice, changes
nothing, as every count is over distinct ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.operators.skills import match_skills


def company_skill_profile(postings: DataFrame) -> DataFrame:
    """``(company, rank, skill, category, jobs, company_jobs, share)``.

    ``jobs`` are the company's postings that mention the skill, ``share`` is
    their part of all its postings. Ranks go by jobs, ties by skill. A company
    whose postings mention no skill has no row. The ranking window holds at
    most one row per skill of the taxonomy, however large the company is.
    """
    jobs = F.count_distinct("job_id")
    asked = match_skills(postings, ["company", "job_id"]).groupBy("company", "skill", "category").agg(jobs.alias("jobs"))
    totals = postings.groupBy("company").agg(jobs.alias("company_jobs"))
    rank = F.row_number().over(Window.partitionBy("company").orderBy(F.desc("jobs"), "skill"))
    return asked.join(totals, "company").select(
        "company", rank.alias("rank"), "skill", "category", "jobs", "company_jobs",
        (F.col("jobs") / F.col("company_jobs")).alias("share"))


def skill_pairs(postings: DataFrame) -> DataFrame:
    """``(skill_a, skill_b, jobs_a, jobs_b, jobs_both, lift)`` for skills asked for together.

    ``lift`` says how much more often than by chance both occur in one
    posting. Each pair appears once, ``skill_a`` being the smaller name.
    """
    n_jobs = postings.agg(F.count_distinct("job_id")).first()[0]
    skills = match_skills(postings, ["job_id"]).groupBy("job_id").agg(F.collect_set("skill").alias("skills"))
    # A skill is also paired with itself, which counts the postings that ask for it at all.
    pairs = (skills.select("skills", F.explode("skills").alias("skill_a"))
             .select("skill_a", F.explode(F.filter("skills", lambda s: s >= F.col("skill_a"))).alias("skill_b"))
             .groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("jobs_both")))
    alone = F.when(F.col("skill_a") == F.col("skill_b"), F.col("jobs_both"))
    counted = pairs.select("skill_a", "skill_b", F.max(alone).over(Window.partitionBy("skill_a")).alias("jobs_a"),
                           F.max(alone).over(Window.partitionBy("skill_b")).alias("jobs_b"), "jobs_both")
    by_chance = F.col("jobs_a").cast("double") * F.col("jobs_b")
    return (counted.where("skill_a < skill_b")
            .withColumn("lift", F.col("jobs_both").cast("double") * F.lit(n_jobs) / by_chance))
