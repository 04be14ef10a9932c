"""What salaries depend on: the premium of each skill, and estimates where none is stated.

Both take one row per posting (``job_id``).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions import fields
from hirescope.functions.salary import midpoint
from hirescope.operators.skills import skill_matches

# Weight of the squared coefficients against the squared errors.
RIDGE = 1.0
# Shares that postings are dealt to for estimates, and known salaries that make a group's median count.
FOLDS, LEAST_KNOWN = 5, 30


def _features(taxonomy: dict[str, list[str]] | None) -> F.Column:
    """``struct(kind, name, category)`` for each skill, role, level and source of a posting."""
    one = lambda kind, name: F.when(name.isNotNull(), F.struct(F.lit(kind).alias("kind"), name.alias("name"), F.lit("").alias("category")))
    skills = F.transform(skill_matches(F.col("cleaned_description"), taxonomy), lambda s: F.struct(
        F.lit("skill").alias("kind"), s["skill"].alias("name"), s["category"].alias("category")))
    labels = F.array(one("role", fields.role_category(F.col("title"), F.col("cleaned_description"))),
                     one("level", fields.seniority(F.col("title"))), one("source", F.col("source")))
    return F.concat(skills, F.array_compact(labels))


def skill_pay_premium(postings: DataFrame, taxonomy: dict[str, list[str]] | None = None, ridge: float = RIDGE) -> DataFrame:
    """``(skill, category, jobs, premium, raw_gap)`` from postings with a stated salary.

    Pay is modelled as a sum of what a posting's skills, role, level and source
    are worth each, fitted by ridge regression with a free intercept.
    ``premium`` is the skill's share of it; ``raw_gap`` is the plain difference
    in mean pay, null if every posting asks for the skill. Spark counts how
    often features occur together; only that table, as large as the taxonomy
    squared, reaches the driver, where the equations are solved once.
    """
    spark = postings.sparkSession
    pay = postings.select(midpoint(F.col("salary_min"), F.col("salary_max")).alias("pay"), _features(taxonomy).alias("f")).where("pay is not null")
    pairs = (pay.select("pay", "f", F.explode("f").alias("a"))
             .select("pay", "a", F.explode(F.filter("f", lambda b: b >= F.col("a"))).alias("b"))
             .groupBy("a", "b").agg(F.count("*").alias("n"), F.sum("pay").alias("pay")).collect())
    n, mean = pay.agg(F.count("*"), F.avg("pay")).first()
    names = [tuple(r["a"]) for r in pairs if r["a"] == r["b"]]
    at = {name: i for i, name in enumerate(names)}
    together, total = np.zeros((len(names), len(names))), np.zeros(len(names))
    for r in pairs:
        i, j = at[tuple(r["a"])], at[tuple(r["b"])]
        together[i, j] = together[j, i] = r["n"]
        if i == j:
            total[i] = r["pay"]
    jobs = together.diagonal()
    out = []
    if names:
        # Centred on the means, the intercept drops out and stays free of the penalty.
        worth = np.linalg.solve(together - np.outer(jobs, jobs) / n + ridge * np.eye(len(names)), total - jobs * mean)
        for (kind, name, category), x, k, pay_with in zip(names, worth, jobs, total):
            if kind == "skill":
                gap = float(pay_with / k - (mean * n - pay_with) / (n - k)) if k < n else None
                out.append((name, category, int(k), float(x), gap))
    return spark.createDataFrame(out, "skill string, category string, jobs long, premium double, raw_gap double")


def estimate_missing_salaries(postings: DataFrame) -> DataFrame:
    """``(job_id, salary_mid, estimate)``: the stated salary midpoint and what the posting's other columns suggest.

    Postings are dealt to a few shares by id, and each share is estimated from
    the known salaries of the others. A posting's own pay therefore never
    reaches its estimate, and known salaries show how good the estimates are.
    The estimate is the median of postings with the same level, role and
    source. Where too few are known, source, role and level are left out in
    turn. Medians are aggregated from sketches, so a group of any size is a
    few numbers per task. With hardly any known salary it can be null.
    """
    label = lambda c: F.coalesce(c, F.lit(""))
    by = ["level", "role", "source"]
    rows = postings.select(
        "job_id", midpoint(F.col("salary_min"), F.col("salary_max")).alias("salary_mid"),
        label(fields.seniority(F.col("title"))).alias("level"),
        label(fields.role_category(F.col("title"), F.col("cleaned_description"))).alias("role"), label(F.col("source")).alias("source"),
        F.pmod(F.xxhash64("job_id"), F.lit(FOLDS)).cast("int").alias("fold"))
    folds = F.array(*map(F.lit, range(FOLDS)))
    known = (rows.where("salary_mid is not null")
             .select(*by, "salary_mid", F.explode(F.array_remove(folds, F.col("fold"))).alias("fold")))
    medians = (known.select("fold", *by, "salary_mid").rollup("fold", *by)
               .agg(F.count("*").alias("n"), F.percentile_approx("salary_mid", 0.5, 10_000).alias("median"), F.grouping_id().alias("g"))
               .where(F.col("fold").isNotNull()))
    found = []
    for left_out in range(len(by) + 1):
        keys = ["fold", *by[:len(by) - left_out]]
        least = LEAST_KNOWN if left_out < len(by) else 1
        group = medians.where((F.col("g") == (1 << left_out) - 1) & (F.col("n") >= least)).select(*keys, F.col("median").alias(f"m{left_out}"))
        rows = rows.join(group, keys, "left")
        found.append(f"m{left_out}")
    return rows.select("job_id", "salary_mid", F.coalesce(*found).alias("estimate"))
