"""Salary models: least-squares skill premiums and a salary estimate for every posting.

The least-squares fit reads the data once: a single aggregate produces the normal equations
(X'X and X'y, 15 x 16 numbers whatever the row count), and only that small system is solved on the
driver, with the pseudo-inverse so that a rank-deficient design gives the least-norm solution.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.config import FLAG_OF, SKILL_NAMES

LEVEL_TERMS = ("Mid", "Senior", "Unknown")
TERMS = ("intercept", *SKILL_NAMES, *LEVEL_TERMS)


def _design(jobs: DataFrame) -> list[Column]:
    cols = [F.lit(1).cast("long")]
    cols += [F.col(FLAG_OF[s]).cast("long") for s in SKILL_NAMES]
    cols += [(F.col("experience_level") == lv).cast("long") for lv in LEVEL_TERMS]
    return cols


def _solve(stats, p: int) -> np.ndarray:
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = float(stats[f"a{i}_{j}"] or 0)
    xty = np.array([float(stats[f"b{i}"] or 0) for i in range(p)])
    return np.linalg.pinv(xtx, rcond=1e-10, hermitian=True) @ xty


def skill_premium_by_level(jobs: DataFrame) -> DataFrame:
    """Least-squares premiums of the eleven skills fitted separately within each experience level.

    One grouped aggregate yields the normal equations of every level (a 12 x 13 system each); the
    driver solves one small system per level, of which there are at most four.
    """
    spark = jobs.sparkSession
    rows = jobs.filter(F.col("salary_lpa_min").isNotNull())
    x = _design(rows)[:1 + len(SKILL_NAMES)]
    y = F.col("salary_lpa_min").cast("decimal(12,2)")
    p = len(x)
    sums = [F.sum(x[i] * x[j]).alias(f"a{i}_{j}") for i in range(p) for j in range(i, p)]
    sums += [F.sum(x[i] * y).alias(f"b{i}") for i in range(p)]
    out = []
    for stats in rows.groupBy("experience_level").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        coef = _solve(stats, p)
        out += [(stats["experience_level"], t, float(c), int(stats["n"]))
                for t, c in zip(("intercept", *SKILL_NAMES), coef)]
    return spark.createDataFrame(out, "experience_level string, term string, coefficient double, n bigint")


def skill_premium(jobs: DataFrame) -> DataFrame:
    """Coefficients of salary on intercept, the eleven skill flags and three level indicators."""
    spark = jobs.sparkSession
    rows = jobs.filter(F.col("salary_lpa_min").isNotNull())
    x = _design(rows)
    y = F.col("salary_lpa_min").cast("decimal(12,2)")
    p = len(x)
    sums = [F.sum(x[i] * x[j]).alias(f"a{i}_{j}") for i in range(p) for j in range(i, p)]
    sums += [F.sum(x[i] * y).alias(f"b{i}") for i in range(p)]
    stats = rows.agg(F.count(F.lit(1)).alias("n"), *sums).first()
    n = int(stats["n"])
    schema = "term string, coefficient double, n bigint"
    if n == 0:
        return spark.createDataFrame([], schema)
    coef = _solve(stats, p)
    return spark.createDataFrame([(t, float(c), n) for t, c in zip(TERMS, coef)], schema)


# Comparable postings, from all to those of the same level and core tools.
COMPARABLE = ((), ("experience_level",), ("experience_level", "sql", "python"),
              ("experience_level", "sql", "python", "excel", "power_bi", "tableau"))


def salary_estimate(jobs: DataFrame, folds: int = 5, prior: float = 20.0) -> DataFrame:
    """A minimum-salary estimate for every posting, disclosed or not; no rows if no salary is known.

    The estimate is the median salary of comparable postings; medians minimise absolute error. Each group of
    `COMPARABLE` is shrunk towards the wider one before it, which weighs as much as `prior` salaries, so small
    groups move the estimate little. Postings with a known salary are estimated out of fold: their own fold (a
    hash of the URL) is left out of the medians they see, so no posting is predicted from itself,
    except where no other fold has a salary: there the median of all serves.

    Models are fitted on a histogram of salaries per fold and group, which is bounded by the distinct salaries,
    so fitting one model per fold replicates that small table, not the rows.
    """
    keys = COMPARABLE[-1]
    fold = F.pmod(F.xxhash64("job_url"), F.lit(folds)).cast("int")
    base = jobs.select("job_url", *keys, F.col("salary_lpa_min").cast("double").alias("y"), fold.alias("fold"))
    hist = base.filter(F.col("y").isNotNull()).groupBy("fold", *keys, "y").agg(F.count(F.lit(1)).alias("w"))
    # Model f is fitted on every fold but f; model -1 on all folds (for postings without salary).
    model_ids = F.explode(F.sequence(F.lit(-1), F.lit(folds - 1))).alias("model_fold")
    fitted = hist.select("*", model_ids).filter(F.col("fold") != F.col("model_fold")).drop("fold")
    scored = base.withColumn("model_fold", F.when(F.col("y").isNotNull(), F.col("fold")).otherwise(F.lit(-1)))
    scored = scored.join(F.broadcast(hist.agg(F.percentile("y", 0.5, F.col("w")).alias("estimate"))))  # one row
    for group in COMPARABLE:
        medians = fitted.groupBy("model_fold", *group).agg(F.percentile("y", 0.5, F.col("w")).alias("m"), F.sum("w").alias("n"))
        weight = F.when(F.lit(not group), 1.0).otherwise(F.col("n") / (F.col("n") + prior))
        shrunk = F.coalesce(F.col("m") * weight + F.col("estimate") * (1 - weight), F.col("estimate"))
        scored = scored.join(F.broadcast(medians), ["model_fold", *group], "left").withColumn("estimate", shrunk).drop("m", "n")
    return scored.filter("estimate is not null").select("job_url", F.col("estimate").alias("predicted_salary"))
