"""Exploratory profiles of the jobs table: preview, missing values, distributions, box statistics.

Distribution work runs on a (group, salary) -> count histogram first. Salaries have few distinct
values, so after one partial aggregate every later step (quantiles, fences, bins) touches a table
whose size does not grow with the number of postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.operators.aggregates import unpivot_rows


def preview(jobs: DataFrame, n: int = 5) -> DataFrame:
    """The n postings with the smallest job_url, with the table's row and column counts."""
    total = jobs.select(F.count(F.lit(1))).scalar()
    head = jobs.orderBy("job_url").limit(n)
    return head.withColumns({"total_rows": total, "total_columns": F.lit(len(jobs.columns))})


def null_profile(df: DataFrame) -> DataFrame:
    """Fraction of NULLs per column, worst first; no rows for an empty table."""
    cols = df.columns
    fractions = df.agg(F.count(F.lit(1)).alias("_n"),
                       *[F.avg(F.col(f"`{c}`").isNull().cast("int")).alias(f"c{i}") for i, c in enumerate(cols)])
    rows = [(F.lit(c), F.col(f"c{i}").cast("double")) for i, c in enumerate(cols)]
    out = unpivot_rows(fractions.filter(F.col("_n") > 0), rows, ("column_name", "null_fraction"))
    return out.orderBy(F.col("null_fraction").desc(), F.col("column_name").asc())


def salary_counts(jobs: DataFrame, keys=()) -> DataFrame:
    """(keys, salary) -> number of postings, for disclosed salaries."""
    return (jobs.filter(F.col("salary_lpa_min").isNotNull())
            .groupBy(*keys, F.col("salary_lpa_min").alias("v")).agg(F.count(F.lit(1)).alias("w")))


def salary_histogram(jobs: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width bins from the least to the greatest disclosed salary; the last bin is closed.

    A constant salary is widened by 0.5 on each side. Bin numbers are computed in exact decimal
    arithmetic, so a value on a bin edge always falls in the upper bin. The bounds come from the
    (salary, count) histogram, whose size is bounded by the distinct salaries, so the jobs table is
    read once.
    """
    hist = salary_counts(jobs)
    everything = Window.partitionBy()
    h = hist.select("v", "w", F.min("v").over(everything).alias("lo0"), F.max("v").over(everything).alias("hi0"))
    half = F.lit(0.5).cast("decimal(3,1)")
    same = F.col("lo0") == F.col("hi0")
    h = h.select("v", "w", F.when(same, F.col("lo0") - half).otherwise(F.col("lo0")).alias("lo"),
                 F.when(same, F.col("hi0") + half).otherwise(F.col("hi0")).alias("hi"))
    width = F.col("hi") - F.col("lo")
    bin_no = F.least(F.lit(bins), (F.floor(F.lit(bins) * (F.col("v") - F.col("lo")) / width) + 1).cast("int"))
    counts = h.groupBy(bin_no.alias("bin")).agg(F.sum("w").alias("jobs"), F.first("lo").alias("lo"),
                                                F.first("hi").alias("hi"))
    bounds = counts.agg(F.first("lo").alias("lo"), F.first("hi").alias("hi")).filter(F.col("lo").isNotNull())
    edges = bounds.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi")
    start = (F.col("lo") + (F.col("bin") - 1) * width / bins).cast("double")
    end = (F.col("lo") + F.col("bin") * width / bins).cast("double")
    # At most `bins` rows on each side.
    return (edges.join(F.broadcast(counts.select("bin", "jobs")), "bin", "left")
            .select(F.col("bin").cast("int"), start.alias("bin_start"), end.alias("bin_end"),
                    F.coalesce(F.col("jobs"), F.lit(0)).cast("long").alias("jobs"))
            .orderBy("bin"))


def salary_box(jobs: DataFrame, key: str) -> DataFrame:
    """Box-plot statistics of disclosed salary per `key`.

    Quartiles interpolate linearly at position p(n-1); each whisker is the most extreme value within
    1.5 IQR of its quartile, and never lies inside the box; values beyond the whiskers are outliers.
    """
    hist = salary_counts(jobs, keys=(key,)).withColumn("v", F.col("v").cast("double"))
    quart = hist.groupBy(key).agg(
        F.sum("w").alias("n"),
        F.percentile(F.col("v"), [0.25, 0.5, 0.75], F.col("w")).alias("_q"))
    quart = quart.select(key, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"))
    # One row per group: a broadcast of this table is bounded by the number of groups.
    joined = hist.join(F.broadcast(quart), key)
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    stats = joined.groupBy(key, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("_wl"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("_wh"))
    stats = stats.select(key, "n", "q1", "median", "q3",
                         F.least(F.col("_wl"), F.col("q1")).alias("whisker_low"),
                         F.greatest(F.col("_wh"), F.col("q3")).alias("whisker_high"))
    outliers = (hist.join(F.broadcast(stats.select(key, "whisker_low", "whisker_high")), key)
                .filter((F.col("v") < F.col("whisker_low")) | (F.col("v") > F.col("whisker_high")))
                .groupBy(key).agg(F.flatten(F.array_sort(F.collect_list(
                    F.struct("v", F.array_repeat("v", F.col("w").cast("int")).alias("r"))))
                    .getField("r")).alias("outliers")))
    empty = F.array().cast("array<double>")
    return (stats.join(outliers, key, "left")
            .select(F.col(key), "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                    F.coalesce(F.col("outliers"), empty).alias("outliers")))
