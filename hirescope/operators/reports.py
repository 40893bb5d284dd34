"""Warehouse reports and views over the jobs table.

Each report is one scan of jobs with a partial (map-side) aggregate; multi-skill reports aggregate
every skill in that one pass and unpivot the single result row, instead of a scan per UNION branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope import config
from hirescope.config import DEFAULT, FLAG_OF, SKILL_NAMES, Semantics
from hirescope.functions.text import collapse_ws, strip
from hirescope.session import checkpoint_root
from hirescope.operators.aggregates import (
    exact_mean, flag_count, percentage, rounded_mean, unpivot_rows, when_flag,
)

FIVE_TOOLS = ("SQL", "Python", "Excel", "Power BI", "Tableau")
SALARY_SKILLS = ("SQL", "Python", "Power BI")


def salary(semantics: Semantics = DEFAULT) -> Column:
    """The salary a mean sees: NULL is skipped, or counted as 0 like a text warehouse column."""
    col = F.col("salary_lpa_min")
    return F.coalesce(col, F.lit(0).cast("decimal(12,2)")) if semantics.undisclosed_salary_as_zero else col


# ----- counts -------------------------------------------------------------------------------------

def total_jobs(jobs: DataFrame) -> DataFrame:
    return jobs.agg(F.count(F.lit(1)).alias("total_jobs"))


def count_by(jobs: DataFrame, key: Column, key_name: str, count_name: str = "jobs",
             by_count: bool = False) -> DataFrame:
    """Rows per key value; ordered by count descending then key, or by key descending."""
    counts = jobs.groupBy(key.alias(key_name)).agg(F.count(F.lit(1)).alias(count_name))
    if by_count:
        return counts.orderBy(F.col(count_name).desc(), F.col(key_name).asc())
    return counts.orderBy(F.col(key_name).desc())


def jobs_by_level(jobs: DataFrame, count_name: str = "jobs") -> DataFrame:
    return count_by(jobs, F.col("experience_level"), "experience_level", count_name, by_count=True)


def core_score_counts(jobs: DataFrame, count_name: str = "jobs") -> DataFrame:
    return count_by(jobs, F.col("core_tools_score"), "core_tools_score", count_name)


def combo_score_counts(jobs: DataFrame) -> DataFrame:
    combo = (F.col("sql") + F.col("python") + F.col("power_bi")).cast("int")
    return count_by(jobs, combo, "combo_score")


def location_counts(jobs: DataFrame) -> DataFrame:
    return count_by(jobs.filter(F.col("location_clean").isNotNull()), F.col("location_clean"),
                    "location_clean", by_count=True)


# ----- flag totals --------------------------------------------------------------------------------

def skill_demand_wide(jobs: DataFrame) -> DataFrame:
    names = ("sql_demand", "python_demand", "excel_demand", "powerbi_demand", "tableau_demand")
    return jobs.agg(*[flag_count(FLAG_OF[s]).alias(n) for s, n in zip(FIVE_TOOLS, names)])


def ml_cloud_demand(jobs: DataFrame) -> DataFrame:
    return jobs.agg(flag_count("machine_learning").alias("ml_jobs"), flag_count("aws").alias("aws_jobs"),
                    flag_count("azure").alias("azure_jobs"))


def skill_demand(jobs: DataFrame, skills=FIVE_TOOLS, ranked: bool = True) -> DataFrame:
    """One row per skill with the number of postings requiring it."""
    totals = jobs.agg(*[flag_count(FLAG_OF[s]).alias(FLAG_OF[s]) for s in skills])
    out = unpivot_rows(totals, [(F.lit(s), F.col(FLAG_OF[s])) for s in skills], ("skill", "demand"))
    return out.orderBy(F.col("demand").desc(), F.col("skill").asc()) if ranked else out


def skill_demand_ranked(jobs: DataFrame) -> DataFrame:
    return skill_demand(jobs, FIVE_TOOLS, ranked=True)


def bi_demand(jobs: DataFrame) -> DataFrame:
    """Power BI then Tableau, in that order."""
    return skill_demand(jobs, ("Power BI", "Tableau"), ranked=False)


def core_demand_pct(jobs: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return jobs.agg(*[percentage(F.sum(F.col(c)), n).alias(f"{c}_demand") for c in ("sql", "python", "excel")])


def skill_demand_pct(jobs: DataFrame, skills=FIVE_TOOLS) -> DataFrame:
    n = F.count(F.lit(1))
    shares = jobs.agg(*[percentage(F.coalesce(F.sum(FLAG_OF[s]), F.lit(0)), n).alias(FLAG_OF[s]) for s in skills])
    out = unpivot_rows(shares, [(F.lit(s), F.col(FLAG_OF[s])) for s in skills], ("skill", "pct"))
    return out.orderBy(F.col("pct").asc(), F.col("skill").asc())


def skill_demand_share(jobs: DataFrame, skills=SKILL_NAMES, keys=()) -> DataFrame:
    """Per key group and skill: demand and its percentage of the group's rows."""
    aggs = [flag_count(FLAG_OF[s]).alias(FLAG_OF[s]) for s in skills] + [F.count(F.lit(1)).alias("_n")]
    totals = jobs.groupBy(*keys).agg(*aggs)
    pairs = [(F.lit(s), F.col(FLAG_OF[s]), percentage(F.col(FLAG_OF[s]), F.col("_n"))) for s in skills]
    return unpivot_rows(totals, pairs, ("skill", "demand", "pct"), keep=[F.col(k) for k in keys])


def senior_skill_demand(jobs: DataFrame) -> DataFrame:
    """All taxonomy skills among senior postings; shares are NULL when there are none."""
    senior = jobs.filter(F.col("experience_level") == "Senior")
    totals = senior.agg(*[flag_count(FLAG_OF[s]).alias(FLAG_OF[s]) for s in SKILL_NAMES],
                        F.count(F.lit(1)).alias("_n"))
    pairs = [(F.lit(s), F.col(FLAG_OF[s]), percentage(F.col(FLAG_OF[s]), F.col("_n"))) for s in SKILL_NAMES]
    out = unpivot_rows(totals, pairs, ("skill", "demand", "pct"))
    return out.orderBy(F.col("demand").desc(), F.col("skill").asc())


def skill_demand_by_level(jobs: DataFrame) -> DataFrame:
    return skill_demand_share(jobs, SKILL_NAMES, keys=("experience_level",))


def level_distribution(jobs: DataFrame) -> DataFrame:
    levels = ("Entry", "Mid", "Senior")
    counts = jobs.agg(*[F.count_if(F.col("experience_level") == lv).alias(lv) for lv in levels])
    pairs = [(F.lit(i + 1), F.lit(lv), F.col(lv)) for i, lv in enumerate(levels)]
    return unpivot_rows(counts, pairs, ("level_order", "experience_level", "jobs"))


def skill_pair_counts(jobs: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    """Every pair of taxonomy skills: postings with both, and their mean salary, in one pass."""
    pairs = [(a, b) for i, a in enumerate(SKILL_NAMES) for b in SKILL_NAMES[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = (F.col(FLAG_OF[a]) == 1) & (F.col(FLAG_OF[b]) == 1)
        aggs.append(F.count_if(both).alias(f"n{k}"))
        aggs.append(exact_mean(F.when(both, salary(semantics))).alias(f"m{k}"))
    totals = jobs.agg(*aggs)
    rows = [(F.lit(a), F.lit(b), F.col(f"n{k}"), F.col(f"m{k}")) for k, (a, b) in enumerate(pairs)]
    return unpivot_rows(totals, rows, ("skill_a", "skill_b", "jobs", "avg_salary"))


# ----- salary means -------------------------------------------------------------------------------

def salary_by_skill(jobs: DataFrame, skills=SALARY_SKILLS, semantics: Semantics = DEFAULT,
                    digits: int | None = None) -> DataFrame:
    """Mean salary of the postings requiring each skill; a skill without postings keeps its row."""
    mean = exact_mean if digits is None else (lambda x: rounded_mean(x, digits))
    means = jobs.agg(*[mean(when_flag(FLAG_OF[s], salary(semantics))).alias(FLAG_OF[s]) for s in skills])
    return unpivot_rows(means, [(F.lit(s), F.col(FLAG_OF[s])) for s in skills], ("skill", "avg_salary"))


def salary_by_skill_rounded(jobs: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    return salary_by_skill(jobs, SALARY_SKILLS, semantics, digits=2)


def salary_by_advanced_score(jobs: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    return (jobs.groupBy("advanced_score").agg(exact_mean(salary(semantics)).alias("avg_salary"))
            .orderBy(F.col("advanced_score").desc()))


def avg_salary(jobs: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    return jobs.agg(rounded_mean(salary(semantics), 2).alias("avg_salary"))


def salary_by_level(jobs: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    return jobs.groupBy("experience_level").agg(rounded_mean(salary(semantics), 2).alias("avg_salary"))


def skill_group(sql: Column, python: Column) -> Column:
    return (F.when((sql == 1) & (python == 1), "SQL + Python").when(sql == 1, "SQL only")
            .when(python == 1, "Python only").otherwise("Other"))


def salary_by_skill_group(jobs: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    group = skill_group(F.col("sql"), F.col("python")).alias("skill_group")
    return jobs.groupBy(group).agg(exact_mean(salary(semantics)).alias("avg_salary"))


def salary_by_location_level(jobs: DataFrame) -> DataFrame:
    return jobs.groupBy("location_clean", "experience_level").agg(
        F.count(F.lit(1)).alias("jobs"), F.count("salary_lpa_min").alias("salaried"),
        exact_mean(F.col("salary_lpa_min")).alias("avg_salary"))


def layer_profile() -> Column:
    parts = [F.when(F.col(score) > 0, F.lit(name)) for score, name, _ in config.SCORES]
    return F.coalesce(F.nullif(F.concat_ws("+", *parts), F.lit("")), F.lit("none"))


def salary_by_layer_profile(jobs: DataFrame) -> DataFrame:
    return jobs.groupBy(layer_profile().alias("profile")).agg(
        F.count(F.lit(1)).alias("jobs"), F.count("salary_lpa_min").alias("salaried"),
        exact_mean(F.col("salary_lpa_min")).alias("avg_salary"))


def salary_by_each_skill(jobs: DataFrame) -> DataFrame:
    """Per taxonomy skill: postings, salaried postings, mean and exact median salary."""
    aggs = []
    for s in SKILL_NAMES:
        f = FLAG_OF[s]
        sal = when_flag(f, F.col("salary_lpa_min"))
        aggs += [flag_count(f).alias(f"{f}_n"), F.count(sal).alias(f"{f}_s"),
                 exact_mean(sal).alias(f"{f}_m"), F.median(sal).cast("double").alias(f"{f}_med")]
    totals = jobs.agg(*aggs)
    rows = [(F.lit(s), F.col(f"{FLAG_OF[s]}_n"), F.col(f"{FLAG_OF[s]}_s"), F.col(f"{FLAG_OF[s]}_m"),
             F.col(f"{FLAG_OF[s]}_med")) for s in SKILL_NAMES]
    return unpivot_rows(totals, rows, ("skill", "jobs", "salaried", "avg_salary", "median_salary"))


def dashboard_kpis(jobs: DataFrame) -> DataFrame:
    return jobs.agg(F.count(F.lit(1)).alias("job_count"),
                    F.median("salary_lpa_min").cast("double").alias("median_salary"))


def top_companies(jobs: DataFrame, k: int = 20) -> DataFrame:
    """Companies ranked by postings, keeping every company whose rank is at most k.

    The k-th largest count is found with a distributed top-k (no single-partition window over all
    companies); only the survivors, at most k plus ties, are ranked by a window.
    """
    key = F.nullif(strip(F.col("company")), F.lit(""))
    per_company = (jobs.select(key.alias("company"), "salary_lpa_min").filter(F.col("company").isNotNull())
                   .groupBy("company").agg(F.count(F.lit(1)).alias("postings"),
                                           F.count("salary_lpa_min").alias("salaried"),
                                           exact_mean(F.col("salary_lpa_min")).alias("avg_salary")))
    # One row per company, far smaller than the postings: checkpointed so that the threshold and
    # the ranks below read it instead of aggregating the postings again.
    checkpoint_root(jobs.sparkSession)
    per_company = per_company.checkpoint()
    threshold = per_company.select("postings").orderBy(F.col("postings").desc()).limit(k) \
        .agg(F.min("postings")).scalar()
    survivors = per_company.filter(F.col("postings") >= threshold)
    # Survivors hold at most k distinct counts, so the rank of each count is a tiny window.
    levels = survivors.groupBy("postings").agg(F.count(F.lit(1)).alias("_keys"))
    above = F.sum("_keys").over(Window.orderBy(F.col("postings").desc())
                                .rowsBetween(Window.unboundedPreceding, -1))
    ranks = levels.select("postings", (F.coalesce(above, F.lit(0)) + 1).cast("int").alias("rank"))
    return survivors.join(F.broadcast(ranks), "postings").select(
        "company", "postings", "rank", "salaried", "avg_salary")


def skill_token_counts(jobs: DataFrame) -> DataFrame:
    """Postings per cleaned skill token, for every token (skill lists are already distinct)."""
    n = jobs.select(F.count(F.lit(1))).scalar()
    counts = jobs.select(F.explode("skill_list").alias("skill")).groupBy("skill").agg(
        F.count(F.lit(1)).alias("postings"))
    return counts.withColumn("share", (F.col("postings") / n).cast("double"))


def top_skill_tokens(jobs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Every skill token whose share of postings is at least `min_share`, most frequent first.

    Counting is a partial aggregate per token, so neither the token vocabulary nor the rows pass
    through one task; counts are exact, which satisfies any error budget of an approximate
    heavy-hitters report.
    """
    counts = skill_token_counts(jobs)
    return (counts.filter(F.col("share") >= min_share).orderBy(F.col("postings").desc(), F.col("skill"))
            .select("skill", F.col("postings").alias("approx_postings")))


def salary_quantiles_by_level(jobs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per level with rank error about n / accuracy."""
    sal = F.col("salary_lpa_min").cast("double")
    q = F.percentile_approx(sal, [0.1, 0.5, 0.9], accuracy)
    return (jobs.filter(F.col("salary_lpa_min").isNotNull()).groupBy("experience_level")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("experience_level", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


# ----- views --------------------------------------------------------------------------------------

ANALYTICS_COLUMNS = ("experience_level", "salary_lpa_min", "sql", "python", "excel", "power_bi", "tableau",
                     "machine_learning", "statistics", "aws", "azure", "data_visualization",
                     "core_tools_score", "bi_tools_score", "advanced_score", "cloud_score")


def job_analytics(jobs: DataFrame) -> DataFrame:
    return jobs.select(*ANALYTICS_COLUMNS)


def skill_salary(jobs: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    return salary_by_skill(jobs, ("SQL", "Python", "Power BI", "Tableau"), semantics)


def register_views(jobs: DataFrame, semantics: Semantics = DEFAULT) -> None:
    """Registers job_analytics and skill_salary as temporary views of the session."""
    job_analytics(jobs).createOrReplaceTempView("job_analytics")
    skill_salary(jobs, semantics).createOrReplaceTempView("skill_salary")


def company_name_key(company: Column) -> Column:
    """Case- and space-insensitive company key: lower-cased, white-space runs as one space, stripped."""
    return strip(collapse_ws(F.lower(company)))
