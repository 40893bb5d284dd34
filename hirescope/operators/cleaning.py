"""Cleaning and the skill model: scraped posting fields to the columns of the jobs table.

Every function here is a projection (Column -> Column or DataFrame -> DataFrame): no shuffle and no
Python evaluation, so the whole step runs inside the JVM next to the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope import config
from hirescope.config import DEFAULT, Semantics
from hirescope.functions.text import contains_any, na_to_null, strip
from hirescope.schemas import DETAIL_TEXT_COLUMNS, JOBS_COLUMNS


def location_clean(location: Column) -> Column:
    """Hyderabad, Bengaluru, Chennai or Mumbai by the first rule whose word the lower-cased text
    contains, else Other; NULL stays NULL."""
    low = F.lower(location)
    expr = None
    for label, words in config.LOCATION_RULES:
        cond = contains_any(low, words)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(location.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise("Other"))


def experience_min(experience: Column) -> Column:
    """The first run of digits, as an integer; NULL without one."""
    return F.nullif(F.regexp_extract(experience, r"(?U)(\d+)", 1), F.lit("")).try_cast("int")


def experience_level(exp_min: Column, semantics: Semantics = DEFAULT) -> Column:
    """Entry up to 2 years, Mid up to 5, else Senior; no number gives the configured level."""
    return (F.when(exp_min.isNull(), F.lit(semantics.missing_experience))
            .when(exp_min <= 2, "Entry").when(exp_min <= 5, "Mid").otherwise("Senior"))


def salary_lpa_min(salary: Column, semantics: Semantics = DEFAULT) -> Column:
    """Minimum salary in lakhs per annum.

    NULL if 'not disclosed' occurs anywhere. Otherwise the first line that has an amount with a
    lakh marker, skipping lines that mention years without such a marker, gives the first number.
    """
    pattern = config.SALARY_LPA_DECIMAL if semantics.decimal_salary else config.SALARY_LPA_WHOLE
    low = F.lower(salary)
    lines = F.split(low, "\n")
    usable = F.filter(
        lines,
        lambda p: ~(p.contains("years") & ~p.contains("lacs") & ~p.contains("lpa")) & p.rlike(pattern),
    )
    first = F.get(usable, 0)
    value = F.nullif(F.regexp_extract(first, pattern, 1), F.lit("")).try_cast("decimal(12,2)")
    return F.when(low.contains("not disclosed"), F.lit(None).cast("decimal(12,2)")).otherwise(value)


def _alias(token: Column) -> Column:
    expr = None
    for raw, canonical in config.SKILL_ALIASES.items():
        expr = F.when(token == raw, canonical) if expr is None else expr.when(token == raw, canonical)
    return expr.otherwise(token)


def skill_list(key_skills: Column) -> Column:
    """Lower-cased skill tokens split on commas and newlines, stripped, junk and digit tokens
    dropped, aliases applied, distinct and sorted; never NULL."""
    tokens = F.transform(F.split(F.lower(key_skills), r"[,\n]+"), strip)
    tokens = F.filter(
        tokens,
        lambda t: (t != "") & ~t.rlike(r"(?U)\d") & ~t.contains("review")
        & ~contains_any(t, config.SKILL_JUNK_PHRASES),
    )
    tokens = F.filter(F.transform(tokens, _alias), lambda t: F.length(t) >= 2)
    return F.coalesce(F.array_sort(F.array_distinct(tokens)), F.array().cast("array<string>"))


def canonical_skills(skills: Column) -> Column:
    """The sorted skill list joined by ', '; NULL when it is empty."""
    return F.nullif(F.array_join(skills, ", "), F.lit(""))


def skill_flag(skills: Column, keywords, exact: bool = False) -> Column:
    """1 if any skill contains one of the keywords (or, exact, the list holds the keyword)."""
    if exact:
        return reduce(lambda a, b: a | b, [F.array_contains(skills, k) for k in keywords]).cast("int")
    return F.exists(skills, lambda s: contains_any(s, keywords)).cast("int")


def data_role_flag(skills: Column) -> Column:
    return F.exists(skills, lambda s: contains_any(s, config.DATA_ROLE_TERMS)).cast("int")


def clean_postings(records: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    """Adds the jobs columns to scraped records (one output row per input row).

    The input has the nine text fields plus any key columns; missing-value tokens become NULL.
    """
    text = {c: na_to_null(F.col(c)) for c in DETAIL_TEXT_COLUMNS}
    df = records.withColumns(text)
    skills = skill_list(F.col("key_skills"))
    df = df.withColumns({"skill_list": skills})
    exp_min = experience_min(F.col("experience"))
    derived = {
        "key_skills": canonical_skills(F.col("skill_list")),
        "location_clean": location_clean(F.col("location")),
        "experience_min": exp_min,
        "experience_level": experience_level(exp_min, semantics),
        "salary_lpa_min": salary_lpa_min(F.col("salary"), semantics),
        "is_data_role": data_role_flag(F.col("skill_list")),
    }
    for _, column, keywords, exact in config.TAXONOMY:
        derived[column] = skill_flag(F.col("skill_list"), keywords, exact)
    df = df.withColumns(derived)
    scores = {
        score: reduce(lambda a, b: a + b, [F.col(f) for f in flags]) for score, _, flags in config.SCORES
    }
    return df.withColumns(scores)


def latest_per_posting(records: DataFrame, order=("scraped_at", "run_id"), keys=("job_url",)) -> DataFrame:
    """One row per key (job_url): the record with the greatest (scraped_at, run_id).

    A row_number filter lets Spark cut each partition to its local winners before the shuffle
    (a window group limit), so repeats of a posting cost little network.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return records.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def build_jobs(records: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    """Posting records to the jobs table: the latest record of each posting, cleaned."""
    latest = latest_per_posting(records.select("job_url", "run_id", "scraped_at", *DETAIL_TEXT_COLUMNS))
    return clean_postings(latest, semantics).select(*JOBS_COLUMNS)
