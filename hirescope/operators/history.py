"""Operators over every scraped record, not only the current one: posting lifecycles, run
summaries, salary changes, monthly demand, per-run missing values and company spellings.

Keys with many records (one large run, one staffing firm) are handled by partial aggregation:
Spark combines map-side before the shuffle, so a hot key never ships its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope import config
from hirescope.config import FLAG_OF, SKILL_NAMES
from hirescope.functions.text import na_to_null, strip
from hirescope.operators.aggregates import percentage, unpivot_rows
from hirescope.operators.cleaning import skill_flag, skill_list
from hirescope.operators.reports import company_name_key
from hirescope.schemas import DETAIL_TEXT_COLUMNS


def salary_text(salary: Column) -> Column:
    """Salary as advertised: NA tokens are NULL, surrounding white space stripped."""
    return strip(na_to_null(salary))


def posting_lifecycle(records: DataFrame) -> DataFrame:
    """Per posting: when it was seen, in how many runs and records, and how many salary texts it had."""
    # Two distinct counts would send every record through the shuffle twice; a posting's few values are a set instead.
    distinct = lambda c: F.size(F.collect_set(c)).cast("long")
    return records.groupBy("job_url").agg(
        F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"),
        distinct(F.col("run_id")).alias("runs_seen"), F.count(F.lit(1)).alias("records"),
        distinct(salary_text(F.col("salary"))).alias("salary_texts"),
    ).withColumn("salary_changed", F.col("salary_texts") > 1)


def run_summary(records: DataFrame) -> DataFrame:
    """Per run: time span, records, distinct postings and postings first seen in that run.

    The records are read once and reduced to one row per run and posting; a large run only meets partial aggregates.
    """
    pre = records.groupBy("run_id", "job_url").agg(
        F.min("scraped_at").alias("first"), F.max("scraped_at").alias("last"), F.count(F.lit(1)).alias("n"))
    earliest = F.min(F.struct("first", "run_id")).over(Window.partitionBy("job_url"))
    return pre.withColumn("new", earliest["run_id"].eqNullSafe(F.col("run_id"))).groupBy("run_id").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
        F.sum("n").cast("long").alias("records"), F.count(F.lit(1)).alias("postings"),
        F.count_if("new").alias("new_postings"))


def salary_changes(records: DataFrame) -> DataFrame:
    """Every record whose salary text differs from the posting's previous record."""
    # Rows that agree in (job_url, run_id) are copies, so this keeps one of each.
    distinct = records.select("job_url", "run_id", "scraped_at", salary_text(F.col("salary")).alias("s")) \
        .dropDuplicates(["job_url", "run_id"])
    w = Window.partitionBy("job_url").orderBy("scraped_at", "run_id")
    with_prev = distinct.select("job_url", "run_id", "scraped_at", F.lag("s").over(w).alias("old_salary"),
                                F.col("s").alias("new_salary"), F.row_number().over(w).alias("_i"))
    return (with_prev.filter((F.col("_i") > 1) & ~F.col("old_salary").eqNullSafe(F.col("new_salary")))
            .drop("_i"))


def utc_month(ts: Column, session_tz: str) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the session time zone."""
    return F.trunc(F.to_date(F.to_utc_timestamp(ts, session_tz)), "month")


def monthly_skill_demand(records: DataFrame, session_tz: str = "UTC") -> DataFrame:
    """Per month and taxonomy skill: postings seen, postings requiring the skill, and the share."""
    flags = {FLAG_OF[s]: skill_flag(F.col("skills"), kw, exact) for s, _, kw, exact in config.TAXONOMY}
    listed = records.select("scraped_at", "job_url", skill_list(na_to_null(F.col("key_skills"))).alias("skills"))
    per_record = listed.select(utc_month(F.col("scraped_at"), session_tz).alias("month"), "job_url",
                                *[v.alias(k) for k, v in flags.items()])
    per_posting = per_record.groupBy("month", "job_url").agg(*[F.max(k).alias(k) for k in flags])
    per_month = per_posting.groupBy("month").agg(
        F.count(F.lit(1)).alias("postings"), *[F.sum(k).cast("long").alias(k) for k in flags])
    rows = [(F.lit(s), F.col("postings"), F.col(FLAG_OF[s]), percentage(F.col(FLAG_OF[s]), F.col("postings")))
            for s in SKILL_NAMES]
    return unpivot_rows(per_month, rows, ("skill", "postings", "demand", "pct"), keep=[F.col("month")])


def run_null_profile(records: DataFrame) -> DataFrame:
    """Per run and scraped field: rows, missing values (NULL or an NA token) and their fraction."""
    missing = {c: F.sum((F.col(c).isNull() | F.col(c).isin(*config.NA_TOKENS)).cast("int")).cast("long")
               for c in DETAIL_TEXT_COLUMNS}
    per_run = records.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"),
                                            *[v.alias(k) for k, v in missing.items()])
    rows = [(F.lit(c), F.col("rows"), F.col(c), (F.col(c) / F.col("rows")).cast("double"))
            for c in DETAIL_TEXT_COLUMNS]
    return unpivot_rows(per_run, rows, ("column_name", "rows", "missing", "missing_fraction"),
                        keep=[F.col("run_id")])


def company_name_variants(records: DataFrame) -> DataFrame:
    """Company spellings that differ only in case or white space, grouped by their common key."""
    company = na_to_null(F.col("company"))
    spellings = (records.select(company.alias("company")).filter(F.col("company").isNotNull())
                 .groupBy(company_name_key(F.col("company")).alias("name_key"), "company")
                 .agg(F.count(F.lit(1)).alias("n")))
    top = F.min(F.struct((-F.col("n")).alias("neg"), F.col("company").alias("company")))
    return (spellings.groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("records"), top.alias("_top"))
            .filter(F.col("variants") >= 2)
            .select("name_key", "variants", F.col("records").cast("long"),
                    F.col("_top.company").alias("top_spelling")))
