"""Jobs over the full history of scraped records, and the description-text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators import descriptions, history
from hirescope.plans.warehouse import jobs
from hirescope.session import table


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "posting_records")


def posting_lifecycle(spark, source_dir):
    return history.posting_lifecycle(_records(spark, source_dir))


def run_summary(spark, source_dir):
    return history.run_summary(_records(spark, source_dir))


def salary_changes(spark, source_dir):
    return history.salary_changes(_records(spark, source_dir))


def monthly_skill_demand(spark, source_dir):
    tz = spark.conf.get("spark.sql.session.timeZone")
    return history.monthly_skill_demand(_records(spark, source_dir), tz)


def run_null_profile(spark, source_dir):
    return history.run_null_profile(_records(spark, source_dir))


def company_name_variants(spark, source_dir):
    return history.company_name_variants(_records(spark, source_dir))


def description_clean(spark, source_dir):
    return jobs(spark, source_dir).select(
        "job_url", descriptions.clean_description(F.col("job_description")).alias("description"))


def valid_description(spark, source_dir):
    return jobs(spark, source_dir).select(
        "job_url", descriptions.is_valid_description(F.col("job_description")).alias("is_valid"))
