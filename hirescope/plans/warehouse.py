"""Jobs over the scraped posting records: the jobs table, its reports, views and profiles.

Every function takes a Spark session and the folder holding the source tables and returns a
DataFrame. The jobs table is derived lazily from posting_records, so each report's plan starts at
the Parquet scan and Catalyst prunes it to the columns the report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.config import DEFAULT, Semantics
from hirescope.operators import book, profiling, reports
from hirescope.operators.cleaning import build_jobs
from hirescope.session import table
from hirescope.sources import warehouse

# The reference's numbers: missing experience is Senior, decimal salaries are truncated and an
# undisclosed salary counts as 0 in means.
REFERENCE = Semantics.reference()
# Only the two table-level switches (salary pattern untouched) and 0 for undisclosed salary.
LEVEL_AND_ZERO = Semantics(missing_experience="Senior", decimal_salary=True, undisclosed_salary_as_zero=True)


def jobs(spark: SparkSession, source_dir: str, semantics: Semantics = DEFAULT) -> DataFrame:
    """The cleaned jobs table: one current row per posting."""
    return build_jobs(table(spark, source_dir, "posting_records"), semantics)


def jobs_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the jobs table and writes it to catalog table `jobs` as a full refresh."""
    return warehouse.load_table(jobs(spark, source_dir), "jobs")


def jobs_build_reference(spark: SparkSession, source_dir: str) -> DataFrame:
    """The jobs table with the reference's salary pattern and missing-experience level."""
    return jobs(spark, source_dir, REFERENCE)


def jobs_table_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drops and recreates catalog table `jobs` with every current posting, then reads it back."""
    return warehouse.load_table(jobs(spark, source_dir), "jobs")


def jobs_text_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.text_staging(jobs(spark, source_dir))


def total_jobs(spark, source_dir):
    return reports.total_jobs(jobs(spark, source_dir))


def jobs_by_level(spark, source_dir):
    return reports.jobs_by_level(jobs(spark, source_dir))


def skill_demand_wide(spark, source_dir):
    return reports.skill_demand_wide(jobs(spark, source_dir))


def salary_by_skill(spark, source_dir):
    return reports.salary_by_skill(jobs(spark, source_dir))


def core_score_counts(spark, source_dir):
    return reports.core_score_counts(jobs(spark, source_dir))


def salary_by_advanced_score(spark, source_dir):
    return reports.salary_by_advanced_score(jobs(spark, source_dir))


def job_analytics_view(spark, source_dir):
    """Registers the job_analytics and skill_salary views and returns job_analytics."""
    reports.register_views(jobs(spark, source_dir))
    return spark.table("job_analytics")


def skill_salary_view(spark, source_dir):
    reports.register_views(jobs(spark, source_dir))
    return spark.table("skill_salary")


def avg_salary(spark, source_dir):
    return reports.avg_salary(jobs(spark, source_dir))


def core_demand_pct(spark, source_dir):
    return reports.core_demand_pct(jobs(spark, source_dir))


def skill_demand_ranked(spark, source_dir):
    return reports.skill_demand_ranked(jobs(spark, source_dir))


def salary_by_level(spark, source_dir):
    return reports.salary_by_level(jobs(spark, source_dir))


def salary_by_skill_rounded(spark, source_dir):
    return reports.salary_by_skill_rounded(jobs(spark, source_dir))


def ml_cloud_demand(spark, source_dir):
    return reports.ml_cloud_demand(jobs(spark, source_dir))


def combo_score_counts(spark, source_dir):
    return reports.combo_score_counts(jobs(spark, source_dir))


def salary_by_skill_group(spark, source_dir):
    return reports.salary_by_skill_group(jobs(spark, source_dir))


def dashboard_kpis(spark, source_dir):
    return reports.dashboard_kpis(jobs(spark, source_dir))


def senior_skill_demand(spark, source_dir):
    return reports.senior_skill_demand(jobs(spark, source_dir))


def salary_by_level_reference(spark, source_dir):
    return reports.salary_by_level(jobs(spark, source_dir, LEVEL_AND_ZERO), LEVEL_AND_ZERO)


def salary_by_skill_group_reference(spark, source_dir):
    return reports.salary_by_skill_group(jobs(spark, source_dir, REFERENCE), REFERENCE)


def preview(spark, source_dir):
    return profiling.preview(jobs(spark, source_dir))


def null_profile(spark, source_dir):
    return profiling.null_profile(jobs(spark, source_dir))


def location_counts(spark, source_dir):
    return reports.location_counts(jobs(spark, source_dir))


def level_distribution(spark, source_dir):
    return reports.level_distribution(jobs(spark, source_dir))


def salary_histogram(spark, source_dir):
    return profiling.salary_histogram(jobs(spark, source_dir))


def skill_demand_pct(spark, source_dir):
    return reports.skill_demand_pct(jobs(spark, source_dir))


def salary_box_by_core(spark, source_dir):
    return profiling.salary_box(jobs(spark, source_dir), "core_tools_score")


def salary_box_by_advanced(spark, source_dir):
    return profiling.salary_box(jobs(spark, source_dir), "advanced_score")


def bi_demand(spark, source_dir):
    return reports.bi_demand(jobs(spark, source_dir))


def salary_by_location_level(spark, source_dir):
    return reports.salary_by_location_level(jobs(spark, source_dir))


def skill_demand_by_level(spark, source_dir):
    return reports.skill_demand_by_level(jobs(spark, source_dir))


def skill_token_counts(spark, source_dir):
    return reports.skill_token_counts(jobs(spark, source_dir))


def skill_pair_counts(spark, source_dir):
    return reports.skill_pair_counts(jobs(spark, source_dir))


def salary_by_each_skill(spark, source_dir):
    return reports.salary_by_each_skill(jobs(spark, source_dir))


def top_companies(spark, source_dir):
    return reports.top_companies(jobs(spark, source_dir))


def salary_by_layer_profile(spark, source_dir):
    return reports.salary_by_layer_profile(jobs(spark, source_dir))


def approx_salary_quantiles_by_level(spark, source_dir):
    return reports.salary_quantiles_by_level(jobs(spark, source_dir))


def approx_top_skill_tokens(spark, source_dir):
    return reports.top_skill_tokens(jobs(spark, source_dir))


def report_book(spark, source_dir):
    """Cleans the postings once into table `jobs`, registers both views over it and returns the figures of all reports."""
    current = warehouse.load_table(jobs(spark, source_dir), "jobs")
    reports.register_views(current)
    return book.report_book(current)


def view_jobs_by_level(spark, source_dir):
    """Postings per level read through the registered job_analytics view."""
    reports.register_views(jobs(spark, source_dir))
    return reports.jobs_by_level(spark.table("job_analytics"))


def view_core_score_counts(spark, source_dir):
    """Postings per core-tools score through the job_analytics view, counted as job_count."""
    reports.register_views(jobs(spark, source_dir))
    return reports.core_score_counts(spark.table("job_analytics"), count_name="job_count")


def top_skills(spark, source_dir):
    """Postings requiring each of the five core tools, largest first (the notebook's bar chart)."""
    return reports.skill_demand_ranked(jobs(spark, source_dir))


def core_score_distribution(spark, source_dir):
    """Postings per observed core-tools score, ascending (the notebook's count plot)."""
    return reports.core_score_counts(jobs(spark, source_dir)).orderBy("core_tools_score")
