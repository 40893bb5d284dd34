"""The report book: the figures of all reports over one state of the jobs table, as one long table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.operators import profiling, reports

# Each report with the column that names its rows, if it has more than one.
REPORTS = {
    "total_jobs": (reports.total_jobs, None),
    "jobs_by_level": (reports.jobs_by_level, "experience_level"),
    "skill_demand_wide": (reports.skill_demand_wide, None),
    "salary_by_skill": (reports.salary_by_skill, "skill"),
    "core_score_counts": (reports.core_score_counts, "core_tools_score"),
    "salary_by_advanced_score": (reports.salary_by_advanced_score, "advanced_score"),
    "skill_salary_view": (reports.skill_salary, "skill"),
    "avg_salary": (reports.avg_salary, None),
    "core_demand_pct": (reports.core_demand_pct, None),
    "skill_demand_ranked": (reports.skill_demand_ranked, "skill"),
    "salary_by_level": (reports.salary_by_level, "experience_level"),
    "salary_by_skill_rounded": (reports.salary_by_skill_rounded, "skill"),
    "ml_cloud_demand": (reports.ml_cloud_demand, None),
    "combo_score_counts": (reports.combo_score_counts, "combo_score"),
    "salary_by_skill_group": (reports.salary_by_skill_group, "skill_group"),
    "dashboard_kpis": (reports.dashboard_kpis, None),
    "senior_skill_demand": (reports.senior_skill_demand, "skill"),
    "null_profile": (profiling.null_profile, "column_name"),
    "location_counts": (reports.location_counts, "location_clean"),
    "level_distribution": (reports.level_distribution, "level_order"),
    "salary_histogram": (profiling.salary_histogram, "bin"),
    "skill_demand_pct": (reports.skill_demand_pct, "skill"),
    "salary_box_by_core": (lambda jobs: profiling.salary_box(jobs, "core_tools_score"), "core_tools_score"),
    "salary_box_by_advanced": (lambda jobs: profiling.salary_box(jobs, "advanced_score"), "advanced_score"),
    "bi_demand": (reports.bi_demand, "skill"),
}


def figures(report: DataFrame, name: str, key: str | None) -> DataFrame:
    """One row (report, item, measure, value) per row and numeric column of a report outside its key."""
    measures = [f.name for f in report.schema.fields if isinstance(f.dataType, T.NumericType) and f.name != key]
    item = F.col(key).cast("string") if key else F.lit("")
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return report.select(F.lit(name).alias("report"), item.alias("item"), F.inline(rows))


def report_book(jobs: DataFrame) -> DataFrame:
    """The figures of every report over `jobs`, which should be a written table: each report reads its columns of it."""
    return reduce(DataFrame.union, [figures(build(jobs), name, key) for name, (build, key) in REPORTS.items()])
