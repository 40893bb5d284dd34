"""Golden cases for the reports on five hand-made postings, and properties of the profiles."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hirescope.config import FLAG_COLUMNS, SCORES, Semantics
from hirescope.operators import profiling, reports
from hirescope.schemas import JOBS

ZERO = Semantics(undisclosed_salary_as_zero=True)


@pytest.fixture
def five(spark):
    cases = [("Entry", 4, 1, 0), ("Entry", None, 1, 1), ("Mid", 10, 1, 1), ("Senior", 20, 0, 1), ("Mid", None, 0, 0)]
    rows = []
    for i, (level, sal, sql, py) in enumerate(cases):
        row = {f.name: None for f in JOBS.fields}
        row.update({"job_url": f"u{i}", "experience_level": level, "skill_list": [],
                    "salary_lpa_min": None if sal is None else Decimal(sal)})
        for f in FLAG_COLUMNS:
            row[f] = 0
        row["sql"], row["python"], row["is_data_role"] = sql, py, 0
        for score, _, flags in SCORES:
            row[score] = sum(row[f] for f in flags)
        rows.append(row)
    return spark.createDataFrame(rows, JOBS)


def test_avg_salary(five):
    assert reports.avg_salary(five).first()[0] == 11.33
    assert reports.avg_salary(five, ZERO).first()[0] == 6.8


def test_core_demand_pct(five):
    assert tuple(reports.core_demand_pct(five).first()) == (60.0, 60.0, 0.0)


def test_salary_by_level(five):
    assert dict(reports.salary_by_level(five).collect()) == {"Entry": 4.0, "Mid": 10.0, "Senior": 20.0}
    assert dict(reports.salary_by_level(five, ZERO).collect()) == {"Entry": 2.0, "Mid": 5.0, "Senior": 20.0}


def test_salary_by_skill_rounded(five):
    assert reports.salary_by_skill_rounded(five).collect() == [("SQL", 7.0), ("Python", 15.0), ("Power BI", None)]
    assert reports.salary_by_skill_rounded(five, ZERO).collect() == [("SQL", 4.67), ("Python", 10.0), ("Power BI", None)]


def test_combo_scores(five):
    assert [tuple(r) for r in reports.combo_score_counts(five).collect()] == [(2, 2), (1, 2), (0, 1)]


def test_skill_groups(five):
    assert dict(reports.salary_by_skill_group(five).collect()) == {
        "SQL + Python": 10.0, "SQL only": 4.0, "Python only": 20.0, "Other": None}
    assert dict(reports.salary_by_skill_group(five, ZERO).collect()) == {
        "SQL + Python": 5.0, "SQL only": 4.0, "Python only": 20.0, "Other": 0.0}


def test_dashboard_kpis(five):
    assert tuple(reports.dashboard_kpis(five).first()) == (5, 10.0)


def test_histogram_bins(five):
    rows = profiling.salary_histogram(five).collect()
    assert len(rows) == 20 and sum(r.jobs for r in rows) == 3
    assert {r.bin for r in rows if r.jobs} == {1, 8, 20}
    assert rows[0].bin_end - rows[0].bin_start == pytest.approx(0.8)


def test_histogram_constant_and_empty(five):
    const = five.withColumn("salary_lpa_min", F.when(F.col("salary_lpa_min").isNotNull(), F.lit(7).cast("decimal(12,2)")))
    rows = profiling.salary_histogram(const).collect()
    assert rows[0].bin_start == 6.5 and rows[-1].bin_end == 7.5 and sum(r.jobs for r in rows) == 3
    none = five.withColumn("salary_lpa_min", F.lit(None).cast("decimal(12,2)"))
    assert profiling.salary_histogram(none).count() == 0


def test_box_statistics(spark, five):
    sal = [1, 2, 4, 10, 75]
    df = five.withColumn("salary_lpa_min", F.element_at(F.array(*[F.lit(Decimal(s)) for s in sal]),
                                                         (F.substring("job_url", 2, 1).cast("int") + 1)))
    df = df.withColumn("core_tools_score", F.lit(0))
    r = profiling.salary_box(df, "core_tools_score").first()
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers) == (2.0, 4.0, 10.0, 1.0, 10.0, [75.0])


def test_empty_input_reports(spark):
    empty = spark.createDataFrame([], JOBS)
    assert reports.total_jobs(empty).first()[0] == 0
    assert tuple(reports.skill_demand_wide(empty).first()) == (0, 0, 0, 0, 0)
    assert tuple(reports.core_demand_pct(empty).first()) == (None, None, None)
    assert profiling.null_profile(empty).count() == 0
    assert [r.jobs for r in reports.level_distribution(empty).collect()] == [0, 0, 0]


def test_reports_do_not_depend_on_partitioning(spark, data_root):
    from hirescope.plans.warehouse import jobs
    j = jobs(spark, f"{data_root}/sf0.01")
    a = sorted(reports.skill_pair_counts(j).collect())
    b = sorted(reports.skill_pair_counts(j.repartition(3)).collect())
    assert a == b


def test_top_companies_keeps_ties(spark):
    rows = [(f"u{i}", c) for i, c in enumerate(["A"] * 3 + ["B"] * 2 + ["C"] * 2 + ["D"])]
    df = spark.createDataFrame(rows, "job_url string, company string").withColumn(
        "salary_lpa_min", F.lit(None).cast("decimal(12,2)"))
    got = {r.company: r.rank for r in reports.top_companies(df, k=2).collect()}
    assert got == {"A": 1, "B": 2, "C": 2}
