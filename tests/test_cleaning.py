"""Golden cases for the cleaning rules, under default and reference semantics."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hirescope.config import DEFAULT, Semantics
from hirescope.operators import cleaning as C

REF = Semantics.reference()


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_location_rules_in_order(spark):
    values = ["Hyderabad", "Bangalore Rural", "BENGALURU", "Mumbai, Hyderabad", "Navi Mumbai", "Mumbai, Chennai",
              "Pune", "Secunderabad", None]
    assert one_column(spark, values, C.location_clean) == [
        "Hyderabad", "Bengaluru", "Bengaluru", "Hyderabad", "Mumbai", "Chennai", "Other", "Other", None]


@pytest.mark.parametrize("semantics, missing", [(DEFAULT, "Unknown"), (REF, "Senior")])
def test_experience(spark, semantics, missing):
    values = ["0-2 years", "2 - 5 years", "3-6 Yrs", "5+ years", "6-10 years", "12-15 years", "0.5-1 years",
              "1 year", "Up to 4 years", "Fresher", None]
    mins = one_column(spark, values, C.experience_min)
    assert mins == [0, 2, 3, 5, 6, 12, 0, 1, 4, None, None]
    levels = one_column(spark, values, lambda c: C.experience_level(C.experience_min(c), semantics))
    assert levels == ["Entry", "Entry", "Mid", "Mid", "Senior", "Senior", "Entry", "Entry", "Mid", missing, missing]


SALARIES = ["6-9 Lacs P.A.", "₹ 12 LPA", "4 – 7 Lakhs", "1 Lac", "45-60 Lacs", "3.5-6 Lacs", "2.25-3.75 Lacs",
            "7.5 LPA", "50,000-3 Lacs", "10 to 15 LPA", "2-5 years\n8-11 Lacs", "2-5 years 8 lakhs",
            "2-5 years 9 LPA", "Not Disclosed", "5 LPA\nnot disclosed", "₹ 6,00,000", None]


@pytest.mark.parametrize("semantics, expected", [
    (DEFAULT, [6, 12, 4, 1, 45, 3.5, 2.25, 7.5, 0, 15, 8, None, 9, None, None, None, None]),
    (REF, [6, 12, 4, 1, 45, 5, 75, 5, 0, 15, 8, None, 9, None, None, None, None]),
])
def test_salary(spark, semantics, expected):
    got = one_column(spark, SALARIES, lambda c: C.salary_lpa_min(c, semantics))
    assert got == [None if e is None else Decimal(str(e)).quantize(Decimal("0.01")) for e in expected]


SKILLS = [
    ("SQL, Python, sql", "python, sql", {"sql", "python"}, 0),
    ("Data Analyst\nAnalytics, BI", "data analysis, power bi", {"power_bi", "data_analysis"}, 1),
    ("MySQL, Excellent Communication, Labour Laws", "excellent communication, labour laws, mysql",
     {"sql", "excel", "aws"}, 0),
    ("R, AWS S3, Code Review, 1259 Reviews, Employer Home", None, set(), 0),
    ("Business Analytics, PowerBI, GCP", "business analytics, gcp, powerbi", set(), 1),
    ("MIS Reporting,, Tableau, Azure, Statistics, Machine Learning",
     "azure, machine learning, mis reporting, statistics, tableau",
     {"tableau", "machine_learning", "statistics", "azure", "data_visualization"}, 0),
    (None, None, set(), 0),
]


def test_skills_flags_and_scores(spark):
    rows = [(f"u{i}", 1, None, None, None, None, None, None, None, None, None, s[0]) for i, s in enumerate(SKILLS)]
    schema = ("job_url string, run_id long, scraped_at timestamp, job_title string, company string, location string, "
              "experience string, salary string, posted_time string, applicants string, job_description string, "
              "key_skills string")
    out = {r.job_url: r for r in C.clean_postings(spark.createDataFrame(rows, schema)).collect()}
    flags = ("sql", "python", "excel", "power_bi", "tableau", "machine_learning", "statistics", "aws", "azure",
             "data_visualization", "data_analysis")
    for i, (_, key_skills, on, role) in enumerate(SKILLS):
        r = out[f"u{i}"]
        assert r.key_skills == key_skills
        assert {f for f in flags if r[f] == 1} == on
        assert r.is_data_role == role
        assert r.core_tools_score == r.sql + r.python + r.excel
        assert r.skill_list == sorted(set(r.skill_list))


def test_cleaning_is_a_projection(spark, data_root):
    from hirescope.session import table
    records = table(spark, f"{data_root}/sf0.001", "posting_records")
    plan = C.clean_postings(records)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_canonical_skills_round_trip(spark, data_root):
    """Cleaning the rewritten key_skills again gives the same skill list."""
    from hirescope.plans.warehouse import jobs
    j = jobs(spark, f"{data_root}/sf0.01")
    again = j.select("skill_list", C.skill_list(F.col("key_skills")).alias("again"))
    assert again.filter(F.col("skill_list") != F.col("again")).count() == 0


def test_one_row_per_posting_latest_wins(spark):
    schema = "run_id long, scraped_at timestamp, job_url string, " + ", ".join(
        f"{c} string" for c in ("job_title", "company", "location", "experience", "salary", "posted_time",
                                "applicants", "job_description", "key_skills"))
    import datetime as dt
    t = dt.datetime(2026, 1, 5)
    rows = [(1, t, "a", "old", *[None] * 8), (2, t + dt.timedelta(days=1), "a", "new", *[None] * 8),
            (2, t + dt.timedelta(days=1), "a", "new", *[None] * 8), (3, t, "b", "NA", *[None] * 8)]
    out = {r.job_url: r for r in C.build_jobs(spark.createDataFrame(rows, schema)).collect()}
    assert len(out) == 2 and out["a"].job_title == "new" and out["b"].job_title is None
