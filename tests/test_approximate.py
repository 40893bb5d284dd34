"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from hirescope.operators import listings as L
from hirescope.operators import reports
from hirescope.plans.warehouse import jobs
from hirescope.session import table


def test_distinct_postings_within_five_percent(spark, data_root):
    rows = L.listings(table(spark, f"{data_root}/sf0.1", "listing_pages"))
    exact = {r.city: r.n for r in rows.groupBy("city").agg(F.count_distinct("job_url").alias("n")).collect()}
    approx = {r.city: r.approx_postings for r in L.distinct_postings_by_city(rows).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_quantiles_within_rank_error(spark, data_root):
    j = jobs(spark, f"{data_root}/sf0.1")
    got = {r.experience_level: r for r in reports.salary_quantiles_by_level(j).collect()}
    values = {}
    for r in j.filter(F.col("salary_lpa_min").isNotNull()).select("experience_level", "salary_lpa_min").collect():
        values.setdefault(r.experience_level, []).append(float(r.salary_lpa_min))
    assert got.keys() == values.keys()
    for level, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[level].n == n
        for q, v in ((0.1, got[level].p10), (0.5, got[level].p50), (0.9, got[level].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_top_tokens_bounds(spark, data_root):
    j = jobs(spark, f"{data_root}/sf0.1")
    n = j.count()
    exact = {r.skill: r.postings for r in reports.skill_token_counts(j).collect()}
    got = {r.skill: r.approx_postings for r in reports.top_skill_tokens(j).collect()}
    assert all(abs(got[s] - exact[s]) <= 0.005 * n for s in got)
    assert all(s in got for s, c in exact.items() if c > 0.02 * n)
    assert all(exact[s] >= 0.01 * n for s in got)


def test_every_frequent_token_is_reported(spark):
    skills = [f"skill{i}" for i in range(80)]
    rows = spark.createDataFrame([(skills,), (skills[:70],)], "skill_list array<string>")
    assert {r.skill for r in reports.top_skill_tokens(rows).collect()} == set(skills)
