"""Near duplicates and repost chains against brute force; least squares against NumPy; run merging."""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from hirescope.operators import models, similarity
from hirescope.operators.cleaning import build_jobs
from hirescope.operators.runs import RunStore
from hirescope.session import checkpoint_root, table


def test_near_duplicates_against_brute_force(spark):
    base = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
    texts = {
        "a": " ".join(base), "b": " ".join(base),                       # identical
        "c": " ".join(base[:-1] + ["upsilon"]),                          # one word changed at the end
        "d": " ".join(reversed(base)), "e": "too short text", "f": None,
    }
    docs = spark.createDataFrame(list(texts.items()), "job_url string, t string").select(
        "job_url", similarity.shingles(F.col("t")).alias("sh"))
    got = {(r.job_url_a, r.job_url_b): r.jaccard for r in similarity.near_duplicate_pairs(docs, 0.7).collect()}

    def sh(t):
        w = t.split() if t else []
        return {" ".join(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else None
    want = {}
    for u, v in itertools.combinations(sorted(texts), 2):
        a, b = sh(texts[u]), sh(texts[v])
        if a and b and len(a & b) / len(a | b) >= 0.7:
            want[(u, v)] = len(a & b) / len(a | b)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_repost_chains_transitive(spark):
    rows = [("u1", "Acme", "Analyst", "Pune", "d1"), ("u2", "ACME ", "analyst", "Pune", "d2"),
            ("u3", "Other", "Lead", "Other", "d2"), ("u4", "Solo", "X", "Mumbai", None)]
    jobs = spark.createDataFrame(rows, "job_url string, company string, job_title string, location_clean string, d string")
    out = {r.job_url: (r.chain_id, r.chain_size) for r in similarity.repost_chains(jobs, F.col("d")).collect()}
    assert out == {"u1": ("u1", 3), "u2": ("u1", 3), "u3": ("u1", 3), "u4": ("u4", 1)}


def test_skill_premium_matches_numpy(spark, data_root):
    from hirescope.plans.warehouse import jobs
    j = jobs(spark, f"{data_root}/sf0.01")
    got = {r.term: r.coefficient for r in models.skill_premium(j).collect()}
    pdf = j.filter(F.col("salary_lpa_min").isNotNull()).toPandas()
    cols = ["sql", "python", "excel", "power_bi", "tableau", "machine_learning", "statistics", "aws", "azure",
            "data_visualization", "data_analysis"]
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in cols]
                        + [(pdf.experience_level == lv).to_numpy(float) for lv in ("Mid", "Senior", "Unknown")])
    y = pdf.salary_lpa_min.astype(float).to_numpy()
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.allclose([got[t] for t in models.TERMS], coef, atol=1e-6)


def test_salary_estimate_covers_every_posting(spark, data_root):
    from hirescope.plans.warehouse import jobs
    j = jobs(spark, f"{data_root}/sf0.01")
    est = models.salary_estimate(j)
    assert est.count() == j.count() and est.filter(F.col("predicted_salary").isNull()).count() == 0


def test_run_merge_is_order_independent_and_idempotent(spark, data_root):
    records = table(spark, f"{data_root}/sf0.01", "posting_records")
    runs = sorted(r.run_id for r in records.select("run_id").distinct().collect())
    store = RunStore(spark, tempfile.mkdtemp(prefix="runs-"))
    for run in reversed(runs):  # newest run first: late older runs must not win
        store.merge(records.filter(F.col("run_id") == run))
    store.merge(records.filter(F.col("run_id") == runs[-1]))  # merging again changes nothing
    expected = build_jobs(records)
    got = store.jobs()
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_long_chain_settles(spark):
    """A path of 40 postings, each linked only to the next, forms one chain."""
    n = 40
    edges = spark.createDataFrame([(f"p{i:02d}", f"k{i}") for i in range(n - 1)]
                                  + [(f"p{i + 1:02d}", f"k{i}") for i in range(n - 1)], "job_url string, key string")
    nodes = spark.createDataFrame([(f"p{i:02d}",) for i in range(n)], "job_url string")
    labels = {r.label for r in similarity.connected_components(nodes, edges).collect()}
    assert labels == {"p00"}


def test_premium_by_level_matches_numpy(spark, data_root):
    from hirescope.plans.warehouse import jobs
    j = jobs(spark, f"{data_root}/sf0.01")
    got = {(r.experience_level, r.term): r.coefficient for r in models.skill_premium_by_level(j).collect()}
    pdf = j.filter(F.col("salary_lpa_min").isNotNull()).toPandas()
    cols = ["sql", "python", "excel", "power_bi", "tableau", "machine_learning", "statistics", "aws", "azure",
            "data_visualization", "data_analysis"]
    for level, part in pdf.groupby("experience_level"):
        x = np.column_stack([np.ones(len(part))] + [part[c].to_numpy(float) for c in cols])
        coef = np.linalg.lstsq(x, part.salary_lpa_min.astype(float).to_numpy(), rcond=None)[0]
        assert np.allclose([got[(level, t)] for t in ("intercept", *models.SKILL_NAMES)], coef, atol=1e-6)


def test_run_merge_with_compaction(spark, data_root):
    records = table(spark, f"{data_root}/sf0.01", "posting_records")
    runs = sorted(r.run_id for r in records.select("run_id").distinct().collect())
    store = RunStore(spark, tempfile.mkdtemp(prefix="runs-"))
    half = len(runs) // 2
    store.merge(records.filter(F.col("run_id").isin(runs[half:])))
    store.compact()
    store.merge(records.filter(F.col("run_id").isin(runs[:half])))  # older runs arrive after compaction
    store.merge(records)  # everything again: already committed runs are skipped
    expected = build_jobs(records)
    got = store.jobs()
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_salary_estimate_out_of_fold_medians(spark):
    """Known salaries are predicted from the other folds' medians, unknown ones from all."""
    rows = [(f"u{i}", "Mid", "Pune", float(v)) for i, v in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 100])]
    rows.append(("x", "Mid", "Pune", None))
    jobs = spark.createDataFrame(rows, "job_url string, experience_level string, location_clean string, s double") \
        .withColumn("salary_lpa_min", F.col("s").cast("decimal(12,2)")) \
        .withColumns({flag: F.lit(0) for flag in ("sql", "python", "excel", "power_bi", "tableau")})
    est = {r.job_url: r.predicted_salary for r in models.salary_estimate(jobs, folds=2, prior=0.0).collect()}
    assert est["x"] == 5.5
    assert all(est[f"u{i}"] is not None for i in range(10))


def test_salary_estimate_on_held_out_postings(spark, data_root):
    """Error on a held-out fifth against that of the median: no worse on the given salaries, which follow nothing,
    and at most half on salaries made up from level and Python."""
    from hirescope.plans.warehouse import jobs
    given = jobs(spark, f"{data_root}/sf0.1").select("job_url", "experience_level", "salary_lpa_min", "sql", "python", "excel", "power_bi", "tableau")
    level = F.when(F.col("experience_level") == "Entry", 4).when(F.col("experience_level") == "Mid", 8) \
        .when(F.col("experience_level") == "Senior", 16).otherwise(6)
    for rows, most in ((given, 1.1), (given.withColumn("salary_lpa_min", (level + 3 * F.col("python")).cast("decimal(12,2)")), 0.5)):
        rows = rows.checkpoint()
        held = F.pmod(F.hash("job_url"), F.lit(5)) == 0
        known = rows.withColumn("salary_lpa_min", F.when(~held, F.col("salary_lpa_min")))
        middle = known.agg(F.median("salary_lpa_min")).first()[0]
        errors = rows.filter(held & F.col("salary_lpa_min").isNotNull()).join(models.salary_estimate(known), "job_url").agg(
            F.avg(F.abs(F.col("salary_lpa_min") - F.col("predicted_salary"))), F.avg(F.abs(F.col("salary_lpa_min") - middle))).first()
        assert errors[0] <= most * errors[1]


def test_near_duplicates_store_less_than_their_shingles(spark):
    # Made-up descriptions of 300 words each; every other one is the one before it with another last word.
    texts = [" ".join(f"word{(i // 2) * 300 + k}" for k in range(299)) + f" end{i}" for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select(
        F.format_string("u%03d", "n").alias("job_url"), similarity.shingles(F.col("text")).alias("sh"))
    folder = Path(checkpoint_root(spark).removeprefix("file:"))

    def stored():
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before = stored()
    assert similarity.near_duplicate_pairs(docs).count() == 200
    assert stored() - before < docs.agg(F.sum(F.length(F.array_join("sh", "")))).first()[0] / 3
