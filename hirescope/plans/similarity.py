"""Near-duplicate postings and repost chains over the jobs table."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirescope.operators import similarity
from hirescope.operators.descriptions import clean_description
from hirescope.plans.warehouse import jobs
from hirescope.session import checkpoint_root


def near_duplicate_postings(spark, source_dir):
    checkpoint_root(spark)
    described = jobs(spark, source_dir).select(
        "job_url", clean_description(F.col("job_description")).alias("description"))
    docs = described.select("job_url", similarity.shingles(F.col("description")).alias("sh"))
    return similarity.near_duplicate_pairs(docs)


def repost_chains(spark, source_dir):
    checkpoint_root(spark)
    j = jobs(spark, source_dir)
    return similarity.repost_chains(j, clean_description(F.col("job_description")))
