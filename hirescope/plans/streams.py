"""Streaming jobs: each reads its source table as a stream, runs to the end of the available data
and returns the maintained table. Checkpoints live below the cluster's shared checkpoint folder."""

from __future__ import annotations

from hirescope.streaming import fetches, jobs, listings


def jobs_stream_upsert(spark, source_dir):
    return jobs.jobs_upsert_stream(spark, source_dir)


def skill_demand_stream(spark, source_dir):
    return jobs.skill_demand_live(spark, source_dir)


def detail_fetch_latest_stream(spark, source_dir):
    return fetches.latest_fetch_stream(spark, source_dir)


def fetch_outcomes_hourly_stream(spark, source_dir):
    return fetches.hourly_outcomes_stream(spark, source_dir)


def listings_stream(spark, source_dir):
    return listings.listings_live(spark, source_dir)
