"""Jobs over fetched detail pages: page text, metadata, job details, rejects and per-run jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators import details as D
from hirescope.operators.cleaning import clean_postings
from hirescope.operators.intake import PageStore
from hirescope.plans.crawl import listings
from hirescope.schemas import DETAIL_TEXT_COLUMNS, JOBS_COLUMNS
from hirescope.session import source_state_dir, table, work_dir
from hirescope.sources import csv, warehouse


def _details(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "detail_pages")


def page_text(spark, source_dir):
    """Visible body text and main heading of every fetch that returned a page."""
    return D.page_texts(_details(spark, source_dir))


def page_metadata(spark, source_dir):
    """The six metadata fields of every fetched page, by the fixed patterns over its visible text."""
    meta = D.page_metadata(F.col("body_text"))
    return D.page_texts(_details(spark, source_dir)).select("fetch_id", "run_id", "job_url", *[v.alias(k) for k, v in meta.items()])


def job_details(spark: SparkSession, source_dir: str) -> DataFrame:
    fields = D.page_fields(D.parsed_details(_details(spark, source_dir)))
    return D.job_details(listings(spark, source_dir), fields)


def job_details_extract(spark, source_dir):
    return job_details(spark, source_dir)


def failed_detail_pages(spark, source_dir):
    """Writes the rejects of the detail stage to table `detail_rejects`, apart from the good rows."""
    rejects = D.failed_detail_pages(listings(spark, source_dir), _details(spark, source_dir))
    return warehouse.load_table(rejects, "detail_rejects")


def page_store(spark: SparkSession, source_dir: str) -> PageStore:
    return PageStore(spark, source_state_dir(spark, "detail_intake", source_dir))


def detail_page_intake(spark, source_dir):
    """Takes in the detail pages of every day since the last run, brings table `current_pages` up to date and
    returns the log of all days."""
    store, details = page_store(spark, source_dir), _details(spark, source_dir)
    if store.take_in(details) or not spark.catalog.tableExists("current_pages"):
        warehouse.load_table(store.current(details), "current_pages")
    return store.log().drop("part")


def refetch_queue(spark, source_dir, path: str | None = None):
    """Writes the postings that no run could fetch as a CSV stage for the next crawl, and reads it back."""
    listed = table(spark, source_dir, "listing_pages")
    queue = D.refetch_queue(listings(spark, source_dir), listed, _details(spark, source_dir))
    target = path or work_dir(spark, "stages", f"refetch_queue_{uuid.uuid4().hex}")
    csv.write_stage(queue, target)
    return csv.read_stage(spark, target, queue.schema)


def jobs_of(details: DataFrame) -> DataFrame:
    """Cleaned jobs from job details, one row per run and URL."""
    records = details.select("job_url", "run_id", F.col("fetched_at").alias("scraped_at"), *DETAIL_TEXT_COLUMNS)
    return clean_postings(records).select(*JOBS_COLUMNS)


def pages_to_jobs(spark, source_dir):
    """The whole scrape chain: listing and detail pages to cleaned jobs, one row per run and URL."""
    return jobs_of(job_details(spark, source_dir))


def detail_field_sources(spark, source_dir):
    """Per run and field, where the job details' values came from (listing, page, metadata, none)."""
    fields = D.page_fields(D.parsed_details(_details(spark, source_dir)))
    return D.field_sources(listings(spark, source_dir), fields)
