"""Scheduled jobs: merging scrape runs into the jobs table and the daily refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators import reports
from hirescope.operators.book import report_book
from hirescope.operators.details import failed_detail_pages, job_details
from hirescope.operators.runs import RunStore
from hirescope.plans import crawl, scrape
from hirescope.session import source_state_dir, table
from hirescope.sources.warehouse import load_table
from hirescope.streaming.changelog import path_exists


def run_store(spark: SparkSession, source_dir: str) -> RunStore:
    return RunStore(spark, source_state_dir(spark, "jobs_runs", source_dir))


def jobs_upsert_runs(spark, source_dir):
    """Merges all scrape records not yet stored into the catalog table `jobs` and returns the table."""
    store = run_store(spark, source_dir)
    store.merge(table(spark, source_dir, "posting_records"))
    return load_table(store.jobs(), "jobs")


def _source_state(spark: SparkSession, source_dir: str) -> str:
    """Names the state of the source tables: how much each holds and how recent it is."""
    newest = {"listing_pages": "fetched_at", "detail_pages": "stored_at", "posting_records": "scraped_at"}
    found = [table(spark, source_dir, name).agg(F.count(F.lit(1)), F.unix_micros(F.max(time))).first() for name, time in newest.items()]
    return "-".join(str(value or 0) for row in found for value in row)


def daily_refresh(spark: SparkSession, source_dir: str, run_key: str | None = None) -> DataFrame:
    """One scheduled run: the frontier still to fetch, listings, new detail pages, rejects, jobs scraped from
    pages, the merged jobs table, the report book and the two views.

    Detail pages are parsed on the day they arrive and never again. Each step writes a table with a full refresh and
    then records itself as done for `run_key`; a resumed run skips the steps already done. By default the key names
    the state of the source tables, so new data start a new run. Returns one row per step with the table it wrote and
    its row count.
    """
    key = run_key or _source_state(spark, source_dir)
    state = source_state_dir(spark, "daily_refresh", source_dir)
    steps_path = f"{state}/steps/run_key={key}"
    done = set()
    if path_exists(spark, steps_path):
        done = {r.step for r in spark.read.parquet(steps_path).select("step").distinct().collect()}
    details = table(spark, source_dir, "detail_pages")
    pages, store = scrape.page_store(spark, source_dir), RunStore(spark, f"{state}/jobs")

    def current_pages() -> DataFrame:
        pages.take_in(details)
        return pages.current(details)

    def merged_jobs() -> DataFrame:
        store.merge(table(spark, source_dir, "posting_records"))
        store.merge(spark.table("scraped_jobs"))
        store.compact()
        return store.jobs()

    plan = {
        "frontier_todo": lambda: crawl.frontier_remaining(spark, source_dir),
        "listings": lambda: crawl.listings(spark, source_dir),
        "current_pages": current_pages,
        "detail_rejects": lambda: failed_detail_pages(spark.table("listings"), details),
        "scraped_jobs": lambda: scrape.jobs_of(job_details(spark.table("listings"), pages.fields(details))),
        "jobs": merged_jobs,
        "report_book": lambda: report_book(spark.table("jobs")),
    }
    for name, build in plan.items():
        # A step recorded as done still runs when its table is gone, e.g. in a new session over an in-memory catalog.
        if name not in done or not spark.catalog.tableExists(name):
            load_table(build(), name)
            _mark(spark, steps_path, name)
    reports.register_views(spark.table("jobs"))
    counts = [(name, name, spark.table(name).count()) for name in plan]
    return spark.createDataFrame(counts, "step string, table_name string, row_count bigint")


def _mark(spark: SparkSession, path: str, step: str) -> None:
    spark.range(1).select(F.lit(step).alias("step"), F.current_timestamp().alias("done_at")) \
        .write.mode("append").parquet(path)
