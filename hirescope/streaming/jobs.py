"""Streaming jobs over posting records: the live jobs table and live skill demand.

The jobs table keeps, per posting URL, the record with the greatest (scraped_at, run_id). That
order is total and the choice is associative, so a streaming max per key gives the same table
whatever the arrival order: late records of older runs lose, exact repeats change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.config import FLAG_OF
from hirescope.operators.cleaning import clean_postings
from hirescope.operators.reports import FIVE_TOOLS, skill_demand_ranked
from hirescope.schemas import DETAIL_TEXT_COLUMNS, JOBS, JOBS_COLUMNS
from hirescope.sources.warehouse import load_table
from hirescope.streaming.changelog import ChangeLog, run_available, state_dir, stream_of


def jobs_upsert_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Folds the posting-record stream into the jobs table and returns the table `jobs` after the stream.

    Records are cleaned on arrival; the state store holds the winning row per posting, and each
    batch's changed rows land in a change log. A restart resumes from the checkpoint.
    """
    root = state_dir(spark, "jobs_upsert", source_dir)
    log = ChangeLog(f"{root}/changes", JOBS, ["job_url"])
    records = stream_of(spark, source_dir, "posting_records", max_files_per_trigger)
    cleaned = clean_postings(records.select("job_url", "run_id", "scraped_at", *DETAIL_TEXT_COLUMNS))
    order = ["scraped_at", "run_id"]
    payload = F.struct(*order, *[c for c in JOBS_COLUMNS if c not in order and c != "job_url"])
    latest = cleaned.groupBy("job_url").agg(F.max(payload).alias("r")).select("job_url", "r.*")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.select(*JOBS_COLUMNS), batch_id)

    run_available(latest.writeStream.outputMode("update").foreachBatch(upsert), f"{root}/checkpoint")
    return load_table(log.current(spark).select(*JOBS_COLUMNS), "jobs")


POSTING_TOOLS = T.StructType([JOBS["job_url"], *[JOBS[FLAG_OF[s]] for s in FIVE_TOOLS]])


def skill_demand_live(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Live demand for the five core tools over the current jobs.

    The state store holds each posting's winning record, reduced to its tool flags. A batch writes only the
    postings that it changed; their new flags replace the old ones, so a dropped skill stops counting.
    """
    root = state_dir(spark, "posting_tools", source_dir)
    log = ChangeLog(f"{root}/changes", POSTING_TOOLS, ["job_url"])
    records = stream_of(spark, source_dir, "posting_records", max_files_per_trigger)
    cleaned = clean_postings(records.select("job_url", "run_id", "scraped_at", *DETAIL_TEXT_COLUMNS))
    winner = F.max(F.struct("scraped_at", "run_id", *POSTING_TOOLS.fieldNames()[1:]))
    latest = cleaned.groupBy("job_url").agg(winner.alias("r")).select("job_url", "r.*")
    run_available(latest.writeStream.outputMode("update").foreachBatch(log.write), f"{root}/checkpoint")
    return skill_demand_ranked(log.current(spark))
