"""Streaming jobs over detail-page fetches as they are stored (stored_at order, late fetches)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.streaming.changelog import ChangeLog, run_available, state_dir, stream_of

LATEST_FETCH = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("job_url", T.StringType()),
    T.StructField("fetch_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()), T.StructField("fetches", T.LongType()),
    T.StructField("first_fetched_at", T.TimestampType()),
])
HOURLY = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("outcome", T.StringType()),
    T.StructField("fetches", T.LongType()), T.StructField("late_fetches", T.LongType()),
])


def latest_fetch_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per run and posting URL: the latest fetch that returned a page, all attempts, first attempt.

    The maximum of (fetched_at, fetch_id) among successful fetches is order-independent, so a fetch
    that arrives late still wins when it is the newest. The HTML never enters the state store.
    """
    root = state_dir(spark, "latest_fetch", source_dir)
    log = ChangeLog(f"{root}/changes", LATEST_FETCH, ["run_id", "job_url"])
    fetches = stream_of(spark, source_dir, "detail_pages", max_files_per_trigger)
    ok = F.col("html").isNotNull()
    agg = fetches.select("run_id", "job_url", "fetch_id", "fetched_at", "status", ok.alias("ok")).groupBy(
        "run_id", "job_url").agg(
        F.max(F.when(F.col("ok"), F.struct("fetched_at", "fetch_id", "status"))).alias("best"),
        F.count(F.lit(1)).alias("fetches"), F.min("fetched_at").alias("first_fetched_at"))
    rows = agg.select("run_id", "job_url", F.col("best.fetch_id").alias("fetch_id"),
                      F.col("best.fetched_at").alias("fetched_at"), F.col("best.status").alias("status"),
                      "fetches", "first_fetched_at")

    def save(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)

    run_available(rows.writeStream.outputMode("update").foreachBatch(save), f"{root}/checkpoint")
    return log.current(spark).filter(F.col("fetch_id").isNotNull())


def fetch_outcome(html_present, status):
    return (F.when(~html_present, "failed").when(status == 200, "ok").otherwise("gone"))


def hourly_outcomes_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fetch outcomes per hour of fetch time; a late fetch is counted in its own hour.

    No watermark is set, because a fetch stored days late must still count; the state holds one
    small row per hour and outcome, so it grows with elapsed time, not with the number of fetches.
    """
    root = state_dir(spark, "hourly_outcomes", source_dir)
    log = ChangeLog(f"{root}/changes", HOURLY, ["hour_start", "outcome"])
    fetches = stream_of(spark, source_dir, "detail_pages", max_files_per_trigger)
    late = F.col("stored_at") > F.col("fetched_at") + F.expr("INTERVAL 1 HOUR")
    counts = fetches.groupBy(F.window("fetched_at", "1 hour").alias("w"),
                             fetch_outcome(F.col("html").isNotNull(), F.col("status")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if(late).alias("late_fetches"))
    rows = counts.select(F.col("w.start").alias("hour_start"), "outcome", "fetches", "late_fetches")

    def save(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)

    run_available(rows.writeStream.outputMode("update").foreachBatch(save), f"{root}/checkpoint")
    return log.current(spark)
