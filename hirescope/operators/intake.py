"""Taking in stored detail pages day by day: each page is parsed once and kept as its extracted fields.

The store holds one folder of fields per intake and a log with one row per finished day. Only folders that the log
names count, so an intake that was stopped leaves no trace and its days are taken in again. Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.operators.details import page_fields, parsed_details
from hirescope.streaming.changelog import path_exists

LOG = ("intake_date date, fetches long, pages long, new_postings long, refreshed_postings long, outdated_pages long, "
       "known_postings long, part string")
EPOCH = dt.date(1970, 1, 1)


def _start_of(day: dt.date) -> Column:
    """The first instant of a UTC date, as a constant that reaches the Parquet scan."""
    return F.timestamp_seconds(F.lit((day - EPOCH).days * 86400))


class PageStore:
    """Extracted fields of every detail page that was taken in."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.fields_path, self.log_path = f"{path.rstrip('/')}/fields", f"{path.rstrip('/')}/log"

    def log(self) -> DataFrame:
        """One row per finished day."""
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG)
        return self.spark.read.schema(LOG).parquet(self.log_path)

    def fields(self, detail_pages: DataFrame) -> DataFrame:
        """The fields of all pages taken in; `detail_pages` gives the columns while there are none."""
        parts = [r.part for r in self.log().select("part").distinct().collect()]  # one per intake
        schema = page_fields(parsed_details(detail_pages.limit(0))).schema
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.fields_path}/{part}" for part in parts])

    def current(self, detail_pages: DataFrame) -> DataFrame:
        """The page with the greatest (fetched_at, fetch_id) of every posting, with its fields."""
        newest = Window.partitionBy("job_url").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
        return self.fields(detail_pages).withColumn("_place", F.row_number().over(newest)).filter("_place = 1").drop("_place")

    def take_in(self, detail_pages: DataFrame, days_at_once: int = 60) -> int:
        """Takes in every day after the last finished one; returns the number of days.

        A day is a UTC date of `stored_at`; today is not over yet and stays for later. After a long pause, up to `days_at_once` days are read together and
        finished together.
        """
        last = self.log().agg(F.max("intake_date")).first()[0]
        zone = self.spark.conf.get("spark.sql.session.timeZone")
        day = F.to_date(F.to_utc_timestamp("stored_at", zone))
        over = detail_pages.filter(F.col("stored_at") < _start_of(dt.datetime.now(dt.timezone.utc).date()))
        waiting = over if last is None else over.filter(F.col("stored_at") >= _start_of(last + dt.timedelta(days=1)))
        days = sorted(r.day for r in waiting.select(day.alias("day")).filter("day is not null").distinct().collect())
        for at in range(0, len(days), days_at_once):
            chosen = days[at : at + days_at_once]
            stored = detail_pages.filter((F.col("stored_at") >= _start_of(chosen[0])) & (F.col("stored_at") < _start_of(chosen[-1] + dt.timedelta(days=1))))
            self._finish(stored.withColumn("intake_date", day), detail_pages)
        return len(days)

    def _finish(self, stored: DataFrame, detail_pages: DataFrame) -> None:
        known = self.fields(detail_pages).groupBy("job_url").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("known"))
        before_all = self.log().agg(F.max("known_postings")).first()[0] or 0
        part = uuid.uuid4().hex
        page_fields(parsed_details(stored.filter("html is not null"))).write.parquet(f"{self.fields_path}/{part}")

        version = F.struct("fetched_at", "fetch_id")
        pages = stored.filter("html is not null").select("job_url", "intake_date", version.alias("version"))
        earlier = Window.partitionBy("job_url").orderBy("intake_date").rowsBetween(Window.unboundedPreceding, -1)
        daily = (pages.groupBy("job_url", "intake_date").agg(F.max("version").alias("best")).join(known, "job_url", "left")
                 .withColumn("before", F.greatest("known", F.max("best").over(earlier))))
        postings = daily.groupBy("intake_date").agg(
            F.count_if(F.col("before").isNull()).alias("new_postings"), F.count_if(F.col("best") > F.col("before")).alias("refreshed_postings"))
        outdated = pages.join(daily.select("job_url", "intake_date", "before"), ["job_url", "intake_date"]).groupBy("intake_date").agg(
            F.count_if(F.col("version") < F.col("before")).alias("outdated_pages"))
        fetches = stored.groupBy("intake_date").agg(F.count(F.lit(1)).alias("fetches"), F.count("html").alias("pages"))
        log = fetches.join(postings, "intake_date", "left").join(outdated, "intake_date", "left").fillna(0)
        so_far = F.sum("new_postings").over(Window.orderBy("intake_date").rowsBetween(Window.unboundedPreceding, 0))  # one row per day
        log.withColumn("known_postings", so_far + before_all).withColumn("part", F.lit(part)).select(
            *[c.split()[0] for c in LOG.split(", ")]).coalesce(1).write.mode("append").parquet(self.log_path)
