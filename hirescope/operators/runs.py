"""Merging scrape runs into the jobs table, keyed by posting URL.

The store keeps the scraped records as they came, in one folder per delivery. Merging adds the records
whose (run_id, job_url) it does not have yet, so runs may come in any order, in parts or again, and late
records of a known run are kept. The jobs table is the winning record per URL, by (scraped_at, run_id),
cleaned when it is read, so a changed cleaning rule reaches old runs too. Nothing is ever deleted.

Compaction writes the winning records as a new base and notes which deliveries it folds in. Reads then
combine the newest base with the deliveries after it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.operators.cleaning import clean_postings, latest_per_posting
from hirescope.schemas import DETAIL_TEXT_COLUMNS, JOBS_COLUMNS
from hirescope.streaming.changelog import path_exists

RECORD_COLUMNS = ["job_url", "run_id", "scraped_at", *DETAIL_TEXT_COLUMNS]
RECORDS = T.StructType([
    T.StructField("job_url", T.StringType()), T.StructField("run_id", T.LongType()), T.StructField("scraped_at", T.TimestampType()),
    *[T.StructField(c, T.StringType()) for c in DETAIL_TEXT_COLUMNS], T.StructField("delivery", T.StringType())])
FOLDED = T.StructType([T.StructField("delivery", T.StringType()), T.StructField("version", T.StringType())])


def _stamp() -> str:
    return "d" + _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")


class RunStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.records_path = f"{path.rstrip('/')}/records"
        self.base_path = f"{path.rstrip('/')}/base"
        self.folded_path = f"{path.rstrip('/')}/folded"

    def _read(self, path: str) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], RECORDS)
        return self.spark.read.schema(RECORDS).parquet(path)

    def merge(self, records: DataFrame) -> None:
        """Adds the records that the store does not have; equal records count once."""
        keys = ["run_id", "job_url"]
        stored = self._read(self.records_path).select(F.col("run_id").alias("r"), F.col("job_url").alias("u"))
        new = records.select(*RECORD_COLUMNS).join(
            stored, F.col("run_id").eqNullSafe(F.col("r")) & F.col("job_url").eqNullSafe(F.col("u")), "left_anti")
        latest = latest_per_posting(new, order=("scraped_at",), keys=keys).select(*RECORD_COLUMNS)
        latest.write.mode("errorifexists").parquet(f"{self.records_path}/delivery={_stamp()}")

    def _version(self) -> str | None:
        if not path_exists(self.spark, self.folded_path):
            return None
        return self.spark.read.schema(FOLDED).parquet(self.folded_path).agg(F.max("version")).first()[0]

    def _winners(self) -> DataFrame:
        records, version = self._read(self.records_path), self._version()
        if version is not None:
            folded = self.spark.read.schema(FOLDED).parquet(self.folded_path).filter(F.col("version") == version)
            base = self._read(f"{self.base_path}/{version}")
            records = records.join(folded.select("delivery"), "delivery", "left_anti").select(*RECORD_COLUMNS).unionByName(
                base.select(*RECORD_COLUMNS))
        return latest_per_posting(records.select(*RECORD_COLUMNS)).select(*RECORD_COLUMNS)

    def compact(self) -> None:
        """Writes the winning records as a new base, then notes the deliveries it folds in."""
        version = _stamp()
        deliveries = self._read(self.records_path).select("delivery").distinct().collect()  # one row per merge
        self._winners().write.mode("errorifexists").parquet(f"{self.base_path}/{version}")
        rows = [(r.delivery, version) for r in deliveries]
        self.spark.createDataFrame(rows, FOLDED).write.mode("append").parquet(self.folded_path)

    def jobs(self) -> DataFrame:
        """The jobs table: the winning record of every URL, cleaned."""
        return clean_postings(self._winners()).select(*JOBS_COLUMNS)
