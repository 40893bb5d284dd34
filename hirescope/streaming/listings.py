"""Listings maintained as search-result pages arrive.

Each page is parsed once, when it arrives, and its cards (never its HTML) are stored by run. A
later page can change a run's listings anywhere: a refetch replaces a page, an empty page cuts a
city, an earlier card of a URL can arrive late. So after each micro-batch the listings of the runs
that batch touched are rebuilt from their stored cards; other runs are not read. Each batch notes the runs
it has rebuilt, and a run's listings are those of its newest rebuild, even if that is empty. A batch that is
replayed after a restart overwrites its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope import schemas
from hirescope.operators import listings as L
from hirescope.sources.warehouse import load_table
from hirescope.streaming.changelog import path_exists, run_available, state_dir, stream_of

PARSED = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("spec_id", T.LongType()),
    T.StructField("city", T.StringType()), T.StructField("city_rank", T.IntegerType()),
    T.StructField("page_no", T.IntegerType()), T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("cards", T.ArrayType(schemas.CARD)),
    T.StructField("n_cards", T.IntegerType()), T.StructField("run_id", T.LongType()),
])


def listings_live(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    root = state_dir(spark, "listings", source_dir)
    pages_path, listings_path, rebuilt_path = f"{root}/pages", f"{root}/listings", f"{root}/rebuilt"
    pages = stream_of(spark, source_dir, "listing_pages", max_files_per_trigger)

    def fold(batch: DataFrame, batch_id: int) -> None:
        parsed = L.parsed_pages(batch).withColumn("batch", F.lit(batch_id))
        (parsed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id", "batch").parquet(pages_path))
        stored = spark.read.schema(PARSED).parquet(pages_path)
        touched = stored.join(batch.select("run_id").distinct(), "run_id", "left_semi")
        rebuilt = L.first_card_per_url(L.kept_cards(touched)).select(*L.LISTING_COLUMNS)
        rebuilt.write.mode("overwrite").parquet(f"{listings_path}/batch={batch_id}")
        batch.select("run_id").distinct().write.mode("overwrite").parquet(f"{rebuilt_path}/batch={batch_id}")

    run_available(pages.writeStream.foreachBatch(fold), f"{root}/checkpoint")
    if not path_exists(spark, rebuilt_path):
        return load_table(spark.createDataFrame([], schemas.LISTINGS).select(*L.LISTING_COLUMNS), "listings")
    newest = spark.read.schema("run_id long, batch long").parquet(rebuilt_path).groupBy("run_id").agg(F.max("batch").alias("batch"))
    versions = T.StructType([*schemas.LISTINGS.fields, T.StructField("batch", T.LongType())])
    stored = spark.read.schema(versions).parquet(listings_path)
    return load_table(stored.join(newest, ["run_id", "batch"], "left_semi").select(*L.LISTING_COLUMNS), "listings")
