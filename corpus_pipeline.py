"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import exact_dedup, language_id, mixing, near_duplicates, packing
from hirescope.llm.tables import staged
from hirescope.session import table

# Texts go to the Python workers about this many bytes at a time. Spark's own limit is far higher, and an executor
# holds several copies of a batch for every core.
BATCH_BYTES = 4_000_000


def small_batches(spark: SparkSession) -> None:
    """Applies `BATCH_BYTES` to the session, unless it has a limit of its own."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, str(BATCH_BYTES))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that have a language; texts without any letter go, whether or not any text is labelled."""
    small_batches(spark)
    model = language_id.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    known = language_id.identify(docs.select(F.struct("*").alias("row"), "text"), model)
    return known.filter(F.col("language.lang") != language_id.UNDETERMINED).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text, white space aside."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, and every document without an id."""
    small_batches(spark)
    found = near_duplicates.near_duplicates(docs)
    leaving = found.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(leaving, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Plays the sources by weight; a document comes up to three times."""
    return mixing.play(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document in training sequences of 4096 tokens. Workers keep what they remember, so other stages pay for it too."""
    small_batches(spark)
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), memory=0.25)


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_exact_copies),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table `documents` of `sf_dir`; each reads what the one before has written."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
