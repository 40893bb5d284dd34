"""The corpus operators over whole source tables: functions of (spark, source folder)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import exact_dedup, filter_audit, language_id, language_model, line_dedup, main_text, mixing, near_duplicates, packing, quality, sketch_duplicates, token_files
from hirescope.session import table, work_dir


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How probable each document's words are to a model trained on all documents."""
    return language_model.score(table(spark, source_dir, "documents"))


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all documents as token-id files and returns where each document lies in them."""
    folder = work_dir(spark, "tokens", uuid.uuid4().hex)
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}"
    documents = table(spark, source_dir, "documents")
    return token_files.read_documents(token_files.write_tokens(documents, _vocabulary("byte_bpe_50k.json"), folder, end_id=0), folder)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The copy that stays for each document, with the size of its group."""
    return exact_dedup.copy_groups(table(spark, source_dir, "documents"))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of each web page."""
    return main_text.extract(table(spark, source_dir, "pages"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document; a third of the documents, by a hash of their id, is never learned from."""
    documents = table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = language_id.identify(documents.select("doc_id", "text"), language_id.fit(documents.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word statistics of each document, and whether it and its host pass the quality rules."""
    return quality.judge(table(spark, source_dir, "documents"))


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates of each document, named by its smallest id."""
    return near_duplicates.near_duplicates(table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.mix(table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of each document, or piece of a long one, in training sequences of 4096 tokens."""
    return packing.pack(table(spark, source_dir, "documents"), _vocabulary("word_bpe_49k.json"), end_id=1)


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lines of each document that an earlier document has already, up to one edit."""
    return line_dedup.repeated_lines(table(spark, source_dir, "documents")).drop("document")


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five document filters remove in every order, per language, with the good and toxic documents among it."""
    return filter_audit.audit(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def sketched_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates of each document by two-word shingles; its smallest id names it and stays."""
    found = sketch_duplicates.sketch_duplicates(table(spark, source_dir, "documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
