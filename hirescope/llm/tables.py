"""Helpers shared by the corpus operators: staged tables, text columns and joins on hot keys."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.session import share_package, work_dir

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` as a table in the shared checkpoint folder and reads it back.

    This cuts the lineage: a lost executor costs a file read, not the work before it.
    """
    path = work_dir(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_python(df: DataFrame, function, schema: str) -> DataFrame:
    """`df.mapInArrow(function, schema)`, with this package importable on every worker."""
    share_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def join_small_groups(rows: DataFrame, groups: DataFrame, key: str, salts: int = 64) -> DataFrame:
    """Left join of `rows` with `groups` (at most one row per key value, null included).

    A key may hold a third of all rows, so each key is dealt to `salts` shuffle groups and the few
    group rows are repeated for each of them.
    """
    dealt = groups.withColumnRenamed(key, "_group").withColumn("_deal", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = rows.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)).cast("int"))
    joined = salted.join(dealt, F.col(key).eqNullSafe(F.col("_group")) & (F.col("_salt") == F.col("_deal")), "left")
    return joined.drop("_group", "_deal", "_salt")
