"""Exact duplicates by content sort: equal texts become neighbours and are compared in full.

Rows are range-partitioned by the first characters and a hash of the normalised text, with bounds that
Spark samples, and sorted inside each partition by the text itself. Each text is then compared with its
neighbour. A text with very many copies is dealt to several sort groups; the number of such texts is
bounded by the number of groups, so their totals are joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.tables import SPACE, partitions

# A text is dealt out when it holds more than this share of the rows of an average shuffle partition.
HOT_SHARE = 0.25


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, "")


def _rank(text: Column, doc_id: Column) -> Column:
    """Orders equal texts: most code points of the original first, then the smallest id, null ids last."""
    return F.struct((-F.char_length(F.coalesce(text, F.lit("")))).alias("length"), doc_id.isNull().alias("no_id"), doc_id.alias("id"))


def sorted_copies(docs: DataFrame) -> DataFrame:
    """All rows of `docs` as column `row`, next to the rows with an equal text.

    `first` marks the row that stays among its neighbours; rows of the same `head`, `hash`, `salt` and
    `run` have equal texts. `hot` holds size and best rank of a text that was dealt to several groups.
    """
    text, doc_id = F.col("row.text"), F.col("row.doc_id")
    rows = docs.select(F.struct("*").alias("row"))
    limit = max(1.0, HOT_SHARE * docs.count() / partitions(docs))
    hot = (rows.groupBy(F.sha2(normalised(text), 256).alias("hot_digest"))
           .agg(F.count("*").alias("size"), F.min(_rank(text, doc_id)).alias("best"))
           .filter(F.col("size") > limit))
    keyed = rows.withColumn("norm", normalised(text)).select(
        "row", F.substring("norm", 1, 16).alias("head"), F.sha2("norm", 256).alias("digest"))
    keyed = keyed.join(F.broadcast(hot), F.col("digest") == F.col("hot_digest"), "left").select(
        "row", "head", "digest", F.xxhash64("digest").alias("hash"),
        F.when(F.col("size").isNotNull(), F.struct("size", "best")).alias("hot"),
        F.coalesce(F.pmod(F.xxhash64(doc_id), F.ceil(F.col("size") / limit)), F.lit(0)).alias("salt"))
    neighbours = Window.partitionBy("head", "hash", "salt").orderBy("norm", "rank")
    return (keyed.repartitionByRange("head", "hash", "salt")
            .withColumns({"norm": normalised(text), "rank": _rank(text, doc_id)})
            .withColumn("first", ~F.col("norm").eqNullSafe(F.lag("norm").over(neighbours)))
            .withColumn("run", F.sum(F.col("first").cast("int")).over(neighbours))
            .drop("norm"))


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they differ in white space only; null counts as empty. The row with the longest
    original text stays, then the one with the smallest id (null ids last), and of identical rows exactly
    one. An empty table gives no rows; columns other than `doc_id` and `text` are not read.
    """
    small = sorted_copies(docs.select("doc_id", "text")).select(
        F.col("row.doc_id").alias("doc_id"), "head", "hash", "salt", "run", "first", "rank", "hot", "digest")
    group = Window.partitionBy("head", "hash", "salt", "run")
    best = F.coalesce(F.col("hot.best"), F.min("rank").over(group))
    return (small.withColumn("size", F.coalesce(F.col("hot.size"), F.count("*").over(group))).withColumn("best", best)
            .select("doc_id", F.col("best.id").alias("keep_id"), F.col("size").alias("group_size"),
                    (F.col("first") & (F.col("rank") == F.col("best"))).alias("kept"), F.col("digest").alias("text_sha256")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that stay, with all their columns; see `copy_groups` for which."""
    stays = F.col("first") & (F.col("hot").isNull() | (F.col("rank") == F.col("hot.best")))
    return sorted_copies(docs).filter(stays).select("row.*")
