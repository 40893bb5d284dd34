"""Host-level quality rules: documents that fail by themselves, and hosts on which most documents fail.

A host's failure rate is shrunk towards the rate of all hosts with a beta prior fitted to the hosts, so
that a host with few documents is not condemned by them. Documents of a condemned host are not kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.tables import SPACE, join_small_groups, staged

MIN_WORDS = 10
# Per cent of the words that may lie in repeated windows of `WINDOW` words.
MAX_REPEATED = 20
WINDOW = 5
# A host is condemned when its shrunk failure rate is above this.
MAX_HOST_RATE = 0.5


def with_repeated_words(df: DataFrame) -> DataFrame:
    """Adds `n_repeat_words`: the words in windows of `WINDOW` words found twice or more in the array `words`.

    Each step is a column of its own: an expression that a lambda refers to is evaluated for every element.
    """
    window = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(-1, WINDOW - 1)])
    windows = F.when(F.size("words") >= WINDOW, F.transform(F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), window))
    # Sorted with their places, equal windows are neighbours. Most texts repeat none and skip this.
    placed = F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                    F.array_sort(F.transform("windows", lambda hash, i: F.struct(hash.alias("hash"), i.alias("at")))))
    hash_at = lambda i: F.get("placed", i)["hash"]
    again = F.filter("placed", lambda w, i: (w["hash"] == F.when(i > 0, hash_at(i - 1))).eqNullSafe(True)
                     | (w["hash"] == hash_at(i + 1)).eqNullSafe(True))
    places = F.array_sort(F.transform("again", lambda w: w["at"]))
    # A window adds its words that the window before it does not cover.
    covered = F.aggregate("places", F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("at")), lambda sum, at: F.struct(
        (sum["words"] + F.least(at - sum["at"], F.lit(WINDOW))).alias("words"), at.alias("at")), lambda sum: sum["words"])
    return (df.withColumn("windows", windows).withColumn("placed", placed).withColumn("again", again)
            .withColumn("places", places).withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("windows", "placed", "again", "places"))


def word_statistics(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed to id and source."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "doc_id", "source", words.alias("words"), lines.alias("lines"),
        F.char_length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"))
    counted = with_repeated_words(counted).select(
        "doc_id", "source", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def host_verdicts(judged: DataFrame) -> DataFrame:
    """One row per host (`source`): documents, failures, the shrunk rate and whether it is condemned.

    The prior's mean is the failure rate of all documents; its weight, in documents, follows from how much
    more the hosts' rates differ than chance alone explains. Hosts that do not differ share one rate.
    """
    hosts = judged.filter("source is not null").groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("int")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    overall = hosts.agg((F.sum("n_failed") / F.sum("n_docs")).alias("mean"))
    spread = hosts.join(F.broadcast(overall)).agg(  # one row
        F.first("mean").alias("mean"), F.count("*").alias("k"), F.sum("n_docs").alias("n"),
        F.sum(F.col("n_docs") * F.pow(rate - F.col("mean"), 2)).alias("between"),
        F.sum(F.col("n_docs").cast("double") * F.col("n_docs")).alias("squares"))
    chance = F.col("mean") * (1 - F.col("mean"))
    variance = (F.col("between") - (F.col("k") - 1) * chance) / (F.col("n") - F.col("squares") / F.col("n"))
    weight = F.when((F.col("k") > 1) & (variance > 0), F.greatest(chance / variance - 1, F.lit(1.0))).otherwise(F.lit(1e9))
    prior = spread.select("mean", weight.alias("weight"))
    return (hosts.join(F.broadcast(prior))
            .withColumn("rate", (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight")))
            .select("source", "n_docs", "n_failed", "rate", (F.col("rate") > MAX_HOST_RATE).alias("condemned")))


def judge(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: its word statistics, base_failed and kept.

    A null text has no words and fails. A null source is no host: such documents are judged by
    themselves alone. Repeated rows count each; an empty table gives no rows. Only `doc_id`, `text` and
    `source` are read.
    """
    judged = staged(word_statistics(docs), "quality")
    verdicts = host_verdicts(judged).select("source", "condemned")
    return (join_small_groups(judged, verdicts, "source")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("condemned", F.lit(False)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "source"))
