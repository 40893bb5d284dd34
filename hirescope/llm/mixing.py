"""Mixing sources to target weights by weighted fair queueing.

Each source plays its documents in a shuffled order, up to `EPOCHS` times. A play's virtual time is the
number of words that its source has played by then (half of the play itself counted), divided by the
source's target. All plays are ordered by virtual time and the mix ends where the word budget is used up.
At any moment every source has then delivered the same share of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.tables import join_small_groups, staged, word_count

EPOCHS = 3
# A source's shuffled order is summed in this many slices, so that no task holds a whole source.
SLICES = 4096
# Plays are ordered by virtual time on a grid that is refined twice inside the cell of the cut.
CELLS = 4096


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Adds `weight` to a table of sources: 1, 2, 3 and again, in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)


def source_targets(weighted: DataFrame) -> DataFrame:
    """Adds `target`: each source's share by weight of all words, at most `EPOCHS` times its own words.

    What a full source cannot take goes to the others by weight. With sources in the order in which they
    fill up, the level (words per unit of weight) is the first, and so the highest, that the next source can still take.
    `weighted` has one row per source of the mix.
    """
    full = F.col("source_size") * EPOCHS
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0))) / F.sum("weight").over(after)
    fits = F.when(level * F.col("weight") <= full, level)
    return (weighted.withColumn("level", fits).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("level") * F.col("weight"), full.cast("double"))).drop("level"))


def _position() -> Column:
    """A document's place in the shuffled order of its source: 63 bits, the upper 12 of them its slice."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text"), 1)


def _played_until(plays: DataFrame, budget: int) -> float:
    """The virtual time at which the plays (`time`, `size`) have used up `budget` words."""
    low, width, used = 0.0, 1.0, 0
    share = F.col("time") / (F.col("time") + 1)  # 0 to 1 for any time
    for _ in range(3):
        cell = F.floor((share - low) / (width / CELLS))
        sums = (plays.filter((cell >= 0) & (cell < CELLS)).groupBy(cell.alias("cell")).agg(F.sum("size").alias("size"))
                .withColumn("until", F.sum("size").over(Window.orderBy("cell"))))
        cut = sums.filter(F.col("until") > budget - used).orderBy("cell").first()
        if cut is None:
            return float("inf") if width == 1.0 else (low + width) / (1 - low - width)
        used += cut["until"] - cut["size"]
        width /= CELLS
        low += cut["cell"] * width
    return low / (1 - low)


def mix(docs: DataFrame, weights=cyclic_weights) -> DataFrame:
    """One row per row of `docs`: doc_id, size, source_size, target, taken, with source, position, copies.

    `taken` is `copies` times `size`. `weights` adds a positive `weight` to the table of sources. A null
    source is a source of its own; null and empty texts have size 0 and take nothing. The order within a
    source hashes id and text, so reruns agree. An empty table gives no rows.
    """
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               _position().alias("position"))
                   .withColumn("slice", F.shiftright("position", 51)), "sizes")
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    sources = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = staged(source_targets(weights(sources)), "targets")
    order = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = (slices.withColumn("base", F.coalesce(F.sum("words").over(order), F.lit(0)))
             .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
             .select(F.col("source").alias("s"), F.col("slice").alias("l"), "base", "source_size", "target"))
    queue = Window.partitionBy("source", "slice").orderBy("position", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    queued = staged(
        sized.join(bases, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("l")))
        .withColumn("played", F.col("base") + F.sum("size").over(queue) - F.col("size") / 2)
        .select("doc_id", "source", "position", "size", "source_size", "target", "played"), "queue")
    times = F.transform(F.sequence(F.lit(0), F.lit(EPOCHS - 1)),
                        lambda epoch: (F.col("played") + epoch * F.col("source_size")) / F.col("target"))
    taking = (F.col("size") > 0) & (F.col("target") > 0)
    plays = queued.filter(taking).select("size", F.explode(times).alias("time"))
    budget = queued.agg(F.sum("size")).first()[0] or 0
    until = _played_until(plays, budget)
    copies = F.when(taking, F.size(F.filter(times, lambda time: time <= until))).otherwise(0)
    return queued.withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "source", "position", "copies")


def play(docs: DataFrame, weights=cyclic_weights) -> DataFrame:
    """The mix itself: the rows of `docs`, each as often as `mix` takes it.

    Within a source all documents up to a position are taken once more than the rest, so a small table
    of sources decides every row.
    """
    mixed = mix(docs, weights).filter("size > 0")
    last = F.max(F.struct("copies", "position"))
    cuts = mixed.groupBy(F.col("source").alias("of")).agg(last.alias("last"), F.min("copies").alias("least"))
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("of"), _position().alias("position"),
                       word_count(F.col("text")).alias("size"))
    copies = (F.when(F.col("size") == 0, 0).when(F.col("position") <= F.col("last.position"), F.col("last.copies"))
              .otherwise(F.col("least")))
    return (join_small_groups(rows, cuts, "of")
            .withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).select("row.*"))
