"""How document filters overlap: what each removes, in every order in which they can be applied.

Each filter has a sorted list of the documents that fail it, kept per part of the corpus and range of ids. What a
filter removes after others is its list without their union, so the lists of one range answer all orders at once;
the sizes are then added up over the ranges. Texts are read once, and only failing documents are listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.tables import in_python, staged
from hirescope.llm.words import text_slices, word_hashes

# Few words; repeated words; capitals; signs of markup or code; a copy of an earlier text.
FILTERS = "ABCDE"
SIGNS = b"#$%&*|"
# Ids in one range. A range is what one task holds of a part.
RANGE = 2**14


def failures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text the filters A to D that it fails, as bits 0 to 3."""
    words, rows = word_hashes(data, offsets, fold_case=False)
    n_words = np.diff(rows)
    row = np.repeat(np.arange(len(n_words)), n_words)
    order = np.lexsort((words, row))
    words, row = words[order], row[order]
    fresh = np.append(True, (words[1:] != words[:-1]) | (row[1:] != row[:-1]))[: len(words)]
    distinct = np.bincount(row[fresh], minlength=len(n_words))
    count = lambda hits: np.diff(np.concatenate([np.zeros(1, np.int64), np.cumsum(hits)])[offsets])
    capitals, points = count((data >= 65) & (data <= 90)), count((data & 0xC0) != 0x80)
    signs = count(np.isin(data, np.frombuffer(SIGNS, np.uint8)))
    tests = [n_words < 200, 100 * distinct < 50 * n_words, 100 * capitals > 3 * points, signs > 0]
    return sum(test.astype(np.int32) << i for i, test in enumerate(tests))


def _test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [failures(data, offsets) for _, data, offsets in text_slices(batch["text"])]
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "part": batch["part"], "sign": batch["sign"],
                                          "fails": np.concatenate(found or [np.zeros(0, np.int32)]).astype(np.int32)})


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merges two sorted lists; equal ids stay once."""
    new = without(b, a)
    return np.insert(a, np.searchsorted(a, new), new)


def without(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ids of the sorted list `a` that `b` does not hold. The shorter list is looked up in the longer one."""
    if len(a) <= len(b):
        at = np.searchsorted(b, a)
        return a[(at == len(b)) | (b[np.minimum(at, len(b) - 1)] != a)] if len(b) else a
    at = np.searchsorted(a, b)
    return np.delete(a, at[(at < len(a)) & (a[np.minimum(at, len(a) - 1)] == b)])


def _removals(group: pa.Table) -> pa.Table:
    """For each filter and each set of others applied before it: how many documents it removes, by label."""
    fails = group["fails"].to_numpy()
    lists = [np.flatnonzero(fails >> i & 1) for i in range(len(FILTERS))]
    good, toxic = (np.flatnonzero(group[c].to_numpy(zero_copy_only=False)) for c in ("good", "toxic"))
    gone, rows = {0: np.zeros(0, np.int64)}, []
    for earlier in range(2 ** len(FILTERS)):
        if earlier:
            last = earlier.bit_length() - 1
            gone[earlier] = union(gone[earlier - 2**last], lists[last])
        for i, failing in enumerate(lists):
            if not earlier >> i & 1:
                removed = without(failing, gone[earlier])
                rows.append((i, earlier, len(removed), len(removed) - len(without(removed, good)), len(removed) - len(without(removed, toxic))))
    columns = dict(zip(("filter", "earlier", "removed", "good", "toxic"), map(pa.array, zip(*rows))))
    return pa.table({"part": pa.array([group["part"][0].as_py()] * len(rows), pa.string()), **columns})


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: what the filter of that step removes and what it would remove alone.

    Parts are the values of `lang`, null as the empty string. Columns: part, filter_order, step, kept (left after the
    step), removed (by it), redundant (fail the filter but are gone already), unique_fails (fail no other filter),
    good_lost and toxic_lost (removed documents that a label calls good or toxic), shapley (what the filter removes,
    summed over all orders). Null texts count as empty. Repeated rows count each, none as a copy of itself; a row
    without an id is never a copy and has no label. An empty table gives no rows. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), F.unhex(F.md5(text)).alias("sign"))
    tested = staged(in_python(read, _test, "doc_id long, part string, sign binary, fails int"), "tested")
    # Texts that occur once are left out here, so few rows are compared with many.
    first = tested.groupBy(F.col("sign").alias("of")).agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("int") * 2 ** FILTERS.index("E")
    failing = tested.join(first, F.col("sign") == F.col("of"), "left").select(
        "doc_id", "part", F.col("fails").bitwiseOR(copy).alias("fails")).filter("fails > 0")
    said = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    listed = failing.join(said, F.col("doc_id") == F.col("labelled"), "left").select(
        "part", F.floor(F.coalesce("doc_id", F.lit(0)) / RANGE).alias("range"), "fails",
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    sizes = (listed.groupBy("part", "range").applyInArrow(_removals, "part string, filter long, earlier long, removed long, good long, toxic long")
             .groupBy("part", "filter", "earlier").agg(*[F.sum(c).alias(c) for c in ("removed", "good", "toxic")]))
    return _in_every_order(staged(sizes, "removals"), tested.groupBy("part").agg(F.count(F.lit(1)).alias("total")))


def _in_every_order(sizes: DataFrame, parts: DataFrame) -> DataFrame:
    """Spells out the sizes (80 rows per part) for the steps of every order."""
    bit, everyone = {f: 2**i for i, f in enumerate(FILTERS)}, 2 ** len(FILTERS) - 1
    steps = [("".join(order), k + 1, FILTERS.index(f), sum(bit[g] for g in order[:k]), everyone - bit[f])
             for order in permutations(FILTERS) for k, f in enumerate(order)]
    names = ("filter_order", "step", "filter", "earlier", "others")
    steps = F.array(*[F.struct(*[(F.lit(v) if n in names[:2] else F.lit(v).cast("long")).alias(n) for n, v in zip(names, s)]) for s in steps])
    before = F.bit_count("earlier")
    orders = F.factorial(before) * F.factorial(len(FILTERS) - 1 - before)
    at = F.map_from_entries(F.collect_list(F.struct("earlier", F.struct("removed", "good", "toxic"))))
    by_filter = sizes.groupBy("part", "filter").agg(at.alias("at"), F.sum(orders * F.col("removed")).alias("shapley"))
    everything = parts.select(F.col("part").alias("p"), "total", F.inline(steps))  # 600 rows per part
    size = lambda earlier, what="removed": F.coalesce(F.try_element_at("at", earlier)[what], F.lit(0)).cast("long")
    rows = everything.join(by_filter.withColumnRenamed("filter", "f"), (F.col("p") == F.col("part")) & (F.col("filter") == F.col("f")), "left")
    gone = F.sum("removed").over(Window.partitionBy("part", "filter_order").orderBy("step").rowsBetween(Window.unboundedPreceding, 0))
    return rows.select(
        F.col("p").alias("part"), "filter_order", "step", "total", size(F.col("earlier")).alias("removed"),
        (size(F.lit(0).cast("long")) - size(F.col("earlier"))).alias("redundant"), size(F.col("others")).alias("unique_fails"),
        size(F.col("earlier"), "good").alias("good_lost"), size(F.col("earlier"), "toxic").alias("toxic_lost"),
        F.coalesce("shapley", F.lit(0)).cast("long").alias("shapley")).select(
        "part", "filter_order", "step", (F.col("total") - gone).alias("kept"), "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
