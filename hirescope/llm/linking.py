"""Groups of similar sets from candidate pairs, by tests on whole sets and without pairing the members of a group.

A group needs only enough links to hold together. Each set is tested with one candidate first; of the other pairs,
only those are left that lie in different groups by then.

Where very many sets resemble each other there are no candidate pairs, only the crowd. There each set is listed under
its rarest shingles: two sets that are similar enough share one of them. The most typical set of each list is tested
with the others, which joins the variants of a template, and only sets that share a list with another group are
compared in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.components import components
from hirescope.llm.tables import in_python, staged
from hirescope.llm.words import mix, shingle_sets
from hirescope.session import share_package

# Linked when PART * intersection >= WHOLE * union, that is from a similarity of 0.8.
PART, WHOLE = 5, 4
# Lists of more sets than this are not paired.
LONG_LIST = 40
# Sets in one block of the comparison of a crowd.
BLOCK = 256
# Up to so many ids are sent to every executor to pick their texts (16 MB); more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
# Counters for the frequency of shingles in a crowd, sent to every executor (4 MB). Shared counters cost time, not links.
COUNTERS = 2**20


def similar(common: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return PART * common >= WHOLE * (left + right - common)


def set_ids(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Two 64-bit sums per set that identify it; the first one is the set's `node`."""
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(seed)))]) for seed in (1, 2)]
    return np.stack([s[offsets[1:]] - s[offsets[:-1]] for s in sums], 1)


def in_buckets(signs: np.ndarray, members: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Signatures with the set of each, packed by bucket so that a row holds many of them."""
    bucket = (signs >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    signs, members, bucket = signs[order].astype(np.uint32), members[order], bucket[order].astype(np.int64)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(cuts[1:], len(bucket))
    return pa.RecordBatch.from_pydict({
        "bucket": bucket[cuts], "signs": pa.array([signs[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        "members": pa.array([members[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())})


def _pair_lists(longest: int):
    def pair(group: pa.Table) -> pa.Table:
        """Pairs of the short lists of a bucket with their number of common signatures; (node, null) for long lists."""
        signs = np.frombuffer(b"".join(group["signs"].to_pylist()), np.uint32)
        members = np.frombuffer(b"".join(group["members"].to_pylist()), np.int64)
        order = np.lexsort((members, signs))
        signs, members = signs[order], members[order]
        fresh = np.append(True, (signs[1:] != signs[:-1]) | (members[1:] != members[:-1]))
        signs, members = signs[fresh], members[fresh]
        starts = np.flatnonzero(np.append(True, signs[1:] != signs[:-1]))
        sizes = np.diff(np.append(starts, len(signs)))
        size, first = np.repeat(sizes, sizes), np.repeat(starts, sizes)
        long = members[size > longest]
        left, right = [], []
        short = np.flatnonzero((size > 1) & (size <= longest))
        for step in range(1, longest):
            short = short[short + step < first[short] + size[short]]
            left.append(members[short])
            right.append(members[short + step])
        pairs, counts = np.unique(np.stack([np.concatenate(left), np.concatenate(right)], 1), axis=0, return_counts=True)
        nodes, often = np.unique(long, return_counts=True)
        return pa.table({"a": np.concatenate([pairs[:, 0], nodes]), "b": pa.array(np.concatenate([pairs[:, 1], nodes]), mask=np.arange(len(pairs) + len(nodes)) >= len(pairs)),
                         "n": np.concatenate([counts, often])})

    return pair


def common_signatures(listed: DataFrame) -> DataFrame:
    """(a, b, n) for nodes that share n short lists, and (a, null, n) for a node in n long ones."""
    return staged(listed.groupBy("bucket").applyInArrow(_pair_lists(LONG_LIST), "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")), "common")


def _whole_sets(width: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, offsets in shingle_sets(batch["text"], width):
                ids = set_ids(hashes, offsets)
                yield pa.RecordBatch.from_pydict({
                    "set_id": pa.array([i.tobytes() for i in ids], pa.binary()), "node": ids[:, 0].copy().view(np.int64),
                    "shingles": pa.array([hashes[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())})

    return emit


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch["x"], batch["y"]):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            keep.append(bool(similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y))))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough."""
    # Many pairs may share `a`: their other sets come first, so that a hot `a` can be split.
    other = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    one = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    return in_python(pairs.select("a", "b").join(other, "b").join(one, "a").select("a", "b", "x", "y"), _verify, "a binary, b binary")


def settle(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that join the same groups as all similar ones among `pairs` (a, b, rank; a set's best partner ranks highest)."""
    pairs = staged(pairs.groupBy("a", "b").agg(F.max("rank").alias("rank")), "pairs")
    first = staged(pairs.groupBy("b").agg(F.max(F.struct("rank", "a")).alias("best")).select("best.a", "b"), "first")
    links = staged(verified(first, sets), "links")
    rest = pairs.join(first.withColumnRenamed("a", "tried"), "b").filter("a <> tried").select("a", "b")
    labels = components(links)
    for side in ("a", "b"):
        own = labels.select(F.col("node").alias(side), F.col("label").alias(f"label_{side}"))
        rest = rest.join(own, side, "left").withColumn(f"label_{side}", F.coalesce(f"label_{side}", side))
    return links.union(staged(verified(rest.filter("label_a <> label_b"), sets), "links"))


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for shingles in batch["shingles"]:
            counts += np.bincount((np.frombuffer(shingles.as_buffer(), np.uint64) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"slot": slots, "n": counts[slots]})


def _rarest(counts):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = np.frombuffer(counts.value, np.float32)
        for batch in batches:
            ids, shingles, typical = [], [], []
            for set_id, own in zip(batch["set_id"].to_pylist(), batch["shingles"]):
                own = np.frombuffer(own.as_buffer(), np.uint64)
                often = level[(own % np.uint64(COUNTERS)).astype(np.int64)]
                enough = len(own) - -(-len(own) * WHOLE // PART) + 1
                rare = np.lexsort((own, often))[:enough]
                rare = rare[often[rare] > 0]  # those of one set alone lead nowhere
                ids += [set_id] * len(rare)
                shingles.append(own[rare])
                typical.append(np.full(len(rare), often.mean(), np.float32))
            joined = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
            yield pa.RecordBatch.from_pydict({"set_id": pa.array(ids, pa.binary()), "shingle": joined(shingles, np.uint64).view(np.int64),
                                              "typical": joined(typical, np.float32)})

    return emit


def _link_block(group: pd.DataFrame) -> pd.DataFrame:
    """Links (set, smallest set of its component) among the sets of two blocks, by counting common shingles."""
    group = group.drop_duplicates("set_id").sort_values("set_id")
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), times[column] > 1
    rank = np.cumsum(times > 1) - 1
    row, column = row[shared], rank[column[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [at, at + 4096])
        table = np.zeros((len(sets), 4096), np.float32)
        table[row[a:b], column[a:b] - at] = 1
        common += table @ table.T
    linked = similar(common, sizes[:, None], sizes[None, :])
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        new = np.where(linked, label[None, :], len(sets)).min(1)
        new = np.minimum(new, new[new])
        if (new == label).all():
            break
        label = new
    ids, moved = group["set_id"].to_numpy(), label != np.arange(len(sets))
    return pd.DataFrame({"a": ids[moved], "b": ids[label[moved]]})


def _in_blocks(sets: DataFrame) -> DataFrame:
    """Each set once for every pair of blocks in which it is compared; `pair` names the pair.

    Only strays are compared, with each other and with the rest. Similar sets lie in the same size class or in
    neighbours (a class spans a ratio of 1.3). The driver holds two numbers per class.
    """
    size = F.octet_length("shingles") / 8
    classed = sets.withColumn("class", F.floor(F.log(size) / math.log(1.3)).cast("int"))
    kind = lambda stray, size_class: F.concat(F.when(stray, "s").otherwise("r"), size_class.cast("string"))
    blocks = {r["kind"]: math.ceil(r["count"] / BLOCK) for r in classed.groupBy(kind(F.col("stray"), F.col("class")).alias("kind")).count().collect()}
    counts = F.create_map(*[F.lit(x) for item in (blocks or {"": 0}).items() for x in item])
    number = lambda of: F.coalesce(F.try_element_at(counts, of), F.lit(0))
    own = kind(F.col("stray"), F.col("class"))
    name = F.concat_ws("-", own, F.pmod(F.xxhash64("set_id"), number(own)))
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    parts = []
    for near in (-1, 0, 1):
        for stray in (True, False):
            of = kind(F.lit(stray), F.col("class") + near)
            meets = upto(number(of)) if stray else F.when(F.col("stray"), upto(number(of))).otherwise(F.array().cast("array<int>"))
            parts.append(F.transform(meets, lambda i: F.concat_ws("-", of, i)))
    others = F.concat(*parts)
    pair = lambda other: F.concat_ws("+", F.least(F.col("name"), other), F.greatest(F.col("name"), other))
    return classed.withColumn("name", name).select("set_id", "shingles", F.explode(F.transform(others, pair)).alias("pair"))


def link_crowd(sets: DataFrame) -> DataFrame:
    """Links (a, b) that join all similar sets of a table (set_id, shingles)."""
    spark = sets.sparkSession
    counted = in_python(sets, _count_shingles, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    level = np.zeros(COUNTERS, np.float32)
    level[counted["slot"].to_numpy()] = np.log2(counted["n"].to_numpy())
    lists = staged(in_python(sets, _rarest(spark.sparkContext.broadcast(level.tobytes())), "set_id binary, shingle long, typical float"), "rarest")
    best = lists.groupBy("shingle").agg(F.max(F.struct("typical", "set_id")).alias("best"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    stars = lists.join(best, "shingle").filter("set_id <> best.set_id").select(
        F.col("best.set_id").alias("a"), F.col("set_id").alias("b"), F.col("best.typical").alias("rank"))
    links = settle(stars, sets)
    labels = components(links)
    labelled = staged(lists.join(labels, F.col("set_id") == F.col("node"), "left").select("shingle", "set_id", F.coalesce("label", "set_id").alias("label")), "lists")
    main = (labelled.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle")
            .agg(F.max(F.struct("n", "label")).alias("main"), F.count(F.lit(1)).alias("groups")).filter("groups > 1"))
    met = labelled.join(main, "shingle").groupBy("set_id").agg(F.max(F.col("label") != F.col("main.label")).alias("stray"))
    blocks = _in_blocks(staged(sets.join(met, "set_id").select("set_id", "shingles", "stray"), "strays"))
    return links.union(blocks.groupBy("pair").applyInPandas(_link_block, "a binary, b binary"))


def link_documents(docs: DataFrame, described: DataFrame, sets: DataFrame, pairs: DataFrame, crowd: DataFrame, width: int) -> DataFrame:
    """One row (doc_id, n_shingles, component_id) per row of `described` (doc_id, set_id, n_shingles).

    `sets` has one row (set_id, node, doc_id) per distinct set, `pairs` (a, b) the candidates among the nodes, and
    `crowd` (node) those that are too many to be paired.
    """
    share_package(docs.sparkSession)
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).union(crowd).distinct()
    wanted = staged(sets.join(nodes, "node").select(F.col("doc_id").alias("wanted")).distinct(), "wanted")
    picked = F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted
    texts = docs.join(picked, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi").select("text")
    whole = staged(in_python(texts, _whole_sets(width), "set_id binary, node long, shingles binary").filter("octet_length(shingles) > 0")
                   .dropDuplicates(["set_id"]), "whole")
    named = lambda side: whole.select(F.col("node").alias(f"node_{side}"), F.col("set_id").alias(side))
    candidates = pairs.toDF("node_a", "node_b").join(named("a"), "node_a").join(named("b"), "node_b").select("a", "b", F.lit(0).alias("rank"))
    links = settle(candidates, whole)
    crowded = staged(whole.join(crowd.distinct(), "node", "left_semi").select("set_id", "shingles"), "crowd")
    if not crowded.isEmpty():
        links = links.union(link_crowd(crowded))

    labels = components(links)
    classes = sets.join(labels.withColumnRenamed("node", "linked"), F.col("set_id") == F.col("linked"), "left").select(
        "set_id", "doc_id", F.coalesce("label", "set_id").alias("label"))
    smallest = classes.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    # A written table on this side lets Spark split the shuffle partition of a set with very many copies.
    names = staged(classes.join(smallest, "label").select(F.col("set_id").alias("of"), "component_id"), "classes")
    return described.join(names, F.col("set_id") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
