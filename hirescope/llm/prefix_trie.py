"""A trie of conversations: which openings they share, turn by turn, and what sharing them saves.

A chain of digests names every opening: each turn's digest covers all turns before it. Conversations are grouped
by whole blocks of turns first, so a long common opening costs one row per block and not one per conversation
and turn. Single turns matter only where different blocks follow the same opening: there, and only there, the
turns of the sibling blocks are merged one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.tables import in_python, staged, word_count

# Turns in one block.
BLOCK = 4
ROOT = bytes(16)
_TURNS = pa.list_(pa.struct([("node", pa.binary()), ("words", pa.int64())]))
_BLOCKS = pa.schema([("conv_id", pa.int64()), ("above", pa.binary()), ("block", pa.binary()), ("start", pa.int64()),
                     ("turns", _TURNS), ("ends", pa.bool_())])


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of conversations whose turns come in order; a conversation may span batches of any number."""
    current, above, at, start, turns = object(), ROOT, ROOT, 0, []
    for batch in batches:
        rows = []
        for conv_id, sign, words in zip(*(batch[c].to_pylist() for c in ("conv_id", "sign", "words"))):
            if turns and (conv_id != current or len(turns) == BLOCK):
                rows.append((current, above, at, start, turns, conv_id != current))
                above, start, turns = at, start + len(turns), []
            if conv_id != current:
                current, above, at, start = conv_id, ROOT, ROOT, 0
            at = hashlib.blake2b(at + sign, digest_size=16).digest()
            turns.append({"node": at, "words": words})
        yield _as_batch(rows)
    yield _as_batch([(current, above, at, start, turns, True)] if turns else [])


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_BLOCKS)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _BLOCKS)], schema=_BLOCKS)


def _turn_nodes(blocks: DataFrame) -> DataFrame:
    """One row per turn of each block, with the opening before it as `parent`."""
    before = F.when(F.col("i") == 0, F.col("above")).otherwise(F.get("turns.node", F.col("i") - 1))
    return blocks.select("*", F.posexplode("turns").alias("i", "turn")).select(
        "turn.node", before.alias("parent"), (F.col("start") + F.col("i") + 1).alias("depth"), "turn.words", "n_convs", "first_conv")


def _subtree_sums(tree: DataFrame, deepest: int) -> DataFrame:
    """Sums `leaves` and `saved` over the subtree of each row of `tree` (node, up, leaves, saved).

    In turn k a row takes over the sums of the rows 2**k levels below it, so the number of turns grows with the
    logarithm of the depth.
    """
    reach = 1
    while reach <= deepest:
        gained = tree.filter("up is not null").groupBy(F.col("up").alias("at")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        jump = tree.filter("up is not null").select(F.col("node").alias("via"), F.col("up").alias("further"))
        tree = staged(
            tree.join(gained, F.col("node") == F.col("at"), "left").join(jump, F.col("up") == F.col("via"), "left").select(
                "node", F.col("further").alias("up"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
                (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")), "subtrees")
        reach *= 2
    return tree.select(F.col("node").alias("of"), "leaves", "saved")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    `turns` has conv_id, turn, role and text. Turns are ordered by `turn`, null first, then by a digest of role and
    text; null role and text count as empty, and repeated rows are turns of their own. `conversations` (conv_id)
    may name conversations without any turn. Rows whose conv_id is null form one conversation. Other columns are
    ignored.

    Nodes: node, parent (null at the root), depth, conv_id (smallest member), parent_conv_id, n_convs (conversations
    that start with this opening), n_children, n_leaves (childless nodes of the subtree), saved_tokens (words that
    need not be read again when every shared opening of the subtree is read once). Ends: conv_id, node. Without
    conversations both are empty.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    signed = turns.select("conv_id", "turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("sign"),
                          word_count(F.col("text")).alias("words"))
    ordered = signed.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "sign")
    chained = staged(in_python(ordered, _chain, "conv_id long, above binary, block binary, start long, "
                                                "turns array<struct<node: binary, words: long>>, ends boolean"), "blocks")
    ends = chained.filter("ends").select("conv_id", F.col("block").alias("node"))
    if conversations is not None:
        known = ends.select(F.col("conv_id").alias("known"))
        silent = conversations.select("conv_id").distinct().join(known, F.col("conv_id").eqNullSafe(F.col("known")), "left_anti")
        ends = ends.union(silent.select("conv_id", F.lit(ROOT).alias("node")))
    ends = staged(ends, "ends")

    blocks = staged(chained.groupBy("above", "block").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("first_conv"), F.min("start").alias("start"),
        F.any_value("turns").alias("turns")), "distinct-blocks")
    siblings = blocks.groupBy(F.col("above").alias("fork")).agg(F.count(F.lit(1)).alias("ways")).filter("ways > 1").select("fork")
    forked = _turn_nodes(blocks.join(siblings, F.col("above") == F.col("fork"), "left_semi"))
    merged = forked.groupBy("node").agg(F.any_value("parent").alias("parent"), F.min("depth").alias("depth"), F.min("words").alias("words"),
                                        F.sum("n_convs").alias("n_convs"), F.min("first_conv").alias("first_conv"))
    alone = _turn_nodes(blocks.join(siblings, F.col("above") == F.col("fork"), "left_anti"))
    root = ends.agg(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
                    F.lit(0).cast("long").alias("words"), F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("first_conv"))
    nodes = staged(root.filter("n_convs > 0").unionByName(merged).unionByName(alone), "nodes")

    # Below an opening of a single conversation there is one path: one leaf and nothing to save.
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("of")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    counted = staged(nodes.join(children, F.col("node") == F.col("of"), "left").select(
        "node", "parent", "depth", "words", "n_convs", "first_conv", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("single", F.lit(0)).alias("single")), "counted")
    shared = counted.filter("n_convs > 1")
    deepest = shared.agg(F.max("depth")).first()[0] or 0
    sums = _subtree_sums(shared.select(
        "node", F.col("parent").alias("up"), (F.col("single") + (F.col("n_children") == 0).cast("long")).alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved")), deepest)
    above = shared.select(F.col("node").alias("over"), F.col("first_conv").alias("above_conv"))
    trie = (counted.join(sums, F.col("node") == F.col("of"), "left").join(above, F.col("parent") == F.col("over"), "left").select(
        "node", "parent", "depth", F.col("first_conv").alias("conv_id"),
        F.when(F.col("parent").isNotNull(), F.coalesce("above_conv", "first_conv")).alias("parent_conv_id"),
        "n_convs", "n_children", F.coalesce("leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_tokens")))
    return trie, ends


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node; ids come in order and are hashed as they pass."""
    current, running = None, None
    for batch in batches:
        done = []
        for node, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
            if node != current:
                if running:
                    done.append((current, running.hexdigest()))
                current, running = node, hashlib.sha256(str(conv_id).encode())
            else:
                running.update(f",{conv_id}".encode())
        yield pa.RecordBatch.from_pydict({"at": pa.array([d[0] for d in done], pa.binary()), "ends_sha256": pa.array([d[1] for d in done], pa.string())})
    if running:
        yield pa.RecordBatch.from_pydict({"at": pa.array([current], pa.binary()), "ends_sha256": [running.hexdigest()]})


def with_end_digests(trie: DataFrame, ends: DataFrame) -> DataFrame:
    """Adds `ends_sha256`: the SHA-256 of the ascending, comma-joined ids of the conversations that end at each node."""
    ordered = ends.filter("conv_id is not null").repartition("node").sortWithinPartitions("node", "conv_id")
    digests = in_python(ordered, _hash_members, "at binary, ends_sha256 string")
    return trie.join(digests, F.col("node") == F.col("at"), "left").drop("at").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
