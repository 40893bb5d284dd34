"""Near duplicates by SetSketch: registers of exponentially spaced, truncated minima.

A register holds how small the smallest exponential random value of a set's shingles is, on a logarithmic scale. Its
maximum over two sets is the register of their union, so sketches merge, and two sets agree in a register about as
often as their similarity says. Sets with an equal band of registers are candidates. The registers of both sides
together with the sizes of the sets then give the likelihood of every similarity; only candidates for which a
similarity of 0.8 can be ruled out go. All links are verified on the whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.linking import PART, WHOLE, common_signatures, in_buckets, link_documents, set_ids
from hirescope.llm.tables import in_python, partitions, staged
from hirescope.llm.words import mix, shingle_sets
from hirescope.session import share_package

WIDTH = 2
# Each band of four registers is equal with probability 0.8**4 at the threshold, so all 24 differ once in 300,000 pairs.
ROWS, BANDS = 4, 24
REGISTERS = ROWS * BANDS
# Base of the logarithmic scale, rate of the exponential values, and the greatest register value.
BASE, RATE, LIMIT = 1.001, 20.0, 2**16 - 1
# A similarity is ruled out where another one is e**10 times as likely.
RULED_OUT = 10.0
# Similarities below the threshold whose likelihood is compared with that of the threshold.
GRID = np.linspace(0, WHOLE / PART, 41)

_SEEDS = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64)).reshape(2, REGISTERS)


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The registers of each set, one row of 16-bit numbers per set; all 0 for an empty set."""
    full = np.flatnonzero(np.diff(offsets))
    registers = np.zeros((len(offsets) - 1, REGISTERS), np.uint16)
    if len(full):
        for i in range(REGISTERS):
            least = np.minimum.reduceat((hashes ^ _SEEDS[0, i]) * (_SEEDS[1, i] | np.uint64(1)), offsets[full])
            value = -np.log1p(-(least.astype(float) + 0.5) / 2.0**64 * (1 - 1e-15)) / RATE
            registers[full, i] = np.clip(np.floor(1 - np.log(value) / math.log(BASE)), 0, LIMIT)
    return registers


def likely(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Whether each pair of sketches, with the sizes of their sets, allows for a similarity at or over the threshold."""
    u = (n_left / (n_left + n_right))[:, None]
    v = 1 - u
    more, less = (left > right).sum(1)[:, None], (left < right).sum(1)[:, None]
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / math.log(BASE)
    over, under = chance(u - v * GRID), chance(v - u * GRID)
    log = more * np.log(over) + less * np.log(under) + (REGISTERS - more - less) * np.log(np.maximum(1 - over - under, 1e-9))
    fits = np.minimum(n_left, n_right) * PART >= np.maximum(n_left, n_right) * WHOLE
    return fits & (log[:, -1] >= log.max(1) - RULED_OUT)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, hashes, offsets in shingle_sets(batch["text"], WIDTH):
            ids = set_ids(hashes, offsets)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].slice(row, len(ids)), "set_id": pa.array([i.tobytes() for i in ids], pa.binary()),
                "node": ids[:, 0].copy().view(np.int64), "n_shingles": np.diff(offsets),
                "registers": pa.array([r.tobytes() for r in sketch(hashes, offsets)], pa.binary())})


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), REGISTERS)


def _list_bands(buckets: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = np.ascontiguousarray(_registers(batch["registers"])).view(np.uint64)  # four registers of 16 bits
            signs = mix(mix(bands) + np.arange(1, BANDS + 1, dtype=np.uint64))
            yield in_buckets(signs.ravel(), np.repeat(batch["node"].to_numpy(), BANDS), buckets)

    return emit


def _screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = likely(*(_registers(batch[c]) for c in ("x", "y")), *(batch[c].to_numpy() for c in ("n_x", "n_y"))) if len(batch) else []
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def sketch_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles, component_id.

    `component_id` is the smallest doc_id that can be reached over links. Sets are the distinct two-word shingles of
    a text; a single word is its own shingle, and a text without words (or null) has none and is alone. Repeated rows
    and copies share a component. Rows without an id count, but name a component only if all its rows lack one. An
    empty table gives no rows. Only `doc_id` and `text` are read.
    """
    share_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    described = staged(in_python(docs, _describe, "doc_id long, set_id binary, node long, n_shingles long, registers binary"), "sketches")
    sets = staged(described.filter("n_shingles > 0").groupBy("set_id").agg(
        F.first("node").alias("node"), F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")), "sets")
    buckets = max(partitions(docs), sets.count() * BANDS // 1_000_000)
    common = common_signatures(in_python(sets.select("node", "registers"), _list_bands(buckets), "bucket long, signs binary, members binary"))
    side = lambda node, registers, n: sets.select(F.col("node").alias(node), F.col("registers").alias(registers), F.col("n").alias(n))
    met = common.filter("b is not null").join(side("a", "x", "n_x"), "a").join(side("b", "y", "n_y"), "b").select("a", "b", "x", "y", "n_x", "n_y")
    pairs = staged(in_python(met, _screen, "a long, b long"), "pairs")
    return link_documents(docs, described, sets.select("set_id", "node", "doc_id"), pairs, common.filter("b is null").select(F.col("a").alias("node")), WIDTH)
