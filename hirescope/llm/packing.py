"""Vector best-fit packing of tokenised documents into training sequences.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared lengths, which is
what attention within documents costs). Pieces are taken in descending length, and each goes to the open
sequence that fits under every constraint and suits it best: the one whose free capacities have the smallest
weighted norm once the piece is in, or the one with the smallest weighted dot product with the piece.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.tables import in_python, staged
from hirescope.llm.tokens import encoder, share_vocabulary
from hirescope.session import share_package

# Pieces are packed in groups of about this many; each group leaves at most a few sequences unfilled.
GROUP_PIECES = 16_384


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, how the capacities weigh, and the rule that selects a sequence."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096**2
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)
    rule: str = "norm"


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece. No piece may exceed a whole sequence."""
    lengths = np.asarray(lengths, np.int64)
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    need = np.stack([lengths, np.ones_like(lengths), lengths**2], 1) / full
    if len(need) and need.max() > 1:
        raise ValueError("a piece exceeds the capacity of a whole sequence")
    free, filled = np.ones((256, 3)), np.zeros(256, np.int64)
    weights, used, first = np.array(capacity.weights), 0, 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    smallest = need.min(0) if len(need) else None
    open_ = np.zeros(0, np.int64)  # sequences that can still take the smallest piece
    for i in np.argsort(-lengths, kind="stable"):
        left = free[open_] - need[i]
        fits = np.flatnonzero((left >= -1e-12).all(1))
        if len(fits):
            score = (left[fits] ** 2) @ weights if capacity.rule == "norm" else free[open_[fits]] @ (weights * need[i])
            at = int(fits[np.argmin(score)])
            chosen = open_[at]
        else:
            if used == len(filled):
                free, filled = np.concatenate([free, np.ones_like(free)]), np.concatenate([filled, np.zeros_like(filled)])
            chosen, at, used = used, len(open_), used + 1
            open_ = np.append(open_, chosen)
        sequence[i], offset[i] = chosen, filled[chosen]
        free[chosen] -= need[i]
        filled[chosen] += lengths[i]
        if (free[chosen] < smallest - 1e-12).any():
            open_ = np.delete(open_, at)
    return sequence, offset


def _pieces(vocabulary, end_id: int, longest: int, memory: float):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value, memory).encode_column
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                rows += [(doc_id, k, a, len(ids[a : a + longest]), zlib.crc32(ids[a : a + longest]))
                         for k, a in enumerate(range(0, len(ids), longest))]
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def pack(docs: DataFrame, vocabulary_file: str, end_id: int = 1, capacity: Capacity = Capacity(), memory: float = 1.0) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Each text is encoded whole (null counts as empty) and followed by `end_id`. Only documents longer than a
    sequence are cut. Repeated rows are packed each; an empty table gives no rows. Only `doc_id` and `text`
    are read. Workers remember the ids of frequent words, about 80 MB each; `memory` is the share of it that they may use.
    """
    share_package(docs.sparkSession)
    vocabulary = share_vocabulary(docs.sparkSession, vocabulary_file)
    longest = min(capacity.tokens, int(capacity.attention**0.5))
    pieces = staged(in_python(docs.select("doc_id", "text"), _pieces(vocabulary, end_id, longest, memory),
                              "doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"])
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=sequence * groups + group["group"], offset=offset).drop(columns="group")

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(
        fill, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
