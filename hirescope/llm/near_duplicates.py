"""Near duplicates by an exact Jaccard join over word shingles: universe partition and pigeonhole.

Two sets that are similar enough differ in at most `d` shingles. If the universe of shingles is split by hash
into segments, at most `d` segments differ, and all others hold equal subsets. So each set lists a signature of
every non-empty segment subset, for the size band of its smaller partners, and similar sets share signatures.

Cost decides what happens with a signature. Short lists are paired, and a pair is a candidate only if it shares
as many signatures as the pigeonhole asks for. Long lists (frequent passages, large groups of variants) are not
paired. Only sets that may have no other common signature than those count as a crowd, which is linked by its
rarest shingles. All links are verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.linking import PART, WHOLE, common_signatures, in_buckets, link_documents, set_ids
from hirescope.llm.tables import in_python, partitions, staged
from hirescope.llm.words import mix, shingle_sets
from hirescope.session import share_package

WIDTH = 5
# Size bands: each ends at 1.5 times its start. Similar sets lie in the same band or in neighbours.
_EDGES = [1, 2]
while _EDGES[-1] < 2**40:
    _EDGES.append(max(_EDGES[-1] + 1, _EDGES[-1] * 3 // 2))
EDGES = np.array(_EDGES)


def differences(band: np.ndarray) -> np.ndarray:
    """Most shingles in which a set of the band and a similar one of at least its size can differ."""
    return (EDGES[band + 1] - 1) * (PART - WHOLE) // WHOLE


def segments(band: np.ndarray) -> np.ndarray:
    """Number of segments: enough that more than `differences` of them are not empty in nearly every set."""
    return np.where(differences(band) == 0, 1, EDGES[band] // 2 + 12)


def signatures(hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For the own and the next lower band: signatures, the set of each, and per set how many it must share.

    A set is in the lower band too where a similar smaller set can be.
    """
    sizes = np.diff(offsets)
    own = np.searchsorted(EDGES, np.maximum(sizes, 1), side="right") - 1
    row = np.repeat(np.arange(len(sizes)), sizes)
    for lower in (0, 1):
        band = np.maximum(own - lower, 0)
        takes = (sizes > 0) & ((own >= 1) & (sizes * WHOLE <= (EDGES[own] - 1) * PART) if lower else True)
        inside = takes[row]
        of, some = row[inside], hashes[inside]
        segment = (mix(some ^ np.uint64(3)) >> np.uint64(16)) % segments(band).astype(np.uint64)[of]
        key = of * np.int64(2**32) + segment.astype(np.int64)
        order = np.argsort(key, kind="stable")
        key, some = key[order], mix(some[order] ^ np.uint64(4))
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        sums = np.add.reduceat(some, starts) if len(starts) else np.zeros(0, np.uint64)
        of = key[starts] >> 32
        full = np.bincount(of, minlength=len(sizes))
        where = (key[starts] & (2**32 - 1)) * 64 + band[of]
        yield mix(sums + mix(where.astype(np.uint64))), of, np.where(takes, full - differences(band), 2**30)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, hashes, offsets in shingle_sets(batch["text"], WIDTH):
            ids = set_ids(hashes, offsets)
            need = [needed for _, _, needed in signatures(hashes, offsets)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].slice(row, len(ids)), "set_id": pa.array([i.tobytes() for i in ids], pa.binary()),
                "node": ids[:, 0].copy().view(np.int64),
                "n_shingles": np.diff(offsets), "need": np.minimum(*need)})


def _list_signatures(buckets: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, offsets in shingle_sets(batch["text"], WIDTH):
                nodes = set_ids(hashes, offsets)[:, 0]
                fresh = np.zeros(len(nodes), bool)
                fresh[np.unique(nodes, return_index=True)[1]] = True
                signs, of = (np.concatenate(x) for x in list(zip(*signatures(hashes, offsets)))[:2])
                yield in_buckets(signs[fresh[of]], nodes[of[fresh[of]]], buckets)

    return emit


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles, component_id.

    `component_id` is the smallest doc_id that can be reached over links. A text with fewer than five words has
    its whole word sequence as its one shingle; a text without words (or null) has none and is alone. Repeated
    rows and copies share a component. Rows without an id count, but name a component only if all its rows lack
    one. An empty table gives no rows. Only `doc_id` and `text` are read.
    """
    share_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    described = staged(in_python(docs, _describe, "doc_id long, set_id binary, node long, n_shingles long, need long"), "sets")
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(partitions(docs), total // 1_000_000)
    listed = in_python(docs.select("text"), _list_signatures(buckets), "bucket long, signs binary, members binary")
    common = common_signatures(listed)

    sets = described.filter("n_shingles > 0").groupBy("set_id").agg(
        F.first("node").alias("node"), F.first("need").alias("need"), F.min("doc_id").alias("doc_id"))
    long = common.filter("b is null").select("a", F.col("n").alias("n_long"))
    needs = staged(sets.join(long, F.col("node") == F.col("a"), "left")
                   .select("set_id", "node", "doc_id", (F.col("need") - F.coalesce("n_long", F.lit(0))).alias("need")), "needs")
    need = needs.groupBy("node").agg(F.min("need").alias("need"))
    pairs = staged(common.filter("b is not null").join(need.toDF("a", "need_a"), "a").join(need.toDF("b", "need_b"), "b")
                   .filter(F.col("n") >= F.greatest("need_a", "need_b")).select("a", "b"), "pairs")
    return link_documents(docs, described, needs, pairs, needs.filter("need <= 0").select("node"), WIDTH)
