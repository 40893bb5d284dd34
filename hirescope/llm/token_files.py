"""Token-id files for training: flat unsigned integers with 64-bit document offsets, memory-mapped.

A data set is a folder of shards in ascending id order. A shard has two files:

- `<shard>.bin`: the ids of its documents one after another, as little-endian unsigned 16-bit integers if
  the vocabulary fits, else 32-bit.
- `<shard>.idx`: for n documents, n + 1 offsets into the ids (64-bit unsigned), n document ids (64-bit
  signed) and n bytes that are 1 where the document id is present.

The shard table (`shards`) names the files of the tasks that succeeded and gives each shard's `base`, the
number of ids before it, by a prefix sum over the shards.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.tables import in_python, partitions, staged
from hirescope.llm.tokens import encoder, share_vocabulary


def _write_shards(vocabulary, folder: str, end_id: int, width: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, ids, lengths = encoder(vocabulary.value).encode_column, [], []
        # A name of its own for each attempt: a repeated task never touches the files of another.
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        store, path = fs.FileSystem.from_uri(folder)
        with store.open_output_stream(f"{path}/{name}.bin") as out:
            for batch in batches:
                ids += batch["doc_id"].to_pylist()
                for tokens in encode(batch["text"]):
                    tokens = np.append(tokens, np.uint32(end_id))
                    out.write(tokens.astype(width).tobytes())
                    lengths.append(len(tokens))
        if not ids:
            store.delete_file(f"{path}/{name}.bin")
            return
        with store.open_output_stream(f"{path}/{name}.idx") as out:
            out.write(np.concatenate([[0], np.cumsum(lengths)]).astype("<u8").tobytes())
            out.write(np.array([i or 0 for i in ids], "<i8").tobytes())
            out.write(np.array([i is not None for i in ids], "u1").tobytes())
        yield pa.RecordBatch.from_pydict({"shard": [name], "part": pa.array([int(name[:6])], pa.int32()), "n_docs": [len(ids)], "n_tokens": [sum(lengths)]})

    return write


def write_tokens(docs: DataFrame, vocabulary_file: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encodes every text of `docs` and writes the token files to `folder`, a URI that all workers reach.

    `end_id` follows each document; null texts count as empty. Documents are in ascending `doc_id` order,
    null ids first, repeated ids in text order. Returns the shard table: shard, part, n_docs, n_tokens,
    base, width. Only `doc_id` and `text` are read; an empty table gives no shards.
    """
    vocabulary = share_vocabulary(docs.sparkSession, vocabulary_file)
    width = "<u2" if encoder(vocabulary.value).tokenizer.get_vocab_size() <= 2**16 else "<u4"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    ordered = (docs.select("doc_id", "text").repartitionByRange(partitions(docs), "doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    shards = staged(in_python(ordered, _write_shards(vocabulary, folder, end_id, width),
                              "shard string, part int, n_docs long, n_tokens long"), "shards")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    return shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).withColumn("width", F.lit(width))


def open_shard(folder: str, shard: str, width: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, offsets, document ids and their presence. Local files are memory-mapped, others read."""
    store, path = fs.FileSystem.from_uri(folder)

    def load(name):
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(f"{path}/{name}", np.uint8, "r")
        with store.open_input_file(f"{path}/{name}") as file:
            return np.frombuffer(file.read(), np.uint8)

    tokens, index = load(f"{shard}.bin").view(width), load(f"{shard}.idx")
    n = (len(index) - 8) // 17
    return tokens, index[: 8 * n + 8].view("<u8"), index[8 * n + 8 : 16 * n + 8].view("<i8"), index[16 * n + 8 :]


def _read_shards(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens, offsets, ids, present = open_shard(folder, row["shard"], row["width"])
                crcs = [zlib.crc32(tokens[int(a) : int(b)].astype("<u4")) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(np.array(ids), mask=np.asarray(present) == 0), "start": row["base"] + offsets[:-1].astype(np.int64),
                    "n_tokens": np.diff(offsets).astype(np.int64), "ids_crc32": pa.array(crcs, pa.int64())})

    return read


def read_documents(shards: DataFrame, folder: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids before it), n_tokens, ids_crc32 of its ids as 32-bit."""
    dealt = shards.repartition(partitions(shards), "shard")
    return in_python(dealt, _read_shards(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")
