"""Token ids of whole text columns, with the vocabulary file of a public tokenizer."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hirescope.llm.words import text_slices

# Spark runs a task on every core already; the tokenizer's own threads would only compete with them.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
# White space other than these two may join its neighbours into one token, so such texts are encoded whole.
_OTHER_SPACE = "[\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
# The tokenizers split between a word of Latin letters and the ASCII signs after it; an apostrophe may start a token such as 's.
_LATIN = re.compile(r"[ \n]*[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f]+")
_SIGNS = string.punctuation.replace("'", "")
# Distinct pieces whose ids a worker remembers (about 200 bytes each).
REMEMBERED = 400_000
# Texts are encoded in slices of about this many bytes: the larger, the fewer times a word is looked up.
SLICE_BYTES = 4_000_000
# Pieces that the tokenizer encodes in one call; its results take far more memory than their ids.
TOGETHER = 200


def _cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.StringArray]:
    """The words of consecutive texts, each with the white space before it, and where they start."""
    space = (data == 32) | (data == 10)
    first = space.copy()
    first[1:] &= ~space[:-1]
    first[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(first)
    bounds = np.append(starts, len(data)).astype(np.int32)
    return starts, pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data))


def _spaced_words(text: str) -> list[str]:
    """The words of one text, each with the white space before it."""
    data = np.frombuffer(text.encode(), np.uint8)
    return _cut(data, np.array([0, len(data)]))[1].to_pylist()


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Reads a tokenizer's JSON file (a few MB) where the session runs and sends it to the workers."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class Encoder:
    """Encodes texts piece by piece: a word with the white space before it, or without where the tokenizer drops it.

    The tokenizers split between a word and the white space after it in any case, so the ids of a text are
    those of its pieces in a row. Arrow numbers the distinct pieces of many texts, and only those are looked up
    or, if new, encoded. A new piece that ends in signs is put together from its word and its signs. `memory` is
    the share of `REMEMBERED` pieces that may be kept, and of `SLICE_BYTES` that are encoded at a time.
    """

    def __init__(self, vocabulary: str, memory: float = 1.0):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[str, bytes] = {}
        self.memory = memory
        spaced, bare, empty = self._encode(["\n a", "a", " "])
        self.drops_space = spaced == bare and not empty

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for at in range(0, len(texts), TOGETHER)
                for found in self.tokenizer.encode_batch_fast(texts[at : at + TOGETHER], add_special_tokens=False)]

    def _learn(self, new: set[str]) -> dict[str, bytes]:
        """The ids of new pieces and of their parts, which are remembered while there is room."""
        known = self.known
        words = ((piece, piece.rstrip(_SIGNS)) for piece in new)
        signed = {piece: (word, piece[len(word):]) for piece, word in words if len(word) < len(piece) and _LATIN.fullmatch(word)}
        parts = (new - signed.keys()).union(chain.from_iterable(signed.values()))
        parts = list(filterfalse(known.__contains__, parts))
        ids = dict(zip(parts, self._encode(parts)))
        for piece, both in signed.items():
            ids[piece] = b"".join(ids[part] if part in ids else known[part] for part in both)
        if len(known) + len(ids) <= REMEMBERED * self.memory:
            known.update(ids)
        return ids

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        ids = list(map(self.known.get, pieces))
        new = [i for i, found in enumerate(ids) if found is None]
        learned = self._learn({pieces[i] for i in new})
        for i in new:
            ids[i] = learned[pieces[i]]
        return ids

    def _encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of consecutive texts in a row, and where each text's ids begin (one more at the end)."""
        if not len(data):
            return np.zeros(0, "<u4"), np.zeros(len(offsets), np.int64)
        starts, pieces = _cut(data, offsets)
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if self.drops_space:
            distinct = list(map(str.strip, distinct))
        ids = pa.array(self._ids_of(distinct), pa.large_binary()).take(pieces.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1) // 4
        return np.frombuffer(ids.buffers()[2], "<u4", ends[-1]), ends[np.searchsorted(starts, offsets)]

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text of a list, as `encode_column` gives them."""
        return list(self.encode_column(pa.array(texts, pa.string())))

    def encode_column(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of an Arrow column, in order, as little-endian unsigned 32-bit integers; none for null
        and empty texts."""
        whole = pc.match_substring_regex(column, _OTHER_SPACE).fill_null(False)
        sliced = pc.if_else(whole, "", column) if pc.any(whole).as_py() else column
        for row, data, offsets in text_slices(sliced, int(SLICE_BYTES * self.memory)):
            ids, starts = self._encode_slice(data, offsets)
            for i, (start, end) in enumerate(pairwise(starts.tolist()), row):
                yield np.frombuffer(self._encode([column[i].as_py()])[0], "<u4") if whole[i].as_py() else ids[start:end]


@lru_cache(maxsize=1)
def encoder(vocabulary: str, memory: float = 1.0) -> Encoder:
    """The worker's encoder, kept from task to task."""
    return Encoder(vocabulary, memory)
