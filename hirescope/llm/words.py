"""Word and word-shingle hashes of whole text columns, computed on the Arrow buffers.

A word is a maximal run of bytes outside `[\\x20\\x09-\\x0D]`, with A-Z lower-cased unless asked otherwise. Words are hashed
with a polynomial over their bytes, evaluated for all words of a slice at once from one prefix sum, so
the cost per text is a few array passes and no Python object per word. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, which bounds the temporary arrays.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values (a bijection whose output bits all depend on all input bits)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, bytes, row offsets) of consecutive rows, about `slice_bytes` at a time; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of a slice, and per row the position of its first word (one more at the end)."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a slice, and the rows' positions as in `word_bounds`."""
    starts, ends, rows = word_bounds(data, offsets)
    lower = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32) if fold_case else data
    size = 1 << max(21, len(data).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = sums[1:]  # worked on in place: these arrays are eight times as large as the texts
    terms[:] = lower
    terms += np.uint64(1)
    terms *= up[: len(data)]
    np.cumsum(terms, out=terms)
    hashes = (sums[ends] - sums[starts]) * down[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), rows


def shingle_hashes(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every `width`-word window, with the row it belongs to.

    A row with fewer words, but at least one, has one window: its whole word sequence.
    """
    counts = np.diff(rows)
    row_of = np.repeat(np.arange(len(counts)), counts)
    windows = max(len(words) - width + 1, 0)
    hashes = np.zeros(windows, np.uint64)
    for k in range(width):
        hashes = hashes * _STEP + words[k : k + windows]
    whole = row_of[:windows] == row_of[width - 1 :] if windows else np.zeros(0, bool)
    short_rows = np.flatnonzero((counts > 0) & (counts < width))
    short = np.zeros(len(short_rows), np.uint64)
    for k in range(width - 1):
        has = counts[short_rows] > k
        short[has] = short[has] * _STEP + words[rows[short_rows[has]] + k]
    short += counts[short_rows].astype(np.uint64)
    return mix(np.concatenate([hashes[whole], short])), np.concatenate([row_of[:windows][whole], short_rows])


def shingle_sets(column: pa.Array | pa.ChunkedArray, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, hashes, offsets): per row its distinct shingle hashes in ascending order."""
    for row, data, offsets in text_slices(column):
        hashes, row_of = shingle_hashes(*word_hashes(data, offsets), width)
        order = np.lexsort((hashes, row_of))
        hashes, row_of = hashes[order], row_of[order]
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (row_of[1:] != row_of[:-1])
        hashes, row_of = hashes[fresh], row_of[fresh]
        yield row, hashes, np.searchsorted(row_of, np.arange(len(offsets)))
