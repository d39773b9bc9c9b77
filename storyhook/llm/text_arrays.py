"""Vectorised access to batches of text.

Works on the UTF-8 buffer of an Arrow string column, so a batch is hashed with
a few numpy passes instead of one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes handled at once; only a single longer text exceeds it.
CHUNK_BYTES = 1 << 18

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BLANKS = np.zeros(256, bool)
_BLANKS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_PLACES = mix(np.arange(1, 4097, dtype=np.uint64) * _GOLDEN) | np.uint64(1)


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; null is empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole rows of about ``size`` bytes: first
    row, bytes and row offsets of each run."""
    data, offsets = buffers(column)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def _hash_runs(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash the words that begin at ``starts``, up to the next blank."""
    place = np.arange(len(data), dtype=np.int64)
    place[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    value = (_LOWER[data] + np.uint64(1)) * _PLACES[place & 4095]
    if place.max() > 4095:
        value *= (place >> 12).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    value[_BLANKS[data]] = 0
    return mix(np.add.reduceat(value, starts))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (runs of non-blank bytes, A-Z lower-cased)
    and the number of words per row.

    Rows longer than a chunk are hashed piece by piece, cut at blanks, so a
    very long text needs no more than its word hashes besides its own bytes.
    """
    rows = len(offsets) - 1
    inside = ~_BLANKS[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, offsets)) if rows else np.empty(0, np.int64)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    hashes, at = [], 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + 4 * CHUNK_BYTES)))
        end = starts[to] if to < len(starts) else len(data)
        hashes.append(_hash_runs(data[starts[at] : end], starts[at:to] - starts[at]))
        at = to
    return np.concatenate(hashes), counts


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words per row, and how many
    each row has. A row with fewer words has one shingle of all of them; a row
    without words has none."""
    words, counts = word_hashes(data, offsets)
    n = len(words)
    if not n:
        return np.empty(0, np.uint64), counts
    row = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(n)  # words from here to the row's end
    first = left == counts[row]
    shingle = np.full(n, np.uint64(size))
    for k in range(min(size, n)):
        shingle[: n - k] = np.where(left[: n - k] > k, mix(shingle[: n - k] * _GOLDEN + words[k:]), shingle[: n - k])
    keep = (left >= size) | (first & (left < size))
    shingle, row = shingle[keep], row[keep]
    order = np.lexsort((shingle, row))
    shingle, row = shingle[order], row[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (shingle[1:] != shingle[:-1]) | (row[1:] != row[:-1])
    return shingle[fresh], np.bincount(row[fresh], minlength=len(counts))
