"""Hashing of words and byte strings over whole Arrow columns with numpy.

Texts are handled in chunks of about a megabyte, so memory stays bounded for
any number of rows; a single longer text forms a chunk of its own. A string's
hash is a polynomial over its bytes modulo 2**64, taken from running sums, so
every substring costs the same few operations whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15

# Space, tab, line feed, vertical tab, form feed and carriage return part words.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, 0 to n - 1."""
    base = np.full(n, MULTIPLIER, dtype=np.uint64)
    base[0] = 1
    inverse = np.full(n, pow(MULTIPLIER, -1, 1 << 64), dtype=np.uint64)
    inverse[0] = 1
    return np.cumprod(base), np.cumprod(inverse)


class RunningHash:
    """Hashes of any stretch [start, end) of a sequence of numbers."""

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        # Round up, so that chunks of like size share one table of powers.
        up, self._down = _powers(max(CHUNK_BYTES + 1, 1 << (n - 1).bit_length()))
        self._sums = np.zeros(n, dtype=np.uint64)
        np.cumsum(values.astype(np.uint64, copy=False) * up[: n - 1], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``first row, end row, bytes, offsets`` of consecutive rows; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]: offsets[end]], offsets[first: end + 1] - offsets[first]
        first = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``starts, ends`` of all words, and per text the number of words before it (one more at the end)."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(IS_SPACE[data], out=inside[:-1])
    first = np.empty_like(inside)
    first[0] = True
    np.logical_not(inside[:-1], out=first[1:])
    first[offsets] = True  # a word never runs on into the next text
    starts = np.flatnonzero(inside & first)
    last = np.ones(len(data), dtype=bool)
    np.logical_or(~inside[1:], first[1:], out=last)
    ends = np.flatnonzero(inside[:-1] & last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return RunningHash(BYTE_VALUES[data]).of(starts, ends)
