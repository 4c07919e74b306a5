"""Word and shingle hashes of whole Arrow batches of text.

A word is a maximal run of bytes other than space and U+0009 to U+000D, with
A-Z lower-cased.  Every byte of a batch is handled by array operations, so no
Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
#: every ASCII character that is no letter or digit
MARKS = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])

#: a fixed random value for every byte; capitals share those of small letters
_BYTE = np.random.default_rng(20_240_229).integers(1, 2**64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


def slices(column: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Row ranges of ``column`` with about ``limit`` bytes of text each, one row at least."""
    sizes = column.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, stop
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows in one array, and where each row begins (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base % 2**64, np.uint64)
    if count:
        steps[0] = 1
    return np.multiply.accumulate(steps)


class WordHasher:
    """Hashes words; keeps the powers it needs between batches.

    ``between`` tells which bytes separate words.
    """

    def __init__(self, between: np.ndarray = WHITE) -> None:
        self.between, self.values = between, np.where(between, np.uint64(0), _BYTE)
        self.up = self.down = np.zeros(0, np.uint64)

    def words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and the index of each row's first word (one entry more than rows)."""
        data, rows = text_bytes(column)
        starts = self.starts(data, rows)
        return self.hashes(data, starts), np.searchsorted(starts, rows)

    def starts(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where the words of some rows begin; a word never runs from one row into the next."""
        begins = ~self.between[data]
        solid = begins.copy()
        begins[1:] &= ~solid[:-1]
        heads = rows[:-1][rows[:-1] < rows[1:]]
        begins[heads] = solid[heads]
        return np.flatnonzero(begins)

    def hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hashes of the words that begin at ``starts``."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        if len(data) > len(self.up):
            self.up = _powers(_BASE, len(data))
            self.down = _powers(pow(_BASE, -1, 2**64), len(data))
        sums = np.add.reduceat(self.values[data] * self.up[:len(data)], starts)
        return mix(sums * self.down[starts])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; with fewer words, the whole sequence as one."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[:len(words) - size + 1]
    for k in range(1, size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - size + 1 + k])
    return out
