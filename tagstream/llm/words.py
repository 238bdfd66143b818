"""Word hashes over Arrow text columns, computed on the text bytes as a whole.

Tasks that count or compare words need a number per word, not the word. The
functions here find and hash all words of a block of texts with a few numpy
passes over its bytes, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BLOCK_BYTES = 512 << 10  # a worker needs many times this for its arrays, and keeps that memory afterwards

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[ord("A") : ord("Z") + 1] += np.uint64(32)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def unit(h: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from 64-bit hashes."""
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


@lru_cache(maxsize=1)
def _powers_of(length: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(length, _BASE, dtype=np.uint64)
    down = np.full(length, pow(_BASE, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; one size, kept by each worker, serves all usual blocks."""
    return _powers_of(max(BLOCK_BYTES, 1 << (length - 2).bit_length()) + 1)


@dataclass
class TextBlock:
    """The UTF-8 bytes of some consecutive texts; nulls count as empty."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array, max_rows: int = 1 << 16, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of bounded size (one text at least)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    size = 8 if wide else 4
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32, count=len(column) + 1, offset=column.offset * size)
    bounds = bounds.astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), row + max_rows, len(column))
        yield TextBlock(row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


@dataclass
class Words:
    """Words of a block: runs of bytes other than ASCII white space.

    ``rows[i]:rows[i + 1]`` are the words of text ``i``. Hashes ignore the
    case of A to Z.
    """

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray
    inverse: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_ids(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts())

    def prefix_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first ``length`` bytes of the words that have so many, and their positions."""
        which = np.flatnonzero(self.ends - self.starts >= length)
        start = self.starts[which]
        return mix((self.sums[start + length] - self.sums[start]) * self.inverse[start] + np.uint64(length)), which


def split_words(block: TextBlock) -> Words:
    """Find and hash all words of a block."""
    data, bounds = block.data, block.bounds
    inside = ~_IS_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = np.unique(bounds[(bounds > 0) & (bounds < len(data))])  # texts meet here
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(starts, ends, np.searchsorted(starts, bounds), hashes, sums, down)
