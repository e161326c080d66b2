"""Vectorised views of an Arrow string column as UTF-8 bytes: words, rolling hashes, sets.

The operators of this package that run Python read a whole Arrow column at once. These
helpers cut it into blocks of bounded size (so memory does not follow the batch) and find
words and hash byte ranges with a handful of numpy passes instead of a loop per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Block:
    """Some consecutive rows of a column: row i is ``data[starts[i]:ends[i]]``, with no gaps."""

    first_row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``block_bytes``; a longer row is a block alone.

    A null row has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.dtype(np.int64 if wide else np.int32)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind, len(column) + 1, column.offset * kind.itemsize).astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        at = offsets[row]
        yield Block(row, raw[at : offsets[end]], offsets[row:end] - at, offsets[row + 1 : end + 1] - at)
        row = end


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of an odd number modulo 2**64 and of its inverse, kept for reuse."""
    if len(_POWERS[0]) < size:
        for k, base in enumerate((int(_ODD), pow(int(_ODD), -1, 1 << 64))):
            table = np.full(size, np.uint64(base), np.uint64)
            table[0] = 1
            _POWERS[k] = np.multiply.accumulate(table, out=table)
    return _POWERS[0], _POWERS[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that each output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RollingHash:
    """Hashes of any byte range of a block, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _powers(max(len(data) + 1, BLOCK_BYTES + 1))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=self._sums[1:])

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse[starts]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.raw(starts, ends) + (ends - starts).astype(np.uint64) * _ODD)


def _table(excluded: list[tuple[int, int]], lower: bool) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[ord("A") : ord("Z") + 1] += 32
    for first, last in excluded:
        table[first : last + 1] = 0
    return table


#: Byte to word byte, 0 for separators. ``SPACED``: words between white space, A-Z lowered.
SPACED = _table([(0x09, 0x0D), (0x20, 0x20)], lower=True)
#: Letters, digits and everything beyond ASCII, A-Z lowered.
ALPHANUMERIC = _table([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)], lower=True)


@dataclass
class Words:
    """Words of a block in order; ``row`` is the block's row of each."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    hashes: np.ndarray


def word_bounds(block: Block, table: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and rows of a block's words. A NUL byte is part of a word under ``SPACED``."""
    keep = table != 0
    keep[0] = table is SPACED
    inside = keep[block.data]
    filled = block.starts < block.ends
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    at = block.starts[filled]
    first[at] = inside[at]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    at = block.ends[filled] - 1
    last[at] = inside[at]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(block.ends, starts, "right")


def words(block: Block, table: np.ndarray = SPACED) -> Words:
    """Find and hash the words of a block."""
    starts, ends, row = word_bounds(block, table)
    return Words(starts, ends, row, RollingHash(table[block.data]).of(starts, ends))


def shingles(found: Words, rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words, sorted within each row, and row offsets.

    A row with fewer words, but not none, has one shingle of all its words."""
    counts = np.bincount(found.row, minlength=rows)
    firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    n = len(found.row)
    joined = np.zeros(n, np.uint64)
    left = (firsts + counts)[found.row] - np.arange(n)
    for k in range(size):
        at = np.flatnonzero(left > k)
        joined[at] = mix(joined[at] * _ODD + found.hashes[at + k])
    begins = (left >= size) | ((np.arange(n) == firsts[found.row]) & (counts[found.row] < size))
    rows_of, joined = found.row[begins], joined[begins]
    order = np.lexsort((joined, rows_of))
    rows_of, joined = rows_of[order], joined[order]
    if len(joined):
        new = np.ones(len(joined), bool)
        new[1:] = (joined[1:] != joined[:-1]) | (rows_of[1:] != rows_of[:-1])
        rows_of, joined = rows_of[new], joined[new]
    return joined, np.concatenate([[0], np.cumsum(np.bincount(rows_of, minlength=rows))]).astype(np.int64)


def code_points(block: Block) -> np.ndarray:
    """For each byte position (and the end), how many code points of the block begin before it."""
    begun = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum((block.data & 0xC0) != 0x80, out=begun[1:])
    return begun
