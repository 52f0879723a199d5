"""Words of whole text columns as arrays of 64-bit hashes.

Texts arrive from Spark as Arrow batches whose characters lie in one buffer.
The functions here find and hash all words of many texts with a few array
operations, in slabs of bounded size however long a single text is.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return; A-Z count as a-z. All arithmetic is modulo 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLAB_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


def inverse(odd: np.uint64) -> np.uint64:
    """The inverse of an odd number modulo 2^64."""
    return np.uint64(pow(int(odd), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd base and of its inverse, grown on demand."""

    def __init__(self, base: np.uint64):
        self.base, self.up, self.down = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            self.up = np.full(size, self.base, np.uint64)
            self.down = np.full(size, inverse(self.base), np.uint64)
            self.up[0] = self.down[0] = 1
            np.multiply.accumulate(self.up, out=self.up)
            np.multiply.accumulate(self.down, out=self.down)
        return self.up, self.down


BYTE_POWERS = Powers(BASE)
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """Position-independent hash of values[start:end] for each pair of bounds."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of the texts `rows[0]` to `rows[1]` of a batch."""

    rows: tuple[int, int]
    first: np.ndarray  # index of each text's first word, and the total at the end
    hashes: np.ndarray
    starts: np.ndarray  # byte positions in `data`
    ends: np.ndarray
    data: np.ndarray  # the bytes of the whole column
    offsets: np.ndarray  # where each of these texts begins in `data`, and the end

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, and where each text starts (nulls are empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), offsets


def _slab(data: np.ndarray, lo: int, hi: int, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and bounds of the words in data[lo:hi]; words never cross the positions `cuts`."""
    b = data[lo:hi]
    inside = np.zeros(len(b) + 2, bool)
    np.logical_not(SPACE[b], out=inside[1:-1])
    start = inside[1:-1] & ~inside[:-2]
    end = inside[1:-1] & ~inside[2:]
    at = cuts[(cuts > lo) & (cuts < hi)] - lo
    start[at] |= inside[1:-1][at]
    end[at - 1] |= inside[1:-1][at - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return range_hashes(BYTE_VALUES[LOWER[b]], starts, ends, BYTE_POWERS), starts + lo, ends + lo


def words_of(column: pa.Array, slab_bytes: int = SLAB_BYTES) -> Iterator[Words]:
    """Words of each text, several texts at a time; a longer text than a slab comes alone."""
    data, offsets = text_bytes(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slab_bytes, "right")) - 1)
        lo, hi, parts = int(offsets[row]), int(offsets[last]), []
        while lo < hi:
            to = min(hi, lo + 2 * slab_bytes)
            while to < hi and not SPACE[data[to]]:  # a slab of one long text ends between words
                to += 1
            parts.append(_slab(data, lo, to, offsets[row : last + 1]))
            lo = to
        hashes, starts, ends = (np.concatenate(x) for x in zip(*parts)) if parts else (
            np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        yield Words((row, last), np.searchsorted(starts, offsets[row : last + 1]), hashes, starts, ends, data,
                    offsets[row : last + 1])
        row = last
