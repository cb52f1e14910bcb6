"""Rabin-Karp hashes of many spans of a sequence at once, and bitmaps that mark hashes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's bitmaps hold 32768 bits each; together they take 16 MB, however many hashes they mark.
MARK_BITS = 27
BITMAP_BITS = 1 << 15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Polynomial:
    """Hashes of spans: sums of values times powers of an odd base, modulo 2**64."""

    def __init__(self, seed: int):
        draw = np.random.default_rng(seed)
        self.base = int(draw.integers(1 << 62)) * 2 + 1
        self.values = draw.integers(1 << 63, size=256, dtype=np.uint64)
        self.up = self.down = np.ones(1, np.uint64)

    def prefix(self, values: np.ndarray) -> np.ndarray:
        """The sums up to each place, from which the hash of any span follows."""
        if len(self.up) <= len(values):
            steps = np.full((2, len(values) + 1), self.base, np.uint64)
            steps[1] = pow(self.base, -1, 1 << 64)
            steps[:, 0] = 1
            self.up, self.down = np.cumprod(steps, axis=1, dtype=np.uint64)
        prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], dtype=np.uint64, out=prefix[1:])
        return prefix

    def spans(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each span."""
        return (prefix[ends] - prefix[starts]) * self.down[starts]

    def windows(self, prefix: np.ndarray, width: int) -> np.ndarray:
        """The hashes of all spans of one width."""
        return (prefix[width:] - prefix[:-width]) * self.down[: len(prefix) - width]


def marks_of(hashes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that marks every hash of a column of longs by its leading bits."""
    place = F.shiftrightunsigned(hashes.columns[0], 64 - MARK_BITS) + 1
    bitmaps = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    marks = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for row in bitmaps.toLocalIterator():
        at = (row.part - 1) * BITMAP_BITS // 8
        marks[at : at + BITMAP_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return marks


def marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is marked; some that were never marked share a bit with one that was."""
    place = hashes >> np.uint64(64 - MARK_BITS)
    return (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
