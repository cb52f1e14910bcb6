"""Dropping or repeating the rows of a large table where they are read.

Another table says by key how often each row is wanted. Joining the two would move every row with its text
over the network and the disks. Instead the counts are written into bitmaps of fixed size, one pair for every
binary digit: one marks the keys whose digit is 0, the other those whose digit is 1. A row whose place is
marked in just one bitmap of every pair has its count. Places are shared by chance; where rows with different
counts meet, both bitmaps are marked, and only these rows are left to an exact join.

The bitmaps have 2**26 places. With far more rows than that most places are shared, and the join moves most
rows, each once; results stay right.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.workspace import staged

PLACE_BITS = 26


def _place(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - PLACE_BITS) + 1


def _marks(counts: DataFrame, digits: int) -> DataFrame:
    """The bitmaps, cut into parts: part, zeros_0, ones_0, zeros_1 and so on."""
    place = _place(F.col("key"))
    # Rows travel before they are marked, since the bitmaps of every task together are larger.
    dealt = counts.select(
        F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"), F.col("copies").cast("long")
    ).repartition("part")
    digit = [F.getbit("copies", F.lit(d)) for d in range(digits)]
    unknown = F.col("copies").isNull()
    return dealt.groupBy("part").agg(*[
        F.bitmap_construct_agg(F.when(unknown | (digit[d] == value), F.col("bit"))).alias(f"{name}_{d}")
        for d in range(digits) for value, name in enumerate(("zeros", "ones"))
    ])


def settle_copies(rows: DataFrame, key: str, counts: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose number of copies is certain, with the column ``copies``, and the others.

    ``counts`` has key, a well-mixed hash for every value of the rows' column ``key``, and copies, from 0 to
    ``most``. Where copies is null, the rows are among the others.
    """
    digits = max(1, most.bit_length())
    # However many rows there are, the bitmaps take at most 16 MB a digit, so every task can have them.
    marks = F.broadcast(staged(_marks(counts, digits), "copy-marks"))
    place = _place(F.col(key))
    bit = F.bitmap_bit_position(place)

    def marked(bitmap: str) -> Column:
        byte = F.substring(bitmap, F.floor(bit / 8).cast("int") + 1, F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (bit % 8).cast("int")).cast("int")

    certain = reduce(and_, [marked(f"zeros_{d}") != marked(f"ones_{d}") for d in range(digits)])
    copies = reduce(add, [marked(f"ones_{d}") * (1 << d) for d in range(digits)])
    found = rows.join(marks, F.bitmap_bucket_number(place) == F.col("part"))
    return (
        found.where(certain).select(*rows.columns, copies.alias("copies")),
        found.where(~certain).select(*rows.columns),
    )
