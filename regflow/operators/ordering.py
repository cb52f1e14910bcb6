"""Numbering the rows of a whole table in order, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regflow.workspace import staged


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """Adds ``position``, gapless from 0, in ascending order of the given columns, nulls first.

    The rows are range-partitioned and sorted, and written with their place in their partition. Only
    the partitions' sizes, one row each, are then added up in order.
    """
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = staged(ranged.select("*", F.spark_partition_id().alias("_part"), place.alias("_place")), "numbered")
    sizes = placed.groupBy("_part").agg(F.count("*").alias("rows"))
    before = sizes.select("_part", (F.sum("rows").over(Window.orderBy("_part")) - F.col("rows")).alias("_before"))
    return placed.join(before, "_part").select(*df.columns, (F.col("_before") + F.col("_place")).alias("position"))
