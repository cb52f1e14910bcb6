"""The snapshot store: Parquet partitioned by processing date.

Writes replace partitions either dynamically (only the dates written; the default, so a history
of dates survives daily runs) or statically (the whole folder). Reads pass the declared schema, so
the partition column stays a string such as '2023-10-01' and date filters prune partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regflow.schemas import PARTITION_COLUMN, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

DYNAMIC = "dynamic"
STATIC = "static"


def write_snapshot(rows: DataFrame, path: str, mode: str = DYNAMIC) -> None:
    """Write snapshot rows partitioned by data_processamento.

    ``dynamic`` replaces only the partitions of the dates present: with no rows it replaces
    nothing, so old partitions stay and the rows are computed once, with no separate emptiness
    check. ``static`` replaces everything under ``path``.

    Rows are rebalanced by date first: adaptive execution gathers each date into few tasks and
    splits a date that is too big for one, so a date gets a few large files instead of one small
    file per task, without a sampling pass over the input.
    """
    if mode not in (DYNAMIC, STATIC):
        raise ValueError(f"unknown overwrite mode {mode!r}; use {DYNAMIC!r} or {STATIC!r}")
    (
        rows.select(*SNAPSHOT_COLUMNS)
        .hint("rebalance", PARTITION_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def clear_dates(spark: SparkSession, path: str, dates: list[str]) -> None:
    """Leave the partitions of the given dates without rows; all others stay as they are.

    For dates that were rebuilt successfully and came out empty, which a dynamic write leaves alone.
    """
    fields = [f for f in SNAPSHOT_SCHEMA if f.name != PARTITION_COLUMN]
    for date in dates:
        spark.createDataFrame([], StructType(fields)).write.mode("overwrite").parquet(f"{path}/{PARTITION_COLUMN}={date}")


def read_snapshot(
    spark: SparkSession, path: str, first_date: str | None = None, last_date: str | None = None
) -> DataFrame:
    """Stored rows, optionally only those dated first_date..last_date inclusive (string order).

    The range is a filter on the partition column, so partitions outside it are never listed
    into the scan.
    """
    try:
        rows = spark.read.schema(SNAPSHOT_SCHEMA).option("basePath", path).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    part = F.col(PARTITION_COLUMN)
    if first_date is not None:
        rows = rows.where(part >= F.lit(first_date))
    if last_date is not None:
        rows = rows.where(part <= F.lit(last_date))
    return rows.select(*SNAPSHOT_COLUMNS)
