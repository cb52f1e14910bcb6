"""Keeping date-partitioned results current while landed answers arrive as a stream.

Answers arrive late (days after their run date) and some arrive twice. A streaming aggregation
with a watermark would drop the late ones, and deduplicating by response_id in state would keep
every id forever. Instead each micro-batch leaves what the result depends on, and no more, under its
own epoch folder (overwritten when an epoch is replayed after a restart):

* for company snapshots, the answers that replace an earlier choice. A batch of failed attempts,
  repeated deliveries or older answers leaves nothing and rewrites nothing; otherwise the dates
  whose choices changed are rebuilt from the chosen answers alone;
* for lookup outcomes, the attempts without their bodies, from which the touched dates are recounted.

The final result is exactly the batch result over the whole input, whatever the arrival order, and a
stop and restart from the checkpoint neither loses nor repeats input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from regflow.functions.columns import outcome
from regflow.plans.snapshot import company_snapshot
from regflow.schemas import PARTITION_COLUMN, RESPONSE_SCHEMA
from regflow.sources.landing import LOOKUP_KEY, count_outcomes, latest_response_per_key
from regflow.sources.snapshot_store import DYNAMIC, clear_dates, read_snapshot, write_snapshot


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its landed input, its result and its progress."""

    landing: str
    output: str
    checkpoint: str


def read_response_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed answers as a stream of Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


CHOICE_SCHEMA = StructType([f for f in RESPONSE_SCHEMA if f.name != "error"])
ATTEMPT_SCHEMA = StructType(
    [StructField("response_id", LongType()), *[StructField(n, StringType()) for n in ("data", "source", "cnpj", "outcome")]]
)


def _dates(rows: DataFrame, column: str = "data") -> list[str]:
    # Run dates of one micro-batch: a handful of values, never the rows themselves.
    return [r[0] for r in rows.select(column).distinct().collect()]


def _keep(rows: DataFrame, folders: StreamFolders, epoch: int) -> DataFrame:
    """Write what a batch leaves under its epoch folder and read it back."""
    path = f"{folders.landing}/epoch={epoch:010d}"
    rows.hint("rebalance", "data").write.mode("overwrite").partitionBy("data").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _kept(spark: SparkSession, folders: StreamFolders, schema: StructType, dates: list[str], epoch: int) -> DataFrame:
    """What all batches up to an epoch left for some dates."""
    rows = spark.read.schema(StructType([*schema]).add("epoch", "long")).parquet(folders.landing)
    return rows.where(F.col("data").isin(dates) & (F.col("epoch") <= epoch)).drop("epoch")


def start(stream: DataFrame, folders: StreamFolders, process: Callable[[DataFrame, int], None], available_now: bool):
    """Run ``process`` on every micro-batch, until all input is read or for good."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", folders.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_company_snapshots(stream: DataFrame, folders: StreamFolders, available_now: bool = True):
    """Start keeping the company snapshot of every run date current; returns the query.

    The snapshot store under ``folders.output`` is partitioned by data_processamento. A late answer
    that changes a date's choice rewrites that date's partition, also when no row is left.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        offered = latest_response_per_key(batch)
        if epoch:
            order = F.struct("requested_at", "response_id")
            known = _kept(spark, folders, CHOICE_SCHEMA, _dates(offered), epoch - 1)
            known = known.groupBy(*LOOKUP_KEY).agg(F.max(order).alias("known"))
            offered = offered.join(known, LOOKUP_KEY, "left").where(F.col("known").isNull() | (order > F.col("known")))
        changed = _dates(_keep(offered.select(*CHOICE_SCHEMA.fieldNames()), folders, epoch))
        if changed:
            # Persisted, so that listing the dates does not build the rows again.
            rows = company_snapshot(_kept(spark, folders, CHOICE_SCHEMA, changed, epoch)).persist()
            write_snapshot(rows, folders.output, DYNAMIC)
            clear_dates(spark, folders.output, sorted(set(changed) - set(_dates(rows, PARTITION_COLUMN))))
            rows.unpersist()

    return start(stream, folders, process, available_now)


def _write_outcomes(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("data").parquet(path)


def stream_lookup_outcomes(stream: DataFrame, folders: StreamFolders, available_now: bool = True):
    """Start keeping lookup outcome counts per run date and source current; returns the query.

    A redelivered answer counts once however far apart its copies arrive, since every recount
    reads the landed copies together.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        attempts = batch.withColumn("outcome", outcome(F.col("status"), F.col("body")))
        touched = _dates(_keep(attempts.select(*ATTEMPT_SCHEMA.fieldNames()), folders, epoch))
        if touched:
            landed = _kept(batch.sparkSession, folders, ATTEMPT_SCHEMA, touched, epoch)
            _write_outcomes(count_outcomes(landed), folders.output)

    return start(stream, folders, process, available_now)


def read_stream_snapshots(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The snapshot rows a snapshot stream has written so far."""
    return read_snapshot(spark, folders.output)


def read_stream_outcomes(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The outcome counts an outcome stream has written so far."""
    schema = "source string, outcome string, attempts bigint, keys bigint, data string"
    rows = spark.read.schema(schema).parquet(folders.output)
    return rows.select("data", "source", "outcome", "attempts", "keys")

