"""Alerts for company keys whose lookups keep failing, kept right while answers arrive as a stream.

Answers arrive late and repeatedly, so a later one may lengthen, split or end a run of failures that has
already raised an alert. Each micro-batch keeps its attempts without their bodies and judges the keys it
touches anew, over all their attempts. It writes one row per touched key with all alerts of that key; the
newest row of a key replaces the older ones, so alerts can be corrected and withdrawn.

Attempts and alerts lie in folders named after the batch. A batch that is replayed after a restart
overwrites its own, and the stream's checkpoint says where to go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.sources.outages import failing_keys, lookup_attempts
from regflow.streaming.incremental import StreamFolders, start

# Attempts are stored by key in this many parts, so that a batch reads only the parts it touches.
PARTS = 64
ATTEMPT = "source string, cnpj string, requested_at timestamp, response_id bigint, good boolean"
ALERT = "struct<response_id:bigint,raised_at:timestamp,failed_attempts:bigint,cleared_at:timestamp>"
KEY = ["source", "cnpj"]


def stream_failing_keys(stream: DataFrame, folders: StreamFolders, limit: int, available_now: bool = True):
    """Start raising alerts for keys with ``limit`` failures in a row; returns the query."""

    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        arrived = lookup_attempts(batch).withColumn("part", F.pmod(F.xxhash64("cnpj"), F.lit(PARTS)))
        path = f"{folders.landing}/epoch={epoch:010d}"
        arrived.repartition("part", "cnpj").write.mode("overwrite").partitionBy("part").parquet(path)
        touched = spark.read.schema(f"{ATTEMPT}, part bigint").parquet(path).select(*KEY, "part").distinct()
        parts = [r.part for r in touched.select("part").distinct().collect()]
        kept = spark.read.schema(f"{ATTEMPT}, epoch bigint, part bigint").parquet(folders.landing)
        kept = kept.where(F.col("part").isin(parts) & (F.col("epoch") <= epoch)).join(touched, [*KEY, "part"], "left_semi")
        alerts = failing_keys(kept.select("source", "cnpj", "requested_at", "response_id", "good"), limit)
        alerts = alerts.groupBy(*KEY).agg(
            F.collect_list(F.struct("response_id", "raised_at", "failed_attempts", "cleared_at")).alias("alerts")
        )
        judged = touched.select(*KEY).join(alerts, KEY, "left")
        judged.write.mode("overwrite").parquet(f"{folders.output}/epoch={epoch:010d}")

    return start(stream, folders, process, available_now)


def read_alerts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """All alerts as the batches so far left them."""
    rows = spark.read.schema(f"source string, cnpj string, alerts array<{ALERT}>, epoch bigint").parquet(folders.output)
    newest = rows.groupBy(*KEY).agg(F.max_by("alerts", "epoch").alias("alerts"))
    return newest.select(*KEY, F.inline("alerts"))
