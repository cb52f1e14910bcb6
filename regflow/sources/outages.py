"""Runs of failed lookups: outages of a registry, and keys whose lookups keep failing.

A run is named after the last good attempt before it, which makes it a group. To find that attempt, and
the place of each failure in its run, attempts are put in order only within slices of time. What a
slice needs from earlier ones is one row of totals, so a registry or key with very many attempts is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regflow.functions.columns import is_success


def failure_runs(attempts: DataFrame, keys: list[str], slice_minutes: int = 60) -> DataFrame:
    """Adds ``after``, the last good attempt before each, and ``place``, from 1, of a failure in its run.

    ``attempts`` has the key columns, requested_at, response_id and ``good``. The result holds
    ``attempt``, a struct of time and id, which orders attempts.
    """
    slice_of = F.floor(F.unix_micros("requested_at") / (slice_minutes * 60_000_000))
    rows = attempts.withColumn("slice", slice_of).withColumn("attempt", F.struct("requested_at", "response_id"))
    good, bad = F.when(F.col("good"), F.col("attempt")), ~F.col("good")
    earlier = (Window.unboundedPreceding, -1)

    rows = rows.withColumn("last_good", F.max(good).over(Window.partitionBy(*keys, "slice")))
    open_end = F.col("last_good").isNull() | (F.col("attempt") > F.col("last_good"))
    slices = rows.groupBy(*keys, "slice").agg(F.max("last_good").alias("last_good"), F.count_if(bad & open_end).alias("trailing"))
    before = Window.partitionBy(*keys).orderBy("slice").rowsBetween(*earlier)
    slices = slices.withColumn("so_far", F.coalesce(F.sum("trailing").over(before), F.lit(0)))
    closed = F.last(F.when(F.col("last_good").isNotNull(), F.col("so_far")), ignorenulls=True).over(before)
    slices = slices.select(
        *keys,
        "slice",
        F.last("last_good", ignorenulls=True).over(before).alias("carried"),
        (F.col("so_far") - F.coalesce(closed, F.lit(0))).alias("open"),
    )

    within = F.last(good, ignorenulls=True).over(Window.partitionBy(*keys, "slice").orderBy("attempt").rowsBetween(*earlier))
    rows = rows.withColumn("within", within)
    run = Window.partitionBy(*keys, "slice", "within").orderBy("attempt").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("place", F.count_if(bad).over(run)).join(slices, [*keys, "slice"])
    return rows.select(
        *attempts.columns,
        "attempt",
        F.coalesce("within", "carried").alias("after"),
        (F.col("place") + F.when(F.col("within").isNull(), F.col("open")).otherwise(0)).alias("place"),
    )


def registry_outages(responses: DataFrame) -> DataFrame:
    """Every longest run of unanswered attempts of a registry that covers at least two keys.

    An attempt is unanswered without a status or with one of at least 500.
    """
    answered = F.coalesce(F.col("status") < 500, F.lit(False))
    attempts = responses.dropDuplicates(["response_id"]).select("source", "cnpj", "requested_at", "response_id", answered.alias("good"))
    # A run's group also holds the good attempt that ends it.
    failed = F.when(~F.col("good"), F.col("attempt"))
    outages = failure_runs(attempts, ["source"]).groupBy("source", "after").agg(
        F.min(failed).alias("first"),
        F.max(failed).alias("last"),
        F.min(F.when(F.col("good"), F.col("requested_at"))).alias("recovered_at"),
        F.count(failed).alias("attempts"),
        F.count_distinct(F.when(~F.col("good"), F.col("cnpj"))).alias("keys"),
    )
    return outages.where("keys >= 2").select(
        "source",
        F.col("first.response_id").alias("first_response_id"),
        F.col("first.requested_at").alias("started_at"),
        F.col("last.requested_at").alias("last_failed_at"),
        "recovered_at",
        "attempts",
        "keys",
    )


def lookup_attempts(responses: DataFrame) -> DataFrame:
    """Every attempt without its body, and whether it succeeded."""
    return responses.select("source", "cnpj", "requested_at", "response_id", is_success(F.col("status"), F.col("body")).alias("good"))


def failing_keys(attempts: DataFrame, limit: int) -> DataFrame:
    """One alert for every run of at least ``limit`` failed lookups of one key in one registry.

    The alert carries the attempt that reached the limit, all failures of the run, and the time of the
    success that ended it, if there is one. Copies of an attempt count once.
    """
    runs = failure_runs(attempts.dropDuplicates(["response_id"]), ["source", "cnpj"])
    alerts = runs.groupBy("source", "cnpj", "after").agg(
        F.max(F.when(~F.col("good") & (F.col("place") == limit), F.col("attempt"))).alias("raised"),
        F.count_if(~F.col("good")).alias("failed_attempts"),
        F.min(F.when(F.col("good"), F.col("requested_at"))).alias("cleared_at"),
    )
    return alerts.where("raised is not null").select(
        "source", "cnpj", "raised.response_id", F.col("raised.requested_at").alias("raised_at"), "failed_attempts", "cleared_at"
    )
