"""The landing table: one row per registry request attempt, as fetched.

Columns: response_id, data (run date), source (receita or brasil_api), cnpj (key requested),
requested_at, attempt, status, body, error. The landing zone may hold redelivered copies of an
attempt; copies share a response_id and are equal in every column.

Every choice here is an aggregation (never a window), so a key that was retried thousands of times
is reduced map-side before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.functions.columns import is_success, outcome, start_date

RESPONSE_COLUMNS = [
    "response_id", "data", "source", "cnpj", "requested_at", "attempt", "status", "body", "error",
]

LOOKUP_KEY = ["data", "source", "cnpj"]


def dedupe_landed_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id; copies are equal, so any copy is the row.

    Copies share their run date and source too, so the rows are range-partitioned by
    (data, source, response_id) and deduplicated within each slice: one shuffle, balanced
    however many times a key was retried, and already arranged for a write partitioned by run
    date and source.
    """
    keys = ["data", "source", "response_id"]
    return responses.select(*RESPONSE_COLUMNS).repartitionByRange(*keys).dropDuplicates(keys)


def with_success(responses: DataFrame) -> DataFrame:
    """Adds ``success``: status 2xx and a body that is a JSON object."""
    return responses.withColumn("success", is_success(F.col("status"), F.col("body")))


def successes(responses: DataFrame) -> DataFrame:
    """The attempts that succeeded."""
    return responses.where(is_success(F.col("status"), F.col("body")))


def _latest(*fields: str):
    """The struct of the given fields from the latest attempt (requested_at, then response_id)."""
    return F.max(F.struct("requested_at", "response_id", *fields))


def latest_response_per_key(responses: DataFrame) -> DataFrame:
    """Per (data, source, cnpj) with a success: the success with the latest requested_at, then the
    largest response_id. Groups without success give no row."""
    chosen = successes(responses).groupBy(*LOOKUP_KEY).agg(
        _latest("attempt", "status", "body").alias("c")
    )
    return chosen.select(
        *LOOKUP_KEY,
        F.col("c.response_id").alias("response_id"),
        F.col("c.requested_at").alias("requested_at"),
        F.col("c.attempt").alias("attempt"),
        F.col("c.status").alias("status"),
        F.col("c.body").alias("body"),
    )


def lookup_outcomes(responses: DataFrame) -> DataFrame:
    """Attempts and keys per run date, source and outcome (ok, bad_body, http_error, transport_error)."""
    return count_outcomes(responses.withColumn("outcome", outcome(F.col("status"), F.col("body"))))


def count_outcomes(attempts: DataFrame) -> DataFrame:
    """The same counts from attempts whose ``outcome`` is known.

    A response_id belongs to one key, so distinct attempts are summed over per-key counts and no
    second distinct aggregate is needed.
    """
    per_key = (
        attempts.select(*LOOKUP_KEY, "response_id", "outcome")
        .groupBy("data", "source", "outcome", "cnpj")
        .agg(F.count_distinct("response_id").alias("attempts"))
    )
    return per_key.groupBy("data", "source", "outcome").agg(
        F.sum("attempts").alias("attempts"), F.count(F.lit(1)).alias("keys")
    )


def _utc_date(ts):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def lookup_attempt_summary(responses: DataFrame) -> DataFrame:
    """Per run date, source and key: attempts, first and last request, success and final status."""
    summary = with_success(responses).groupBy(*LOOKUP_KEY).agg(
        F.count_distinct("response_id").alias("attempts"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
        F.bool_or("success").alias("succeeded"),
        _latest("status").alias("last"),
    )
    return summary.select(
        *LOOKUP_KEY,
        "attempts",
        "first_requested_at",
        "last_requested_at",
        "succeeded",
        F.col("last.status").alias("final_status"),
        (_utc_date(F.col("last_requested_at")) > start_date(F.col("data"))).alias("late"),
    )


def lookup_state(responses: DataFrame) -> DataFrame:
    """Per run date, source and key: distinct attempts, whether one succeeded, and the status of
    the chosen success, else of the last attempt."""
    state = with_success(responses).groupBy(*LOOKUP_KEY).agg(
        F.count_distinct("response_id").alias("attempts"),
        F.bool_or("success").alias("succeeded"),
        F.max(F.when(F.col("success"), F.struct("requested_at", "response_id", "status"))).alias("ok"),
        _latest("status").alias("last"),
    )
    return state.select(
        *LOOKUP_KEY,
        "attempts",
        "succeeded",
        F.when(F.col("succeeded"), F.col("ok.status")).otherwise(F.col("last.status")).alias("status"),
    )
