"""The dated worklist: which company keys the daily job looks up on each run date.

A worklist row is ``(data, lista_cnpjs)``: a run date and a comma-separated list of keys. A date may
have several rows; its keys are those of all its rows together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.functions.columns import normalize_company_key, strip_spaces
from regflow.operators.ordering import numbered
from regflow.sources.landing import successes


class NoKeysForDate(ValueError):
    """Raised when a run date has no worklist row or none of its rows lists a key."""


# Unicode white space at either end of the whole list (space, tab, newline, no-break space...).
_LIST_ENDS = r"(?U)^\s+|\s+\z"

# A well-formed key is exactly fourteen ASCII digits.
_WELL_FORMED_KEY = r"^[0-9]{14}\z"


def worklist_for_date(worklist: DataFrame, run_date: str) -> DataFrame:
    """The worklist rows of one run date, compared as exact strings; repeats and null lists kept."""
    return worklist.where(F.col("data") == F.lit(run_date)).select("data", "lista_cnpjs")


def split_list(lista: Column) -> Column:
    """Strip white space at both ends of the whole list, then split at every comma.

    Order, repeats, inner spaces and empty tokens are kept; a blank list gives one empty token.
    """
    return F.split(F.regexp_replace(lista, _LIST_ENDS, ""), ",", -1)


def clean_token(token: Column) -> Column:
    """A token as a key: end spaces removed, then every '.', '/' and '-' deleted."""
    return normalize_company_key(strip_spaces(token))


def split_tokens(worklist: DataFrame) -> DataFrame:
    """One row per raw token of every non-null list: data, lista_cnpjs, position, token."""
    return worklist.where(F.col("lista_cnpjs").isNotNull()).select(
        "data", "lista_cnpjs", F.posexplode(split_list(F.col("lista_cnpjs"))).alias("position", "token")
    )


def worklist_split_keys(worklist: DataFrame, run_date: str) -> DataFrame:
    """The raw tokens of the lists of one run date, with their 0-based position in the list."""
    return split_tokens(worklist_for_date(worklist, run_date))


def keys_by_date(worklist: DataFrame) -> DataFrame:
    """The distinct cleaned keys of every worklist date: one row per (data, cnpj)."""
    tokens = worklist.where(F.col("lista_cnpjs").isNotNull()).select(
        "data", F.explode(split_list(F.col("lista_cnpjs"))).alias("token")
    )
    return (
        tokens.select("data", clean_token(F.col("token")).alias("cnpj"))
        .where(F.col("cnpj") != F.lit(""))
        .distinct()
    )


def daily_keys(worklist: DataFrame, run_date: str) -> DataFrame:
    """The distinct keys to look up on one run date (no validation, padding or length test)."""
    return keys_by_date(worklist_for_date(worklist, run_date)).select("cnpj")


def require_keys(keys: DataFrame, run_date: str) -> DataFrame:
    """Fail with a clear error, before any lookup, when a run date has no key."""
    if keys.isEmpty():
        raise NoKeysForDate(f"the worklist has no company key for run date {run_date}")
    return keys


def worklist_token_audit(worklist: DataFrame) -> DataFrame:
    """Per worklist date: items, null lists, tokens, blank tokens, keys, repeats and malformed keys."""
    items = worklist.groupBy("data").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("lista_cnpjs").isNull()).alias("null_lists"),
    )
    per_key = (
        worklist.where(F.col("lista_cnpjs").isNotNull())
        .select("data", F.explode(split_list(F.col("lista_cnpjs"))).alias("token"))
        .groupBy("data", clean_token(F.col("token")).alias("key"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    blank = F.col("key") == F.lit("")
    per_date = per_key.groupBy("data").agg(
        F.sum("n").alias("tokens"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).alias("blank_tokens"),
        F.count_if(~blank).alias("keys"),
        F.count_if(~blank & ~F.col("key").rlike(_WELL_FORMED_KEY)).alias("malformed_keys"),
    )
    zero = F.lit(0).cast("bigint")
    return items.join(per_date, "data", "left").select(
        "data",
        "items",
        "null_lists",
        F.coalesce(F.col("tokens"), zero).alias("tokens"),
        F.coalesce(F.col("blank_tokens"), zero).alias("blank_tokens"),
        F.coalesce(F.col("keys"), zero).alias("keys"),
        F.coalesce(F.col("tokens") - F.col("blank_tokens") - F.col("keys"), zero).alias("repeated_tokens"),
        F.coalesce(F.col("malformed_keys"), zero).alias("malformed_keys"),
    )


def calendar(spark: SparkSession, first_day: str, last_day: str) -> DataFrame:
    """One row per calendar day from first_day to last_day inclusive, written yyyy-MM-dd."""
    days = F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)), F.expr("INTERVAL 1 DAY"))
    return spark.range(1).select(F.explode(days).alias("day")).select(
        F.date_format("day", "yyyy-MM-dd").alias("data")
    )


def missing_worklist_days(worklist: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Days in a range on which the daily job would have no key: reason no_item or no_keys."""
    in_range = worklist.where(F.col("data").between(first_day, last_day))
    dated = in_range.select("data").distinct().withColumn("has_item", F.lit(True))
    keyed = keys_by_date(in_range).select("data").distinct().withColumn("has_key", F.lit(True))
    days = calendar(worklist.sparkSession, first_day, last_day)
    return (
        days.join(dated, "data", "left")
        .join(keyed, "data", "left")
        .where(F.col("has_key").isNull())
        .select(
            "data",
            F.when(F.col("has_item").isNull(), F.lit("no_item")).otherwise(F.lit("no_keys")).alias("reason"),
        )
    )


FIRST_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def check_digits(key: Column) -> Column:
    """The two check digits that belong to a key's first twelve digits; null unless it is 14 digits."""

    def digit(weights: tuple[int, ...], *last: Column) -> Column:
        digits = [F.substring(key, i, 1).try_cast("int") for i in range(1, 13)] + list(last)
        rest = sum((d * w for d, w in zip(digits, weights)), F.lit(0)) % 11
        return F.when(rest < 2, 0).otherwise(11 - rest)

    first = digit(FIRST_WEIGHTS)
    both = F.concat(first.cast("string"), digit((6, *FIRST_WEIGHTS), first).cast("string"))
    return F.when(key.rlike(r"^[0-9]{14}\z"), both)


def validate_worklist_keys(worklist: DataFrame) -> DataFrame:
    """Every key of every date with the check digits it should have and whether it has them."""
    keys = keys_by_date(worklist).select("data", "cnpj", check_digits(F.col("cnpj")).alias("expected_digits"))
    valid = F.coalesce(F.right("cnpj", F.lit(2)) == F.col("expected_digits"), F.lit(False))
    return keys.withColumn("valid", valid)


def set_invalid_keys_aside(worklist: DataFrame, run_date: str, invalid_keys_dir: str) -> DataFrame:
    """The keys of one run date whose check digits are right; the others are written to a table.

    That table is partitioned by run date, and a rerun replaces its own date only. Columns: cnpj,
    expected_digits (null unless the key has fourteen digits), data.
    """
    judged = validate_worklist_keys(worklist_for_date(worklist, run_date))
    invalid = judged.where(~F.col("valid")).select("cnpj", "expected_digits")
    invalid.write.mode("overwrite").parquet(f"{invalid_keys_dir}/data={run_date}")
    return judged.where("valid").select("cnpj")


def plan_worklist(worklist: DataFrame, responses: DataFrame, first_day: str, days: int) -> DataFrame:
    """Deal every known company over the coming run dates, those longest without an answer first.

    Known companies are the listed keys of 14 digits. The dates get equal numbers of them; where they do
    not divide evenly, the earliest dates get one more each. Columns: data, cnpj, last_answered.
    """
    known = keys_by_date(worklist).select("cnpj").where(F.col("cnpj").rlike(_WELL_FORMED_KEY)).distinct()
    answers = successes(responses).groupBy("cnpj").agg(F.max("requested_at").alias("last_answered"))
    queue = numbered(known.join(answers, "cnpj", "left"), "last_answered", "cnpj")
    load, longer_days = divmod(queue.count(), days)
    ahead = F.col("position") - longer_days * (load + 1)
    day = F.when(ahead < 0, F.floor(F.col("position") / (load + 1))).otherwise(longer_days + F.floor(ahead / max(load, 1)))
    date = F.date_format(F.date_add(F.lit(dt.date.fromisoformat(first_day)), day.cast("int")), "yyyy-MM-dd")
    return queue.select(date.alias("data"), "cnpj", "last_answered")


def worklist_items(plan: DataFrame, keys_per_item: int = 30) -> DataFrame:
    """Planned keys in the form the daily job reads: items of a date with keys joined by commas."""
    sizes = plan.groupBy("data").agg(F.ceil(F.count("*") / keys_per_item).alias("items"))
    dealt = plan.join(sizes, "data").select("data", F.pmod(F.xxhash64("cnpj"), "items").alias("item"), "cnpj")
    return dealt.groupBy("data", "item").agg(F.array_join(F.sort_array(F.collect_list("cnpj")), ",").alias("lista_cnpjs")).drop("item")
