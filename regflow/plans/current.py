"""A current-state table with one row per company, kept up to date by merging snapshot dates.

The table is stored merge-on-read, so that merging a day costs what that day's rows cost and never
a rewrite of every company:

* ``<store>/base`` holds the state the table started from (latest state of a stored history);
* ``<store>/changes/data_processamento=D`` holds, for each merged date D, the state of every
  company seen on D (greatest non-null values of its rows that day, distinct primary activities).

Reading merges them in date order: per company the row with the greatest date wins, and on equal
dates a merged change wins over the stored row, which is the upsert rule "replace when the merged
date is at least the stored one". Merging a date again replaces its partition with the same rows,
so it changes nothing. Each date's change depends only on that date's rows, so merging many dates
in one write stores exactly what merging them one at a time in date order would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.operators.analytics import STATE_COLUMNS, company_state_per_date, latest_company_state
from regflow.schemas import PARTITION_COLUMN

_STATE_SCHEMA = (
    "cnpj string, data_processamento string, pais string, nome string, telefone string, "
    "data_inicio_atividade string, cnae_fiscal_descricao string, capital_social bigint, "
    "atividades_secundarias string, primary_activities bigint"
)


def start_current(snapshots: DataFrame, store: str) -> None:
    """Create the table from the latest state of a stored snapshot history."""
    latest_company_state(snapshots).write.mode("overwrite").parquet(f"{store}/base")


def merge_dates(rows: DataFrame, store: str) -> None:
    """Merge the snapshot rows of one or more dates: insert new companies, replace stored ones.

    Only the dates present are written (dynamic partition overwrite); rows without a key never
    enter.
    """
    changes = company_state_per_date(rows).select(*STATE_COLUMNS)
    (
        changes.hint("rebalance", PARTITION_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(f"{store}/changes")
    )


def read_current(
    spark: SparkSession, store: str, include_changes: bool = True, as_of: str | None = None
) -> DataFrame:
    """The current table: one row per company, merged from the base and every merged date.

    ``as_of`` gives the table as it stood after merging the dates up to that one; the later
    dates' partitions are pruned, not read.
    """
    base = spark.read.schema(_STATE_SCHEMA).parquet(f"{store}/base").withColumn("_merged", F.lit(0))
    rows = base
    if include_changes:
        try:
            changes = spark.read.schema(_STATE_SCHEMA).parquet(f"{store}/changes")
            if as_of is not None:
                changes = changes.where(F.col(PARTITION_COLUMN) <= F.lit(as_of))
            rows = base.unionByName(changes.withColumn("_merged", F.lit(1)))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
    fields = [c for c in STATE_COLUMNS if c not in ("cnpj", PARTITION_COLUMN)]
    best = rows.groupBy("cnpj").agg(F.max(F.struct(PARTITION_COLUMN, "_merged", *fields)).alias("s"))
    return best.select("cnpj", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS if c != "cnpj"])


def rebase_current(spark: SparkSession, store: str, new_store: str) -> None:
    """Start a new store whose base is the current table of ``store``, with no changes yet.

    Reads merge the base with every merged date, so they grow with the dates merged; rebasing
    folds them into one base. The old store is left as it is, so readers switch to the new path
    once it is written and nothing is ever rewritten in place.
    """
    read_current(spark, store).write.mode("errorifexists").parquet(f"{new_store}/base")


def upsert_current_companies(
    spark: SparkSession, snapshots: DataFrame, new_rows: DataFrame, store: str
) -> DataFrame:
    """Start the table from a stored history, merge the new snapshot rows, return the result."""
    start_current(snapshots, store)
    merge_dates(new_rows, store)
    return read_current(spark, store)
