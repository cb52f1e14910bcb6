"""Dashboard analyses over stored company snapshots.

A stored snapshot has one row per company and primary activity on each processing date, and may
hold repeated rows and rows of failed lookups (null key). Analyses that count companies first
reduce it to one row per company with :func:`latest_company_state`, so no company counts twice.

All reductions are two-level aggregations: per (company, date) first, which collapses repeated
rows map-side, then per company or per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regflow.functions.columns import start_date

STATE_FIELDS = [
    "pais", "nome", "telefone", "data_inicio_atividade", "cnae_fiscal_descricao", "capital_social",
    "atividades_secundarias",
]


STATE_COLUMNS = ["cnpj", "data_processamento", *STATE_FIELDS, "primary_activities"]


def company_state_per_date(snapshots: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per (non-null cnpj, data_processamento): the greatest non-null value of each field
    among the company's rows of that date, and its number of distinct primary labels.

    ``fields`` limits the result to some of the state's fields (``primary_activities`` included),
    so the scan reads only the columns an analysis needs. The distinct labels are a set per
    company and date, bounded by what one record lists, which keeps this one aggregation.
    """
    wanted = STATE_COLUMNS[2:] if fields is None else [f for f in STATE_COLUMNS[2:] if f in fields]
    aggs = [F.max(c).alias(c) for c in wanted if c != "primary_activities"]
    if "primary_activities" in wanted:
        aggs.append(F.size(F.collect_set("atividade_principal")).cast("bigint").alias("primary_activities"))
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("_rows")]
    per_date = snapshots.where(F.col("cnpj").isNotNull()).groupBy("cnpj", "data_processamento").agg(*aggs)
    return per_date.select("cnpj", "data_processamento", *wanted)


def latest_company_state(snapshots: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per non-null cnpj, from its latest processing date.

    Each field is the greatest non-null value among the company's rows of that date;
    primary_activities counts the distinct primary labels there. ``fields`` computes only some
    of them (the key and the date always come along).
    """
    per_date = company_state_per_date(snapshots, fields)
    rest = per_date.columns[1:]
    latest = per_date.groupBy("cnpj").agg(F.max(F.struct(*rest)).alias("s"))
    return latest.select("cnpj", *[F.col(f"s.{c}").alias(c) for c in rest])


def capital_over_time_by_start_year(state: DataFrame) -> DataFrame:
    """Companies and total capital per start-of-business year; unreadable dates are left out."""
    return (
        state.select(F.year(start_date(F.col("data_inicio_atividade"))).alias("start_year"), "capital_social")
        .where(F.col("start_year").isNotNull())
        .groupBy("start_year")
        .agg(F.count(F.lit(1)).alias("companies"), F.sum("capital_social").alias("total_capital"))
    )


def capital_per_company_date(snapshots: DataFrame) -> DataFrame:
    """One capital per (cnpj, data_processamento): the greatest non-null one among its rows."""
    return (
        snapshots.where(F.col("cnpj").isNotNull())
        .groupBy("cnpj", "data_processamento")
        .agg(F.max("capital_social").alias("capital_social"))
    )


def capital_over_time_by_processing_date(snapshots: DataFrame) -> DataFrame:
    """Companies and total capital on each processing date, each company once per date."""
    return capital_per_company_date(snapshots).groupBy("data_processamento").agg(
        F.count(F.lit(1)).alias("companies"), F.sum("capital_social").alias("total_capital")
    )


def country_distribution(state: DataFrame) -> DataFrame:
    """Companies per country; is_top flags every non-null country with the largest count.

    The largest count is a scalar subquery over the grouped rows, so no step moves the groups
    into one partition.
    """
    groups = state.groupBy("pais").agg(F.count(F.lit(1)).alias("companies"))
    top = groups.where(F.col("pais").isNotNull()).select(F.max("companies")).scalar()
    is_top = F.coalesce(F.col("pais").isNotNull() & (F.col("companies") == top), F.lit(False))
    return groups.select("pais", "companies", is_top.alias("is_top"))


def capital_by_country(state: DataFrame) -> DataFrame:
    """Companies and total share capital per country (null is a group), each company once.

    total_capital sums the non-null capitals and is null when every capital is null.
    """
    return state.groupBy("pais").agg(
        F.count(F.lit(1)).alias("companies"), F.sum("capital_social").alias("total_capital")
    )


def oldest_companies(state: DataFrame, k: int = 10) -> DataFrame:
    """The k companies with the earliest readable start date, ties broken by cnpj.

    ``orderBy().limit()`` plans as a distributed top-k; only the k winners are ranked.
    """
    dated = state.select(
        "cnpj", "nome", start_date(F.col("data_inicio_atividade")).alias("start_date"), "capital_social"
    ).where(F.col("start_date").isNotNull())
    top = dated.orderBy("start_date", "cnpj").limit(k)
    rank = F.row_number().over(Window.orderBy("start_date", "cnpj")).cast("int")
    return top.select(rank.alias("rank"), "cnpj", "nome", "start_date", "capital_social")


def capital_change_log(snapshots: DataFrame) -> DataFrame:
    """Every change of a company's capital from one of its processing dates to the next.

    Null counts as a value: null to 100 and 100 to null are changes. The window holds one row
    per processing date of a company, however many rows the snapshots stored.
    """
    per_date = capital_per_company_date(snapshots)
    by_company = Window.partitionBy("cnpj").orderBy("data_processamento")
    with_prev = per_date.select(
        "cnpj",
        "data_processamento",
        F.lag("data_processamento").over(by_company).alias("previous_date"),
        F.lag("capital_social").over(by_company).alias("capital_before"),
        F.col("capital_social").alias("capital_after"),
    )
    return with_prev.where(
        F.col("previous_date").isNotNull() & ~F.col("capital_before").eqNullSafe(F.col("capital_after"))
    )


def approx_distinct_companies_by_date(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """An estimate of the distinct companies per processing date (HyperLogLog++, mergeable)."""
    return snapshots.groupBy("data_processamento").agg(
        F.approx_count_distinct("cnpj", rsd).cast("double").alias("estimated_companies")
    )


def snapshot_quality_report(snapshots: DataFrame) -> DataFrame:
    """Per processing date, counts of the known defects of stored rows.

    Repeated rows are counted by grouping on all ten columns first (nulls equal to nulls), which
    also shrinks the data before the per-date aggregation.
    """
    cols = snapshots.columns
    distinct_rows = snapshots.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    keyed = F.col("cnpj").isNotNull()
    no_match = keyed & F.col("pais").isNull() & F.col("data_inicio_atividade").isNull() & F.col(
        "cnae_fiscal_descricao"
    ).isNull() & F.col("capital_social").isNull()
    bad_start = keyed & start_date(F.col("data_inicio_atividade")).isNull()

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    return distinct_rows.groupBy("data_processamento").agg(
        F.sum("n").alias("rows"),
        rows_where(~keyed).alias("null_key_rows"),
        F.count_distinct("cnpj").alias("companies"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        rows_where(F.col("atividade_principal").isNull()).alias("no_primary"),
        rows_where(F.col("atividades_secundarias").isNull()).alias("no_secondary"),
        rows_where(F.col("telefone") == F.lit("")).alias("empty_phone"),
        rows_where(no_match).alias("no_brasil_match"),
        rows_where(bad_start).alias("bad_start_date"),
    )


def unparseable_start_dates(state: DataFrame) -> DataFrame:
    """Companies whose start date cannot be read, with the stored value and their latest date."""
    return state.where(start_date(F.col("data_inicio_atividade")).isNull()).select(
        "cnpj", F.col("data_inicio_atividade").alias("value"), "data_processamento"
    )


def company_versions(snapshots: DataFrame) -> DataFrame:
    """Every state a company had and the processing dates between which it held.

    Consecutive dates with equal states are one version; a state that returns is a new one.
    """
    states = company_state_per_date(snapshots)
    fields = [c for c in STATE_COLUMNS if c not in ("cnpj", "data_processamento")]
    order = Window.partitionBy("cnpj").orderBy("data_processamento")
    state = F.struct(*fields)
    first = F.row_number().over(order) == 1
    changed = first | ~F.lag(state).over(order).eqNullSafe(state)
    numbered = states.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(order))
    versions = numbered.groupBy("cnpj", "version").agg(
        F.min("data_processamento").alias("valid_from"), F.count("*").alias("dates"), F.min(state).alias("state")
    )
    later = Window.partitionBy("cnpj").orderBy("version")
    return versions.select("cnpj", "valid_from", F.lead("valid_from").over(later).alias("valid_to"), "dates", "state.*")
