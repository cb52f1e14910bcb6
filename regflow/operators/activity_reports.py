"""Reports on business activities: where companies do what, what they combine, and their capital."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.operators.reviews import latest_records
from regflow.schemas import BRASIL_API

# Keeps quantile ranks within about 0.3 percent.
SKETCH_SIZE = 1000


def companies_by_place_and_activity(responses: DataFrame) -> DataFrame:
    """Companies by state, municipality, activity division and activity group, with all subtotals.

    Companies are first counted at the finest level, so the nine groupings only add up counts.
    """
    code = F.when(F.col("cnae_fiscal").between(1, 9_999_999), F.lpad(F.col("cnae_fiscal").cast("string"), 7, "0"))
    places, activities = ["uf", "municipio"], ["division", "activity_group"]
    finest = (
        latest_records(responses, BRASIL_API)
        .select(*places, F.substring(code, 1, 2).alias("division"), F.substring(code, 1, 3).alias("activity_group"))
        .groupBy(*places, *activities)
        .agg(F.count("*").alias("n"))
    )
    levels = [[*places[:p], *activities[:a]] for p in range(3) for a in range(3)]
    totals = finest.groupingSets(levels, *places, *activities).agg(
        F.when(F.grouping("municipio") == 0, "municipio").when(F.grouping("uf") == 0, "uf").otherwise("all").alias("place_level"),
        F.when(F.grouping("activity_group") == 0, "group").when(F.grouping("division") == 0, "division").otherwise("all").alias("activity_level"),
        F.sum("n").alias("companies"),
    )
    return totals.select("place_level", *places, "activity_level", *activities, "companies")


def activities_found_together(responses: DataFrame) -> DataFrame:
    """Pairs of activities that companies combine, and how much more often than by chance (lift)."""
    secondary = F.coalesce(F.col("cnaes_secundarios.codigo"), F.array().cast("array<bigint>"))
    codes = F.array_distinct(F.filter(F.array_append(secondary, F.col("cnae_fiscal")), lambda c: c != 0))
    companies = latest_records(responses, BRASIL_API).select(codes.alias("codes")).where(F.size("codes") > 0)
    singles = companies.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count("*").alias("n"))
    pairs = companies.select(F.explode("codes").alias("codigo_a"), "codes").select(
        "codigo_a", F.explode(F.filter("codes", lambda c: c > F.col("codigo_a"))).alias("codigo_b")
    )
    pairs = pairs.groupBy("codigo_a", "codigo_b").agg(F.count("*").alias("companies"))
    every = companies.select(F.count("*")).scalar()
    a, b = (singles.select(F.col("code").alias(f"codigo_{x}"), F.col("n").alias(f"companies_{x}")) for x in "ab")
    lift = F.col("companies").cast("double") * every / (F.col("companies_a").cast("double") * F.col("companies_b"))
    return pairs.join(a, "codigo_a").join(b, "codigo_b").select(
        "codigo_a", "codigo_b", "companies", "companies_a", "companies_b", lift.alias("lift")
    )


def store_capital_summaries(snapshots: DataFrame, path: str) -> None:
    """Write one summary of share capital per processing date and activity.

    Each company counts once per date. A summary is a sketch of a few kilobytes that can be merged
    with others, so any range of dates can be answered later without the snapshots.
    """
    per_company = snapshots.where("cnpj is not null").groupBy("data_processamento", "cnpj").agg(
        F.max("cnae_fiscal_descricao").alias("cnae_fiscal_descricao"), F.max("capital_social").alias("capital_social")
    )
    summaries = per_company.where("cnae_fiscal_descricao is not null and capital_social is not null").groupBy(
        "data_processamento", "cnae_fiscal_descricao"
    ).agg(F.count("*").alias("observations"), F.kll_sketch_agg_bigint("capital_social", SKETCH_SIZE).alias("sketch"))
    summaries.hint("rebalance", "data_processamento").write.partitionBy("data_processamento").mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def capital_quantiles_by_activity(spark: SparkSession, path: str, first_date: str, last_date: str) -> DataFrame:
    """Quartile, median and ninth decile of share capital per activity, from stored summaries."""
    schema = "cnae_fiscal_descricao string, observations bigint, sketch binary, data_processamento string"
    merged = (
        spark.read.schema(schema).parquet(path)
        .where(F.col("data_processamento").between(first_date, last_date))
        .groupBy("cnae_fiscal_descricao")
        .agg(F.sum("observations").alias("observations"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).cast("double").alias(name)
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p90", 0.9))
    ]
    return merged.select("cnae_fiscal_descricao", "observations", *quantiles)
