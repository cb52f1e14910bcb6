"""Merging a Receita record with the Brasil API record of the same company and run date.

Receita keys arrive masked (``NN.NNN.NNN/NNNN-NN``) and are normalized before they meet the plain
Brasil API keys. The join is a left join from Receita: companies known only to Brasil API give no
row, and several Brasil API records with the same key multiply the Receita row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.functions.columns import build_key, first_present, normalize_company_key, probe_key

BRASIL_API_FIELDS = [
    "pais", "ddd_telefone_1", "ddd_telefone_2", "razao_social", "data_inicio_atividade",
    "cnae_fiscal_descricao", "capital_social",
]


RECEITA_FIELDS = ["data", "requested", "cnpj", "cnpj_raw", "nome", "telefone"]


def normalize_keys(records: DataFrame) -> DataFrame:
    """Receita records with the raw key kept as cnpj_raw and cnpj normalized."""
    return records.withColumn("cnpj_raw", F.col("cnpj")).withColumn(
        "cnpj", normalize_company_key(F.col("cnpj"))
    )


def _receita_side(receita: DataFrame) -> DataFrame:
    """The Receita fields the merge uses, key normalized."""
    return normalize_keys(receita).select(*RECEITA_FIELDS)


def join_brasil_api(receita: DataFrame, brasil_api: DataFrame) -> DataFrame:
    """Left-join Receita rows (normalized ``cnpj``) to Brasil API records on (data, cnpj).

    Receita rows without a key (error documents) cannot match. Their join key is salted with the
    requested key instead of being null, so a flood of failed lookups spreads over partitions
    rather than skewing the one partition null hashes to, and the Receita side is read once.
    """
    b = brasil_api.select(
        "data", build_key(F.col("cnpj")).alias("_key"), *BRASIL_API_FIELDS
    ).where(F.col("_key").isNotNull())
    r = receita.withColumn("_key", probe_key(F.col("cnpj"), F.col("requested")))
    return r.join(b, ["data", "_key"], "left").drop("_key")


def _phone_and_name():
    telefone, telefone_from = first_present(
        ("receita", F.col("telefone")),
        ("brasil_api_1", F.col("ddd_telefone_1")),
        ("brasil_api_2", F.col("ddd_telefone_2")),
    )
    nome, nome_from = first_present(("receita", F.col("nome")), ("brasil_api", F.col("razao_social")))
    return telefone, telefone_from, nome, nome_from


def coalesce_by_priority(receita: DataFrame, brasil_api: DataFrame) -> DataFrame:
    """Phone and name from the first source that has them, with the source each came from."""
    telefone, telefone_from, nome, nome_from = _phone_and_name()
    merged = join_brasil_api(_receita_side(receita), brasil_api)
    return merged.select(
        "data",
        "requested",
        "cnpj",
        telefone.alias("telefone"),
        telefone_from.alias("telefone_from"),
        nome.alias("nome"),
        nome_from.alias("nome_from"),
    )


def enrich_companies(receita: DataFrame, brasil_api: DataFrame) -> DataFrame:
    """Each Receita company with the Brasil API fields of the same run date merged in."""
    telefone, _, nome, _ = _phone_and_name()
    merged = join_brasil_api(_receita_side(receita), brasil_api)
    return merged.select(
        "data",
        "cnpj",
        "pais",
        telefone.alias("telefone"),
        nome.alias("nome"),
        "data_inicio_atividade",
        "cnae_fiscal_descricao",
        "capital_social",
    )


def stamp_processing_date(rows: DataFrame, run_date: str) -> DataFrame:
    """The merged rows of one run date, with that date as the constant data_processamento."""
    cols = [c for c in rows.columns if c != "data"]
    return rows.where(F.col("data") == F.lit(run_date)).select(
        *cols, F.lit(run_date).alias("data_processamento")
    )


def unmatched_registry_keys(receita: DataFrame, brasil_api: DataFrame) -> DataFrame:
    """Per run date, keys that only one registry knows: receita_only or brasil_api_only.

    One aggregation over both key sets instead of a full outer join.
    """
    r = normalize_keys(receita).select("data", "cnpj", F.lit(1).alias("r"), F.lit(0).alias("b"))
    b = brasil_api.select("data", "cnpj", F.lit(0).alias("r"), F.lit(1).alias("b"))
    seen = (
        r.unionByName(b)
        .where(F.col("cnpj").isNotNull())
        .groupBy("data", "cnpj")
        .agg(F.max("r").alias("r"), F.max("b").alias("b"))
    )
    return seen.where(F.col("r") != F.col("b")).select(
        "data",
        "cnpj",
        F.when(F.col("r") == 1, F.lit("receita_only")).otherwise(F.lit("brasil_api_only")).alias("side"),
    )
