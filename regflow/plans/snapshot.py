"""The company snapshot: one merged row per Receita record and valid primary activity.

Built from the landed answers. Per run date, source and requested key the latest successful
answer is chosen and read by its schema; bodies that do not fit are left out. A Receita record
gives one row per valid primary label (one row with a null label when it has none), its smallest
valid secondary label, its key without punctuation, and the Brasil API fields of the record with
exactly that key on the same date.

Plan shape: two aggregations choose the answers, the activity arrays are reduced with array
functions, one left join merges the sources, and the primary labels are exploded after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.functions.columns import smallest_valid_label, valid_labels
from regflow.operators.merge import join_brasil_api, normalize_keys
from regflow.schemas import BRASIL_API, RECEITA, SNAPSHOT_COLUMNS
from regflow.sources.registry import QUARANTINE, chosen_records


def registry_records(responses: DataFrame, mode: str = QUARANTINE) -> tuple[DataFrame, DataFrame]:
    """The chosen Receita and Brasil API records of every run date and requested key."""
    return chosen_records(responses, RECEITA, mode), chosen_records(responses, BRASIL_API, mode)


def snapshot_rows(receita: DataFrame, brasil_api: DataFrame) -> DataFrame:
    """Snapshot rows from typed records; data_processamento is each record's run date.

    Each record keeps its valid primary labels as an array through the merge join and is
    exploded after it, so the join shuffles one row per record however many primary activities
    it lists.
    """
    records = normalize_keys(receita).select(
        "data",
        "requested",
        "cnpj",
        "nome",
        "telefone",
        valid_labels(F.col("atividade_principal")).alias("_labels"),
        smallest_valid_label(F.col("atividades_secundarias")).alias("atividades_secundarias"),
    )
    merged = join_brasil_api(records, brasil_api)
    merged = merged.select(
        F.col("data").alias("data_processamento"),
        "cnpj",
        "pais",
        F.explode_outer("_labels").alias("atividade_principal"),
        "atividades_secundarias",
        F.coalesce("telefone", "ddd_telefone_1", "ddd_telefone_2").alias("telefone"),
        F.coalesce("nome", "razao_social").alias("nome"),
        "data_inicio_atividade",
        "cnae_fiscal_descricao",
        "capital_social",
    )
    return merged.select(*SNAPSHOT_COLUMNS)


def company_snapshot(responses: DataFrame) -> DataFrame:
    """The merged company table of every run date in the landed answers."""
    receita, brasil_api = registry_records(responses)
    return snapshot_rows(receita, brasil_api)
