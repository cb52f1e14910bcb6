"""Business activities of Receita records: exploding, validating, labelling and reducing them.

A Receita record carries two arrays of ``{code, text}``: ``atividade_principal`` and
``atividades_secundarias``. An element is valid when code and text both carry content once their
end spaces (U+0020 only) are removed; its label is ``'<code> - <text>'``, untrimmed.

Inputs are record tables with at least ``data`` (run date), ``requested`` (the key looked up) and
the record fields, as :func:`regflow.sources.registry.chosen_records` gives them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.functions.columns import (
    activity_label,
    build_key,
    has_content,
    probe_key,
    smallest_valid_label,
    valid_labels,
)

PRINCIPAL = "principal"
SECONDARY = "secundaria"


def select_company_columns(records: DataFrame) -> DataFrame:
    """The Receita columns the snapshot needs, in order, after the run date and requested key."""
    return records.select(
        "data", "requested", "cnpj", "nome", "atividade_principal", "atividades_secundarias", "telefone"
    )


def explode_activities(records: DataFrame) -> DataFrame:
    """One row per element of both activity arrays, with its kind and 0-based position.

    Both arrays are exploded in one pass over the records; null and empty arrays give no rows.
    """
    kinds = F.array(
        F.struct(F.lit(PRINCIPAL).alias("kind"), F.col("atividade_principal").alias("items")),
        F.struct(F.lit(SECONDARY).alias("kind"), F.col("atividades_secundarias").alias("items")),
    )
    per_kind = records.select(
        "data", "requested", F.col("cnpj").alias("cnpj_atividade"), F.inline(kinds)
    )
    return per_kind.select(
        "data",
        "requested",
        "cnpj_atividade",
        "kind",
        F.posexplode("items").alias("position", "element"),
    ).select(
        "data",
        "requested",
        "cnpj_atividade",
        "kind",
        F.col("position").cast("int").alias("position"),
        F.col("element.code").alias("code"),
        F.col("element.text").alias("text"),
    )


def filter_non_blank(elements: DataFrame) -> DataFrame:
    """Elements whose code and text both carry content; values are left untrimmed."""
    return elements.where(has_content(F.col("code")) & has_content(F.col("text")))


def label_activities(elements: DataFrame) -> DataFrame:
    """Replace code and text by the display label '<code> - <text>'."""
    cols = [c for c in elements.columns if c not in ("code", "text")]
    return elements.select(*cols, activity_label(F.col("code"), F.col("text")).alias("label"))


def first_row_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the whole row that sorts first on ``order`` (ascending, nulls first).

    Put tie-break columns at the end of ``order`` to make the choice deterministic; rows equal on
    every order column are interchangeable. A min over a struct, not a ranking window: it
    combines map-side, so a key holding a large share of the rows never sorts in one task.
    """
    rest = [c for c in rows.columns if c not in keys and c not in order]
    first = rows.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + rest]).select(*rows.columns)


def first_per_key(labels: DataFrame) -> DataFrame:
    """Per (data, cnpj_atividade), the smallest secondary label in code-point order.

    A min aggregation rather than a ranking window: it combines map-side, so a key with many
    records or activities never sorts in one task.
    """
    return (
        labels.where(F.col("kind") == F.lit(SECONDARY))
        .groupBy("data", "cnpj_atividade")
        .agg(F.min("label").alias("atividades_secundarias"))
    )


def join_replace_column(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Replace each parent's primary-activity array by its labels through a left join.

    Parents are :func:`select_company_columns` rows, children principal label rows. One row per
    parent and matching child on (data, cnpj = cnpj_atividade); no match gives a null label. A
    null parent key matches nothing; its join key is salted so such rows spread over partitions.
    """
    child = children.where(F.col("kind") == F.lit(PRINCIPAL)).select(
        "data",
        build_key(F.col("cnpj_atividade")).alias("_key"),
        F.col("label").alias("atividade_principal"),
    ).where(F.col("_key").isNotNull())
    parent = parents.select(
        "data", "requested", "cnpj", "nome", "telefone", probe_key(F.col("cnpj"), F.col("requested")).alias("_key")
    )
    return parent.join(child, ["data", "_key"], "left").select(
        "data", "requested", "cnpj", "nome", "telefone", "atividade_principal"
    )


def flatten_activities(records: DataFrame) -> DataFrame:
    """Records with both arrays replaced by labels: one row per valid primary label (one row with
    a null label when there is none) and the record's smallest valid secondary label.

    Array functions on each record: no join, no window and no shuffle.
    """
    return records.select(
        "data",
        "requested",
        "cnpj",
        "nome",
        "telefone",
        F.explode_outer(valid_labels(F.col("atividade_principal"))).alias("atividade_principal"),
        smallest_valid_label(F.col("atividades_secundarias")).alias("atividades_secundarias"),
    )


def activity_tables(records: DataFrame) -> DataFrame:
    """The two child tables stacked with a kind column: every valid primary label, and the first
    secondary label per (data, key)."""
    labels = label_activities(filter_non_blank(explode_activities(records)))
    principal = labels.where(F.col("kind") == F.lit(PRINCIPAL)).select(
        "data", "kind", "cnpj_atividade", "label"
    )
    secondary = first_per_key(labels).select(
        "data",
        F.lit(SECONDARY).alias("kind"),
        "cnpj_atividade",
        F.col("atividades_secundarias").alias("label"),
    )
    return principal.unionByName(secondary)
