"""Small tables for the tests, made up here."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, size long, row string, shard string"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents of (doc_id, text, lang, source), with extra columns whose names operators also use."""
    return spark.createDataFrame([(*r, -1, "x", "y") for r in rows], DOCUMENTS)
