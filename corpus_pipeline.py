"""From raw documents to a sharded training corpus.

The stages run in order, and each result is written as Parquet and read back as the next one's input:

1. ``language``: drops documents without a single letter, which have no language;
2. ``near_duplicates``: keeps one document of each near-duplicate group;
3. ``benchmark``: drops documents contaminated with benchmark text;
4. ``mix``: repeats or drops documents so that the sources meet their target weights;
5. ``shards``: adds the region, rack and shard of every document.

All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regflow.llm.batches import read_table
from regflow.llm.decontamination import without_benchmark_text
from regflow.llm.hash_tree import even_tree, with_shards
from regflow.llm.jobs import SHARDS, SOURCE_WEIGHTS
from regflow.llm.language_id import with_known_language
from regflow.llm.near_duplicates import without_near_duplicates
from regflow.llm.source_mixing import mixed_documents
from regflow.workspace import staged


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return with_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs, shingle_words=4, max_bits=4)


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs, SOURCE_WEIGHTS)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return with_shards(docs, even_tree(SHARDS))


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("benchmark", benchmark),
    ("mix", mix),
    ("shards", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
