"""Dropping and repeating documents where they are read, against plain joins."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from regflow.llm.near_duplicates import without_near_duplicates
from regflow.llm.row_copies import settle_copies
from regflow.llm.source_mixing import mix_sources, mixed_documents
from tests.llm.rows import documents


@pytest.fixture()
def no_small_joins(spark):
    """Joins move both sides, as they do for large tables."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def documents_in_parts(spark):
    """400 documents in 4 partitions by id; every tenth repeats the text of the one before."""
    number = F.when(F.col("id") % 10 == 9, F.col("id") - 1).otherwise(F.col("id"))
    words = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: F.sha2(F.concat_ws(":", number, i), 256))
    source = F.when(F.col("id") % 7 == 0, "a").otherwise("b")
    return spark.range(0, 400, 1, 4).select(
        F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"), F.lit("en").alias("lang"), source.alias("source")
    )


@pytest.mark.parametrize("stage", [without_near_duplicates, lambda docs: mixed_documents(docs, (5, 2))])
def test_documents_stay_in_the_partition_they_are_read_in(spark, no_small_joins, stage):
    found = stage(documents_in_parts(spark)).select("doc_id", F.spark_partition_id().alias("part")).collect()
    assert len(found) > 300
    parts: dict[int, set[int]] = {}
    for r in found:
        parts.setdefault(r["part"], set()).add(r["doc_id"] // 100)
    assert all(len(read) == 1 for read in parts.values())


@pytest.mark.parametrize("place_bits", [2, 7])
def test_shared_places_change_no_result(spark, monkeypatch, place_bits):
    monkeypatch.setattr("regflow.llm.row_copies.PLACE_BITS", place_bits)
    docs = documents_in_parts(spark)
    assert {r["doc_id"] for r in without_near_duplicates(docs).collect()} == {i for i in range(400) if i % 10 != 9}
    twice = docs.union(docs.where("doc_id < 50"))
    assert Counter(r["doc_id"] for r in without_near_duplicates(twice).collect()) == Counter(i for i in range(400) if i % 10 != 9)
    expected = Counter({r["doc_id"]: r["rows"] * r["copies"] for r in mix_sources(twice, (5, 2)).collect()})
    assert Counter(r["doc_id"] for r in mixed_documents(twice, (5, 2)).collect()) == +expected


def test_every_count_is_read_back_or_left_open(spark):
    rows = documents(spark, [(i, "t", None, None) for i in range(3000)]).select("doc_id", F.xxhash64("doc_id").alias("name"))
    copies = F.when(F.col("doc_id") % 11 != 10, F.col("doc_id") % 11)
    settled, others = settle_copies(rows, "name", rows.select(F.col("name").alias("key"), copies.alias("copies")), most=9)
    found = {r["doc_id"]: r["copies"] for r in settled.collect()}
    left = {r["doc_id"] for r in others.collect()}
    assert all(i % 11 == n for i, n in found.items())
    assert not left & set(found) and left | set(found) == set(range(3000))
    assert {i for i in range(3000) if i % 11 == 10} <= left and len(left) < 300


def test_null_ids_and_documents_without_words(spark):
    rows = [(None, "one two three", "en", "a"), (None, "one two three", "en", "a"), (None, None, None, None), (1, "", "en", "b")]
    docs = documents(spark, rows)
    expected = sum(r["rows"] * r["copies"] for r in mix_sources(docs, (1,)).collect())
    assert mixed_documents(docs, (1,)).count() == expected
    assert without_near_duplicates(docs).count() == 2
