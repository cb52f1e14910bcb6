"""Answers that must not count, dates that must or must not fail, and results that must not go stale."""

from __future__ import annotations

import io
import json
import urllib.error
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from regflow.functions.columns import is_json_object
from regflow.plans import daily
from regflow.schemas import RESPONSE_SCHEMA
from regflow.sources import registry
from regflow.streaming import incremental

DAY = "2024-05-02"
KEY, OTHER = "11222333000144", "55666777000188"


def answers(spark, *rows):
    """Made-up landed answers of (response_id, source, key, body); a null body is a failed request."""
    start = datetime(2024, 5, 2)
    return spark.createDataFrame(
        [
            (i, DAY, source, key, start + timedelta(minutes=i), 1, 200 if body else None, body, None if body else "timeout")
            for i, source, key, body in rows
        ],
        "response_id long, data string, source string, cnpj string, requested_at timestamp, attempt int, status int, body string, error string",
    ).select(*RESPONSE_SCHEMA.fieldNames())


def receita(key, **fields):
    return json.dumps({"cnpj": key, "nome": "ACME", **fields})


def worklist(spark):
    return spark.createDataFrame([(DAY, f"{KEY},{OTHER}")], "data string, lista_cnpjs string")


def test_only_whole_json_objects_count(spark):
    good = ['{"a":1}', ' {"a":{"b":[1,{}]}} \n', "{}", '{"a":"it\'s }"}', '{"a":1,"a":2}']
    bad = ['{"a":1} x}', '{"a":1}{"b":2}', '{"a":1}}', "{'a':1}", '{"a":"\t"}', '[{"a":1}]', '{"a":1', "", None, '{"a":1},{"b":2}']
    rows = spark.createDataFrame([(b,) for b in good + bad], "body string")
    found = [r[0] for r in rows.select(F.coalesce(is_json_object(F.col("body")), F.lit(False))).collect()]
    assert found == [True] * len(good) + [False] * len(bad)


def test_numbers_in_text_fields_keep_their_text(spark):
    body = '{"cnpj":"1","capital_social":12345678.90,"nome":"a 1.5","telefone":1.50e3}'
    row = registry.parse_receita(answers(spark, (1, "receita", KEY, body))).first()
    assert (row["capital_social"], row["nome"], row["telefone"]) == ("12345678.90", "a 1.5", "1.50e3")


def test_parsing_fails_on_a_misfit_unless_told_otherwise(spark):
    landed = answers(spark, (1, "brasil_api", KEY, '{"cnpj":"1","capital_social":10.5}'))
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        registry.parse_brasil_api(landed).collect()
    assert registry.parse_brasil_api(landed, registry.QUARANTINE).count() == 0


def test_answers_are_reduced_before_the_shuffle(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        requests = spark.createDataFrame([(DAY, "receita", KEY)], "data string, source string, cnpj string")
        chosen = daily.chosen_answers(answers(spark, (1, "receita", KEY, "{}")), requests)
        lines = chosen._jdf.queryExecution().executedPlan().toString().split("\n")
    finally:
        spark.conf.set(threshold, before)
    partial = next(i for i, line in enumerate(lines) if "partial_max" in line)
    depth = next(i for i, c in enumerate(lines[partial]) if c.isalpha())
    below = []
    for line in lines[partial + 1 :]:
        if next((i for i, c in enumerate(line) if c.isalpha()), 0) < depth:
            break
        below.append(line)
    assert below and not any("Exchange" in line for line in below)


def test_a_batch_of_repeats_and_failures_rewrites_no_snapshot(spark, scratch):
    folders = incremental.StreamFolders(*(f"{scratch}/{n}" for n in ("landing", "output", "checkpoint")))

    def arrive(landed):
        landed.coalesce(1).write.mode("append").parquet(f"{scratch}/input")
        incremental.stream_company_snapshots(incremental.read_response_stream(spark, f"{scratch}/input"), folders).awaitTermination()
        rows = incremental.read_stream_snapshots(spark, folders)
        return sorted(rows.inputFiles()), [r["nome"] for r in rows.collect()]

    files, names = arrive(answers(spark, (5, "receita", KEY, receita(KEY))))
    assert names == ["ACME"]
    repeats = answers(spark, (5, "receita", KEY, receita(KEY)), (4, "receita", KEY, receita(KEY, nome="OLD")), (6, "receita", KEY, None))
    assert arrive(repeats) == (files, names)
    assert arrive(answers(spark, (7, "receita", KEY, receita(KEY, nome="NEW"))))[1] == ["NEW"]
    assert arrive(answers(spark, (8, "receita", KEY, receita(KEY, qsa="none"))))[1] == []
