"""Reviews of registry answers on a few made-up companies."""

from __future__ import annotations

import json

from pyspark.sql.types import StructField, StructType

from regflow.operators import analytics, reviews
from regflow.schemas import BRASIL_API, RESPONSE_SCHEMA, SOURCE_SCHEMAS
from regflow.sources.worklist import validate_worklist_keys

from .registry_rows import Responses
from .test_faults import answers
from .test_pipeline import snapshot_row


def brasil(key, *partners, **fields):
    qsa = [{"nome_socio": n, "cnpj_cpf_do_socio": d} for n, d in partners]
    return json.dumps({"cnpj": key, "qsa": qsa, **fields})


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_groups_follow_partners_and_owners(spark):
    landed = answers(
        spark,
        (1, "brasil_api", "a", brasil("a", ("ANA", "1"), ("BO", ""))), (2, "brasil_api", "b", brasil("b", ("ANA", "1"), ("CY", "3"))),
        (3, "brasil_api", "c", brasil("c", ("CY", "3"))), (4, "brasil_api", "d", brasil("d", ("ANA", "2"), ("BO", ""))),
        (5, "brasil_api", "e", brasil("e", ("HOLDING", "d"), ("X", "z"))), (6, "brasil_api", "f", brasil("f", ("Y", "z"))),
        (7, "brasil_api", "g", '{"cnpj":"g","qsa":null}'),
    )
    assert rows(reviews.company_groups(landed)) == [
        ("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 2), ("e", "d", 2), ("f", "f", 1), ("g", "g", 1),
    ]


def test_latest_records_are_chosen_without_moving_bodies(spark):
    # Made-up attempts: repeated copies, a later answer that fails, one that does not fit, and a missing key.
    attempts = Responses()
    for key, status, body, minutes, copies in [
        ("a", 200, '{"razao_social":"new"}', 9, 3), ("a", 200, '{"razao_social":"old"}', 1, 2), ("a", 500, '{"razao_social":"failed"}', 10, 1),
        ("same time", 200, '{"razao_social":"smaller id"}', 5, 1), ("same time", 200, '{"razao_social":null,"uf":"SP"}', 5, 1),
        ("unfit", 200, '{"razao_social":"fits"}', 1, 1), ("unfit", 200, '{"razao_social":"x","capital_social":"much"}', 2, 1),
        ("empty", 200, "{}", 1, 1), ("broken", 200, "{", 1, 1), ("none", 200, None, 1, 1), (None, 200, '{"uf":"RJ"}', 1, 1),
    ]:
        attempts.add("2024-04-01", BRASIL_API, key, status, body, minutes=minutes, copies=copies)
    schema = StructType([StructField(f.name, f.dataType) for f in RESPONSE_SCHEMA])
    latest = reviews.latest_records(spark.createDataFrame(attempts.rows, schema), BRASIL_API)
    assert latest.columns == ["requested", *SOURCE_SCHEMAS[BRASIL_API].fieldNames()]
    found = latest.select("requested", "razao_social", "uf")
    assert rows(found) == sorted([("a", "new", None), ("same time", None, "SP"), ("empty", None, None), (None, None, "RJ")], key=str)
    after_exchange = found._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")[0]
    assert "body" not in after_exchange and "from_json" not in after_exchange


def test_partners_from_both_registries(spark):
    landed = answers(
        spark,
        (1, "receita", "k", json.dumps({"qsa": [{"nome": "ANA", "qual": "q"}, {"nome": "DI", "qual": "q"}, {"nome": "DI", "qual": "q"}, {"nome": None}]})),
        (2, "brasil_api", "k", brasil("k", ("ANA", "1"), ("ANA", "1"), ("BO", None), (None, "5"))),
        (3, "receita", "only", json.dumps({"qsa": [{"nome": "EVA", "qual": None}]})),
    )
    found = [(r["cnpj"], r["nome"], r["documento"], r["qualificacao"], r["listed_by"]) for r in reviews.company_partners(landed).collect()]
    assert sorted(found) == [
        ("k", "ANA", "1", None, "both"), ("k", "BO", None, None, "brasil_api"), ("k", "DI", None, "q", "receita"),
        ("only", "EVA", None, None, "receita"),
    ]


def test_codes_regimes_and_differences(spark):
    regime = {"ano": 2020, "forma_de_tributacao": "REAL"}
    landed = answers(
        spark,
        (1, "receita", "k", json.dumps({"nome": " Ação ltda", "capital_social": "01000.50", "atividades_secundarias": [
            {"code": "01.11-3-01"}, {"code": "00"}, {"code": "x1"}, None]})),
        (2, "brasil_api", "k", brasil("k", razao_social="AÇÃO LTDA", capital_social=1000, cnaes_secundarios=[
            {"codigo": 111301}, {"codigo": 7}, {"codigo": None}], regime_tributario=[regime, regime, None, {"ano": 2021}])),
        (3, "receita", "same", '{"nome":"A","capital_social":"1000.00"}'),
        (4, "brasil_api", "same", '{"razao_social":"a ","capital_social":1000}'),
    )
    assert rows(reviews.secondary_activity_codes(landed)) == [("k", 111301, True, True), ("k", 7, False, True)]
    assert rows(reviews.tax_regimes(landed)) == [("k", 2020, None, "REAL", None), ("k", 2021, None, None, None)]
    assert rows(reviews.reconcile_registries(landed)) == [("k", " Ação ltda", "AÇÃO LTDA", False, "01000.50", 1000, True)]


def test_check_digits(spark):
    # 11222333000181 is a widely used example key with right check digits.
    listed = spark.createDataFrame([("d", "11.222.333/0001-81,11222333000182,123")], "data string, lista_cnpjs string")
    assert rows(validate_worklist_keys(listed)) == [
        ("d", "11222333000181", "81", True), ("d", "11222333000182", "81", False), ("d", "123", None, False),
    ]


def test_versions_join_equal_neighbouring_states(spark):
    history = snapshot_row(spark, "k", "2024-01-01", 1)
    for date, capital in (("2024-01-02", 1), ("2024-01-02", 1), ("2024-01-05", 2), ("2024-01-09", 1)):
        history = history.unionByName(snapshot_row(spark, "k", date, capital))
    found = [(r["valid_from"], r["valid_to"], r["dates"], r["capital_social"]) for r in analytics.company_versions(history).collect()]
    assert sorted(found) == [("2024-01-01", "2024-01-05", 2, 1), ("2024-01-05", "2024-01-09", 1, 2), ("2024-01-09", None, 1, 1)]
