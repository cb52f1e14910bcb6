"""Operators on small hand-built rows: activities, keys, merge and priority rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from regflow.functions.columns import normalize_company_key, start_date
from regflow.operators import activities, merge

ACTIVITY = ArrayType(StructType([StructField("code", StringType()), StructField("text", StringType())]))
RECORD = StructType([
    StructField("data", StringType()),
    StructField("requested", StringType()),
    StructField("cnpj", StringType()),
    StructField("nome", StringType()),
    StructField("atividade_principal", ACTIVITY),
    StructField("atividades_secundarias", ACTIVITY),
    StructField("telefone", StringType()),
])


def records(spark, rows):
    return spark.createDataFrame(rows, RECORD)


def test_normalize_removes_only_dots_slashes_and_hyphens(spark):
    df = spark.createDataFrame([("98.7/6-5.", "x"), ("12 AB.1", "y"), (None, "z")], "cnpj string, mark string")
    out = df.select(normalize_company_key(F.col("cnpj")).alias("cnpj"), "mark").collect()
    assert [tuple(r) for r in out] == [("98765", "x"), ("12 AB1", "y"), (None, "z")]


def test_explode_gives_one_row_per_element_with_kind_and_position(spark):
    df = records(spark, [
        ("d", "k1", "1.2", "n", [("1", "a"), ("2", "b")], [("9", "s")], "t"),
        ("d", "k2", "3", "n", None, [], "t"),
        ("d", "k3", "4", "n", [None], None, "t"),
    ])
    rows = {tuple(r) for r in activities.explode_activities(df).collect()}
    assert rows == {
        ("d", "k1", "1.2", "principal", 0, "1", "a"),
        ("d", "k1", "1.2", "principal", 1, "2", "b"),
        ("d", "k1", "1.2", "secundaria", 0, "9", "s"),
        ("d", "k3", "4", "principal", 0, None, None),
    }


def test_filter_keeps_only_elements_with_content_and_only_spaces_count_as_blank(spark):
    rows = [("1", "ok"), ("", "x"), (None, "x"), ("  ", "x"), ("1", ""), ("1", None), ("1", "   "),
            ("\t", "tab code"), (" ", "no-break space"), (" 2 ", " padded ")]
    df = spark.createDataFrame(rows, "code string, text string")
    kept = {tuple(r) for r in activities.filter_non_blank(df).collect()}
    assert kept == {("1", "ok"), ("\t", "tab code"), (" ", "no-break space"), (" 2 ", " padded ")}


def test_label_is_code_dash_text_untrimmed(spark):
    df = spark.createDataFrame([("k", "1", "descricao"), ("k", " 2", "x "), ("k", None, "y")],
                               "cnpj_atividade string, code string, text string")
    labels = [r["label"] for r in activities.label_activities(df).collect()]
    assert labels == ["1 - descricao", " 2 - x ", None]


def test_first_per_key_takes_smallest_label_in_code_point_order(spark):
    df = spark.createDataFrame(
        [("d", "123", "secundaria", "9 - x"), ("d", "123", "secundaria", "10 - x"),
         ("d", "456", "secundaria", "b - x"), ("d", "456", "secundaria", "B - x"),
         ("d", "456", "principal", "0 - first"), ("e", "123", "secundaria", "7 - y")],
        "data string, cnpj_atividade string, kind string, label string",
    )
    out = {tuple(r) for r in activities.first_per_key(df).collect()}
    assert out == {("d", "123", "10 - x"), ("d", "456", "B - x"), ("e", "123", "7 - y")}


def test_join_replace_column_keeps_unmatched_parents_and_multiplies_matches(spark):
    parents = records(spark, [
        ("d", "r1", "1", "one", [("old", "x")], None, "t1"),
        ("d", "r2", "2", "two", [("old", "x")], None, "t2"),
        ("d", "r3", None, "error", None, None, None),
    ])
    children = spark.createDataFrame(
        [("d", "1", "principal", "a - 1"), ("d", "1", "principal", "b - 2"), ("d", "9", "principal", "z - 9"),
         ("e", "2", "principal", "other date"), ("d", "2", "secundaria", "not principal")],
        "data string, cnpj_atividade string, kind string, label string",
    )
    out = activities.join_replace_column(activities.select_company_columns(parents), children)
    assert out.columns == ["data", "requested", "cnpj", "nome", "telefone", "atividade_principal"]
    assert sorted(tuple(r) for r in out.collect()) == sorted([
        ("d", "r1", "1", "one", "t1", "a - 1"),
        ("d", "r1", "1", "one", "t1", "b - 2"),
        ("d", "r2", "2", "two", "t2", None),
        ("d", "r3", None, "error", None, None),
    ])


def test_flatten_gives_a_row_per_valid_primary_and_the_smallest_secondary(spark):
    df = records(spark, [
        ("d", "k1", "1", "n", [("1", "a"), ("2", "b"), (" ", "blank")], [("9", "x"), ("10", "x")], "t"),
        ("d", "k2", "2", "n", [], None, "t"),
        ("d", "k3", "3", "n", None, [("", "x")], "t"),
    ])
    out = sorted(
        (r["requested"], r["atividade_principal"], r["atividades_secundarias"])
        for r in activities.flatten_activities(df).collect()
    )
    assert out == [("k1", "1 - a", "10 - x"), ("k1", "2 - b", "10 - x"), ("k2", None, None), ("k3", None, None)]


def test_flatten_plan_has_no_shuffle(spark):
    df = records(spark, [("d", "k1", "1", "n", [("1", "a")], [("9", "x")], "t")])
    plan = activities.flatten_activities(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_activity_tables_stack_principal_labels_and_first_secondary(spark):
    df = records(spark, [
        ("d", "k1", "1.0", "n", [("1", "a"), ("1", "a")], [("9", "x"), ("10", "x")], "t"),
        ("d", "k2", "1.0", "n", None, [("8", "x")], "t"),
    ])
    out = sorted(tuple(r) for r in activities.activity_tables(df).collect())
    assert out == [
        ("d", "principal", "1.0", "1 - a"),
        ("d", "principal", "1.0", "1 - a"),
        ("d", "secundaria", "1.0", "10 - x"),
    ]


BRASIL = "data string, cnpj string, pais string, ddd_telefone_1 string, ddd_telefone_2 string, " \
    "razao_social string, data_inicio_atividade string, cnae_fiscal_descricao string, capital_social long"


def test_priority_skips_only_nulls(spark):
    # Made-up company records for the test.
    receita = records(spark, [
        ("d", "123", "123", "Receita 123", None, None, "R-123"),
        ("d", "456", "456", "Receita 456", None, None, None),
        ("d", "789", "789", None, None, None, None),
        ("d", "111", "111", "Empty phone", None, None, ""),
        ("d", "222", "222", None, None, None, None),
    ])
    brasil = spark.createDataFrame([
        ("d", "123", "BR", "B1-123", "B2-123", "LEGAL 123", "2020-01-01", "x", 1),
        ("d", "456", "BR", "B1-456", "B2-456", "LEGAL 456", None, None, None),
        ("d", "789", "BR", None, "B2-789", "LEGAL 789", None, None, None),
        ("d", "111", "BR", "B1-111", None, "LEGAL 111", None, None, None),
    ], BRASIL)
    out = {r["cnpj"]: r for r in merge.coalesce_by_priority(receita, brasil).collect()}
    assert (out["123"]["telefone"], out["123"]["telefone_from"]) == ("R-123", "receita")
    assert (out["456"]["telefone"], out["456"]["telefone_from"]) == ("B1-456", "brasil_api_1")
    assert (out["789"]["telefone"], out["789"]["telefone_from"]) == ("B2-789", "brasil_api_2")
    assert (out["789"]["nome"], out["789"]["nome_from"]) == ("LEGAL 789", "brasil_api")
    assert (out["111"]["telefone"], out["111"]["telefone_from"]) == ("", "receita")
    assert (out["222"]["telefone"], out["222"]["telefone_from"], out["222"]["nome_from"]) == (None, None, None)


def test_enrich_is_a_left_join_on_date_and_normalized_key(spark):
    receita = records(spark, [
        ("d", "12345678000190", "12.345.678/0001-90", "A", None, None, "1"),
        ("d", "999", None, None, None, None, None),
        ("e", "12345678000190", "12.345.678/0001-90", "A later", None, None, "2"),
    ])
    brasil = spark.createDataFrame([
        ("d", "12345678000190", "BR", None, None, "A LTDA", "2001-01-01", "desc", 10),
        ("d", "12345678000190", "BR2", None, None, "A LTDA", "2001-01-01", "desc", 20),
        ("d", "55555555000155", "BR", None, None, "ONLY BRASIL API", None, None, 5),
    ], BRASIL)
    out = sorted(
        ((r["data"], r["cnpj"], r["pais"], r["capital_social"]) for r in merge.enrich_companies(receita, brasil).collect()),
        key=lambda t: tuple((v is not None, v) for v in t),
    )
    assert out == [
        ("d", None, None, None),
        ("d", "12345678000190", "BR", 10),
        ("d", "12345678000190", "BR2", 20),
        ("e", "12345678000190", None, None),
    ]
    unmatched = sorted(tuple(r) for r in merge.unmatched_registry_keys(receita, brasil).collect())
    assert unmatched == [("d", "55555555000155", "brasil_api_only"), ("e", "12345678000190", "receita_only")]


def test_stamp_keeps_the_run_date_only(spark):
    rows = spark.createDataFrame([("2024-01-01", "1"), ("2024-01-02", "2")], "data string, cnpj string")
    out = merge.stamp_processing_date(rows, "2024-01-02").collect()
    assert [tuple(r) for r in out] == [("2", "2024-01-02")]


def test_map_elements_explode_like_structs(spark):
    schema = StructType([
        StructField("data", StringType()), StructField("requested", StringType()), StructField("cnpj", StringType()),
        StructField("atividade_principal", ArrayType(MapType(StringType(), StringType()))),
        StructField("atividades_secundarias", ArrayType(MapType(StringType(), StringType()))),
    ])
    df = spark.createDataFrame(
        [("d", "k", "123", [{"code": "1", "text": "a"}, {"code": "2", "text": "b"}], None)], schema
    )
    out = [(r["code"], r["text"]) for r in activities.explode_activities(df).collect()]
    assert out == [("1", "a"), ("2", "b")]


@pytest.mark.parametrize(
    "text, expected",
    [("2020-02-29", "2020-02-29"), ("2020-02-30", None), ("1212", None), ("01/02/2020", None),
     ("", None), (None, None), (" 2020-01-01", None), ("2020-01-01 ", None), ("2020-01-01\n", None),
     ("2020-1-01", None)],
)
def test_start_date_needs_an_exact_calendar_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    value = df.select(start_date(F.col("d")).cast("string")).first()[0]
    assert value == expected


def test_first_row_per_key_keeps_the_whole_row_and_breaks_ties(spark):
    df = spark.createDataFrame(
        [("k1", "north", "7 - bread"), ("k1", "east", "7 - bread"), ("k1", "west", "8 - milk"),
         ("k2", "south", None), ("k2", "east", "0 - salt")],
        "company string, region string, label string",
    )
    out = sorted(tuple(r) for r in activities.first_row_per_key(df, ["company"], ["label", "region"]).collect())
    assert out == [("k1", "east", "7 - bread"), ("k2", "south", None)]
