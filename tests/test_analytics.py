"""Dashboard analyses over stored snapshots: each company once, ties and nulls as specified."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regflow.operators import analytics
from regflow.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA


def snapshots(spark, rows):
    full = []
    for row in rows:
        values = {c: None for c in SNAPSHOT_COLUMNS}
        values.update(row)
        full.append(tuple(values[c] for c in SNAPSHOT_COLUMNS))
    return spark.createDataFrame(full, SNAPSHOT_SCHEMA)


def test_state_takes_the_latest_date_and_counts_a_company_once(spark):
    df = snapshots(spark, [
        dict(cnpj="a", data_processamento="2023-10-01", capital_social=100, pais="BRASIL", atividade_principal="1 - x"),
        dict(cnpj="a", data_processamento="2023-10-02", capital_social=200, pais=None, atividade_principal="1 - x"),
        dict(cnpj="a", data_processamento="2023-10-02", capital_social=None, pais="Brasil", atividade_principal="2 - y"),
        dict(cnpj="a", data_processamento="2023-10-02", capital_social=None, pais="Brasil", atividade_principal="2 - y"),
        dict(cnpj=None, data_processamento="2023-10-03"),
    ])
    rows = analytics.latest_company_state(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["data_processamento"], r["capital_social"], r["pais"], r["primary_activities"]) == ("2023-10-02", 200, "Brasil", 2)


def test_capital_by_start_year_uses_the_latest_values_only(spark):
    df = snapshots(spark, [
        dict(cnpj="a", data_processamento="2023-10-01", capital_social=100, data_inicio_atividade="2001-05-01"),
        dict(cnpj="a", data_processamento="2023-10-02", capital_social=300, data_inicio_atividade="2001-05-01"),
        dict(cnpj="b", data_processamento="2023-10-01", capital_social=None, data_inicio_atividade="2001-01-01"),
        dict(cnpj="c", data_processamento="2023-10-01", capital_social=7, data_inicio_atividade="1212"),
        dict(cnpj="d", data_processamento="2023-10-01", capital_social=7, data_inicio_atividade="2020-02-30"),
    ])
    by_year = analytics.capital_over_time_by_start_year(analytics.latest_company_state(df))
    assert [tuple(r) for r in by_year.collect()] == [(2001, 2, 300)]
    by_date = sorted(tuple(r) for r in analytics.capital_over_time_by_processing_date(df).collect())
    assert by_date == [("2023-10-01", 4, 114), ("2023-10-02", 1, 300)]


def test_country_ties_all_win_and_null_never_does(spark):
    rows = [dict(cnpj=f"n{i}", data_processamento="d", pais=None) for i in range(5)]
    rows += [dict(cnpj="a1", data_processamento="d", pais="A"), dict(cnpj="a2", data_processamento="d", pais="A")]
    rows += [dict(cnpj="b1", data_processamento="d", pais="B"), dict(cnpj="b2", data_processamento="d", pais="B")]
    rows += [dict(cnpj="c1", data_processamento="d", pais="B ")]
    out = {r["pais"]: (r["companies"], r["is_top"]) for r in analytics.country_distribution(analytics.latest_company_state(snapshots(spark, rows))).collect()}
    assert out == {None: (5, False), "A": (2, True), "B": (2, True), "B ": (1, False)}


def test_oldest_breaks_ties_by_key_and_skips_unreadable_dates(spark):
    rows = [
        dict(cnpj="b", data_processamento="d", data_inicio_atividade="1990-01-01", nome="B"),
        dict(cnpj="a", data_processamento="d", data_inicio_atividade="1990-01-01", nome="A"),
        dict(cnpj="c", data_processamento="d", data_inicio_atividade="1212"),
        dict(cnpj="e", data_processamento="d", data_inicio_atividade="1989-12-31"),
        dict(cnpj="f", data_processamento="d", data_inicio_atividade="2000-01-01"),
    ]
    out = [(r["rank"], r["cnpj"]) for r in analytics.oldest_companies(analytics.latest_company_state(snapshots(spark, rows)), 3).orderBy("rank").collect()]
    assert out == [(1, "e"), (2, "a"), (3, "b")]


def test_change_log_treats_null_as_a_value(spark):
    rows = [
        dict(cnpj="a", data_processamento="2023-10-01", capital_social=None),
        dict(cnpj="a", data_processamento="2023-10-02", capital_social=None),
        dict(cnpj="a", data_processamento="2023-10-03", capital_social=100),
        dict(cnpj="a", data_processamento="2023-10-03", capital_social=None),
        dict(cnpj="a", data_processamento="2023-10-04", capital_social=None),
        dict(cnpj="a", data_processamento="2023-10-05", capital_social=None),
    ]
    out = sorted(tuple(r) for r in analytics.capital_change_log(snapshots(spark, rows)).collect())
    assert out == [("a", "2023-10-03", "2023-10-02", None, 100), ("a", "2023-10-04", "2023-10-03", 100, None)]


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_approximate_distinct_is_within_five_percent(spark, tables_root, scale):
    df = spark.read.parquet(str(tables_root / scale / "company_snapshots.parquet"))
    exact = dict(df.groupBy("data_processamento").agg(F.count_distinct("cnpj")).collect())
    approx = dict(analytics.approx_distinct_companies_by_date(df).collect())
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_quality_report_counts_repeats_and_defects(spark):
    dup = dict(cnpj="a", data_processamento="d", telefone="", atividade_principal="1 - x")
    rows = [dup, dup, dup, dict(cnpj=None, data_processamento="d"),
            dict(cnpj="b", data_processamento="d", pais="BR", data_inicio_atividade="2001-01-01", atividades_secundarias="2 - y")]
    r = analytics.snapshot_quality_report(snapshots(spark, rows)).first()
    assert tuple(r) == ("d", 5, 1, 2, 2, 2, 4, 3, 3, 3)
