"""Queries with nested output checked against plain Python over the same landed answers."""

from __future__ import annotations

import json

import pytest

from regflow import jobs
from regflow.sources.landing import latest_response_per_key


def _text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":")) if isinstance(value, (dict, list)) else json.dumps(value)


def _activities(value):
    if value is None:
        return None
    return [None if e is None else (_text(e.get("code")), _text(e.get("text"))) for e in value]


def _fits_receita(record):
    for name in ("atividade_principal", "atividades_secundarias", "qsa"):
        v = record.get(name)
        if v is not None and (not isinstance(v, list) or any(e is not None and not isinstance(e, dict) for e in v)):
            return False
    for name in ("simples", "simei", "billing"):
        v = record.get(name)
        if v is not None and not isinstance(v, dict):
            return False
        for flag in ("optante", "free", "database"):
            if isinstance(v, dict) and v.get(flag) is not None and not isinstance(v.get(flag), bool):
                return False
    return True


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_select_company_columns_matches_python_json(spark, tables_root, scale):
    folder = str(tables_root / scale)
    chosen = latest_response_per_key(spark.read.parquet(f"{folder}/lookup_responses.parquet"))
    expected = {}
    for row in chosen.where("source = 'receita'").collect():
        record = json.loads(row["body"])
        if not _fits_receita(record):
            continue
        expected[(row["data"], row["cnpj"])] = (
            _text(record.get("cnpj")),
            _text(record.get("nome")),
            _activities(record.get("atividade_principal")),
            _activities(record.get("atividades_secundarias")),
            _text(record.get("telefone")),
        )
    got = {}
    for r in jobs.select_company_columns(spark, folder).collect():
        got[(r["data"], r["requested"])] = (
            r["cnpj"],
            r["nome"],
            None if r["atividade_principal"] is None else [None if e is None else (e["code"], e["text"]) for e in r["atividade_principal"]],
            None if r["atividades_secundarias"] is None else [None if e is None else (e["code"], e["text"]) for e in r["atividades_secundarias"]],
            r["telefone"],
        )
    assert got == expected
