"""Builders of made-up landed registry answers for tests.

Every company, name and phone here is invented for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from regflow.schemas import RESPONSE_SCHEMA

T0 = datetime(2024, 1, 1, 3, 0, tzinfo=timezone.utc)


def masked(key: str) -> str:
    return f"{key[:2]}.{key[2:5]}.{key[5:8]}/{key[8:12]}-{key[12:]}"


def receita_body(key: str, primary=(("01.11-1-00", "Cultivo"),), secondary=(), telefone="(11) 1111-1111",
                 nome="EMPRESA TESTE", **extra) -> str:
    record = {
        "status": "OK",
        "cnpj": masked(key),
        "nome": nome,
        "telefone": telefone,
        "atividade_principal": None if primary is None else [{"code": c, "text": t} for c, t in primary],
        "atividades_secundarias": None if secondary is None else [{"code": c, "text": t} for c, t in secondary],
        "capital_social": "1000.00",
        "qsa": [{"nome": "SOCIO TESTE", "qual": "49-Socio"}],
        "simples": {"optante": True, "data_opcao": None, "data_exclusao": None, "ultima_atualizacao": None},
    }
    record.update(extra)
    return json.dumps(record)


def brasil_body(key: str, capital=1000, pais="BRASIL", inicio="2001-02-03", **extra) -> str:
    record = {
        "cnpj": key,
        "pais": pais,
        "razao_social": "EMPRESA TESTE LTDA",
        "ddd_telefone_1": "1122223333",
        "ddd_telefone_2": None,
        "data_inicio_atividade": inicio,
        "cnae_fiscal": 111100,
        "cnae_fiscal_descricao": "Cultivo",
        "capital_social": capital,
        "qsa": [],
        "cnaes_secundarios": [],
        "regime_tributario": [],
    }
    record.update(extra)
    return json.dumps(record)


class Responses:
    """Accumulates landed attempts with increasing ids and request times."""

    def __init__(self):
        self.rows = []

    def add(self, data, source, cnpj, status, body, error=None, minutes=None, attempt=1, copies=1):
        rid = len(self.rows) + 1
        when = T0 + timedelta(minutes=rid if minutes is None else minutes)
        row = (rid, data, source, cnpj, when, attempt, status, body, error)
        self.rows.extend([row] * copies)
        return rid

    def frame(self, spark):
        return spark.createDataFrame(self.rows, RESPONSE_SCHEMA)


def brasil_api_answers(spark, fields_by_key):
    """One successful Brasil API answer for each key, holding exactly the given fields."""
    answers = Responses()
    for key, fields in fields_by_key.items():
        answers.add("2024-04-01", "brasil_api", key, 200, json.dumps(fields))
    return answers.frame(spark)
