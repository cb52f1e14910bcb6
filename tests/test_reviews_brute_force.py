"""Reviews of whole tables of registry answers, checked against plain Python."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructType

from regflow import jobs
from regflow.schemas import BRASIL_API, RECEITA, SOURCE_SCHEMAS


class Whole(str):
    """The text of a JSON number without fraction or exponent."""


class Misfit(Exception):
    pass


def read(value, kind):
    """A JSON value as its declared type; a repeated field has its last value."""
    if value is None:
        return None
    if isinstance(kind, StringType):
        if isinstance(value, bool):
            return json.dumps(value)
        return str(value) if isinstance(value, str) else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    if isinstance(kind, ArrayType) and isinstance(value, list):
        return [read(v, kind.elementType) for v in value]
    if isinstance(kind, StructType) and isinstance(value, dict):
        return {f.name: read(value.get(f.name), f.dataType) for f in kind}
    if isinstance(kind, BooleanType) and isinstance(value, bool):
        return value
    if isinstance(value, Whole) and not isinstance(kind, (ArrayType, StructType, BooleanType)):
        limit = 2 ** (31 if isinstance(kind, IntegerType) else 63)
        if -limit <= int(value) < limit:
            return int(value)
    raise Misfit


class Body(dict):
    """Copies of an attempt tie on everything before the body, so any order of bodies will do."""

    def __lt__(self, other):
        return False

    __gt__ = __lt__


def records(folder, table, by_date):
    """The record of every key (or date and key) in each registry: its latest successful answer."""
    best = {}
    for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
        if row["status"] is None or not 200 <= row["status"] <= 299:
            continue
        try:
            body = json.loads(row["body"] or "", parse_int=Whole, parse_float=str)
        except ValueError:
            continue
        if isinstance(body, dict):
            key = row["source"], (row["data"], row["cnpj"]) if by_date else row["cnpj"]
            best[key] = max(best.get(key, ()), (row["requested_at"], row["response_id"], Body(body)))
    found = {RECEITA: {}, BRASIL_API: {}}
    for (source, key), (_, _, body) in best.items():
        try:
            found[source][key] = read(dict(body), SOURCE_SCHEMAS[source])
        except Misfit:
            pass
    return found


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, tables_root):
    return str(tables_root / request.param)


def counted(df):
    return Counter(tuple(r) for r in df.collect())


def test_audit_reviews_match_plain_python(spark, folder):
    found = records(folder, "audit_responses", by_date=False)
    receita, brasil_api = found[RECEITA], found[BRASIL_API]

    regimes = {(k, *e.values()) for k, r in brasil_api.items() for e in r["regime_tributario"] or () if e}
    assert counted(jobs.tax_regimes(spark, folder)) == Counter(regimes)

    listed = defaultdict(set)
    for k, r in receita.items():
        for e in r["atividades_secundarias"] or ():
            code = re.sub(r"[./-]", "", (e or {}).get("code") or "")
            if re.fullmatch(r"[0-9]{1,18}", code) and int(code):
                listed[k, int(code)].add(RECEITA)
    for k, r in brasil_api.items():
        for e in r["cnaes_secundarios"] or ():
            if e and e["codigo"]:
                listed[k, e["codigo"]].add(BRASIL_API)
    assert counted(jobs.secondary_activity_codes(spark, folder)) == Counter(
        (*key, RECEITA in where, BRASIL_API in where) for key, where in listed.items()
    )

    differing = []
    for k in receita.keys() & brasil_api.keys():
        a, b = receita[k], brasil_api[k]
        names, text, capital = (a["nome"], b["razao_social"]), a["capital_social"], b["capital_social"]
        name = None not in names and names[0].upper().strip(" ") != names[1].upper().strip(" ")
        number = text is not None and re.fullmatch(r"[0-9]+(\.[0-9]+)?", text)
        amount = bool(number) and capital is not None and Decimal(text) != capital
        if name or amount:
            differing.append((k, *names, name, text, capital, amount))
    assert counted(jobs.reconcile_registries(spark, folder)) == Counter(differing)


def test_company_groups_match_plain_python(spark, folder):
    companies = records(folder, "audit_responses", by_date=False)[BRASIL_API]
    root = {k: k for k in companies}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    first = {}
    for k, r in companies.items():
        for p in r["qsa"] or ():
            name, document = (p or {}).get("nome_socio"), (p or {}).get("cnpj_cpf_do_socio")
            others = [first.setdefault((name, document), k)] if name and document else []
            for other in others + [document] * (document in companies):
                low, high = sorted((find(k), find(other)))
                root[high] = low
    sizes = Counter(map(find, companies))
    assert counted(jobs.company_groups(spark, folder)) == Counter((k, find(k), sizes[find(k)]) for k in companies)


def test_company_partners_match_plain_python(spark, folder):
    found = records(folder, "lookup_responses", by_date=True)
    partners = set()
    for date, k in found[RECEITA].keys() | found[BRASIL_API].keys():
        lists = [(found[s].get((date, k)) or {}).get("qsa") or [] for s in (RECEITA, BRASIL_API)]
        plain = {(p["nome"], p["qual"]) for p in lists[0] if p and p["nome"] is not None}
        fields = ("nome_socio", "cnpj_cpf_do_socio", "qualificacao_socio", "data_entrada_sociedade")
        detailed = {tuple(p[f] for f in fields) for p in lists[1] if p and p["nome_socio"] is not None}
        known, other = {p[0] for p in detailed}, {p[0] for p in plain}
        partners |= {(k, *p, "both" if p[0] in other else BRASIL_API, date) for p in detailed}
        partners |= {(k, name, None, role, None, RECEITA, date) for name, role in plain if name not in known}
    assert counted(jobs.company_partners(spark, folder)) == Counter(partners)
