"""Owners, double registrations, activity reports, outages, alerts and plans, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from regflow import jobs
from regflow.operators import reviews
from regflow.operators.activity_reports import capital_quantiles_by_activity, store_capital_summaries
from regflow.operators.double_registrations import double_registrations
from regflow.operators.ordering import numbered
from regflow.operators.ownership import company_state_at_partner_entry, ultimate_owners
from regflow.schemas import BRASIL_API, RECEITA
from regflow.sources.outages import failing_keys, lookup_attempts, registry_outages
from regflow.streaming import alerts, incremental
from regflow.workspace import staged
from tests.registry_rows import brasil_api_answers
from tests.test_reviews_brute_force import counted, records


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, tables_root):
    return str(tables_root / request.param)


@pytest.fixture
def companies(folder):
    return records(folder, "audit_responses", by_date=False)[BRASIL_API]


def partners_of(record):
    found = {(p["nome_socio"], p["cnpj_cpf_do_socio"]) for p in record["qsa"] or [] if p}
    return {p for p in found if all(p)}


def owners_by_search(companies):
    partners = {key: found for key, record in companies.items() if (found := partners_of(record))}
    rows = []
    for company in partners:
        layer, seen, owners = {company}, set(), {}
        depth = 0
        while layer:
            depth, seen = depth + 1, seen | layer
            met = set().union(*(partners[c] for c in layer))
            for owner in met:
                if owner[1] not in partners:
                    owners.setdefault(owner, depth)
            layer = {document for _, document in met if document in partners} - seen
        rows += [(company, *owner, depth) for owner, depth in owners.items()]
    return Counter(rows)


def test_ultimate_owners_of_all_companies(spark, folder, companies):
    assert counted(jobs.ultimate_owners(spark, folder)) == owners_by_search(companies)


def test_owners_behind_many_layers_and_circles(spark):
    # Made-up companies: a chain of six, a circle of three with one outsider, and a closed circle.
    ownership = {f"c{i}": [("next", f"c{i + 1}")] for i in range(6)} | {
        "c6": [("Ana", "1"), ("first", "c0")],
        "r1": [("r2", "r2")],
        "r2": [("r3", "r3"), ("Rui", "2")],
        "r3": [("r1", "r1"), ("itself", "r3"), ("unknown company", "zz")],
        "x1": [("x2", "x2")],
        "x2": [("x1", "x1")],
        "none": [("", "5"), (None, "6")],
        "n1": [("none", "none")],
    }
    answers = {key: {"qsa": [{"nome_socio": n, "cnpj_cpf_do_socio": d} for n, d in owners]} for key, owners in ownership.items()}
    found = counted(ultimate_owners(brasil_api_answers(spark, answers)))
    assert found == owners_by_search(answers)
    assert found["c0", "Ana", "1", 7] == 1 and not any(row[0].startswith("x") for row in found)


def words(text):
    plain = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn").upper()
    return set(re.findall(r"[^\W_]+", plain))


def pairs_by_comparison(companies):
    sets = {}
    for key, record in companies.items():
        address = " ".join(record.get(f) or "" for f in ("logradouro", "numero", "bairro", "municipio", "uf"))
        sets[key] = words(record.get("razao_social") or ""), words(address)
    rows = []
    for a, b in combinations(sorted(sets), 2):
        alike = [Fraction(len(x & y), len(x | y) or 1) for x, y in zip(sets[a], sets[b])]
        if min(alike) >= Fraction(3, 5):
            rows.append((a, b, *map(float, alike)))
    return Counter(rows)


def test_double_registrations_in_whole_tables(spark, folder, companies):
    assert counted(jobs.double_registrations(spark, folder)) == pairs_by_comparison(companies)


def test_double_registrations_differ_in_case_accents_and_order(spark):
    # Made-up companies, several of them written in different ways.
    names = ["Padaria São João Ltda", "LTDA PADARIA SAO JOAO", "Padaria Joao", "Oficina São João Ltda", None, "--", "Padaria São João"]
    places = [("Rua Ação", "12", "Centro"), ("RUA ACAO,", "12", "centro"), ("Rua Acao", "14", None), ("Av. B", None, None)]
    answers = {}
    for i, name in enumerate(names):
        for j, (street, number, district) in enumerate(places):
            answers[f"{i}{j}"] = {"razao_social": name, "logradouro": street, "numero": number, "bairro": district}
    found = counted(double_registrations(brasil_api_answers(spark, answers)))
    assert found == pairs_by_comparison(answers)
    assert len(found) > 40


def test_double_registrations_with_few_words(spark):
    # Made-up names and addresses of one to four words, so that every small size meets every other.
    some = [" ".join(c) for n in range(1, 5) for c in combinations(["Sol", "Mar", "Rio", "Lua", "Ltda"], n)]
    answers = {f"{i:02}{j}": {"razao_social": n, "logradouro": p} for i, n in enumerate(some) for j, p in enumerate(some[i % 3 :: 6])}
    found = counted(double_registrations(brasil_api_answers(spark, answers)))
    assert found == pairs_by_comparison(answers)
    assert len(found) > 100


def test_double_registrations_with_rare_and_common_words(spark, monkeypatch):
    # Made-up companies whose names and addresses mix words of many, few and single companies; some have none.
    monkeypatch.setattr("regflow.operators.double_registrations.COMMON", 8)
    draw = random.Random(7)
    frequent, rare = [f"often{i}" for i in range(6)], [f"seldom{i}" for i in range(60)]

    def text():
        return " ".join(draw.sample(frequent, draw.randint(0, 5)) + draw.sample(rare[: draw.choice([3, 60])], draw.randint(0, 2)))

    answers = {f"{i:03}": {"razao_social": text(), "logradouro": text() or None} for i in range(600)}
    found = counted(double_registrations(brasil_api_answers(spark, answers)))
    assert found == pairs_by_comparison(answers)
    assert len(found) > 100


def test_words_are_put_in_order_without_moving_companies(spark, monkeypatch):
    plans = {}

    def staged_and_planned(rows, label):
        plans[label] = rows._jdf.queryExecution().executedPlan().toString()
        return staged(rows, label)

    monkeypatch.setattr("regflow.operators.double_registrations.staged", staged_and_planned)
    double_registrations(brasil_api_answers(spark, {"a": {"razao_social": "Sol", "logradouro": "Rua"}}))
    assert "hashpartitioning(word" in plans["company-marks"] and "hashpartitioning(cnpj" not in plans["company-marks"]


def test_frequent_words_alone_make_no_candidates(spark, monkeypatch):
    # Made-up companies that share the words of their street and most of their names' words, but are all different.
    kinds = ["Norte", "Sul", "Leste", "Oeste", "Centro", "Campo"]
    answers = {
        f"{i:03}": {"razao_social": f"{kinds[i % 6]} {kinds[i // 6 % 6]}x Ltda", "logradouro": "Rua Sol", "bairro": f"a{i} b{i} c{i}"}
        for i in range(216)
    }
    written = {}

    def staged_and_counted(rows, label):
        written[label] = (result := staged(rows, label)).count()
        return result

    monkeypatch.setattr("regflow.operators.double_registrations.staged", staged_and_counted)
    assert double_registrations(brasil_api_answers(spark, answers)).isEmpty()
    assert max(written.values()) <= len(answers)


def test_state_when_partners_joined(spark):
    # Made-up entry dates around the versions of two companies.
    dates = ["2023-01-01", "2023-05-01", "2023-05-02", "2024-12-31", "2023-02-30", "01/05/2023", None, "2023-05-01"]
    qsa = [{"nome_socio": "Eva", "cnpj_cpf_do_socio": None, "data_entrada_sociedade": d} for d in dates]
    answers = brasil_api_answers(spark, {"a": {"qsa": qsa}, "b": {"qsa": qsa[:1]}})
    versions = spark.createDataFrame(
        [("a", "2023-05-01", "old", "x", 1), ("a", "2023-07-01", None, None, None), ("c", "2020-01-01", "c", "c", 3)],
        "cnpj string, valid_from string, nome string, cnae_fiscal_descricao string, capital_social bigint",
    )
    old = ("2023-05-01", "old", "x", 1)
    assert counted(company_state_at_partner_entry(answers, versions)) == Counter([
        ("a", "Eva", None, "2023-01-01", None, None, None, None),
        ("a", "Eva", None, "2023-05-01", *old),
        ("a", "Eva", None, "2023-05-02", *old),
        ("a", "Eva", None, "2024-12-31", "2023-07-01", None, None, None),
        ("b", "Eva", None, "2023-01-01", None, None, None, None),
    ])


def test_companies_by_place_and_activity(spark, folder, companies):
    expected = Counter()
    for record in companies.values():
        number = record["cnae_fiscal"]
        code = f"{number:07}" if number is not None and 1 <= number <= 9_999_999 else None
        division, group = (code and code[:2]), (code and code[:3])
        for place in (("all", None, None), ("uf", record["uf"], None), ("municipio", record["uf"], record["municipio"])):
            for activity in (("all", None, None), ("division", division, None), ("group", division, group)):
                expected[(*place, *activity)] += 1
    assert counted(jobs.companies_by_place_and_activity(spark, folder)) == Counter([(*k, n) for k, n in expected.items()])


def test_activities_found_together(spark, folder, companies):
    sets = []
    for record in companies.values():
        listed = {record["cnae_fiscal"], *(c["codigo"] for c in record["cnaes_secundarios"] or [] if c)}
        sets.append(listed - {None, 0})
    singles = Counter(c for s in sets for c in s)
    pairs = Counter(p for s in sets for p in combinations(sorted(s), 2))
    n = sum(map(bool, sets))
    found = jobs.activities_found_together(spark, folder).collect()
    assert Counter(tuple(r)[:5] for r in found) == Counter((*p, k, singles[p[0]], singles[p[1]]) for p, k in pairs.items())
    assert all(r.lift == pytest.approx(r.companies * n / (r.companies_a * r.companies_b)) for r in found)


def test_capital_quantiles_come_from_stored_summaries(spark, folder, scratch):
    snapshots = spark.read.parquet(f"{folder}/company_snapshots.parquet")
    store_capital_summaries(snapshots, scratch + "/all")
    first, last = "2023-10-15", "2023-12-20"
    per_company = defaultdict(lambda: ([], []))
    for row in snapshots.collect():
        if row.cnpj is not None and first <= row.data_processamento <= last:
            activities, capitals = per_company[row.cnpj, row.data_processamento]
            activities.append(row.cnae_fiscal_descricao or "")
            capitals.append(row.capital_social if row.capital_social is not None else -1)
    capitals = defaultdict(list)
    for activities, amounts in per_company.values():
        if max(activities) and max(amounts) >= 0:
            capitals[max(activities)].append(max(amounts))
    found = capital_quantiles_by_activity(spark, scratch + "/all", first, last).collect()
    assert {r.cnae_fiscal_descricao: r.observations for r in found} == {k: len(v) for k, v in capitals.items()}
    for row in found:
        amounts = capitals[row.cnae_fiscal_descricao]
        for p, estimate in ((0.25, row.p25), (0.5, row.p50), (0.9, row.p90)):
            assert sum(a < estimate for a in amounts) <= (p + 0.01) * len(amounts)
            assert sum(a <= estimate for a in amounts) >= (p - 0.01) * len(amounts)


def runs_in_order(folder, keys, is_good):
    """Every run of bad attempts of each key, with the good attempt that ends it."""
    attempts = {r["response_id"]: r for r in pq.read_table(f"{folder}/lookup_responses.parquet").to_pylist()}
    runs = defaultdict(lambda: [([], None)])
    for row in sorted(attempts.values(), key=lambda r: (r["requested_at"], r["response_id"])):
        found = runs[tuple(row[k] for k in keys)]
        if is_good(row):
            found[-1] = found[-1][0], row["requested_at"]
            found.append(([], None))
        else:
            found[-1][0].append(row)
    return [(key, bad, end) for key, found in runs.items() for bad, end in found if bad]


def naive(rows):
    return Counter(tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row) for row in rows)


def test_outages_of_each_registry(spark, folder):
    expected = []
    for (source,), bad, end in runs_in_order(folder, ["source"], lambda r: r["status"] is not None and r["status"] < 500):
        keys = len({r["cnpj"] for r in bad})
        if keys >= 2:
            expected.append((source, bad[0]["response_id"], bad[0]["requested_at"], bad[-1]["requested_at"], end, len(bad), keys))
    responses = spark.read.parquet(f"{folder}/lookup_responses.parquet")
    assert naive(registry_outages(responses).collect()) == naive(expected)


def failing_in_order(spark, folder, limit):
    responses = spark.read.parquet(f"{folder}/lookup_responses.parquet")
    good = {r.response_id for r in lookup_attempts(responses).where("good").collect()}
    runs = runs_in_order(folder, ["source", "cnpj"], lambda r: r["response_id"] in good)
    return naive([(*k, b[limit - 1]["response_id"], b[limit - 1]["requested_at"], len(b), end) for k, b, end in runs if len(b) >= limit])


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_keys_that_keep_failing(spark, folder, limit):
    responses = spark.read.parquet(f"{folder}/lookup_responses.parquet")
    assert naive(failing_keys(lookup_attempts(responses), limit).collect()) == failing_in_order(spark, folder, limit)


def test_late_answers_correct_alerts_after_a_restart(spark, tables_root, scratch):
    folder, arrived = str(tables_root / "sf0.001"), f"{scratch}/arrived"
    rows = spark.read.parquet(f"{folder}/lookup_responses.parquet")
    folders = incremental.StreamFolders(f"{scratch}/kept", f"{scratch}/alerts", f"{scratch}/progress")
    part = F.pmod(F.xxhash64("response_id", F.lit(7)), F.lit(3))
    for i in range(3):
        rows.where((part == i) | (F.col("response_id") % 10 == i)).coalesce(1).write.mode("append").parquet(arrived)
        stream = incremental.read_response_stream(spark, arrived)
        alerts.stream_failing_keys(stream, folders, limit=2).awaitTermination()
    found = naive(alerts.read_alerts(spark, folders).collect())
    assert found and found == failing_in_order(spark, folder, 2)


def test_planned_worklist(spark, folder):
    responses = {}
    answered = spark.read.parquet(f"{folder}/lookup_responses.parquet")
    good = {r.response_id for r in lookup_attempts(answered).where("good").collect()}
    for row in answered.select("response_id", "cnpj", "requested_at").collect():
        if row.response_id in good:
            responses[row.cnpj] = max(responses.get(row.cnpj, row.requested_at), row.requested_at)
    known = set()
    for item in pq.read_table(f"{folder}/worklist.parquet").to_pylist():
        keys = {re.sub(r"[./-]", "", token.strip(" ")) for token in (item["lista_cnpjs"] or "").strip().split(",")}
        known |= {k for k in keys if re.fullmatch("[0-9]{14}", k)}
    queue = sorted(known, key=lambda k: (k in responses, responses.get(k), k) if k in responses else (False, k))
    load, longer = divmod(len(queue), 30)
    expected = []
    for day in range(30):
        date = str(dt.date(2024, 4, 1) + dt.timedelta(day))
        taken, queue = queue[: load + (day < longer)], queue[load + (day < longer) :]
        expected += [(date, key, responses.get(key)) for key in taken]
    assert counted(jobs.plan_worklist(spark, folder)) == Counter(expected)


def test_numbering_runs_across_partitions(spark):
    rows = spark.range(1000).selectExpr("id", "if(id % 7 = 0, null, id % 10) as k")
    found = numbered(rows, "k", "id").collect()
    assert [r.id for r in sorted(found, key=lambda r: r.position)] == [
        r.id for r in sorted(rows.collect(), key=lambda r: (r.k is not None, r.k or 0, r.id))
    ]
    assert sorted(r.position for r in found) == list(range(1000))


def test_dossier_has_one_row_for_every_company(spark, tables_root):
    folder = str(tables_root / "odd")
    parts = {
        "current": jobs.upsert_current_companies(spark, folder),
        "versions": jobs.company_versions(spark, folder),
        "groups": jobs.company_groups(spark, folder),
        "owners": jobs.ultimate_owners(spark, folder),
        "codes": jobs.secondary_activity_codes(spark, folder),
        "differences": jobs.reconcile_registries(spark, folder),
    }
    rows = {name: df.collect() for name, df in parts.items()}
    times = {name: Counter(r.cnpj for r in found) for name, found in rows.items()}
    current, groups = ({r.cnpj: r for r in rows[name]} for name in ("current", "groups"))
    expected = []
    for key in set().union(*times.values()):
        state, group = current.get(key), groups.get(key)
        fields = ("data_processamento", "nome", "pais", "cnae_fiscal_descricao", "capital_social")
        expected.append((
            key, *(state[f] if state else None for f in fields), times["versions"][key],
            group and group.group_cnpj, group and group.companies, times["owners"][key], times["codes"][key], times["differences"][key] > 0,
        ))
    assert counted(jobs.company_dossier(spark, folder)) == Counter(expected)


def test_dossier_parses_the_answers_of_each_registry_once(spark, tables_root, monkeypatch):
    parsed, read = [], reviews.latest_records
    monkeypatch.setattr(reviews, "latest_records", lambda responses, source: parsed.append(source) or read(responses, source))
    jobs.company_dossier(spark, str(tables_root / "sf0.001"))
    assert sorted(parsed) == [BRASIL_API, RECEITA]
