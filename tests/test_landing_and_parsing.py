"""Choosing answers among attempts, classifying outcomes and reading bodies by schema."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regflow.plans.snapshot import company_snapshot
from regflow.sources import landing, registry

from .registry_rows import Responses, brasil_body, receita_body

KEY_A = "11111111000111"
KEY_B = "22222222000122"


@pytest.fixture()
def answers(spark):
    # Made-up landed answers: retries, copies, an error document, a 404, HTML and a fractional capital.
    r = Responses()
    r.add("2024-01-01", "receita", KEY_A, 429, '{"message":"limite"}')
    r.add("2024-01-01", "receita", KEY_A, 200, receita_body(KEY_A, nome="FIRST"))
    r.add("2024-01-01", "receita", KEY_A, 200, receita_body(KEY_A, nome="LATEST"), copies=2)
    r.add("2024-01-01", "receita", KEY_A, None, None, error="timeout")
    r.add("2024-01-01", "brasil_api", KEY_A, 503, "")
    r.add("2024-01-01", "brasil_api", KEY_A, 200, brasil_body(KEY_A, capital=500))
    r.add("2024-01-01", "receita", KEY_B, 200, '{"status":"ERROR","message":"CNPJ invalido"}')
    r.add("2024-01-01", "brasil_api", KEY_B, 404, '{"message":"nao localizado"}')
    r.add("2024-01-01", "brasil_api", KEY_B, 200, "<html>truncated")
    r.add("2024-01-02", "brasil_api", KEY_A, 200, brasil_body(KEY_A, capital="10.5"))
    r.add("2024-01-02", "receita", KEY_A, 200, receita_body(KEY_A, nome="DAY TWO", extra_field=1))
    return r.frame(spark)


def test_latest_success_wins_and_copies_count_once(spark, answers):
    chosen = {(r["data"], r["source"], r["cnpj"]): r for r in landing.latest_response_per_key(answers).collect()}
    assert '"LATEST"' in chosen[("2024-01-01", "receita", KEY_A)]["body"]
    assert chosen[("2024-01-01", "receita", KEY_B)]["status"] == 200
    assert ("2024-01-01", "brasil_api", KEY_B) not in chosen


def test_outcomes_count_distinct_attempts(spark, answers):
    out = {(r["data"], r["source"], r["outcome"]): (r["attempts"], r["keys"]) for r in landing.lookup_outcomes(answers).collect()}
    assert out[("2024-01-01", "receita", "ok")] == (3, 2)
    assert out[("2024-01-01", "receita", "http_error")] == (1, 1)
    assert out[("2024-01-01", "receita", "transport_error")] == (1, 1)
    assert out[("2024-01-01", "brasil_api", "bad_body")] == (1, 1)
    assert out[("2024-01-01", "brasil_api", "http_error")] == (2, 2)


def test_attempt_summary_reports_the_last_attempt(spark, answers):
    out = {(r["data"], r["source"], r["cnpj"]): r for r in landing.lookup_attempt_summary(answers).collect()}
    a = out[("2024-01-01", "receita", KEY_A)]
    assert (a["attempts"], a["succeeded"], a["final_status"], a["late"]) == (4, True, None, False)
    b = out[("2024-01-01", "brasil_api", KEY_B)]
    assert (b["attempts"], b["succeeded"], b["final_status"]) == (2, False, 200)


def test_quarantine_lists_unreadable_bodies_with_a_reason(spark, answers):
    out = {r["response_id"]: r["reason"] for r in registry.quarantine_unparseable_bodies(answers).collect()}
    assert sorted(out.values()) == ["not_json", "type_mismatch"]


def test_fractional_integer_fails_by_default_and_is_set_aside_in_quarantine_mode(spark, answers):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        registry.parse_brasil_api(answers, registry.FAIL).collect()
    parsed = registry.parse_brasil_api(answers, registry.QUARANTINE).collect()
    assert [(r["data"], r["capital_social"]) for r in parsed] == [("2024-01-01", 500)]
    loose = registry.parse_bodies(
        answers.where(F.col("source") == "brasil_api").where(F.col("status") == 200).where(F.col("body").startswith("{")),
        "brasil_api",
        registry.PERMISSIVE,
    )
    flagged = [r for r in loose.collect() if r[registry.CORRUPT] is not None]
    assert len(flagged) == 1 and flagged[0]["capital_social"] is None


def test_receita_parse_counts_lists_and_keeps_error_documents(spark, answers):
    parsed = {r["response_id"]: r for r in registry.parse_receita(answers).collect()}
    error_doc = [r for r in parsed.values() if r["record_status"] == "ERROR"]
    assert len(error_doc) == 1 and error_doc[0]["cnpj"] is None and error_doc[0]["primary_count"] is None
    ok = [r for r in parsed.values() if r["nome"] == "LATEST"]
    assert len(ok) == 1 and (ok[0]["primary_count"], ok[0]["partner_count"], ok[0]["simples_optante"]) == (1, 1, True)


def test_json_numbers_in_string_fields_keep_their_text(spark):
    r = Responses()
    r.add("2024-01-01", "receita", KEY_A, 200, receita_body(KEY_A, telefone=1133334444, nome=True))
    parsed = registry.parse_receita(r.frame(spark)).first()
    assert (parsed["telefone"], parsed["nome"]) == ("1133334444", "true")


def test_schema_drift_reports_undeclared_fields(spark, answers):
    out = {(r["source"], r["field"]): (r["bodies"], r["first_seen"]) for r in registry.body_schema_drift(answers).collect()}
    assert out == {("receita", "message"): (1, "2024-01-01"), ("receita", "extra_field"): (1, "2024-01-02")}


def test_snapshot_merges_sources_and_leaves_out_unreadable_answers(spark, answers):
    rows = sorted(
        (tuple(r) for r in company_snapshot(answers).collect()),
        key=lambda t: tuple((v is not None, str(v)) for v in t),
    )
    by_date = {}
    for row in rows:
        by_date.setdefault(row[-1], []).append(row)
    day1 = by_date["2024-01-01"]
    assert len(day1) == 2
    keyed = [r for r in day1 if r[0] == KEY_A][0]
    assert keyed[1] == "BRASIL" and keyed[5] == "LATEST" and keyed[8] == 500
    assert [r for r in day1 if r[0] is None][0][5] is None
    day2 = by_date["2024-01-02"]
    assert len(day2) == 1 and day2[0][5] == "DAY TWO" and day2[0][8] is None


def test_a_late_success_replaces_the_earlier_choice(spark):
    r = Responses()
    r.add("2024-01-01", "receita", KEY_A, 200, receita_body(KEY_A, nome="ON TIME"), minutes=10)
    r.add("2024-01-01", "receita", KEY_A, 200, receita_body(KEY_A, nome="LATE"), minutes=60 * 24 * 3)
    rows = company_snapshot(r.frame(spark)).collect()
    assert [(x["nome"], x["data_processamento"]) for x in rows] == [("LATE", "2024-01-01")]
