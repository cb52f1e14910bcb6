"""The snapshot store, the daily job and the jobs around it, fetching and the streams."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from regflow.plans import current, daily
from regflow.plans.snapshot import company_snapshot
from regflow.schemas import SNAPSHOT_COLUMNS, WORKLIST_SCHEMA
from regflow.sources.landing import lookup_outcomes
from regflow.sources.snapshot_store import DYNAMIC, STATIC, read_snapshot, write_snapshot
from regflow.sources.worklist import NoKeysForDate
from regflow.streaming import incremental

from .registry_rows import Responses, brasil_body, receita_body

KEY_A, KEY_B, KEY_C = "11111111000111", "22222222000122", "33333333000133"


def snapshot_row(spark, cnpj, date, capital=1):
    values = {c: None for c in SNAPSHOT_COLUMNS}
    values.update(cnpj=cnpj, data_processamento=date, capital_social=capital)
    return spark.createDataFrame([tuple(values[c] for c in SNAPSHOT_COLUMNS)], _schema())


def _schema():
    from regflow.schemas import SNAPSHOT_SCHEMA

    return SNAPSHOT_SCHEMA


def stored(spark, path):
    return sorted((r["cnpj"], r["data_processamento"]) for r in read_snapshot(spark, path).collect())


def test_dynamic_write_replaces_only_the_dates_written(spark, scratch):
    path = f"{scratch}/store"
    write_snapshot(snapshot_row(spark, "a", "2024-01-01"), path, DYNAMIC)
    write_snapshot(snapshot_row(spark, "b", "2024-01-02"), path, DYNAMIC)
    write_snapshot(snapshot_row(spark, "c", "2024-01-02"), path, DYNAMIC)
    assert stored(spark, path) == [("a", "2024-01-01"), ("c", "2024-01-02")]
    write_snapshot(snapshot_row(spark, "c", "2024-01-02"), path, DYNAMIC)
    assert stored(spark, path) == [("a", "2024-01-01"), ("c", "2024-01-02")]
    write_snapshot(snapshot_row(spark, "x", "2024-01-03").limit(0), path, DYNAMIC)
    assert stored(spark, path) == [("a", "2024-01-01"), ("c", "2024-01-02")]
    assert not any(p.name.startswith("data_processamento=2024-01-03") for p in Path(path).iterdir())


def test_static_write_replaces_everything(spark, scratch):
    path = f"{scratch}/store"
    write_snapshot(snapshot_row(spark, "a", "2024-01-01"), path, STATIC)
    write_snapshot(snapshot_row(spark, "b", "2024-01-02"), path, STATIC)
    assert stored(spark, path) == [("b", "2024-01-02")]


def test_read_back_keeps_the_date_a_string_and_prunes_partitions(spark, scratch):
    path = f"{scratch}/store"
    for day in ("2023-10-01", "2023-10-02", "2023-10-03"):
        write_snapshot(snapshot_row(spark, day, day), path, DYNAMIC)
    rows = read_snapshot(spark, path, "2023-10-02", "2023-10-02")
    assert dict(rows.dtypes)["data_processamento"] == "string"
    assert [r["data_processamento"] for r in rows.collect()] == ["2023-10-02"]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2023-10-02" in plan


def worklist(spark, rows):
    return spark.createDataFrame(rows, WORKLIST_SCHEMA)


@pytest.fixture()
def landed(spark):
    # Made-up landed answers for four run dates, failures and an unreadable capital included.
    r = Responses()
    r.add("2024-01-01", "receita", KEY_A, 200, receita_body(KEY_A, nome="A"))
    r.add("2024-01-01", "brasil_api", KEY_A, 200, brasil_body(KEY_A, capital=10))
    r.add("2024-01-01", "receita", KEY_B, 429, '{"message":"limite"}')
    r.add("2024-01-01", "brasil_api", KEY_C, 200, brasil_body(KEY_C))
    r.add("2024-01-02", "receita", KEY_A, None, None, error="timeout")
    r.add("2024-01-02", "brasil_api", KEY_A, 503, "")
    r.add("2024-01-03", "receita", KEY_A, 200, receita_body(KEY_A, nome="A3"))
    r.add("2024-01-03", "brasil_api", KEY_A, 200, brasil_body(KEY_A, capital="12.5"))
    r.add("2024-01-04", "receita", KEY_A, 200, receita_body(KEY_A, nome="A4", primary=[("1", "a"), ("2", "b")]))
    return r.frame(spark)


WORK = [
    ("2024-01-01", f" {KEY_A}, {KEY_B},,{KEY_A},\n"),
    ("2024-01-01", None),
    ("2024-01-02", KEY_A),
    ("2024-01-03", KEY_A),
    ("2024-01-04", f"{KEY_A[:2]}.{KEY_A[2:5]}.{KEY_A[5:8]}/{KEY_A[8:12]}-{KEY_A[12:]}"),
    ("2024-01-05", " \n"),
]


def test_backfill_builds_every_date_and_reports_failures(spark, scratch, landed):
    built = daily.run_backfill(worklist(spark, WORK), landed, f"{scratch}/store")
    failures = {r["data"]: r["reason"] for r in built.failures.collect()}
    assert failures == {
        "2024-01-02": daily.ALL_LOOKUPS_FAILED,
        "2024-01-03": daily.UNREADABLE_ANSWER,
        "2024-01-05": daily.NO_KEYS,
    }
    assert stored(spark, f"{scratch}/store") == [(KEY_A, "2024-01-01")] + [(KEY_A, "2024-01-04")] * 2


def test_resume_lists_only_lookups_without_success_on_the_date(spark, landed):
    missing = sorted(tuple(r) for r in daily.missing_lookups(worklist(spark, WORK), landed, "2024-01-01").collect())
    assert missing == [("brasil_api", KEY_B), ("receita", KEY_B)]


def test_extract_reports_every_request(spark, landed):
    out = {(r["source"], r["cnpj"]): tuple(r)[2:] for r in daily.extract_registries(worklist(spark, WORK), landed, "2024-01-01").collect()}
    assert out == {
        ("receita", KEY_A): (1, True, 200),
        ("brasil_api", KEY_A): (1, True, 200),
        ("receita", KEY_B): (1, False, 429),
        ("brasil_api", KEY_B): (0, False, None),
    }


def test_keys_never_resolved(spark, landed):
    out = sorted(tuple(r) for r in daily.keys_never_resolved(worklist(spark, WORK), landed).collect())
    assert out == [("brasil_api", KEY_B, 1, "2024-01-01"), ("receita", KEY_B, 1, "2024-01-01")]


def test_upsert_merges_dates_in_order(spark, scratch):
    history = snapshot_row(spark, "a", "2024-01-01", 1).unionByName(snapshot_row(spark, "b", "2024-01-01", 2))
    new = snapshot_row(spark, "a", "2024-01-03", 3).unionByName(snapshot_row(spark, "c", "2024-01-02", 4))
    store = f"{scratch}/current"
    out = current.upsert_current_companies(spark, history, new, store)
    assert sorted((r["cnpj"], r["data_processamento"], r["capital_social"]) for r in out.collect()) == [
        ("a", "2024-01-03", 3), ("b", "2024-01-01", 2), ("c", "2024-01-02", 4)
    ]
    current.merge_dates(new.where("cnpj = 'c'"), store)
    current.merge_dates(snapshot_row(spark, "b", "2024-01-01", 9), store)
    again = sorted((r["cnpj"], r["data_processamento"], r["capital_social"]) for r in current.read_current(spark, store).collect())
    assert again == [("a", "2024-01-03", 3), ("b", "2024-01-01", 9), ("c", "2024-01-02", 4)]
    as_of = sorted((r["cnpj"], r["data_processamento"]) for r in current.read_current(spark, store, as_of="2024-01-02").collect())
    assert as_of == [("a", "2024-01-01"), ("b", "2024-01-01"), ("c", "2024-01-02")]
    rebased = f"{scratch}/current-2"
    current.rebase_current(spark, store, rebased)
    current.merge_dates(snapshot_row(spark, "d", "2024-01-05", 5), rebased)
    after = sorted((r["cnpj"], r["capital_social"]) for r in current.read_current(spark, rebased).collect())
    assert after == [("a", 3), ("b", 9), ("c", 4), ("d", 5)]


class ScriptedTransport:
    """A stand-in registry answering each key from a script, in order, then repeating the last
    answer (made-up answers for the test). Every attempt for a key runs in the same task, which
    holds its own copy of the counters."""

    def __init__(self, script):
        self.script = script
        self.calls = {}

    def __call__(self, url, timeout):
        source, key = url.rsplit("/", 2)[-2:]
        n = self.calls.get((source, key), 0)
        self.calls[(source, key)] = n + 1
        answers = self.script[(source, key)]
        answer = answers[min(n, len(answers) - 1)]
        if isinstance(answer, Exception):
            raise answer
        return answer


def _split_into_files(spark, frame, folder, pieces):
    ordered = frame.withColumn("_order", F.monotonically_increasing_id()).orderBy("_order").collect()
    size = -(-len(ordered) // pieces)
    for i in range(pieces):
        chunk = [tuple(r)[:-1] for r in ordered[i * size:(i + 1) * size]]
        spark.createDataFrame(chunk, frame.schema).coalesce(1).write.parquet(f"{folder}/part={i:03d}")


def test_streamed_snapshots_equal_the_batch_result_across_a_restart(spark, scratch):
    r = Responses()
    r.add("2024-01-01", "receita", KEY_A, 200, receita_body(KEY_A, nome="EARLY"))
    r.add("2024-01-01", "brasil_api", KEY_A, 200, brasil_body(KEY_A, capital=1))
    r.add("2024-01-02", "receita", KEY_B, 200, receita_body(KEY_B), copies=2)
    r.add("2024-01-02", "brasil_api", KEY_B, 404, '{"message":"nao localizado"}')
    r.add("2024-01-01", "receita", KEY_A, 200, receita_body(KEY_A, nome="LATE"), minutes=60 * 24 * 4)
    r.add("2024-01-02", "receita", KEY_B, 200, receita_body(KEY_B), copies=1)
    frame = r.frame(spark)
    staged, source = f"{scratch}/staged", f"{scratch}/incoming"
    _split_into_files(spark, frame, staged, 3)
    folders = incremental.StreamFolders(f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint")
    # The first run sees only the first arrival; the rest arrive while the stream is stopped.
    spark.read.parquet(f"{staged}/part=000").write.parquet(f"{source}/part=000")
    for arrived in (None, ("001", "002"), ()):
        for part in arrived or ():
            spark.read.parquet(f"{staged}/part={part}").write.parquet(f"{source}/part={part}")
        stream = incremental.read_response_stream(spark, f"{source}/*", max_files_per_trigger=1)
        incremental.stream_company_snapshots(stream, folders).awaitTermination()
    got = sorted(map(tuple, incremental.read_stream_snapshots(spark, folders).collect()), key=str)
    want = sorted(map(tuple, company_snapshot(frame).collect()), key=str)
    assert got == want
    assert any(row[5] == "LATE" for row in got)


def test_a_late_answer_that_empties_a_date_removes_its_rows_in_one_build(spark, scratch, monkeypatch):
    persisted = []

    def write(rows, *args):
        persisted.append(rows.storageLevel.useDisk)
        write_snapshot(rows, *args)

    monkeypatch.setattr(incremental, "write_snapshot", write)
    r = Responses()
    r.add("2024-01-01", "receita", KEY_A, 200, receita_body(KEY_A))
    r.add("2024-01-02", "receita", KEY_B, 200, receita_body(KEY_B))
    r.add("2024-01-01", "receita", KEY_A, 200, '{"atividade_principal": 5}', minutes=60)
    _split_into_files(spark, r.frame(spark), f"{scratch}/incoming", 3)
    folders = incremental.StreamFolders(f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint")
    stream = incremental.read_response_stream(spark, f"{scratch}/incoming/*", max_files_per_trigger=1)
    incremental.stream_company_snapshots(stream, folders).awaitTermination()
    assert stored(spark, folders.output) == [(KEY_B, "2024-01-02")]
    assert persisted == [True] * 3


def test_streamed_outcomes_count_copies_once(spark, scratch):
    r = Responses()
    r.add("2024-01-01", "receita", KEY_A, 200, receita_body(KEY_A), copies=2)
    r.add("2024-01-01", "receita", KEY_A, 429, "{}")
    frame = r.frame(spark)
    frame = frame.unionByName(frame.limit(1))
    source = f"{scratch}/incoming"
    _split_into_files(spark, frame, source, 2)
    folders = incremental.StreamFolders(f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint")
    stream = incremental.read_response_stream(spark, f"{source}/*", max_files_per_trigger=1)
    incremental.stream_lookup_outcomes(stream, folders).awaitTermination()
    got = sorted(map(tuple, incremental.read_stream_outcomes(spark, folders).collect()))
    want = sorted(map(tuple, lookup_outcomes(frame).select("data", "source", "outcome", "attempts", "keys").collect()))
    assert got == want


class RegistryStandIn:
    """Answers lookups from made-up registry records; a key missing from a source gets a 404."""

    def __init__(self, records):
        self.records = records

    def __call__(self, url, timeout):
        source, key = url.rsplit("/", 2)[-2:]
        body = self.records.get((source, key))
        return (200, body) if body is not None else (404, '{"message":"nao localizado"}')


def test_lookup_coverage_counts_keys_per_registry(spark, landed):
    out = {r["data"]: tuple(r)[1:] for r in daily.lookup_coverage_by_date(worklist(spark, WORK), landed).collect()}
    assert out["2024-01-01"] == (2, 1, 1, 1, 1)
    assert out["2024-01-02"] == (1, 0, 0, 0, 1)
    assert out["2024-01-04"] == (1, 1, 0, 0, 0)
    assert "2024-01-05" not in out
