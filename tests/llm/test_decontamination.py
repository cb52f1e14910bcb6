"""Benchmark text in documents against a plain search for every window."""

from __future__ import annotations

import random

from regflow.llm import decontamination
from regflow.llm.decontamination import FMIndex, find_benchmark_text, without_benchmark_text, words_of
from tests.llm.rows import documents

import numpy as np


def plain_hits(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, phrase in items:
        own = words_of(phrase)
        size = min(window, len(own))
        for start in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[start : start + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_index_finds_every_occurrence():
    draw = random.Random(3)
    text = np.array([draw.randint(1, 3) for _ in range(500)])
    index = FMIndex(text, 4)
    for length in (1, 2, 5):
        phrase = text[100 : 100 + length]
        low, high = index.search(phrase[None, :], np.array([length]))
        found = sorted(index.locate(np.arange(low[0], high[0])).tolist())
        assert found == [i for i in range(500 - length + 1) if (text[i : i + length] == phrase).all()]


def test_hits_equal_a_plain_search(spark, monkeypatch):
    draw = random.Random(7)
    words = ["Ab", "cd", "é", "x1", "zz"]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([0, 2, 4, 9])))) for i in range(12)] + [(99, None)]
    texts = [" ".join(draw.choices([*words, "other"], k=60)) + "!" for _ in range(40)] + [None, "", "-- !", "ab " * 3000]
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: plain_hits(t, items, 4) for i, t in enumerate(texts)}
    for block in (decontamination.BLOCK_CHARS, 20):  # one pass, then several
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        rows = find_benchmark_text(docs, benchmark, ["doc_id"], window=4).collect()
        assert {r["row"]["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == expected


def test_no_plan_holds_more_than_one_block(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 20)
    docs = documents(spark, [(1, "some words of a text", None, None)])
    benchmark = spark.createDataFrame([(i, f"item number {i}") for i in range(6)], "item_id long, text string")
    plan = find_benchmark_text(docs, benchmark, ["doc_id"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_only_contaminated_documents_go(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = documents(spark, [(1, passage, None, None), (2, passage + " more" * 1000, None, None), (3, None, None, None)])
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = without_benchmark_text(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3]
    assert without_benchmark_text(docs, benchmark.limit(0)).count() == 3
    assert without_benchmark_text(docs.limit(0), benchmark).count() == 0
