"""Removal of repeated passages against a search of every passage, and suffix arrays against sorting."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from regflow.llm.jobs import repeated_text
from regflow.llm.repeated_text import without_repeated_text
from regflow.llm.suffix_arrays import permuted_common_prefixes, suffix_array


def by_search(rows, length):
    """What remains of every text, given distinct (doc_id, text)."""
    seen, results = set(), {}
    for doc_id, text in rows:
        data = (text or "").encode()
        removed = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                removed[i : i + length] = True
            seen.add(data[i : i + length])
        kept = np.frombuffer(data, np.uint8)[~removed[:-1]].tobytes()
        results[doc_id] = len(data), int(removed.sum()), int((removed[:-1] & ~removed[1:]).sum()), kept
    return results


# Made-up texts: shared passages in new surroundings, copies with changes, runs, cycles, and characters of all widths.
def made_up_texts():
    draw = random.Random(11)
    letters = "abcdé😀 "
    passages = ["".join(draw.choices(letters, k=draw.randrange(20, 300))) for _ in range(12)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 101, "a" * 9000, "ab" * 5000, "\x00" * 300, "é" * 400]
    for _ in range(150):
        text = "".join(draw.choice([draw.choice(passages), "".join(draw.choices(letters, k=draw.randrange(80)))]) for _ in range(draw.randrange(8)))
        texts += [text] * draw.choice([1, 1, 1, 4])
        if len(text) > 10:
            at = draw.randrange(len(text))
            texts.append(text[:at] + "X" + text[at + 1 :])
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize("length, crowded", [(100, 100_000), (100, 3), (40, 10)])
def test_exactly_the_repeated_passages_go(spark, length, crowded):
    texts = made_up_texts()
    rows = [(i - 50, t, "n", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_bytes string, spans int").repartition(5)
    found = without_repeated_text(docs, length, crowded).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert {r.doc_id: (*tuple(r)[1:4], bytes(r.kept)) for r in found} == by_search([r[:2] for r in rows], length)
    assert len(found) == len(rows)


def test_repeated_rows_and_null_ids(spark):
    # Made-up rows: one document twice, its text under a null id, and an empty table.
    text = "".join(random.Random(1).choices("abcdefgh", k=150))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "x" + text[:120])], "doc_id long, text string")
    found = without_repeated_text(docs).select("row.doc_id", "n_removed").collect()
    assert sorted(map(str, map(tuple, found))) == ["(1, 0)", "(1, 0)", "(2, 120)", "(None, 150)"]
    assert without_repeated_text(docs.limit(0)).collect() == []


def test_whole_table(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    expected = {(i, *r[:3], hashlib.sha256(r[3]).hexdigest()) for i, r in by_search(rows, 100).items()}
    assert set(map(tuple, repeated_text(spark, folder).collect())) == expected


def test_suffix_arrays_and_common_prefixes():
    draw = random.Random(2)
    for _ in range(300):
        text = draw.choices(range(1, draw.choice([2, 3, 6, 40])), k=draw.randrange(60)) * draw.choice([1, 1, 5]) + [0]
        order = suffix_array(np.array(text))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        common = permuted_common_prefixes(np.array(text, np.uint8), order)
        for a, b in zip(order, order[1:]):
            assert common[b] == next(k for k in range(len(text)) if text[a + k] != text[b + k])
