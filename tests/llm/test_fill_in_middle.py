"""Fill-in-the-middle examples against a plain version, and back to their texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from regflow.llm.fill_in_middle import Units, WaveletMatrix, fill_in_middle, restored_text
from regflow.llm.jobs import middle_filling

UNITS = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def plainly_made(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, first), (first, second), (second, None)))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


# Made-up texts with odd white space, marks, characters of all widths and one very long text.
TEXTS = [
    None, "", " ", "\n\t", "a", " a", "a ", "a  b c \r\n", "é😀  x", "has <P> in it", "<", "< P><S", "P> a <S", "\x00 \x1f", "a b " * 300_000, "x" * 5000,
    "um dois  três\n\nquatro ", "<<M >M>S> <",
]


def test_examples_equal_the_plain_version_and_restore_their_texts(spark):
    rows = [(i if i != 7 else None, TEXTS[i % len(TEXTS)], "n", i) for i in range(20 * len(TEXTS)) if len(TEXTS[i % len(TEXTS)] or "") < 9999 or i < 60]
    docs = spark.createDataFrame([*rows, *rows[:30]], "doc_id long, text string, form string, n long")
    made = fill_in_middle(docs).select("row.doc_id", "row.text", "n", "form", "prefix_chars", "middle_chars", "output", restored_text(F.col("output"), F.col("form")).alias("back"))
    found = made.collect()
    assert len(found) == len(rows) + 30
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r)[2:7] == plainly_made(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table(spark, tables_root, folder):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = spark.read.parquet(f"{tables_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    expected = [(r.doc_id, *(made := plainly_made(*r))[:4], sha(made[4]), sha(r.text or "")) for r in docs]
    assert sorted(map(tuple, middle_filling(spark, f"{tables_root}/{folder}").collect()), key=str) == sorted(expected, key=str)


def test_ranks_and_cuts():
    symbols = np.random.default_rng(3).integers(0, 8, 1000).astype(np.uint8)
    matrix, places = WaveletMatrix(symbols, 3), np.arange(1001)
    for symbol in range(8):
        assert matrix.rank(symbol, places).tolist() == [int((symbols[:p] == symbol).sum()) for p in places]
    units = Units(["a bc  d ", "", "xy"])
    assert [units.cut(np.array([k, 0, 1])).tolist() for k in range(5)] == [[p, 0, 2] for p in (0, 1, 4, 7, 8)]
