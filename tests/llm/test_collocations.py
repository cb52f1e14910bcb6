"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from regflow.llm.collocations import collocations
from regflow.llm.jobs import phrase_collocations


def by_counting(rows, max_words=3, min_count=10, absorbed=50, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, phrases in counts.items():
        phrases = {p: a for p, a in phrases.items() if a >= min_count}
        longest = Counter()
        for phrase, a in phrases.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    longest[phrase[i : i + size]] = max(longest[phrase[i : i + size]], a)
        ranked = []
        for phrase, a in phrases.items():
            if len(phrase) > 1 and not (phrase in longest and 100 * longest[phrase] >= absorbed * a):
                cuts = [(phrases[phrase[:k]], phrases[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
                ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


# Made-up texts: few words, so that phrases repeat; odd separators, cases, languages and repeated rows.
def made_up_rows():
    draw = random.Random(5)
    words = ["new", "York", "CITY", "é", "Éa", "x", "\x00", "a b", "İ", "san"]
    rows = []
    for i in range(400):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ", ", "\n", ""]) for _ in range(draw.randrange(40)))
        rows.append((i, text, draw.choice(["en", "pt", None, ""]), "extra"))
    return [*rows, *rows[:50], (None, None, "en", None), (None, "new york " * 500, None, None), (401, "", "de", None), (402, " ,\n", "de", None)]


@pytest.mark.parametrize("bits", [64, 12, 1])
def test_collocations_equal_plain_counts_even_if_fingerprints_collide(spark, bits):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string")
    found = collocations(docs, min_count=4, top=30, fingerprint_bits=bits)
    expected = by_counting([r[1:3] for r in rows], min_count=4, top=30)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 60


def test_longer_phrases_and_an_empty_table(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string")
    found = collocations(docs, max_words=5, min_count=3, absorbed_percent=80)
    assert sorted(map(tuple, found.collect())) == by_counting([r[1:3] for r in rows], 5, 3, 80)
    assert collocations(docs.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table(spark, tables_root, folder):
    docs = spark.read.parquet(f"{tables_root}/{folder}/documents.parquet").select("text", "lang").collect()
    assert sorted(map(tuple, phrase_collocations(spark, f"{tables_root}/{folder}").collect())) == by_counting(docs)
