"""Near duplicates against comparing every pair of fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest

from regflow.llm.near_duplicates import (
    fingerprint, links, near_duplicate_groups, tree_leaves, without_near_duplicates,
)
from regflow.operators.components import connected_components
from tests.llm.rows import documents


def brute_components(prints: list[int], max_bits: int) -> dict[int, int]:
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= max_bits and find(a) != find(b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {p: find(p) for p in prints}


@pytest.mark.parametrize(("copies", "leaf_rows"), [(3, 1000), (60, 1000), (60, 15)])
def test_components_equal_those_of_all_pairs(spark, copies, leaf_rows):
    draw = random.Random(copies)
    prints = set()
    for _ in range(40):
        centre = draw.getrandbits(63)
        for _ in range(copies):
            flipped = centre
            for bit in draw.sample(range(63), draw.randint(0, 5)):
                flipped ^= 1 << bit
            prints.add(flipped)
    expected = brute_components(sorted(prints), 4)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {r["node"]: r["root"] for r in connected_components(links(table, 4, leaf_rows)).collect()}
    assert {p: found.get(p, p) for p in prints} == expected


def test_fingerprints_within_reach_share_a_leaf(spark):
    draw = random.Random(1)
    centre = draw.getrandbits(63)
    others = []
    for _ in range(200):
        other = centre
        for bit in draw.sample(range(63), 4):
            other ^= 1 << bit
        others.append(other)
    leaves: dict[int, set[int]] = {}
    for row in tree_leaves(spark.createDataFrame([(p,) for p in (centre, *others)], "fingerprint long"), 4).collect():
        leaves.setdefault(row["fingerprint"], set()).add(row["leaf"])
    assert all(leaves[centre] & leaves[other] for other in others)


def test_odd_documents_have_defined_groups(spark):
    text = "one two three four five six seven eight nine ten"
    docs = documents(spark, [
        (5, text, "en", "a"), (3, text.upper(), None, None), (3, text, "en", "a"), (None, text, "en", "a"),
        (9, None, None, None), (8, "  \n", None, None), (7, "something else entirely, on its own here", "en", "b"),
        (6, "word " * 70_000, "en", "b"), (6, "word " * 70_000, "en", "b"),
    ])
    groups = {(r["doc_id"], r["component_id"]) for r in near_duplicate_groups(docs).collect()}
    assert groups == {(5, 3), (3, 3), (None, 3), (9, 8), (8, 8), (7, 7), (6, 6)}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 6, 7, 8]


def test_no_documents(spark):
    assert without_near_duplicates(documents(spark, [])).count() == 0


def test_fingerprint_of_short_and_blank_texts():
    assert fingerprint(None, 4) == fingerprint(" \t\n", 4) == 0
    assert fingerprint("Two words", 4) == fingerprint("two\nWORDS", 4) != 0
    assert np.uint64(fingerprint("a b c d e", 4)) == fingerprint("a b c d e", 4)
