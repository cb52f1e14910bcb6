"""Placement by the hash tree, and source mixing against its targets."""

from __future__ import annotations

import dataclasses
import random
from collections import Counter

import pytest

from regflow.llm.hash_tree import even_tree, shard_documents, with_new_shard, with_shards
from regflow.llm.source_mixing import mix_sources, mixed_documents
from tests.llm.rows import documents


def test_growth_and_weights_move_rows_only_into_what_grew(spark):
    docs = documents(spark, [(i, "t", None, None) for i in range(4000)])

    def shards(tree):
        return {r["doc_id"]: r["shard"] for r in with_shards(docs, tree).collect()}

    before = shards(even_tree(8))
    sizes = Counter(before.values())
    assert all(400 < sizes[i] < 600 for i in range(8))
    tree = even_tree(8)
    for new in (8, 9):
        tree = with_new_shard(tree)
        after = shards(tree)
        assert {after[i] for i in after if after[i] != before[i]} == {new}
        before = after


def test_weights_move_keys_only_through_their_own_region_and_rack(spark):
    docs = documents(spark, [(i, "t", None, None) for i in range(8000)])

    def places(tree):
        return {r["doc_id"]: (r["region"], r["rack"], r["shard"]) for r in with_shards(docs, tree).collect()}

    tree = even_tree(12)
    before = places(tree)
    after = places([dataclasses.replace(s, weight=4.0) if s.shard == 2 else s for s in tree])
    moved = [(before[i], after[i]) for i in before if before[i] != after[i]]
    assert moved and all(new[0] == 0 for _, new in moved)
    assert {old[0] for old, _ in moved} == {0, 1, 2}
    assert all(new[1] == 1 for old, new in moved if old[0] == 0)
    # All regions together hold as before when weight only moves between the shards of a rack.
    shifted = places([dataclasses.replace(s, weight={2: 1.5, 3: 0.5}.get(s.shard, 1.0)) for s in tree])
    assert {(before[i][:2], shifted[i][:2]) for i in before if before[i] != shifted[i]} == {((0, 1), (0, 1))}


def test_thousands_of_shards(spark):
    docs = documents(spark, [(i, "t", None, None) for i in range(3000)])
    found = with_shards(docs, even_tree(2000, racks=10, shards=20)).select("shard").distinct().count()
    assert 1400 < found < 1700


def test_slots_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr("regflow.llm.hash_tree.SLOT_GROUP_ROWS", 7)
    docs = documents(spark, [(i // 2, "é" * (i % 3), None, None) for i in range(200)] + [(None, None, None, None)] * 3)
    rows = shard_documents(docs, even_tree(3), even_tree(4)).collect()
    slots: dict[int, list[int]] = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == 203 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {(r["size"], r["text_crc32"]) for r in rows if r["doc_id"] is None} == {(1, 0)}
    assert shard_documents(docs.limit(0), even_tree(3), even_tree(4)).count() == 0


def expected_targets(sizes, weights, most):
    """Share by weight, fix the sources above their limit there, and share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed = {}
    while True:
        rest = sum(sizes.values()) - sum(fixed.values())
        open_ = [s for s in order if s not in fixed]
        target = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if target[s] > most * sizes[s]]
        if not over:
            return fixed | target
        fixed |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("seed", [1, 2])
def test_sources_meet_their_targets(spark, seed):
    draw = random.Random(seed)
    names = [None, "a", "b", "c", "d", "Z"]
    rows = [(i, " ".join("w" * draw.randint(1, 60)), "en", names[min(5, int(draw.expovariate(0.8)))]) for i in range(1500)]
    rows += [(5000, None, None, "a"), (5001, " \n", None, "empty"), (7, "x y", None, "b"), (7, "x y", None, "b")]
    docs = documents(spark, rows)
    mixed = mix_sources(docs, (5, 2, 1)).collect()
    sizes, taken = Counter(), Counter()
    for r in mixed:
        sizes[r["source"]] += r["words"] * r["rows"]
        taken[r["source"]] += r["words"] * r["rows"] * r["copies"]
        assert 0 <= r["copies"] <= 3
    assert sum(r["rows"] for r in mixed) == len(rows)
    target = expected_targets(sizes, (5, 2, 1), 3)
    for r in mixed:
        assert r["target"] == pytest.approx(target[r["source"]])
    assert all(abs(taken[s] - target[s]) <= 60 for s in sizes)
    key = lambda r: (r["draw"], r["copies"])
    assert sorted(map(key, mixed)) == sorted(map(key, mix_sources(docs.repartition(5), (5, 2, 1)).collect()))
    result = mixed_documents(docs, (5, 2, 1))
    assert result.columns == docs.columns
    assert result.count() == sum(r["rows"] * r["copies"] for r in mixed)


def test_every_source_of_a_small_table_comes_within_two_percent(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/odd/documents.parquet")
    taken, target = Counter(), {}
    for r in mix_sources(docs, (5, 2, 1)).collect():
        taken[r["source"]] += r["words"] * r["rows"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    assert {s: (taken[s], t) for s, t in target.items() if abs(taken[s] - t) > 0.02 * t} == {}


def test_nothing_to_mix(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, (1,)).count() == 0 and mixed_documents(docs, (1,)).count() == 0
