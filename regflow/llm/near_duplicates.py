"""Near-duplicate documents by SimHash fingerprints, found exactly with vantage-point trees.

A fingerprint has 64 bits; two documents are linked when theirs differ in at most ``max_bits``.

Candidates come from a forest of vantage-point trees. The 64 bits are cut into ``max_bits + 2``
segments, and there is one tree for every two segments. A tree sees only the bits of its two
segments; at each level it splits the fingerprints by their Hamming distance to a vantage point. By
the triangle inequality two fingerprints at distance r can only lie in rings at most r apart, and
any two linked fingerprints agree on at least two segments, so that in at least one tree r is 0:
there they follow the same rings to the same leaf, and all other branches are pruned.

Leaves are spread over the cluster. A crowded leaf is dealt into parts and every two parts meet in a
task of their own, so no task holds more than two parts. Within a leaf, or two parts of one, the fingerprints are sorted by their full
distance to one more vantage point and cut into shards; a shard is compared with itself and with
what lies within ``max_bits`` beyond its boundary, which the triangle inequality again shows to be
enough. A leaf yields the links of a spanning forest, never all its pairs. Components over all
leaves follow by repeated star contraction on tables of links.

Equal fingerprints are one fingerprint throughout, however many documents carry it. A null or blank
text has fingerprint zero and is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from regflow.llm.batches import annotate_texts
from regflow.llm.row_copies import settle_copies
from regflow.operators.components import connected_components
from regflow.workspace import staged

SEED = 42
LEVELS = 10
SHARD_ROWS = 1024
LEAF_ROWS = 50_000
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash over word shingles, as an unsigned 64-bit number."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends[:-1]]
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for low in range(0, count, HASHES_AT_ONCE):
        high = min(count, low + HASHES_AT_ONCE)
        hashes = np.array(
            [digest(joined[a : b - 1], SEED) for a, b in zip(starts[low:high], ends[low + width - 1 : high + width - 1])],
            np.uint64,
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, keep: list[str]) -> DataFrame:
    """The kept columns of every document, as ``row``, and its ``fingerprint`` as a signed long."""

    def make():
        return lambda texts: [np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)]

    return annotate_texts(docs, "text", keep, StructType([StructField("fingerprint", LongType())]), make)


def _masks(max_bits: int) -> list[int]:
    """The bits each tree sees: all pairs of max_bits + 2 segments."""
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    segments = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(segments, 2)]


def _vantage_points() -> np.ndarray:
    return np.random.default_rng(SEED).integers(0, 1 << 63, LEVELS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def tree_leaves(distinct: DataFrame, max_bits: int) -> DataFrame:
    """The leaf of every fingerprint in every tree, named by the rings on the way to it."""
    masks = np.array(_masks(max_bits), np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vantage = _vantage_points()
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False)
            for tree, mask in enumerate(masks):
                leaf = np.full(len(prints), tree, np.int64)
                for v in vantage:
                    leaf = leaf * 33 + np.bitwise_count((prints.view(np.uint64) ^ v) & mask)
                yield pa.RecordBatch.from_arrays([pa.array(leaf), batch.column(0)], names=["leaf", "fingerprint"])

    return distinct.mapInArrow(run, "leaf long, fingerprint long")


class _Forest:
    """Components of a few fingerprints: every node points towards the smallest index it is linked to."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def _leaf_links(leaves: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links among fingerprints that share a leaf; rows are sorted by leaf."""
    forest = _Forest(len(prints))
    starts = np.flatnonzero(np.r_[True, leaves[1:] != leaves[:-1]])
    sizes = np.diff(np.r_[starts, len(leaves)])
    small = np.repeat(sizes <= 32, sizes)
    for gap in range(1, 32):
        near = np.flatnonzero(small[gap:] & (leaves[gap:] == leaves[:-gap]))
        if not len(near):
            break
        near = near[np.bitwise_count(prints[near] ^ prints[near + gap]) <= max_bits]
        forest.link(near, near + gap)
    vantage = _vantage_points()[0]
    for start, size in zip(starts[sizes > 32], sizes[sizes > 32]):
        distance = np.bitwise_count(prints[start : start + size] ^ vantage).astype(np.int16)
        order = np.argsort(distance, kind="stable") + start
        distance = distance[order - start]
        for low in range(0, size, SHARD_ROWS):
            shard = order[low : low + SHARD_ROWS]
            reach = np.searchsorted(distance, distance[min(size, low + SHARD_ROWS) - 1] + max_bits, "right")
            for other in range(low, reach, SHARD_ROWS):
                beyond = order[other : min(reach, other + SHARD_ROWS)]
                a, b = np.nonzero(np.bitwise_count(prints[shard][:, None] ^ prints[beyond][None, :]) <= max_bits)
                forest.link(shard[a], beyond[b])
    linked = np.flatnonzero(forest.root != np.arange(len(prints)))
    return prints[linked], prints[forest.root[linked]]


def _split_crowded(leaves: DataFrame, leaf_rows: int) -> DataFrame:
    """Give every two parts of a leaf with more than ``leaf_rows`` fingerprints a leaf of their own."""
    crowded = leaves.groupBy("leaf").count().where(F.col("count") > leaf_rows)
    crowded = crowded.select(F.col("leaf").alias("crowded"), F.ceil(F.col("count") / leaf_rows).alias("parts"))
    # Written first, so that Spark knows its size and moves the other rows only once if it is small.
    sized = leaves.join(staged(crowded, "crowded-leaves"), F.col("leaf") == F.col("crowded"), "left")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    others = F.when(F.col("parts").isNull(), F.array(F.lit(None).cast("long"))).otherwise(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    )
    dealt = sized.select("leaf", "fingerprint", own.alias("own"), F.explode(others).alias("other"))
    pair = F.xxhash64("leaf", F.least("own", "other"), F.greatest("own", "other"))
    return dealt.select(F.when(F.col("other").isNull(), F.col("leaf")).otherwise(pair).alias("leaf"), "fingerprint")


def links(distinct: DataFrame, max_bits: int, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """Links (a, b) whose components are those of all fingerprints at most max_bits apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(leaves, prints):
            a, b = _leaf_links(leaves, prints.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        open_leaves, open_prints = [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            leaves, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            cut = int(np.searchsorted(leaves, leaves[-1]))  # the last leaf may go on in the next batch
            if cut or (open_leaves and open_leaves[-1][-1] != leaves[-1]):
                yield result(np.concatenate([*open_leaves, leaves[:cut]]), np.concatenate([*open_prints, prints[:cut]]))
                open_leaves, open_prints = [], []
            open_leaves.append(leaves[cut:])
            open_prints.append(prints[cut:])
        if open_leaves:
            yield result(np.concatenate(open_leaves), np.concatenate(open_prints))

    placed = _split_crowded(tree_leaves(distinct, max_bits), leaf_rows).repartition("leaf").sortWithinPartitions("leaf")
    return placed.mapInArrow(run, "a long, b long").distinct()


def _keyed(docs: DataFrame) -> DataFrame:
    """The whole row beside two hashes that together tell documents apart."""
    text = F.coalesce(F.col("text"), F.lit(""))
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit("\0"))
    return docs.select(
        F.struct("*").alias("document"), "doc_id", "text",
        F.xxhash64(text).alias("text_key"), F.xxhash64(name, text).alias("row_key"),
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, text_key, row_key, fingerprint, root, component_id.

    ``component_id`` is the smallest doc_id of all documents reachable over links; a null id counts
    only where a component has no other. ``root`` is the smallest fingerprint of the component.
    """
    keys = ["doc_id", "text_key", "row_key"]
    prints = fingerprints(_keyed(docs).select("text", *keys), shingle_words, keys)
    prints = staged(prints.select("row.*", "fingerprint"), "fingerprints")
    own = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "fingerprint-ids")
    roots = connected_components(links(own.select("fingerprint"), max_bits))
    member = own.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    first = member.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = member.join(first, "root").select("fingerprint", "root", "component_id")
    return prints.join(named, "fingerprint").select(*keys, "fingerprint", "root", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group, that with the smallest id, with its columns unchanged.

    Among rows with the same id, that with the smallest text hash stays; of equal rows, one.
    """
    keys = ["row_key", "text_key"]
    choice = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "row_key")
    groups = staged(near_duplicate_groups(docs, shingle_words, max_bits).select("root", "doc_id", *keys), "duplicate-groups")
    kept = staged(groups.groupBy("root").agg(F.min(choice).alias("kept")).select("kept.row_key", "kept.text_key"), "kept-documents")
    # Of equal rows one stays, which only a comparison of the rows can settle.
    copies = F.when(F.col("kept").isNull(), 0).when(F.col("rows") == 1, 1)
    counts = groups.groupBy(*keys).agg(F.count("*").alias("rows")).join(kept.withColumn("kept", F.lit(True)), keys, "left")
    rows = _keyed(docs).select("document", *keys)
    settled, others = settle_copies(rows, "row_key", counts.select(F.col("row_key").alias("key"), copies.alias("copies")), most=1)
    others = others.join(kept, keys).dropDuplicates(keys)
    return settled.where("copies = 1").select("document").union(others.select("document")).select("document.*")
