"""Placing rows into shards by a weighted hash tree of regions, racks and shards.

A key goes down the tree one level at a time. At each node every child draws an exponential waiting time
from the hash of the key and the child's place, divided by the weight of all shards below it, and the key
follows the shortest. So a child wins keys in proportion to its weight. Draws don't depend on the other
children: a change of weights inside a region moves keys into or out of that region and inside it, never
between other regions, and likewise for racks. A shard added as a region of its own only takes keys.

Null keys share one place, as do rows with equal keys. Other columns are kept as they are.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regflow.workspace import staged

SLOT_GROUP_ROWS = 50_000


@dataclass(frozen=True)
class Shard:
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(count: int, racks: int = 2, shards: int = 2) -> list[Shard]:
    """Shards 0 to count - 1 of equal weight, filling racks and regions in order."""
    return [Shard(i // (racks * shards), i // shards % racks, i) for i in range(count)]


def with_new_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own, which takes keys only into that shard."""
    return [*tree, Shard(max(s.region for s in tree) + 1, 0, max(s.shard for s in tree) + 1, weight)]


TREE = (
    "array<struct<region:int,weight:double,racks:array<struct<rack:int,weight:double,"
    "shards:array<struct<shard:int,weight:double>>>>>>"
)


def place(key: Column, tree: Sequence[Shard]) -> Column:
    """The place of a key: a struct of region, rack and shard."""
    if not tree or any(not (s.weight > 0 and math.isfinite(s.weight)) for s in tree):
        raise ValueError("a tree needs shards of positive, finite weight")
    text = F.coalesce(key.cast("string"), F.lit(""))

    def grouped(shards: Sequence[Shard], level: str) -> list[tuple[int, list[Shard]]]:
        numbers = sorted({getattr(s, level) for s in shards})
        return [(n, [s for s in shards if getattr(s, level) == n]) for n in numbers]

    def weight(shards: Sequence[Shard]) -> float:
        return math.fsum(s.weight for s in shards)

    nodes = [
        {"region": region, "weight": weight(below), "racks": [
            {"rack": rack, "weight": weight(shards), "shards": [{"shard": s.shard, "weight": s.weight} for s in shards]}
            for rack, shards in grouped(below, "rack")
        ]}
        for region, below in grouped(tree, "region")
    ]

    def chosen(children: Column, level: str, *above: Column) -> Column:
        """The child with the shortest waiting time."""

        def wait(child: Column) -> Column:
            bits = F.shiftrightunsigned(F.xxhash64(text, F.lit(level), *above, child[level]), 11)
            return F.struct((-F.log((bits + F.lit(0.5)) / F.lit(float(2**53))) / child["weight"]).alias("wait"), child.alias("child"))

        return F.array_min(F.transform(children, wait))["child"]

    # Each step is bound to a name, so that the steps below it don't compute it again.
    def in_region(region: Column) -> Column:
        def in_rack(rack: Column) -> Column:
            shard = chosen(rack["shards"], "shard", region["region"], rack["rack"])
            return F.struct(region["region"].alias("region"), rack["rack"].alias("rack"), shard["shard"].alias("shard"))

        return F.transform(F.array(chosen(region["racks"], "rack", region["region"])), in_rack)[0]

    regions = F.from_json(F.lit(json.dumps(nodes)), TREE)
    return F.transform(F.array(chosen(regions, "region")), in_region)[0]


def number_slots(df: DataFrame, shard: str, order: Sequence[str]) -> DataFrame:
    """Add ``slot``: numbers from 0 without gaps within each shard.

    Rows fall into hash groups of bounded expected size; each group is numbered on its own and
    starts where the groups before it end, so no task sorts a whole shard.
    """
    groups = max(1, math.ceil(df.count() / SLOT_GROUP_ROWS))
    grouped = df.withColumn("slot_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    before = Window.partitionBy(shard).orderBy("slot_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        grouped.groupBy(shard, "slot_group")
        .count()
        .select(shard, "slot_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("slot_start"))
    )
    within = Window.partitionBy(shard, "slot_group").orderBy(*order)
    return (
        grouped.withColumn("slot_within", F.row_number().over(within) - 1)
        .join(starts, [shard, "slot_group"])
        .withColumn("slot", F.col("slot_start") + F.col("slot_within"))
        .drop("slot_group", "slot_start", "slot_within")
    )


def shard_documents(docs: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard]) -> DataFrame:
    """Place every document by its id and number the documents of each shard.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32, region, rack, shard, slot
    and grown_shard, the shard under the grown tree. A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        place(F.col("doc_id"), tree).alias("place"),
        place(F.col("doc_id"), grown).alias("grown"),
    ).select(
        "doc_id", "size", "text_crc32", "place.region", "place.rack", "place.shard", F.col("grown.shard").alias("grown_shard")
    )
    return number_slots(staged(placed, "sharded"), "shard", ["doc_id", "text_crc32", "size"])


def with_shards(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """The documents with their columns and region, rack and shard (replacing columns so named)."""
    names = ("region", "rack", "shard")
    placed = docs.select(F.struct("*").alias("row"), place(F.col("doc_id"), tree).alias("place"))
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in names]
    return placed.select(*kept, *[f"place.{n}" for n in names])
