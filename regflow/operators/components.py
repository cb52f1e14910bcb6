"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.workspace import staged


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, root) for every linked node but the smallest of its component, the root.

    ``links`` has the columns ``a`` and ``b``, of any type with an order. Each round points every
    node's larger neighbours at its smallest one, then every node and its smaller neighbours at the
    smallest of those, until nothing changes. A node's smallest neighbour is an aggregate that combines
    before the shuffle, so a node with very many links is no burden. Each round is written to the
    shared folder, so a lost executor costs no recomputation of earlier ones.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = staged(edges.distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = staged(large.distinct(), "links-large")
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        edges = staged(small.where("a != b").distinct(), "links-small")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
