"""Mixing sources to target weights by weighted pivotal rounding, in DataFrame functions only.

A source's target is its weighted share of all words, limited to a number of repeats of what it
holds; what the limit frees goes to the other sources by weight. Every document of a source is
then due the same number of copies, target / held words, which is seldom whole. The whole part is
given outright. The fractions are settled in pairs: one document's fraction moves to the other,
measured in words and in a random direction that keeps both expectations, until one of the two is
whole. So the words taken stay equal to the words due, up to half of the last open document of a
source, which is rounded to the nearer count. What that leaves over or short is made up with copies of
other documents, each time of the one whose length fits best.

Pairs are settled along a tree: documents fall into small hash groups per source, each group is
folded to one open document, and the open documents meet again in groups one level up. All
randomness is hashed from the documents, so reruns agree.

Identical rows (same id, source and text) are one unit and receive the same number of copies.
Null texts hold no words; the null source is a source of its own, ordered last.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regflow.llm.row_copies import settle_copies
from regflow.workspace import staged

FAN_IN = 32
WORD = r"[^\x20\x09-\x0D]+"
# How often a source may add or drop one more copy to come near its target.
CORRECTIONS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_key(*columns: str) -> Column:
    """A hash that tells documents apart; equal rows share it."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in columns])


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """One row per source: source_size, target (see the module text).

    ``sizes`` has source and words. Weights are dealt to the sources in code-point order, repeating.
    """
    held = sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1)
    )
    limit = F.col("source_size") * F.lit(float(max_repeats))
    ranked = held.withColumn("weight", weight).withColumn("limit", limit)
    # Sources reach their limit in the order of limit / weight as the common level rises.
    level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = level.rowsBetween(Window.unboundedPreceding, -1), level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(rest)
    full = ranked.withColumn("share", share).withColumn("full", F.col("weight") * F.col("share") >= F.col("limit"))
    # The level that holds is that of the first source under its limit.
    common = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "share"))).over(everything)["share"]
    return full.withColumn(
        "target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * common)
    ).select("source", "source_size", "target")


def _chance(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2**53))


def _settle(state: Column, unit: Column) -> Column:
    """Settle one more unit against the open one: exactly one of the two becomes whole."""
    held = state["open"]
    # Words that can move from the open unit to the new one, and back.
    there = F.least(held["mass"] * held["part"], unit["mass"] * (1 - unit["part"]))
    back = F.least(unit["mass"] * unit["part"], held["mass"] * (1 - held["part"]))
    step = F.struct(there.alias("there"), back.alias("back"), (_chance(held["draw"], unit["draw"]) * (there + back) < back).alias("give"))

    def resolve(s: Column) -> Column:
        giver_empty = held["mass"] * held["part"] <= unit["mass"] * (1 - unit["part"])
        taker_empty = unit["mass"] * unit["part"] <= held["mass"] * (1 - held["part"])
        # Which unit is settled, and whether it gets the extra copy.
        held_done = F.when(s["give"], giver_empty).otherwise(~taker_empty)
        extra = F.when(s["give"], ~giver_empty).otherwise(~taker_empty)
        moved = F.when(s["give"], s["there"]).otherwise(-s["back"])
        part = F.when(held_done, unit["part"] + moved / unit["mass"]).otherwise(held["part"] - moved / held["mass"])
        left = F.when(held_done, unit).otherwise(held)
        done = F.when(held_done, held).otherwise(unit)
        return F.struct(
            left.withField("part", F.greatest(F.lit(0.0), F.least(F.lit(1.0), part))).alias("open"),
            F.concat(state["settled"], F.array(done.withField("part", extra.cast("double")))).alias("settled"),
        )

    return F.transform(F.array(step), resolve)[0]


def _fold(units: DataFrame) -> DataFrame:
    """Fold every group of units to one open unit and a list of settled ones.

    The largest documents are settled first, so that the one left open is small.
    """
    unit = F.struct("mass", "draw", "doc_id", "words", "rows", "whole", "part")
    groups = units.groupBy("source", "source_size", "target", "node").agg(
        F.sort_array(F.collect_list(unit), asc=False).alias("units")
    )
    first = F.col("units")[0]
    none = F.slice("units", 1, 0)
    folded = F.aggregate(
        F.slice("units", F.lit(2), F.size("units")), F.struct(first.alias("open"), none.alias("settled")), _settle
    )
    return groups.select("source", "source_size", "target", "node", folded.alias("folded"))


def mix_sources(docs: DataFrame, weights: Sequence[float], max_repeats: float = 3.0) -> DataFrame:
    """How often each document goes into the mix.

    ``docs`` has doc_id, source and text. Returns one row per distinct document: draw (its key,
    see ``document_key``), doc_id, source, words, rows (how often the row occurs), source_size,
    target and copies.
    """
    draw = document_key("doc_id", "source", "text")
    sizes = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("words"), draw.alias("draw")), "mix-sizes")
    targets = staged(source_targets(sizes, weights, max_repeats), "mix-targets")
    units = sizes.groupBy("doc_id", "source", "words", "draw").agg(F.count("*").alias("rows"))
    keyed = targets.withColumnRenamed("source", "target_source")
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    units = (
        units.join(keyed, F.col("source").eqNullSafe(F.col("target_source")))
        .drop("target_source")
        .withColumn("whole", F.floor(due))
        .withColumn("part", due - F.floor(due))
        .withColumn("mass", (F.col("words") * F.col("rows")).cast("double"))
    )
    units = staged(units, "mix-units")
    open_units = (F.col("mass") > 0) & (F.col("part") > 0)
    columns = ["draw", "doc_id", "source", "words", "rows", "source_size", "target"]
    given = units.where(~open_units).select(*columns, F.col("whole").alias("copies"))

    pending = units.where(open_units)
    counts = pending.groupBy("source").agg(F.ceil(F.count("*") / FAN_IN).alias("nodes"))
    counts = staged(counts.withColumnRenamed("source", "count_source"), "mix-nodes")
    most = counts.agg(F.max("nodes")).first()[0] or 0
    pending = (
        pending.join(counts, F.col("source").eqNullSafe(F.col("count_source")))
        .withColumn("node", F.pmod(F.xxhash64("draw", F.lit("node")), F.col("nodes")))
        .drop("count_source", "nodes")
    )
    levels = 1 + (math.ceil(math.log(most, FAN_IN) - 1e-9) if most > 1 else 0)
    results = [given]
    settled = [F.col("source"), F.col("source_size"), F.col("target")]
    for level in range(levels):
        folded = staged(_fold(pending), f"mix-level-{level}")
        results.append(
            folded.select(*settled, F.explode("folded.settled").alias("u")).select(
                "u.draw", "u.doc_id", "source", "u.words", "u.rows", "source_size", "target",
                (F.col("u.whole") + F.col("u.part").cast("long")).alias("copies"),
            )
        )
        pending = folded.select(*settled, F.floor(F.col("node") / FAN_IN).alias("node"), "folded.open.*")
    last = F.col("part") >= 0.5  # one document per source is left; the nearer count is taken
    results.append(pending.select(*columns, (F.col("whole") + last.cast("long")).alias("copies")))
    mixed = results[0]
    for other in results[1:]:
        mixed = mixed.unionByName(other)
    # Rounding the last document of a source can leave it short by a long text.
    mixed = staged(mixed, "mix-copies")
    for _ in range(CORRECTIONS):
        mixed = staged(_closer(mixed, max_repeats), "mix-copies")
    return mixed


def _closer(mixed: DataFrame, max_repeats: float) -> DataFrame:
    """Give each source one copy more or less of the document that brings it nearest to its target."""
    mass = F.col("words") * F.col("rows")
    missing = mixed.groupBy(F.col("source").alias("short_source")).agg(
        (F.max("target") - F.sum(mass * F.col("copies"))).alias("missing")
    )
    missing = staged(missing, "mix-missing")  # written first, so that Spark knows how small it is
    change = F.signum("missing").cast("long")
    rest = F.abs(F.abs("missing") - mass)
    able = (F.col("copies") + change).between(0, math.floor(max_repeats)) & (rest < F.abs("missing"))
    name = F.struct("draw", "doc_id")
    same_source = F.col("source").eqNullSafe(F.col("short_source"))
    choices = mixed.join(missing, same_source).where(able).groupBy("short_source").agg(
        F.min(F.struct(rest.alias("rest"), name.alias("name"), change.alias("change"))).alias("best")
    )
    choices = staged(choices, "mix-choices")
    chosen = same_source & name.eqNullSafe(F.col("best.name"))
    copies = F.col("copies") + F.when(chosen, F.col("best.change")).otherwise(0)
    return mixed.join(choices, same_source, "left").select(*[c for c in mixed.columns if c != "copies"], copies.alias("copies"))


def mixed_documents(docs: DataFrame, weights: Sequence[float], max_repeats: float = 3.0) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with its columns unchanged."""
    mixed = mix_sources(docs, weights, max_repeats)
    rows = docs.select(F.struct("*").alias("row"), document_key("doc_id", "source", "text").alias("row_key"))
    counts = mixed.select(F.col("draw").alias("key"), "copies")
    settled, others = settle_copies(rows, "row_key", counts, most=math.ceil(max_repeats))
    exact = mixed.select(F.col("draw").alias("mix_key"), F.col("doc_id").alias("mix_id"), F.col("copies").cast("int").alias("copies"))
    same = (F.col("row_key") == F.col("mix_key")) & F.col("row.doc_id").eqNullSafe(F.col("mix_id"))
    counted = settled.select("row", "copies").union(others.join(exact, same).select("row", "copies"))
    return counted.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
