"""Finding benchmark text in training documents with an FM-index per shard of documents.

Texts are read as words: runs of ASCII letters, digits and characters outside ASCII, with A-Z
lower-cased. An item's phrases are its windows of ``window`` consecutive words; a shorter item is
one phrase. Every word of a document that lies in an occurrence of a phrase is a hit.

The documents of each batch form a shard with its own FM-index over words: suffix array, last
column, wavelet tree for ranks, and suffix positions sampled every few words. Words that no phrase
uses cannot lie in an occurrence, so they only end a run of indexed words, and a run shorter than
the shortest phrase needs no index. All phrases are searched backwards at once; occurrences are
located by walking back to a sampled position and merged into spans.

A large benchmark is written in blocks of limited size, with one pass over the documents each. The
hits of a pass are written before the next block is read, so no process holds more than one block.

Null texts and texts without words have no words and no hits; items without words have no phrases.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from regflow.llm.batches import annotate_texts
from regflow.workspace import staged

WINDOW = 13
SAMPLE_EVERY = 8
BLOCK_CHARS = 8_000_000
END, BREAK, FIRST_WORD = 0, 1, 2  # symbols below the word numbers: end of the shard, end of a run
_SEPARATORS = bytes(c for c in range(128) if not (48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122))
_WORD_BYTES = bytes.maketrans(
    _SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123))
)


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split() if text else []


class Phrases:
    """The distinct phrases of some benchmark items as rows of word numbers, padded in front."""

    def __init__(self, items: Sequence[tuple[str, str | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + FIRST_WORD) for w in words_of(text)]
            for start in range(max(1, len(numbers) - window + 1) if numbers else 0):
                owners.setdefault(tuple(numbers[start : start + window]), set()).add(item)
        self.owners = [sorted(o) for o in owners.values()]
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.words = np.zeros((len(owners), window), np.int64)
        for row, phrase in zip(self.words, owners):
            row[window - len(phrase) :] = phrase
        self.shortest = int(self.lengths.min()) if len(owners) else 0


class WaveletTree:
    """Ranks of symbols in a sequence: one bit column per level, sorted stably by the bits before."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.levels = max(1, int(symbols - 1).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.levels)):
            bits = (sequence >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bits)]))
            self.zeros.append(len(sequence) - int(self.ones[-1][-1]))
            sequence = np.concatenate([sequence[bits == 0], sequence[bits == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        start = np.zeros_like(position)
        for i, level in enumerate(reversed(range(self.levels))):
            one = (symbol >> level) & 1 == 1
            ones = self.ones[i]
            position = np.where(one, self.zeros[i] + ones[position], position - ones[position])
            start = np.where(one, self.zeros[i] + ones[start], start - ones[start])
        return position - start

    def symbol(self, position: np.ndarray) -> np.ndarray:
        """The symbol at each position."""
        value = np.zeros_like(position)
        for ones, zeros in zip(self.ones, self.zeros):
            one = ones[position + 1] > ones[position]
            value = value * 2 + one
            position = np.where(one, zeros + ones[position], position - ones[position])
        return value


class FMIndex:
    """Full-text index of a sequence of word numbers; runs of words end in BREAK."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        text = np.append(sequence, END)
        suffixes = _suffix_array(text)
        last = text[suffixes - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.tree = WaveletTree(last, symbols)
        self.sampled = suffixes % SAMPLE_EVERY == 0
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])
        self.samples = suffixes[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with each phrase (rows padded in front)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.sampled), np.int64)
        for step in range(1, phrases.shape[1] + 1):
            going = np.flatnonzero((lengths >= step) & (high > low))
            word = phrases[going, -step]
            low[going] = self.first[word] + self.tree.rank(word, low[going])
            high[going] = self.first[word] + self.tree.rank(word, high[going])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by walking back to the nearest sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(walking := np.flatnonzero(~self.sampled[rows])):
            symbol = self.tree.symbol(rows[walking])
            rows[walking] = self.first[symbol] + self.tree.rank(symbol, rows[walking])
            steps[walking] += 1
        return self.samples[self.sample_rank[rows]] + steps


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort all suffixes by doubling the compared length until no two are equal."""
    rank, length = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-length or None] = rank[length:] + 1
        key = rank * (len(text) + 1) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.r_[0, key[order][1:] != key[order][:-1]])
        if rank[order[-1]] == len(text) - 1:
            return order
        length *= 2


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Join overlapping and touching spans; the result is in order."""
    order = np.argsort(starts, kind="stable")
    merged: list[tuple[int, int]] = []
    for start, end in zip(starts[order].tolist(), ends[order].tolist()):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _search_shard(texts: list[str | None], phrases: Phrases) -> tuple[list, list, list]:
    """Word count, hit spans and item ids of every text of a shard."""
    counts, runs, places, size = [], [], [], 0
    number = phrases.vocabulary.get
    for doc, text in enumerate(texts):
        words = words_of(text)
        counts.append(len(words))
        if not phrases.shortest or len(words) < phrases.shortest:
            continue
        numbers = np.fromiter((number(w, BREAK) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.r_[0, numbers >= FIRST_WORD, 0]))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= phrases.shortest:
                runs.append(np.append(numbers[start:end], BREAK))
                places.append((size, doc, start))
                size += end - start + 1
    spans: list[list[dict]] = [[] for _ in texts]
    items: list[list[str]] = [[] for _ in texts]
    if not runs:
        return counts, spans, items
    index = FMIndex(np.concatenate(runs), len(phrases.vocabulary) + FIRST_WORD)
    low, high = index.search(phrases.words, phrases.lengths)
    found = np.repeat(np.arange(len(low)), high - low)
    if not len(found):
        return counts, spans, items
    within = np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    position = index.locate(low[found] + within)
    offsets, docs, starts = (np.array(x) for x in zip(*places))
    run = np.searchsorted(offsets, position, "right") - 1
    doc, start = docs[run], position - offsets[run] + starts[run]
    order = np.argsort(doc, kind="stable")
    cuts = np.flatnonzero(np.diff(doc[order])) + 1
    for part in np.split(order, cuts):
        owner = int(doc[part[0]])
        spans[owner] = [{"start": a, "end": b} for a, b in merge_spans(start[part], start[part] + phrases.lengths[found[part]])]
        items[owner] = sorted({i for p in np.unique(found[part]).tolist() for i in phrases.owners[p]})
    return counts, spans, items


def _blocks(benchmark: DataFrame) -> tuple[DataFrame, int]:
    """The benchmark's items with the number of their block, and how many blocks of about BLOCK_CHARS there are."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    count = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS))
    blocks = items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(count)))
    if count > 1:
        blocks = staged(blocks.repartition("block").sortWithinPartitions("block"), "benchmark-blocks")
    return blocks, count


SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))
FIELDS = StructType(
    [StructField("n_words", LongType()), StructField("spans", SPANS), StructField("items", ArrayType(StringType()))]
)


def _join_spans(spans: Column) -> Column:
    """Merge the spans found in different blocks of the benchmark."""

    def add(merged: Column, span: Column) -> Column:
        last = F.get(merged, F.size(merged) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        head = F.slice(merged, F.lit(1), F.greatest(F.size(merged) - 1, F.lit(0)))
        return F.when(last["end"] >= span["start"], F.concat(head, F.array(joined))).otherwise(
            F.concat(merged, F.array(span))
        )

    return F.aggregate(F.sort_array(spans), F.slice(spans, 1, 0), add)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, keep: Sequence[str], window: int = WINDOW) -> DataFrame:
    """For every document: ``row`` (its kept columns), n_words, spans, items, n_hit.

    ``spans`` are merged ranges of hit words, counted from 0 with the end excluded; ``items`` are
    the ids, as sorted strings, of the benchmark items with an occurrence.
    """
    blocks, count = _blocks(benchmark)

    def search(number: int, kept: list[str]) -> DataFrame:
        block = [(r["item"], r["text"]) for r in blocks.where(F.col("block") == number).collect()]

        def make():
            phrases = Phrases(block, window)
            return lambda texts: _search_shard(texts, phrases)

        return annotate_texts(rows, "text", kept, FIELDS, make).select("row.*", *FIELDS.names)

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), "text")
    if count == 1:
        found = search(0, ["row"])
    else:
        rows = staged(rows.withColumn("id", F.monotonically_increasing_id()), "numbered-documents")
        passes = [staged(search(n, ["id"]).where(F.size("spans") > 0), "benchmark-hits") for n in range(1, count)]
        lists = [F.flatten(F.collect_list(c)).alias(f"other_{c}") for c in ("spans", "items")]
        others = staged(reduce(DataFrame.unionByName, passes).groupBy("id").agg(*lists), "benchmark-hits")
        found = search(0, ["id", "row"]).join(others, "id", "left").select(
            "row", "n_words",
            F.concat("spans", F.coalesce("other_spans", F.array().cast(SPANS))).alias("spans"),
            F.array_union("items", F.coalesce("other_items", F.array().cast(ArrayType(StringType())))).alias("items"),
        )
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (
        found.withColumn("spans", _join_spans(F.col("spans")))
        .select("row", "n_words", "spans", F.sort_array("items").alias("items"), hit.alias("n_hit"))
    )


def contaminated(n_hit: Column, n_words: Column, one_in: int = 20) -> Column:
    """Whether the hits make up at least one in ``one_in`` of a document's words."""
    return (n_hit > 0) & (n_hit * one_in >= n_words)


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that are not contaminated, with their columns and texts unchanged."""
    found = find_benchmark_text(docs, benchmark, docs.columns, window)
    return found.where(~contaminated(F.col("n_hit"), F.col("n_words"))).select("row.*")
