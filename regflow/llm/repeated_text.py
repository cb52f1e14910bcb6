"""Removing every passage of a minimum length that already occurs earlier in the corpus.

A passage is a string of ``length`` bytes. Documents are in order of their ids; a passage counts as repeated
if the same bytes start earlier, in an earlier document or in the same one, and every byte that a repeated
passage covers is removed.

To bring equal passages together, every passage is filed under an anchor: the smallest hash among its
substrings of ANCHOR bytes. Neighbouring passages mostly share their anchor, so they travel as one piece
of text, and equal passages, having equal anchors, meet in one shard.

Most pieces never travel. A first pass over the texts sends only hashes, from which it marks, in two bitmaps
of fixed size, the anchors that occur more than once and those whose pieces differ. Pieces that may repeat
as a whole only need a digest to be told apart; only pieces that differ around one anchor are sent as text.
A mark shared by chance makes a piece travel that need not, and loses nothing.

Copies of a whole piece are settled by comparing them, at first within each batch of documents, which keeps
very common passages from crowding a task. What is left of a shard gets a suffix array by induced sorting, and neighbours in it that agree in
``length`` bytes or more, by their permuted common prefixes, start with equal passages.

An anchor with too many different pieces is not settled in one task: its pieces are cut again by another
hash, which files their passages under narrower anchors, until no anchor is crowded. Each time the pieces
may hold fewer passages. Pieces of a single passage are either copies or different, which ends the search.

Null texts are empty. A null id comes last; documents with one id are in order of a hash of their text. Rows
that repeat both id and text are one document and get the same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from regflow.llm.batches import chunks
from regflow.llm.hashing import Polynomial, marked, marks_of, mixed
from regflow.llm.suffix_arrays import permuted_common_prefixes, suffix_array
from regflow.workspace import staged

ANCHOR = 24
# A hash and a position share 64 bits, so texts are cut in blocks of this many passages.
BLOCK = (1 << 16) - 4096
PIECE_PASSAGES = 4096
CHUNK_BYTES = 2_000_000
SHARD_BYTES = 2_000_000
CROWDED = 100_000

NO_ID = (1 << 63) - 1
PIECES = "anchor long, piece binary, id long, version long, start int, stop int, inner boolean"
NAMES = ["anchor", "piece", "id", "version", "start", "stop", "inner"]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every window of so many values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[span:], values[:-span])
        span *= 2
    return np.minimum(values[width - span :], values[: len(values) - (width - span)])


def cut_pieces(data: bytes, ends: np.ndarray, length: int, hashes: Polynomial, most: int = PIECE_PASSAGES) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut texts that follow each other into pieces whose passages share an anchor.

    Gives, per block, each piece's text, anchor, first position, number of passages and a hash, and whether
    its anchor occurs more than once, without which no passage can repeat inside the piece.
    """
    raw = np.frombuffer(data, np.uint8)
    for low in range(0, len(raw) - length + 1, BLOCK):
        block = raw[low : low + BLOCK + length - 1]
        position = np.arange(len(block) - ANCHOR + 1, dtype=np.uint64)
        prefix = hashes.prefix(hashes.values[block])
        placed = (mixed(hashes.windows(prefix, ANCHOR)) & ~np.uint64(0xFFFF)) | position
        least = _smallest(placed, length - ANCHOR + 1)
        anchor, place = least & ~np.uint64(0xFFFF), least & np.uint64(0xFFFF)
        start = np.arange(low, low + len(least))
        text = np.searchsorted(ends, start, "right")
        whole = start + length <= ends[np.minimum(text, len(ends) - 1)]
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1]))
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(new)))
        moves = np.append(0, np.cumsum(place[1:] != place[:-1]))
        inner = moves[first + sizes - 1] > moves[first]
        # Very long runs of one anchor come from text that repeats itself; their parts are mostly equal.
        parts = -(-sizes // most)
        run = np.repeat(np.arange(len(first)), parts)
        offset = (np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts)) * most
        at = first[run] + offset
        keep = whole[at]
        count = np.minimum(sizes[run] - offset, most)[keep]
        run, at = run[keep], at[keep]
        content = hashes.spans(prefix, at, at + count + length - 1)
        yield text[at], anchor[at], start[at], count, content, inner[run]


def most_passages(level: int) -> int:
    """Passages a piece may hold when texts are cut for the first, second, ... time."""
    return max(1, PIECE_PASSAGES >> 2 * (level - 1))


class _Rows:
    """Rows of pieces and of spans to remove on their way to Spark."""

    def __init__(self):
        self.rows: list[tuple] = []

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[]] * len(NAMES)
        self.rows = []
        types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=NAMES)

    def remove(self, owner: tuple[int, int], start: int, stop: int) -> None:
        """Note a span to remove; spans that touch the one before are joined to it."""
        if self.rows:
            last = self.rows[-1]
            if last[1] is None and last[2:4] == owner and last[4] <= start <= last[5]:
                self.rows[-1] = (*last[:5], max(last[5], stop), False)
                return
        self.rows.append((hash((owner, start)), None, *owner, start, stop, False))


def _repeated_anchors(texts: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the anchors that occur more than once, and of those whose pieces differ."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Polynomial(1)
        for batch in batches:
            for part in chunks(batch.column("text"), CHUNK_BYTES):
                texts = batch.column("text")[part].to_pylist()
                blocks = list(cut_pieces(b"".join(texts), np.cumsum([len(t) for t in texts]), length, hashes))
                if not blocks:
                    continue
                anchor, content = (np.concatenate([b[i] for b in blocks]).view(np.int64) for i in (1, 4))
                order = np.argsort(anchor, kind="stable")
                anchor, content = anchor[order], content[order]
                first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)])
                if len(first):
                    columns = [
                        anchor[first], np.diff(np.append(first, len(anchor))),
                        np.minimum.reduceat(content, first), np.maximum.reduceat(content, first),
                    ]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "n", "low", "high"])

    found = texts.select("text").mapInArrow(run, "anchor long, n long, low long, high long")
    counted = found.groupBy("anchor").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    repeated = staged(counted.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("differ")), "repeated-anchors")
    return marks_of(repeated.select("anchor")), marks_of(repeated.where("differ").select("anchor"))


def _pieces(texts: DataFrame, length: int, level: int, marks: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
    """Pieces of all texts (text, id, version, start, anchor); copies within a batch only as spans to remove."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, rows = Polynomial(level), _Rows()
        for batch in batches:
            for part in chunks(batch.column("text"), CHUNK_BYTES):
                ids, versions, starts, anchors = (batch.column(c)[part].to_pylist() for c in ("id", "version", "start", "anchor"))
                order = sorted(range(len(ids)), key=lambda i: (ids[i], versions[i], starts[i]))
                texts = batch.column("text")[part].to_pylist()
                texts = [texts[i] for i in order]
                sizes = np.array([len(t) for t in texts])
                data, ends = b"".join(texts), np.cumsum(sizes)
                seen: dict[tuple[int, bytes], tuple] = {}
                for text, anchor, at, count, _, inner in cut_pieces(data, ends, length, hashes, most_passages(level)):
                    as_text = np.ones(len(text), bool)
                    if marks:
                        as_text = inner | marked(marks[1], anchor)
                        wanted = as_text | marked(marks[0], anchor)
                        text, anchor, at, count, inner, as_text = (x[wanted] for x in (text, anchor, at, count, inner, as_text))
                    columns = text, anchor.view(np.int64), at, at + count + length - 1, at - (ends - sizes)[text], inner, as_text
                    for t, key, a, b, within, repeats, whole in zip(*(c.tolist() for c in columns)):
                        i = order[t]
                        key ^= anchors[i]
                        piece = data[a:b] if whole else xxhash.xxh3_128_digest(data[a:b])
                        place = (ids[i], versions[i], starts[i] + within)
                        first = seen.setdefault((key, piece), place)
                        if first is place:
                            rows.rows.append((key, piece, *place, place[2] + b - a, repeats))
                        elif first != place:
                            rows.remove(place[:2], place[2], place[2] + b - a)
                yield rows.take()

    return texts.select("text", "id", "version", "start", "anchor").mapInArrow(run, PIECES)


def repeated_passages(pieces: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """Spans (piece, start, stop) covered by passages that start earlier in the same or an earlier piece."""
    data = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)  # no UTF-8 text holds this byte
    order = suffix_array(np.append(data.astype(np.uint16) + 1, 0))[1:]
    common = permuted_common_prefixes(data, order)
    sizes = np.array([len(p) + 1 for p in pieces])
    begins = np.cumsum(sizes) - sizes
    room = np.repeat(begins + sizes - 1, sizes) - np.arange(len(data))
    group = np.cumsum(common[order] < length)
    is_passage = room[order] >= length
    order, group = order[is_passage], group[is_passage]
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)])
    earliest = np.repeat(np.minimum.reduceat(order, first), np.diff(np.append(first, len(group)))) if len(group) else order
    repeated = np.sort(order[order != earliest])
    new = np.append(True, np.diff(repeated) > 1)[: len(repeated)]
    firsts, lasts = repeated[new], repeated[np.append(new[1:], True)[: len(repeated)]]
    owner = np.searchsorted(begins, firsts, "right") - 1
    return zip(owner.tolist(), (firsts - begins[owner]).tolist(), (lasts - begins[owner] + length).tolist())


class _Shard:
    """Settles pieces that arrive in order of anchor, text and place."""

    def __init__(self, length: int, crowded: int, single: bool):
        self.length, self.crowded, self.single = length, crowded, single
        self.out = _Rows()
        self.waiting: list[tuple] = []
        self.bytes = 0
        self.group: list[tuple] = []
        self.anchor = self.first = None
        self.overfull = False

    def add(self, row: tuple) -> None:
        anchor, piece, *place = row
        if piece is None:
            self.out.rows.append(row)
            return
        if anchor != self.anchor:
            self.close_group()
            self.anchor, self.first = anchor, None
        if self.first and piece == self.first[1]:
            if tuple(place[:3]) != self.first[2:5]:
                self.out.remove(tuple(place[:2]), place[2], place[3])
            return
        self.first = row
        if self.single:
            return
        (self.out.rows if self.overfull else self.group).append(row)
        if len(self.group) > self.crowded:
            self.out.rows += self.group
            self.group, self.overfull = [], True

    def close_group(self) -> None:
        if len(self.group) > 1 or (self.group and self.group[0][6]):
            self.waiting += self.group
            self.bytes += sum(len(row[1]) for row in self.group)
        self.group, self.overfull = [], False
        if self.bytes >= SHARD_BYTES:
            self.settle()

    def settle(self) -> None:
        if self.waiting:
            self.waiting.sort(key=lambda row: row[2:5])
            for i, start, stop in repeated_passages([row[1] for row in self.waiting], self.length):
                _, _, owner, version, at, _, _ = self.waiting[i]
                self.out.remove((owner, version), at + start, at + stop)
        self.waiting, self.bytes = [], 0


def _settled(pieces: DataFrame, length: int, crowded: int, single: bool) -> DataFrame:
    """Spans to remove; rows that still have their piece belong to crowded anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, last = _Shard(length, crowded, single), None
        for batch in batches:
            if not batch.num_rows:
                continue
            # Most anchors have a single piece in which nothing can repeat.
            anchor = batch.column("anchor").to_numpy()
            change = anchor[1:] != anchor[:-1]
            alone = np.append(anchor[0] != last, change) & np.append(change, False)
            last = anchor[-1]
            idle = alone & ~batch.column("inner").to_numpy(zero_copy_only=False) & batch.column("piece").is_valid().to_numpy(zero_copy_only=False)
            for row in zip(*(c.to_pylist() for c in batch.filter(pa.array(~idle)).columns)):
                shard.add(row)
            yield shard.out.take()
        shard.close_group()
        shard.settle()
        yield shard.out.take()

    order = ["anchor", "piece", "id", "version", "start"]
    return pieces.repartition("anchor").sortWithinPartitions(*order).mapInArrow(run, PIECES)


def repeated_spans(docs: DataFrame, length: int = 100, crowded: int = CROWDED) -> DataFrame:
    """Spans of bytes to remove: id, version, start, stop; they may overlap. ``docs`` has text, id, version."""
    texts = docs.select(F.col("text").cast("binary").alias("text"), "id", "version", F.lit(0).alias("start"), F.lit(0).cast("long").alias("anchor"))
    spans, level, marks = None, 1, _repeated_anchors(texts, length)
    while True:
        found = staged(_settled(_pieces(texts, length, level, marks), length, crowded, most_passages(level) == 1), "repeated-spans")
        done = found.where("piece is null").select("id", "version", "start", "stop")
        spans = done if spans is None else spans.unionByName(done)
        open_pieces = found.where("piece is not null")
        if open_pieces.isEmpty():
            return spans
        texts, level = open_pieces.select(F.col("piece").alias("text"), "id", "version", "start", "anchor"), level + 1
        marks = None


def _joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(joined[-1][1], stop)
        else:
            joined.append((start, stop))
    return joined


FIELDS = StructType([*[StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")], StructField("kept", BinaryType())])


def without_repeated_text(docs: DataFrame, length: int = 100, crowded: int = CROWDED) -> DataFrame:
    """For every document: row (all its columns), n_bytes, n_removed, n_spans, and kept, the bytes that remain."""
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(
        F.struct("*").alias("row"), text.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("version")
    )
    spans = repeated_spans(keyed, length, crowded).groupBy("id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    marked = keyed.join(spans, ["id", "version"], "left").select("row", "text", "spans")
    schema = StructType([marked.schema["row"], *FIELDS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column("text")):
                results = []
                for text, spans in zip(*(batch.column(c)[part].to_pylist() for c in ("text", "spans"))):
                    data = text.encode()
                    removed = _joined((s["start"], s["stop"]) for s in spans or [])
                    edges = [0, *(x for span in removed for x in span), len(data)]
                    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    results.append((len(data), len(data) - len(kept), len(removed), kept))
                columns = [pa.array(c, t) for c, t in zip(zip(*results), [pa.int64()] * 3 + [pa.binary()])]
                yield pa.RecordBatch.from_arrays([batch.column("row")[part], *columns], names=["row", *FIELDS.names])

    return marked.mapInArrow(run, schema)
