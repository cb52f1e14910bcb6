"""Phrases whose words occur together much more often than apart, mined per language.

Texts are split into pieces at punctuation and line ends, and pieces into words. Every run of words of a
piece is hashed with Rabin-Karp fingerprints: prefix polynomials over a whole batch of texts give the
hash of any run by one subtraction. Only fingerprints travel: each batch sends one row per distinct
fingerprint with its count, a check sum, and a pointer to a document that holds it. The words of a phrase
are read from that document once the phrase is known to be frequent.

A phrase can only be frequent if both its shorter parts are, so longer phrases are looked for only
between frequent shorter ones. Those are marked in a bitmap of fixed size; marks shared by chance let
more phrases through to be counted and lose none.

The check sum adds up a second hash of every occurrence. It must be the second hash of the words that were
read, times the count. If it isn't, different phrases share the fingerprint. Their occurrences are then
read from the texts and counted by the words themselves.

Null texts have no words; a null language is ``und``. A table without words gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regflow.llm.batches import chunks
from regflow.llm.hashing import Polynomial, marked, marks_of, mixed
from regflow.workspace import staged

NO_LANGUAGE = "und"
WORD, BLANK, BREAK = 0, 1, 2
_KIND = bytes(BLANK if c in b" \t" else BREAK if c in b".,;:!?\n\x0b\x0c\r" else WORD for c in range(256))

# Batches are small, since every byte needs several 64-bit numbers while it is hashed.
CHUNK_BYTES = 1_000_000
# Sums of second hashes of this many bits fit 64 bits for up to 2**43 occurrences.
CHECK_BITS = 20

OCCURRENCES = "fingerprint long, n long, checks long, document long"


class Runs:
    """All words of a batch of texts and the hashes of their runs, apart for each language."""

    def __init__(self, texts: list[str | None], languages: list[str], hashes: list[Polynomial]):
        encoded = [t.encode("utf-8", "replace").lower() if t else b"" for t in texts]
        self.data = b"\n".join(encoded) + b"\n"
        kind = np.frombuffer(self.data.translate(_KIND), np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], kind == WORD])))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(kind == BREAK, dtype=np.int32)[self.starts]
        self.offsets = np.concatenate([[0], np.cumsum([len(e) + 1 for e in encoded])])
        self.text = np.searchsorted(self.offsets, self.starts, "right") - 1
        seeds = np.array([xxhash.xxh64_intdigest(x.encode("utf-8", "replace")) for x in languages], np.uint64)
        self.seeds = seeds[self.text]
        symbols = np.frombuffer(self.data, np.uint8)
        self.hashes, self.languages = hashes, languages
        words = [mixed(h.spans(h.prefix(h.values[symbols]), self.starts, self.ends)) for h in hashes]
        self.prefixes = [h.prefix(w) for h, w in zip(hashes, words)]

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all runs of ``size`` words: their first words, fingerprints and second hashes."""
        first = np.arange(max(0, len(self.starts) - max(size, 1) + 1))
        if size > 1:
            first = first[self.piece[first] == self.piece[first + size - 1]]
        seeds = self.seeds[first]
        prints, second = (mixed(h.spans(p, first, first + size) + seeds) for h, p in zip(self.hashes, self.prefixes))
        return first, prints, (second >> np.uint64(64 - CHECK_BITS)).view(np.int64)

    def phrase(self, first: int, size: int) -> str:
        """The words of a run, lower-cased, with single spaces between them."""
        words = self.data[self.starts[first] : self.ends[first + size - 1]] if size else b""
        return b" ".join(words.split()).decode("utf-8", "replace")


class _Scan:
    """What every pass over the texts shares: the hashes, and how many bits of the first one count."""

    def __init__(self, bits: int):
        self.keep = np.uint64((1 << 64) - (1 << (64 - bits)))

    def batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Runs, np.ndarray]]:
        hashes = [Polynomial(1), Polynomial(2)]
        for batch in batches:
            texts, languages, keys = batch.columns
            for part in chunks(texts, CHUNK_BYTES):
                yield Runs(texts[part].to_pylist(), languages[part].to_pylist(), hashes), keys[part].to_numpy(zero_copy_only=False)

    def runs(self, batch: Runs, size: int, marks: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The runs of a size whose two shorter parts are both marked: first words, fingerprints, second hashes."""
        first, prints, second = batch.of(size)
        prints = prints & self.keep
        if marks is not None and len(first):
            starts, shorter, _ = batch.of(size - 1)
            likely = np.zeros(len(batch.starts) + 1, bool)
            likely[starts] = marked(marks, shorter & self.keep)
            both = likely[first] & likely[first + 1]
            first, prints, second = first[both], prints[both], second[both]
        return first, prints, second


def _occurrences(docs: DataFrame, sizes: list[int], marks: np.ndarray | None, scan: _Scan) -> DataFrame:
    """Per batch and distinct run of words: its count, the sum of its second hashes, and a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, keys in scan.batches(batches):
            for size in sizes:
                first, prints, second = scan.runs(batch, size, marks)
                if not len(first):
                    continue
                order = np.argsort(prints, kind="stable")
                prints = prints[order]
                groups = np.flatnonzero(np.r_[True, prints[1:] != prints[:-1]])
                # Rows in order of their documents repeat the same pointers, which then take little space.
                place = np.argsort(order[groups])
                columns = [
                    prints[groups].view(np.int64), np.diff(np.r_[groups, len(prints)]),
                    np.add.reduceat(second[order], groups), keys[batch.text[first[order[groups]]]],
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c[place]) for c in columns], names=["fingerprint", "n", "checks", "document"])

    return docs.mapInArrow(run, OCCURRENCES)


def _frequent(occurrences: DataFrame, min_count: int) -> DataFrame:
    """Fingerprints that occur often enough."""
    totals = [F.sum("n").alias("n"), F.sum("checks").alias("checks"), F.min("document").alias("document")]
    return occurrences.groupBy("fingerprint").agg(*totals).where(F.col("n") >= min_count)


PHRASES = "fingerprint long, lang string, phrase string, second long"


def _phrase_rows(batch: Runs, size: int, first: np.ndarray, prints: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
    languages = pa.array(batch.languages, pa.string()).take(pa.array(batch.text[first]))
    phrases = pa.array([batch.phrase(f, size) for f in first.tolist()], pa.string())
    columns = [pa.array(prints.view(np.int64)), languages, phrases, pa.array(second)]
    return pa.RecordBatch.from_arrays(columns, names=["fingerprint", "lang", "phrase", "second"])


def _read_phrases(docs: DataFrame, frequent: DataFrame, sizes: list[int], scan: _Scan) -> DataFrame:
    """The words of every frequent run, read from the document its row points to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, wanted in scan.batches(batches):
            texts = np.repeat(np.arange(len(wanted)), [len(w) for w in wanted]).astype(np.uint64)
            wanted = mixed(texts) ^ np.concatenate(wanted).view(np.uint64)
            for size in sizes:
                first, prints, second = scan.runs(batch, size, None)
                own, one = np.unique(mixed(batch.text[first].astype(np.uint64)) ^ prints, return_index=True)
                one = one[np.isin(own, wanted)]
                yield _phrase_rows(batch, size, first[one], prints[one], second[one])

    pointers = frequent.groupBy("document").agg(F.collect_list("fingerprint").alias("wanted"))
    phrases = docs.join(pointers, "document").select("text", "lang", "wanted").mapInArrow(run, PHRASES)
    # Equal documents share their pointers, and runs of different lengths may share a fingerprint.
    return phrases.dropDuplicates(["fingerprint"]).join(frequent, "fingerprint")


def _count_by_words(docs: DataFrame, collided: DataFrame, sizes: list[int], min_count: int, scan: _Scan) -> DataFrame:
    """Count the phrases behind fingerprints that several phrases share by their words."""
    marks = marks_of(collided.select("fingerprint"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in scan.batches(batches):
            for size in sizes:
                runs = scan.runs(batch, size, None)
                wanted = marked(marks, runs[1])
                yield _phrase_rows(batch, size, *(r[wanted] for r in runs))

    read = docs.mapInArrow(run, PHRASES).join(collided.select("fingerprint"), "fingerprint", "left_semi")
    return read.groupBy("lang", "phrase").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def frequent_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, fingerprint_bits: int = 64) -> DataFrame:
    """Every run of up to ``max_words`` words that occurs often enough in a language: lang, phrase, n.

    The empty phrase stands for all words of a language.
    """
    scan = _Scan(fingerprint_bits)
    docs = docs.select(
        "text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.xxhash64("doc_id", "text").alias("document")
    )
    frequent = newest = staged(_frequent(_occurrences(docs, [0, 1, 2], None, scan), min_count), "frequent-runs")
    for size in range(3, max_words + 1):
        newest = staged(_frequent(_occurrences(docs, [size], marks_of(newest.select("fingerprint")), scan), min_count), "frequent-runs")
        frequent = frequent.unionByName(newest)
    if max_words > 2:  # a collision may join runs of different lengths, which were counted apart
        frequent = frequent.groupBy("fingerprint").agg(F.sum("n").alias("n"), F.sum("checks").alias("checks"), F.min("document").alias("document"))
    sizes = list(range(max_words + 1))
    read = staged(_read_phrases(docs, frequent, sizes, scan), "frequent-phrases")
    sound = F.col("checks") == F.col("n") * F.col("second")
    phrases, collided = read.where(sound).select("lang", "phrase", "n"), read.where(~sound)
    if collided.isEmpty():
        return phrases
    return phrases.unionByName(staged(_count_by_words(docs, collided, sizes, min_count, scan), "collided-phrases"))


def _joined(words: Column | str, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, absorbed_percent: int = 50, top: int = 2000, fingerprint_bits: int = 64
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase that occurs ``a`` times scores 1000000 * a * a / (l * r), rounded down, where l and r count
    its two parts. Of all places to cut it, that with the lowest score counts. A phrase is left out if
    a longer one that contains it occurs at least ``absorbed_percent`` as often. ``n`` counts all words
    of the language.
    """
    counts = frequent_phrases(docs, max_words, min_count, fingerprint_bits)
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)

    size = F.size("words")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _joined("words", 1, F.col("k")).alias("left"), _joined("words", F.col("k") + 1, size).alias("right")
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    # Whole decimals stay exact beyond 64 bits, and so does their division.
    a, left, right = (F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r"))
    cuts = cuts.withColumn("above", F.lit(1_000_000).cast("decimal(7,0)") * (a * a)).withColumn("below", left * right)
    scored = cuts.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "l", "r", "a")).alias("cut")
    )

    inner = phrases.where(size > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length")).select(
        "lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start")
    )
    longer = inner.groupBy("lang", _joined("words", F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("cut.a") * absorbed_percent)
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "cut.a", "cut.l", "cut.r", "n", "cut.score")
