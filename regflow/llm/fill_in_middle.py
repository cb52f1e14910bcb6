"""Fill-in-the-middle training examples: texts cut in two places and put together in another order.

A text is read as units: a word with the white space before it, or white space that ends the text. Two
random cuts between units give a prefix, a middle and a suffix. In the form ``psm`` these follow each
other as prefix, suffix, middle, in ``spm`` as suffix, prefix, middle, each behind its mark. A part of
the texts stays ``plain``, as do empty texts and texts that contain a mark themselves. So every output can
be turned back into its text.

To find the cuts, the characters of a whole batch of texts are put into four classes, and the classes into
a wavelet matrix. The number of units before a position is the sum of the ranks of the two classes that
end a unit; bisection on these sums finds the cuts of all texts at once.

All choices depend only on the seed and the document's id; a null id counts as empty text. A null text
is an empty one. Repeated rows give repeated examples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from regflow.llm.batches import chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"

IN_WORD, WORD_END, SPACE, TEXT_END = range(4)


class WaveletMatrix:
    """Ranks of symbols below 2**levels: one row of packed bits per level, sorted stably by each."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.rows = []
        for level in reversed(range(levels)):
            bits = (symbols >> level) & 1 == 1
            packed = np.zeros(len(symbols) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: (len(symbols) + 7) // 8] = np.packbits(bits, bitorder="little")
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.rows.append((level, packed, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: int, position: np.ndarray) -> np.ndarray:
        """How often the symbol occurs before each position."""
        start = np.zeros(1, np.int64)
        for level, packed, ones, zeros in self.rows:
            for_one = symbol >> level & 1

            def inside(at: np.ndarray) -> np.ndarray:
                earlier = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
                before = ones[at >> 6] + np.bitwise_count(packed[at >> 6] & earlier)
                return zeros + before if for_one else at - before

            start, position = inside(start), inside(position)
        return position - start


class Units:
    """Where the units of several texts end; positions run on from text to text."""

    def __init__(self, texts: list[str | None]):
        texts = [t or "" for t in texts]
        characters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.ends = np.cumsum([len(t) for t in texts])
        self.starts = np.concatenate([[0], self.ends[:-1]])
        space = (characters == 32) | ((characters >= 9) & (characters <= 13))
        last = np.zeros(len(characters), bool)
        last[self.ends[self.ends > self.starts] - 1] = True
        before_space = np.append(space[1:], True) | last
        classes = np.where(space, np.where(last, TEXT_END, SPACE), np.where(before_space, WORD_END, IN_WORD))
        self.matrix = WaveletMatrix(classes.astype(np.uint8), levels=2)
        self.before = self.count(self.starts)

    def count(self, position: np.ndarray) -> np.ndarray:
        """Units that end before each position."""
        return self.matrix.rank(WORD_END, position) + self.matrix.rank(TEXT_END, position)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """Characters in the first so many units of each text."""
        low, high = self.starts.copy(), self.ends.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.count(middle) - self.before >= units
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        return low - self.starts


FIELDS = StructType([StructField(n, LongType()) for n in ("n", "prefix_chars", "middle_chars")])


def _with_cuts(rows: DataFrame) -> DataFrame:
    """Adds to each row its units, and the characters before the first cut and between the cuts."""
    schema = StructType([*rows.schema, *FIELDS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column("text")):
                piece = batch.slice(part.start, part.stop - part.start)
                units = Units(piece.column("text").to_pylist())
                n = units.count(units.ends) - units.before
                draws = [piece.column(c).to_numpy() % (n + 1) for c in ("first_draw", "second_draw")]
                first, second = units.cut(np.minimum(*draws)), units.cut(np.maximum(*draws))
                yield pa.RecordBatch.from_arrays([*piece.columns, *map(pa.array, (n, first, second - first))], names=schema.names)

    return rows.mapInArrow(run, schema)


def fill_in_middle(docs: DataFrame, seed: int = 42, changed_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """For every document: row (all its columns), n (units), form, prefix_chars, middle_chars, output."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")

    text = F.coalesce("text", F.lit(""))
    free = ~(text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE))
    form = F.when((text == "") | ~free | (draw(2) % 100 >= changed_percent), PLAIN).when(draw(3) % 100 < suffix_first_percent, SPM).otherwise(PSM)
    rows = docs.select(
        F.struct("*").alias("row"), text.alias("text"), form.alias("form"), draw(0).alias("first_draw"), draw(1).alias("second_draw")
    )
    cut = _with_cuts(rows)
    suffix_at = F.col("prefix_chars") + F.col("middle_chars") + 1
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), F.col("prefix_chars").cast("int")))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", (F.col("prefix_chars") + 1).cast("int"), F.col("middle_chars").cast("int")))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", suffix_at.cast("int"), F.length("text")))
    output = F.when(F.col("form") == PSM, F.concat(prefix, suffix, middle)).when(F.col("form") == SPM, F.concat(suffix, prefix, middle))
    changed = F.col("form") != PLAIN
    return cut.select(
        "row", "n", "form", *[F.when(changed, F.col(c)).alias(c) for c in ("prefix_chars", "middle_chars")],
        F.coalesce(output, "text").alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    in_order = F.when(form == PSM, F.concat(parts[1], parts[3], parts[2])).when(form == SPM, F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == PLAIN, output).otherwise(in_order)
