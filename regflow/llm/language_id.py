"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are read as lower-case letters, with everything else as a space. Their n-grams of one to
three characters are hashed to features, weighted by frequency within the text and by inverse
document frequency over all labelled documents. The regression is fitted with the
follow-the-regularised-leader method and elastic-net penalties, which keep most weights at zero; a
temperature fitted on labelled documents left out of the training then makes its scores honest
probabilities.

Document frequencies are counted over every labelled document. The regression itself sees a sample
of about ``per_language`` documents of each language, chosen by a hash of the id. Each text is
predicted whole, whatever its length. A null text or one without letters is ``und`` with score 0,
as is every text when there is no labelled document to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from regflow.llm.batches import annotate_texts

FEATURES = 1 << 16
PER_LANGUAGE = 600
UNDETERMINED = "und"
_FACTORS = np.array([2654435761, 2246822519, 3266489917], np.uint32)


@dataclass(frozen=True)
class Penalties:
    rate: float = 0.3
    smoothing: float = 1.0
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3


def letter_table() -> np.ndarray:
    """For every code point its lower-case letter, or a space."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def features_of(text: str | None, letters: np.ndarray) -> np.ndarray | None:
    """The feature of every n-gram occurrence, or None without letters."""
    codes = letters[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
    if not (codes != 32).any():
        return None
    grams, found = codes * _FACTORS[0], []
    found.append(grams >> 16)
    for n in (1, 2):
        grams = (grams[:-1] + codes[n:]) * _FACTORS[n]
        found.append(grams >> 16)
    return np.concatenate(found)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts each feature occurs; partial counts are summed by Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, total = letter_table(), np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found = features_of(text.as_py(), letters)
                if found is not None:
                    seen = np.zeros(FEATURES, bool)
                    seen[found] = True
                    total += seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["feature", "documents"])

    counts = texts.mapInArrow(run, "feature long, documents long").groupBy("feature").agg(F.sum("documents"))
    result = np.zeros(FEATURES)
    for feature, documents in counts.collect():  # at most FEATURES rows
        result[feature] = documents
    return result


class Model:
    """Weights per feature and language, already multiplied by the inverse document frequency."""

    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray, temperature: float):
        self.languages, self.weights, self.bias, self.temperature = languages, weights, bias, temperature

    def scores(self, found: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.languages))
        for low in range(0, len(found), FEATURES):  # a very long text would need much memory at once
            total += np.take(self.weights, found[low : low + FEATURES], axis=0).sum(axis=0, dtype=np.float64)
        logits = total * (100 / len(found)) + self.bias
        return _softmax(logits / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit(examples: list[tuple[str, np.ndarray, np.ndarray]], idf: np.ndarray, penalties: Penalties) -> Model:
    """Fit on (language, features, counts); every fifth example is kept for the temperature."""
    languages = sorted({e[0] for e in examples})
    number = {name: i for i, name in enumerate(languages)}
    data = [(number[name], found, counts * (100 / counts.sum()) * idf[found]) for name, found, counts in examples]
    held, train = data[::5], [d for i, d in enumerate(data) if i % 5] or data
    shape = (FEATURES + 1, len(languages))  # the last row is the bias
    z, n = np.zeros(shape), np.zeros(shape)

    def weights(rows) -> np.ndarray:
        shrunk = np.sign(z[rows]) * np.maximum(np.abs(z[rows]) - penalties.l1, 0)
        return -shrunk / ((penalties.smoothing + np.sqrt(n[rows])) / penalties.rate + penalties.l2)

    for _ in range(penalties.epochs):
        for label, found, values in train:
            rows, x = np.append(found, FEATURES), np.append(values, 1.0)
            w = weights(rows)
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = np.outer(x, error)
            grown = n[rows] + gradient**2
            z[rows] += gradient - (np.sqrt(grown) - np.sqrt(n[rows])) / penalties.rate * w
            n[rows] = grown
    w = weights(slice(None))
    logits = np.array([values @ w[found] + w[-1] for _, found, values in held])
    # A few examples without an error do not prove certainty: leave room for one more that is wrong.
    doubt = 1 / (len(held) + 2)
    target = np.full((len(held), len(languages)), doubt / max(1, len(languages) - 1))
    target[np.arange(len(held)), [label for label, _, _ in held]] = 1 - doubt

    def loss(temperature: float) -> float:
        return -(target * np.log(np.maximum(_softmax(logits / temperature), 1e-12))).sum()

    temperature = min(np.geomspace(0.05, 20, 200), key=loss)
    return Model(languages, (w[:-1] * idf[:, None]).astype(np.float32), w[-1], float(temperature))


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE, penalties: Penalties = Penalties()) -> Model | None:
    """Learn from rows of doc_id, text and lang; rows without a language teach nothing."""
    labelled = labelled.where("lang is not null").select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    frequencies = document_frequencies(labelled.select("text"))
    idf = np.log((1 + sum(sizes.values())) / (1 + frequencies)) + 0.1
    share = F.element_at(F.create_map(*[F.lit(v) for name, n in sizes.items() for v in (name, per_language / n)]), F.col("lang"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("sample")), 11) / F.lit(float(2**53))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            rows = []
            for text, lang, order in zip(*(c.to_pylist() for c in batch.columns)):
                found = features_of(text, letters)
                if found is not None:
                    used, counts = np.unique(found, return_counts=True)
                    rows.append((lang, order, used.astype(np.uint32).tobytes(), counts.astype(np.uint32).tobytes()))
            columns = list(zip(*rows)) or [[]] * 4
            types = (pa.string(), pa.float64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["lang", "draw", "used", "counts"])

    sample = labelled.where(draw < share).select("text", "lang", draw.alias("draw"))
    rows = sample.mapInArrow(run, "lang string, draw double, used binary, counts binary").collect()
    rows.sort(key=lambda r: (r["draw"], r["lang"], bytes(r["used"])))
    examples = [(r["lang"], np.frombuffer(r["used"], np.uint32), np.frombuffer(r["counts"], np.uint32)) for r in rows]
    return fit(examples, idf, penalties) if examples else None


def predict(docs: DataFrame, model: Model | None, keep: list[str]) -> DataFrame:
    """For every document: ``row`` (its kept columns), lang_pred and score."""

    def make():
        letters = letter_table()

        def one(text: str | None) -> tuple[str, float]:
            found = features_of(text, letters) if model else None
            if found is None:
                return UNDETERMINED, 0.0
            scores = model.scores(found)
            return model.languages[int(scores.argmax())], float(scores.max())

        return lambda texts: list(zip(*[one(t) for t in texts]))

    fields = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return annotate_texts(docs, "text", keep, fields, make)


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, by id, that no model learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def with_known_language(docs: DataFrame, min_score: float = 0.0) -> DataFrame:
    """The documents that have a letter, and a language with at least ``min_score``, with their columns unchanged."""
    model = train(docs.where(~is_held_out(F.col("doc_id"))))
    found = predict(docs, model, docs.columns)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)).select("row.*")
