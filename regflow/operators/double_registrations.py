"""Companies that were probably registered twice: nearly the same name at nearly the same address.

Names and addresses are compared as sets of words. Two sets that share at least 3/5 of their words must
share one of the first few words of each, when words are put in one fixed order, rarest first; and among
one more word they must share two. So only companies that share two such words of the name and one of the
address meet. Frequent words come last in that order and bring companies together only when they
have nothing rarer.

Companies that meet are first compared by word marks: 64 bits for each set, of which every word flips
one. Marks never differ in more bits than the sets differ in words, so most pairs are ruled out without
moving or reading a word. The words of the others are compared.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from regflow.operators.reviews import latest_records
from regflow.schemas import BRASIL_API
from regflow.workspace import staged

ADDRESS_FIELDS = ("logradouro", "numero", "bairro", "municipio", "uf")
COMMON = 1000  # a word is common when more than one company in this many has it


@F.pandas_udf(StringType())
def without_accents(texts: pd.Series) -> pd.Series:
    """Decomposed text without its nonspacing marks."""

    def plain(text: str | None) -> str | None:
        if text is None or text.isascii():
            return text
        return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")

    return texts.map(plain)


def words(text: Column) -> Column:
    """The distinct words of a text: runs of letters and digits, whatever their case and accents."""
    return F.array_distinct(F.regexp_extract_all(F.upper(without_accents(text)), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))


def _common_words(companies: DataFrame, field: str) -> DataFrame:
    """One row with the common words of a field, the most frequent last.

    Their number is at most ``COMMON`` times that of an average company's words, however many companies there are.
    """
    counts = companies.select(F.explode(field).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    common = counts.where(F.col("n") * COMMON > companies.count())
    return common.agg(F.array_sort(F.collect_list(F.struct("n", "word")))["word"].alias(f"common_{field}"))


def _rarest_first(field: str) -> Column:
    """The words of a field in one order for all companies: first those that are not common."""
    common = f"common_{field}"
    return F.concat(F.array_sort(F.array_except(field, common)), F.array_intersect(common, field)).alias(field)


def _combinations(words: Column, k: int) -> Column:
    """A hash for every choice of k words, which keep their order."""
    if k == 1:
        return F.transform(words, lambda word: F.xxhash64(word))

    def with_later(word: Column, i: Column) -> Column:
        later = F.slice(words, i + 2, F.size(words))
        return F.transform(_combinations(later, k - 1), lambda rest: F.xxhash64(word, rest))

    return F.flatten(F.transform(words, with_later))


def _first_shared(field: str, k: int, least: Column) -> Column:
    """Choices of k words, of which two sets have one in common if they share at least ``least`` words of each, and k."""
    return _combinations(F.slice(field, 1, (F.size(field) + k - least).cast("int")), k)


def _marks(field: str) -> Column:
    def flip(marks: Column, word: Column) -> Column:
        return marks.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(word), F.lit(64)).cast("int")))

    return F.aggregate(field, F.lit(0).cast("long"), flip)


def _candidates(ordered: DataFrame) -> DataFrame:
    """Pairs (cnpj_a, cnpj_b) that hold all double registrations and few others.

    The company with more words in its name looks for the other. Sets that share 3/5 of their words
    share 3/5 of the larger and 3/4 of the smaller, so the one looked for needs fewer keys.
    """

    def three_of(parts: int, field: str) -> Column:
        return F.ceil(F.size(field) * 3 / parts)

    def name_keys(least: Column) -> Column:
        # A name of one word is only like itself; all others have two words in common.
        return F.when(F.size("name") == 1, _combinations(F.col("name"), 1)).otherwise(_first_shared("name", 2, least))

    marked = ordered.select(
        "cnpj", name_keys(three_of(5, "name")).alias("looks_for"), name_keys(three_of(4, "name")).alias("found_by"),
        _first_shared("address", 1, three_of(5, "address")).alias("places"),
        *[column for f in ("name", "address") for column in (_marks(f).alias(f"{f}_marks"), F.size(f).alias(f"{f}_words"))],
    )
    marked = staged(marked, "company-marks")

    def keyed(names: str) -> DataFrame:
        rows = marked.withColumn("name_key", F.explode(names)).withColumn("place", F.explode("places"))
        return rows.select(
            F.xxhash64("name_key", "place").alias("key"), "cnpj", "name_marks", "name_words", "address_marks", "address_words"
        )

    a, b = keyed("looks_for").alias("a"), keyed("found_by").alias("b")

    def may_be_alike(field: str) -> Column:
        # Sets share 3/5 of their words when at most a quarter of their sizes' sum is in only one of them.
        apart = F.bit_count(F.col(f"a.{field}_marks").bitwiseXOR(F.col(f"b.{field}_marks")))
        return apart * 4 <= F.col(f"a.{field}_words") + F.col(f"b.{field}_words")

    more, equal = F.col("a.name_words") > F.col("b.name_words"), F.col("a.name_words") == F.col("b.name_words")
    met = a.join(
        b,
        (F.col("a.key") == F.col("b.key")) & may_be_alike("address") & may_be_alike("name")
        & (more | (equal & (F.col("a.cnpj") < F.col("b.cnpj")))),
    )
    return met.select(F.least("a.cnpj", "b.cnpj").alias("cnpj_a"), F.greatest("a.cnpj", "b.cnpj").alias("cnpj_b")).distinct()


def double_registrations(responses: DataFrame) -> DataFrame:
    """Pairs of companies whose names and addresses each share at least 3/5 of their words."""
    records = latest_records(responses, BRASIL_API)
    companies = staged(
        records.select(
            F.col("requested").alias("cnpj"),
            words(F.coalesce("razao_social", F.lit(""))).alias("name"),
            words(F.concat_ws(" ", *ADDRESS_FIELDS)).alias("address"),
        ),
        "company-words",
    )
    common = _common_words(companies, "name").crossJoin(_common_words(companies, "address"))
    ordered = companies.crossJoin(F.broadcast(common)).select("cnpj", _rarest_first("name"), _rarest_first("address"))
    candidates = staged(_candidates(ordered), "company-pairs")

    def shared(field: str) -> Column:
        return F.size(F.array_intersect(f"a.{field}", f"b.{field}"))

    def in_either(field: str) -> Column:
        return F.size(f"a.{field}") + F.size(f"b.{field}") - shared(field)

    def alike(field: str) -> Column:
        return shared(field) * 5 >= in_either(field) * 3

    pairs = candidates.join(companies.alias("a"), F.col("cnpj_a") == F.col("a.cnpj")).join(
        companies.alias("b"), F.col("cnpj_b") == F.col("b.cnpj")
    )
    return pairs.where(alike("name") & alike("address")).select(
        "cnpj_a",
        "cnpj_b",
        (shared("name") / in_either("name")).alias("name_similarity"),
        (shared("address") / in_either("address")).alias("address_similarity"),
    )
