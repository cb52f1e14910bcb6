"""Ready-to-run jobs: each applies one operator to a whole table of a folder.

Texts, spans and files are the operators' own results; the jobs report digests of them, which are
small enough to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.llm.batches import read_table
from regflow.llm.chat_windows import format_conversations, read_targets, read_turns
from regflow.llm.collocations import collocations
from regflow.llm.decontamination import contaminated, find_benchmark_text
from regflow.llm.fill_in_middle import fill_in_middle, restored_text
from regflow.llm.hash_tree import even_tree, shard_documents, with_new_shard
from regflow.llm.language_id import is_held_out, predict, train
from regflow.llm.near_duplicates import near_duplicate_groups
from regflow.llm.page_text import extract_main_text
from regflow.llm.repeated_text import without_repeated_text
from regflow.llm.secret_scan import PATTERN_KINDS, scan_secrets
from regflow.llm.source_mixing import mix_sources
from regflow.llm.topk_search import top_k
from regflow.llm.warc_bundles import BUNDLE_SCHEMA, read_bundles, write_bundles
from regflow.workspace import run_dir

SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
# The date that archived records carry; a fixed one lets reruns write the same archives.
ARCHIVE_DATE = "2024-01-01T00:00:00Z"


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if one more were added."""
    tree = even_tree(SHARDS)
    placed = shard_documents(read_table(spark, sf_dir, "documents"), tree, with_new_shard(tree))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard", "region", "rack"
    )


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    mixed = mix_sources(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select(
        "doc_id",
        F.col("words").alias("size"),
        "source_size",
        "target",
        (F.col("copies") * F.col("words")).alias("taken"),
        "source",
        "copies",
        F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("occurrence"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much benchmark text every document holds, from which items, and whether it is too much."""
    found = find_benchmark_text(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), ["doc_id"]
    )
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    model = train(docs.where(~is_held_out(F.col("doc_id"))))
    return predict(docs, model, ["doc_id"]).select(
        "row.doc_id", is_held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts of the pattern kinds and all spans."""
    found = scan_secrets(read_table(spark, sf_dir, "documents"), ["doc_id"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select("row.doc_id", *counts, F.sha2(joined(of(*PATTERN_KINDS)), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth vector with all others."""
    vectors = read_table(spark, sf_dir, "embeddings")
    steps = F.transform("embedding", lambda x: F.floor(F.lit(64.0) * x.cast("double")))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    found = top_k(vectors.where(usable).select("vec_id", steps.alias("vector")), F.col("vec_id") % 20 == 0, k=20)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page and read the records back."""
    path = run_dir(spark, "warc-bundles")
    write_bundles(read_table(spark, sf_dir, "pages"), path, ARCHIVE_DATE)
    records = read_bundles(spark.read.schema(BUNDLE_SCHEMA).parquet(path))
    return records.select(
        F.col("page_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what their windows say when read back."""
    windows = format_conversations(turns).select(
        "conv_id",
        F.struct(
            "window",
            read_turns(F.col("text"), F.col("repeated")).alias("turns"),
            read_targets(F.col("text"), F.col("loss")).alias("loss"),
            F.length("text").cast("long").alias("chars"),
        ).alias("part"),
    )
    parts = windows.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    turn_list = F.flatten(F.transform("parts", lambda p: p["turns"]))
    talk = F.array_join(F.transform(turn_list, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform("parts", lambda p: p["loss"]), "")
    return parts.select(
        "conv_id",
        F.size(turn_list).cast("long").alias("n_turns"),
        F.sha2(talk, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["chars"]).alias("formatted_chars"),
        F.size("parts").alias("windows"),
    )


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest collocations of two or three words in each language."""
    found = collocations(read_table(spark, sf_dir, "documents"), max_words=3, min_count=10, absorbed_percent=50, top=2000)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def middle_filling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents, as digests of the outputs and the restored texts."""
    made = fill_in_middle(read_table(spark, sf_dir, "documents"), seed=42, changed_percent=50, suffix_first_percent=80)
    return made.select(
        "row.doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document once passages of 100 bytes that occur earlier are removed."""
    cleaned = without_repeated_text(read_table(spark, sf_dir, "documents"), length=100)
    return cleaned.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
