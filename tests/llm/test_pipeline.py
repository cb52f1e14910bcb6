"""The corpus pipeline over odd documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import documents


def test_stages_drop_what_they_reject_and_keep_the_rest(spark, scratch):
    passage = " ".join(f"benchmark{i}" for i in range(20))
    texts = [" ".join(f"{w}{i}" for w in ("alpha", "beta", "gamma", "delta", "omega", "sigma")) for i in "abcdefghij"]
    rows = [(i, t, "en", "a") for i, t in enumerate(texts)]
    rows += [(50, texts[0], "en", "a"), (60, passage, "en", "a"), (70, None, None, None), (80, "123", "en", "a")]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    result = corpus_pipeline.run(spark, scratch)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "near_duplicates", "benchmark", "mix", "shards"]
    assert {r["doc_id"] for r in result.collect()} == set(range(10))
    assert {"region", "rack", "shard", "text", "lang", "source"} <= set(result.columns)
