"""Exact search for the vectors with the highest inner products, without random access.

Every dimension is a list of candidates sorted by their component. A query reads each list from the
end where its own component makes the largest contributions, all lists to the same depth. For a
component it has not read, the last one read and the list's far end give the largest and the smallest
contribution still possible, so every candidate has an upper and a lower bound on its score. The k-th best
lower bound of a query is its threshold: candidates whose upper bound falls under it are outsiders. Lists are
read on, step by step, until no outsider can qualify, and only the scores of those still in are
resolved, so the result is exact. Candidates come in parts, and later parts start with the threshold of
the earlier ones.

Queries and candidates are cut into blocks of limited size and every pair of blocks is one task's
work. A vector that is null, or holds a null or non-finite component, takes no part; missing
trailing components count as zero. Candidates that share the query's id are its own rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 16384
LIST_ROWS = 2048
DEPTHS = (0.3, 0.6, 0.8)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    values = column.combine_chunks()
    lengths = np.asarray(values.value_lengths())
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values.flatten().to_numpy(zero_copy_only=False)
    return matrix


def contenders(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, threshold: np.ndarray, k: int) -> np.ndarray:
    """Which candidates may still be among each query's k best once the lists have been read deep enough.

    ``own`` marks pairs that don't count; ``threshold`` holds the k-th best score known from elsewhere.
    """
    positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
    ordered = np.sort(vectors, axis=0)
    lowest, highest = ordered[0], ordered[-1]
    # Sums in another order may differ in their last bits.
    slack = 1e-9 * (np.abs(queries) @ np.maximum(np.abs(lowest), np.abs(highest)))
    still = ~own
    for share in DEPTHS:
        depth = max(1, int(len(vectors) * share))
        top, bottom = ordered[-depth], ordered[depth - 1]
        read_down, read_up = vectors >= top, vectors <= bottom
        upper = positive @ np.where(read_down, vectors, top).T + negative @ np.where(read_up, vectors, bottom).T
        lower = positive @ np.where(read_down, vectors, lowest).T + negative @ np.where(read_up, vectors, highest).T
        if len(vectors) >= k:
            lower[own] = -np.inf
            kth = np.partition(lower, len(vectors) - k, axis=1)[:, len(vectors) - k]
            threshold = np.maximum(threshold, kth - slack)
        still &= upper >= (threshold - slack)[:, None]
        if still.sum() <= k * len(queries):
            break
    return still


def best_scores(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (query number, candidate number, score) holding each query's k best, ties to smaller ids."""
    threshold = np.full(len(queries), -np.inf)
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    for low in range(0, len(vectors), LIST_ROWS):
        block = vectors[low : low + LIST_ROWS]
        q, c = np.nonzero(contenders(queries, block, query_ids[:, None] == ids[low : low + LIST_ROWS], threshold, k))
        parts = [
            np.einsum("ij,ij->i", queries[q[i : i + 65536]], block[c[i : i + 65536]]) for i in range(0, len(q), 65536)
        ]
        score = np.concatenate(parts) if parts else np.zeros(0)
        good = score >= threshold[q]
        q, c, score = (np.concatenate([a, b]) for a, b in zip(best, (q[good], low + c[good], score[good])))
        order = np.lexsort((ids[c], -score, q))
        q, c, score = q[order], c[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        first = rank < k
        last = rank == k - 1
        threshold[q[last]] = score[last]
        best = q[first], c[first], score[first]
    return best


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k highest inner products of every query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and ``vector``, an array of numbers. Repeated query rows are one query.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf)))
    rows = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"), is_query.alias("is_query"))
    rows = rows.where(F.col("vector").isNotNull()).where(usable)
    total, asked, width = rows.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("vector"))).first()
    blocks, query_blocks = max(1, math.ceil(total / CANDIDATE_BLOCK)), max(1, math.ceil(asked / QUERY_BLOCK))
    width = width or 0

    def part(count: int, salt: str) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector", F.lit(salt)), F.lit(count))

    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (query_blocks, blocks)]
    candidates = rows.select("vec_id", "vector", part(blocks, "candidate").alias("block"), every[0].alias("query_block"))
    queries = rows.where("is_query").dropDuplicates(["vec_id", "vector"])
    queries = queries.select("vec_id", "vector", part(query_blocks, "query").alias("query_block"), every[1].alias("block"))

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        empty = not asked.num_rows or not offered.num_rows
        ids = offered["vec_id"].to_pandas().fillna(np.iinfo(np.int64).max).to_numpy(np.int64)
        query_ids = asked["vec_id"].to_numpy().astype(np.int64)
        if empty:
            q, c, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        else:
            q, c, score = best_scores(query_ids, _matrix(asked["vector"], width), ids, _matrix(offered["vector"], width), k)
        return pa.table({"query_id": query_ids[q], "vec_id": offered["vec_id"].take(pa.array(c)), "score": score})

    keys = ("query_block", "block")
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
