"""Nearest neighbours by inner product, block by block.

Queries and candidates are dealt into blocks, and each tile multiplies one
block of each as 8-bit integers. The rounding of both sides bounds the error
of every product, so only candidates that may still be among the best are
computed again from the original vectors. Each query keeps its best in a
heap; the heaps of its tiles are merged at the end. The result is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwise.llm.near_vectors import _matrix, usable

# Components of the vectors in a block; the more dimensions, the fewer vectors.
QUERY_BLOCK, CANDIDATE_BLOCK = 1 << 18, 1 << 20
# Components of the pairs that are computed again at a time.
EXACT = 1 << 21
# Candidates multiplied at a time, and dimensions whose integer products a 32-bit float adds up exactly.
STRIP, EXACT_DIMENSIONS = 2048, 1024


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors with their scale, length and the length of what rounding took."""
    scale = np.abs(x).max(1) / 127
    q = np.rint(x / scale[:, None]).astype(np.int8)
    back = q * scale[:, None]
    return q, scale, np.linalg.norm(back, axis=1), np.linalg.norm(x - back, axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    parts = range(0, a.shape[1], EXACT_DIMENSIONS)
    return sum((a[:, i : i + EXACT_DIMENSIONS].astype(np.float32) @ b[:, i : i + EXACT_DIMENSIONS].astype(np.float32).T).astype(np.float64) for i in parts)


def best_of_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """For each query a heap of its ``k`` best (score, -id) among other ids."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    q, q_scale, q_norm, q_error = _rounded(queries)
    floor = np.full(len(q), -np.inf)
    for at in range(0, len(ids), STRIP):
        x, x_ids = vectors[at : at + STRIP], ids[at : at + STRIP]
        c, scale, norm, error = _rounded(x)
        near = _products(q, c) * q_scale[:, None] * scale
        bound = q_norm[:, None] * error + q_error[:, None] * (norm + error)
        bound += 1e-9 * (q_norm[:, None] * norm + 1e-300)
        own = query_ids[:, None] == x_ids
        low = np.where(own, -np.inf, near - bound)
        if len(x) > k:
            floor = np.maximum(floor, np.partition(low, len(x) - k, axis=1)[:, len(x) - k])
        i, j = np.nonzero((near + bound >= floor[:, None]) & ~own)
        step = max(1, EXACT // x.shape[1])
        scores = [(queries[i[a : a + step]] * x[j[a : a + step]]).sum(1) for a in range(0, len(i), step)]
        for n, score, other in zip(i.tolist(), np.concatenate([*scores, []]).tolist(), x_ids[j].tolist(), strict=True):
            if len(heaps[n]) < k:
                heapq.heappush(heaps[n], (score, -other))
            else:
                heapq.heappushpop(heaps[n], (score, -other))
        floor = np.maximum(floor, [h[0][0] if len(h) == k else -np.inf for h in heaps])
    return heaps


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row, itself excepted.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` in double
    precision, ties to the smaller id; fewer rows where there are fewer
    candidates. Vectors that are null, zero or hold null or non-finite
    components, and rows without an id, take no part. Repeated ids count once,
    with the smallest of their vectors. Only vectors of one dimension meet.
    Of equal candidates only those that can be among the nearest are compared.
    """
    found = (vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).groupBy("vec_id")
             .agg(F.min("embedding").alias("embedding")).withColumn("size", F.size("embedding")))
    asked = found.where(is_query)
    # A query's nearest hold at most k of equal vectors, those with the smallest ids, itself not counted.
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    found = found.withColumn("nth", F.row_number().over(alike)).where(F.col("nth") <= k + 1).drop("nth")
    blocks = [1 + (df.agg(F.sum("size")).first()[0] or 0) // most for df, most in ((asked, QUERY_BLOCK), (found, CANDIDATE_BLOCK))]
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("q", dealt(blocks[0])).withColumn("c", every(blocks[1])).groupBy("size", "q", "c")
    right = found.withColumn("c", dealt(blocks[1])).withColumn("q", every(blocks[0])).groupBy("size", "q", "c")

    def tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        rows = []
        if queries.num_rows and candidates.num_rows:
            ids = queries["vec_id"].to_numpy()
            heaps = best_of_tile(ids, _matrix(queries["embedding"]), candidates["vec_id"].to_numpy(), _matrix(candidates["embedding"]), k)
            rows = [(query, -other, score) for query, heap in zip(ids.tolist(), heaps, strict=True) for score, other in heap]
        columns = zip(*rows, strict=True) if rows else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["query_id", "vec_id", "score"])

    best = left.cogroup(right).applyInArrow(tile, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
