"""Exact nearest neighbours by inner product, every query against every row.

Queries and candidates are dealt into blocks of bounded size and each pair of
blocks is scored in one task.  Inside a pair, the candidates' non-zero weights
form one postings list per dimension.  A batch of query rows walks its
dimensions one at a time and scatters weight products into a dense score
array; a partition selection then keeps each query's best rows, and the best
rows of all blocks are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BATCH = 64  # query rows that share one dense score array


def integer_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int = 64) -> DataFrame:
    """(id, weights): each component x becomes ``floor(scale * x)``.

    Rows whose id or vector is null, or whose vector holds a null or
    non-finite component, are left out.  Of several rows with one id the
    smallest vector counts.
    """
    v = F.col(vector_col)
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        df.where(F.col(id_col).isNotNull() & v.isNotNull() & ~odd)
        .select(F.col(id_col).cast("long").alias("id"),
                F.transform(v, lambda x: F.floor(x.cast("double") * scale)).alias("weights"))
        .groupBy("id").agg(F.min("weights").alias("weights"))
    )


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20, query_block: int = 2048,
          candidate_block: int = 16384) -> DataFrame:
    """Each query's ``k`` highest-scoring candidates: (query_id, rank, vec_id, score).

    Both inputs come from ``integer_vectors``.  A query never finds its own
    id; equal scores rank the smaller id first; with fewer than ``k``
    candidates all are returned, and none for an empty table.  Vectors of
    unequal length count as padded with zeros.
    """
    q_blocks = max(1, math.ceil(queries.count() / query_block))
    c_blocks = max(1, math.ceil(candidates.count() / candidate_block))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    left = dealt(queries, "q", q_blocks, "c", c_blocks).groupBy("q", "c")
    right = dealt(candidates, "c", c_blocks, "q", q_blocks).groupBy("q", "c")
    best = left.cogroup(right).applyInArrow(
        lambda a, b: _best_of_block(a, b, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _sparse(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids in ascending order and the non-zero weights as (row, dimension, weight)."""
    table = table.sort_by("id").combine_chunks()
    weights = table["weights"].combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.int64()))
    lengths = np.asarray(weights.value_lengths(), dtype=np.int64)
    values = np.asarray(weights.flatten(), dtype=np.int64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    dims = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keep = values != 0
    return np.asarray(table["id"], dtype=np.int64), rows[keep], dims[keep], values[keep]


def _best_of_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    q_ids, q_rows, q_dims, q_weights = _sparse(queries)
    c_ids, c_rows, c_dims, c_weights = _sparse(candidates)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(q_ids) and len(c_ids):
        n_dims = int(max(q_dims.max(initial=-1), c_dims.max(initial=-1))) + 1
        largest = float(np.abs(q_weights).max(initial=0)) * float(np.abs(c_weights).max(initial=0)) * n_dims
        kind = np.int32 if largest < 2**31 else np.int64
        by_dim = np.argsort(c_dims, kind="stable")
        ends = np.searchsorted(c_dims[by_dim], np.arange(n_dims + 1))
        c_rows, c_weights = c_rows[by_dim], c_weights[by_dim].astype(kind)
        dense = np.zeros((len(q_ids), n_dims), kind)
        dense[q_rows, q_dims] = q_weights
        for start in range(0, len(q_ids), BATCH):
            batch, ids = dense[start:start + BATCH], q_ids[start:start + BATCH]
            scores = np.zeros((len(c_ids), len(batch)), kind)
            for d in np.flatnonzero(batch.any(axis=0)):
                posted = slice(ends[d], ends[d + 1])
                scores[c_rows[posted]] += c_weights[posted, None] * batch[None, :, d]
            found.extend(_select(scores[:, j], c_ids, ids[j], k) for j in range(len(batch)))
    columns = [np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), (), ()))]
    return pa.table({name: pa.array(x, pa.int64()) for name, x in zip(("query_id", "vec_id", "score"), columns)})


def _select(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of one score column; ``ids`` ascend, so a stable sort settles ties."""
    others = np.flatnonzero(ids != own)
    scores = scores[others].astype(np.int64)
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= least)
        others, scores = others[kept], scores[kept]
    best = np.argsort(-scores, kind="stable")[:k]
    return np.full(len(best), own), ids[others[best]], scores[best]
