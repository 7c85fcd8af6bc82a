"""Exact search for the vectors with the largest inner products.

Vectors are summed up at several resolutions: mean and deviation of each of a
few long segments, then of more and shorter ones. For two vectors these bound
their distance from below, and so their inner product from above. Most
candidates drop out at the coarse bounds; what survives is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import save

SEGMENTS = (4, 16)


def scaled(vector: Column, factor: int = 256) -> Column:
    """floor(factor * x) of every component as longs; null unless all are finite and there are any."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose inner products are upper bounds of those of ``vectors``."""
    starts = np.unique(np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]), endpoint=False).astype(int))
    lengths = np.diff([*starts, vectors.shape[1]])
    x = vectors.astype(np.float64)
    mean = np.add.reduceat(x, starts, axis=1) / lengths
    deviation = np.sqrt(np.maximum(np.add.reduceat(x**2, starts, axis=1) / lengths - mean**2, 0))
    return np.concatenate([mean, deviation], axis=1) * np.sqrt(np.tile(lengths, 2))


def search_tile(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query, id, score) of each query's ``k`` best among ``rows``, ties to the smaller id."""
    levels = [(summaries(rows, n), summaries(queries, n)) for n in SEGMENTS]
    for at, (query_id, query) in enumerate(zip(query_ids, queries)):
        left = np.flatnonzero(ids != query_id)
        for of_rows, of_queries in levels:
            if len(left) > k:
                bound = of_rows[left] @ of_queries[at]
                likely = left[np.argpartition(-bound, k - 1)[:k]]
                least = (rows[likely] @ query).min()
                left = left[bound >= least - 1e-9 * (np.abs(bound) + abs(least) + 1)]
        scores = rows[left] @ query
        for i in np.lexsort((ids[left], -scores))[:k]:
            yield int(query_id), int(ids[left[i]]), int(scores[i])


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with the largest inner product, per query.

    Both tables have ``vec_id`` and ``vector`` (longs). A query meets every
    vector of its length but those with its own id; ties go to the smaller
    ``vec_id``. Null vectors take no part. Rows
    that repeat an id are candidates each; as a query, the id stands for the
    smallest of its vectors. Queries and vectors meet in blocks
    of about ``block_rows``, so a task holds no more than two blocks.
    """
    vectors = save(vectors.where("vector is not null").select("vec_id", "vector"), "vectors")
    queries = save(queries.where("vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    blocks, query_blocks = (max(1, -(-t.count() // block_rows)) for t in (vectors, queries))

    def dealt(table: DataFrame, own: str, number: int, other: str, others: int) -> DataFrame:
        return table.select(
            F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(number)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other), "vec_id", "vector",
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, query_ids = (t["vec_id"].to_numpy() for t in (left, right))
        found = []
        if len(ids) and len(query_ids):
            rows, asked = (np.stack([x.values.to_numpy() for x in t["vector"]]) for t in (left, right))
            found = list(search_tile(ids, rows, query_ids, asked, k))
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else ((), (), ()))], names=["query_id", "vec_id", "score"])

    tile = ["length", "block", "query_block"]
    pairs = dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy(*tile).cogroup(dealt(queries, "query_block", query_blocks, "block", blocks).select(*tile, "vec_id", "vector").groupBy(*tile))
    best = pairs.applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
