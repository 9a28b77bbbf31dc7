"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns the unit vectors by a pseudo-rotation (sign flips and fast
Hadamard transforms, three times) and files every vector under the signed axis
nearest to it. Queries look under several axes of each table; all vectors found
there are ranked by their exact inner product. A query that finds too few is
compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.tables import arrow_stage, distributed
from quotelake.session import cut_lineage, ship_package

# A query meets about TABLES * PROBES / (2 * AXES) of all rows, 62 %; vectors of fewer dimensions have fewer axes.
TABLES = 16
PROBES = 5
AXES = 64
BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """The normalised Hadamard transform of each row; the width is a power of two."""
    width, half = x.shape[1], 1
    while half < width:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
        half *= 2
    return x / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, table: int, probes: int, axes: int) -> np.ndarray:
    """For each vector the ``probes`` nearest of the first ``axes`` signed axes of one table, nearest first."""
    width = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    x = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    signs = np.random.default_rng([11, table]).choice([-1.0, 1.0], (3, width))
    for flip in signs:
        x = hadamard(x * flip)
    x = x[:, :axes]
    order = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :probes]
    return order * 2 + (np.take_along_axis(x, order, axis=1) > 0)


def usable_vectors(df: DataFrame, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` as doubles, without vectors that are null, empty, zero or hold null, NaN or infinity."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (df.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(finite)
            .where(F.exists("vector", lambda x: x != 0)))


def filed(vectors: DataFrame, tables: int, probes: int, axes: int) -> DataFrame:
    """One row for each vector, table and probed axis: ``bucket``, ``vec_id`` and ``vector``."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            lengths = lists.value_lengths().to_numpy()
            for width in np.unique(lengths):
                rows = np.flatnonzero(lengths == width)
                part = batch.take(pa.array(rows))
                x = part.column("vector").flatten().to_numpy().reshape(len(rows), width)
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                for table in range(tables):
                    for axis in nearest_axes(x, table, probes, axes).T:
                        bucket = (width.astype(np.int64) * tables + table) * 2 * axes + axis
                        yield pa.record_batch([pa.array(bucket), *part.columns], ["bucket", *part.schema.names])

    return arrow_stage(vectors, file, "bucket long, vec_id long, vector array<double>")


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> tuple:
    """Query, row and exact score of each query's ``k`` best rows other than itself, and of all that tie with them."""
    rough = queries @ rows.T
    rough[query_ids[:, None] == row_ids[None]] = -np.inf
    repeated = len(row_ids) - len(np.unique(row_ids))
    last = max(rough.shape[1] - k - repeated, 0)
    least = np.partition(rough, last, axis=1)[:, last]
    slack = 1e-12 * np.abs(queries).max(axis=1) * np.abs(rows).max() * rows.shape[1]
    q, r = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
    score = np.zeros(len(q))
    for axis in range(rows.shape[1]):  # the same order of additions for every pair, so that equal vectors tie
        score += queries[q, axis] * rows[r, axis]
    order = np.lexsort((row_ids[r], -score, q))
    if repeated:
        order = order[np.sort(np.unique(np.stack([q[order], row_ids[r[order]]]), axis=1, return_index=True)[1])]
    q, r, score = q[order], r[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return query_ids[q[rank < k]], row_ids[r[rank < k]], score[rank < k]


def best_matches(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows for each query among those that share a ``bucket`` with it.

    Buckets are few: tables x signed axes for each vector length. Full ones are
    dealt out as a grid of blocks.
    """
    ship_package(rows.sparkSession)
    sizes = distributed(rows, {
        name: {b: -(-n // most) for b, n in frame.groupBy("bucket").count().toPandas().itertuples(index=False) if n > most}
        for name, frame, most in (("rows", rows, BLOCK_ROWS), ("queries", queries, BLOCK_QUERIES))})

    def deal(own: str, other: str):
        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bucket, ids = batch.column("bucket").to_numpy(), batch.column("vec_id").to_numpy()
                mine = np.array([sizes.value[own].get(b, 1) for b in bucket.tolist()], np.int64)
                copies = np.array([sizes.value[other].get(b, 1) for b in bucket.tolist()], np.int64)
                at = np.repeat(np.arange(len(ids)), copies)
                across = np.arange(len(at)) - np.repeat(np.cumsum(copies) - copies, copies)
                down = (ids // 20 % mine)[at]
                part = batch.take(pa.array(at))
                yield pa.record_batch([*part.columns, pa.array(down), pa.array(across)], [*part.schema.names, own, other])
        return blocks

    schema = "bucket long, vec_id long, vector array<double>, {} long, {} long"
    keys = ["bucket", "rows", "queries"]
    left = arrow_stage(queries, deal("queries", "rows"), schema.format("queries", "rows")).groupBy(*keys)
    right = arrow_stage(rows, deal("rows", "queries"), schema.format("rows", "queries")).groupBy(*keys)

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not (queries.num_rows and rows.num_rows):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        matrix = [t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (queries, rows)]
        found = nearest(matrix[0], queries["vec_id"].to_numpy(), matrix[1], rows["vec_id"].to_numpy(), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    found = left.cogroup(right).applyInArrow(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(df: DataFrame, is_query: Column, k: int = 20, vector: str = "embedding", tables: int = TABLES,
                       probes: int = PROBES, axes: int = AXES) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query row.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties by
    smaller ``vec_id``. Unusable vectors take no part, and vectors of different
    lengths never meet. Rows with equal ids count as one, with the best of their
    scores, and are no neighbours of each other. All rows are indexed. Only a
    query with fewer than ``k`` possible neighbours gets fewer.
    """
    vectors = usable_vectors(df, vector)
    queries = vectors.where(is_query)
    found = cut_lineage(best_matches(filed(queries, tables, probes, axes), filed(vectors, tables, 1, axes), k), "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = cut_lineage(queries.join(full, "vec_id", "left_anti"), "short-queries")
    if short.isEmpty():
        return found
    together = [frame.select(F.size("vector").cast("long").alias("bucket"), "vec_id", "vector") for frame in (short, vectors)]
    return found.join(full.select(F.col("vec_id").alias("query_id")), "query_id", "left_semi").union(
        best_matches(*together, k).select(found.columns))
