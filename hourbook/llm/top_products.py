"""Exact top-k search by inner product over an impact-ordered index.

Components are whole numbers, and the index keeps them in segments of falling
magnitude.  Segments are added to the scores one at a time, largest first.  What
the remaining segments can still add to a row is bounded by its norms.  A query
is finished when these bounds prove that all rows but a few cannot reach its
best k; those few are then scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hourbook.llm.storage import read_table
from hourbook.llm.vectors import finite_vectors, hits, matrix, search_in_blocks

LIMIT = 20
SCALE = 64
RESCORED = 512


def impact_segments(rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per segment, from the largest magnitudes down: its components and the norms of all that come after it."""
    size = np.frexp(np.abs(rows))[1]
    levels = np.unique(size[rows != 0])[::-1]
    out = []
    for level in levels if len(levels) else [0]:
        later = np.where(size < level, rows, 0)
        out.append((np.where(size == level, rows, 0), np.sqrt((later.astype(float) ** 2).sum(1))))
    return out


def search_block(asked: pa.Table, held: pa.Table, limit: int) -> pa.Table:
    queries, points = matrix(asked)
    ids, rows = matrix(held)
    exact = np.float32 if np.abs(points).max() * np.abs(rows).max() * rows.shape[1] < 2**23 else np.float64
    points, rows = points.astype(exact), rows.astype(exact)
    lengths = np.sqrt((points.astype(float) ** 2).sum(1))
    itself = np.searchsorted(ids, queries)
    itself[(itself == len(ids)) | (ids[np.minimum(itself, len(ids) - 1)] != queries)] = -1
    open_, scores = np.arange(len(queries)), np.zeros((len(queries), len(ids)), exact)
    scores[np.flatnonzero(itself >= 0), itself[itself >= 0]] = -np.inf
    kept = min(limit, len(ids))
    numbers, found, products = [], [], []
    segments = impact_segments(rows)
    for step, (segment, rest) in enumerate(segments, 1):
        scores += points[open_] @ segment.T
        slack = (lengths[open_][:, None] * rest[None]).astype(exact) * exact(1.0001)
        floor = np.partition(scores - slack, len(ids) - kept, axis=1)[:, len(ids) - kept]
        possible = scores + slack >= floor[:, None]
        done = (possible.sum(1) <= RESCORED) | (step == len(segments))
        for k in np.flatnonzero(done):
            number = open_[k]
            some = np.flatnonzero(possible[k] & (scores[k] > -np.inf))
            product = rows[some].astype(float) @ points[number].astype(float)
            best = np.lexsort((ids[some], -product))[:limit]
            numbers.append(np.full(len(best), number))
            found.append(ids[some][best])
            products.append(product[best])
        open_, scores = open_[~done], scores[~done]
        if not len(open_):
            break
    return hits(queries, np.concatenate(numbers), np.concatenate(found), np.concatenate(products))


def top_products(table: DataFrame, query_every: int = 20, limit: int = LIMIT, scale: int = SCALE) -> DataFrame:
    """The highest inner products of each query with other vectors: query_id, rank, vec_id, score.

    Components x count as floor(scale * x).  Queries are the vectors whose vec_id
    is divisible by `query_every`.  Null vectors and those with null or
    non-finite components take no part; equal scores go to the smaller vec_id;
    an empty table gives no rows.  Scores are exact up to 2**53.
    """
    whole = F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))
    vectors = finite_vectors(table).withColumn("embedding", whole)
    found = search_in_blocks(vectors, query_every, limit, True, lambda asked, held: search_block(asked, held, limit))
    return found.withColumn("score", F.col("score").cast("bigint"))


def top_embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """The twenty embeddings with the highest whole-number inner product with every twentieth one."""
    return top_products(read_table(spark, root, "embeddings"))
