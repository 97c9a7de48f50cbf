"""Search a query set among all vectors of a table, block against block."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from hourbook.llm.storage import stored

ROWS_PER_BLOCK = 16384
QUERIES_PER_BLOCK = 512
HIT = "query_id bigint, vec_id bigint, score double"


def finite_vectors(table: DataFrame, *also: str) -> DataFrame:
    """vec_id, embedding (doubles) and columns in `also` of rows that have all, without null, infinite or undefined components.

    Where a vec_id is repeated, its smallest vector stands for it.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.dropna(subset=list(also)).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), *also)
    rows = rows.where("vec_id is not null and size(embedding) > 0").where(sound)
    return rows.groupBy("vec_id").agg(F.min(F.struct("embedding", *also)).alias("row")).select("vec_id", "row.*")


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block in which all vectors have one length, in the order of their ids."""
    ids = table["vec_id"].to_numpy()
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids)
    return ids[order], flat.reshape(len(ids), -1)[order]


def hits(queries: np.ndarray, numbers: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.Table:
    return pa.table({"query_id": queries[numbers].astype(np.int64), "vec_id": ids.astype(np.int64), "score": scores.astype(float)})


def search_in_blocks(
    vectors: DataFrame, query_every: int, limit: int, descending: bool, search: Callable[[pa.Table, pa.Table], pa.Table]
) -> DataFrame:
    """Run `search(queries, rows)` on each block of queries and rows and keep every query's `limit` best hits.

    Queries are the rows whose vec_id is divisible by `query_every`.  Vectors
    meet only those of their own length.  Ties go to the smaller vec_id.
    """
    vectors = stored(vectors.withColumn("dims", F.size("embedding")), "vectors")
    queries = vectors.where(F.col("vec_id") % query_every == 0)
    row_blocks = max(1, math.ceil(vectors.count() / ROWS_PER_BLOCK))
    query_blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))

    def numbered(own: int) -> F.Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(own))

    def each(other: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other - 1).cast("bigint")))

    keys = ["dims", "query_block", "row_block"]
    rows = vectors.withColumn("row_block", numbered(row_blocks)).withColumn("query_block", each(query_blocks))
    queries = queries.withColumn("query_block", numbered(query_blocks)).withColumn("row_block", each(row_blocks))

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return hits(*[np.zeros(0, np.int64)] * 4)
        return search(asked, held)

    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(run, HIT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score") if descending else F.asc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    return ranked.select("query_id", "rank", "vec_id", "score")
