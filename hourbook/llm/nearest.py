"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors are centred, rotated so that the signs of their components lose little,
and kept as one bit per component.  Codes are cut into substrings.  If two codes
differ in at most r bits, some substring differs in at most r / substrings bits;
looking up all such substring values finds every code within the radius.  The
codes found are ranked by the distance of the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hourbook.llm.storage import read_table
from hourbook.llm.vectors import finite_vectors, hits, matrix, search_in_blocks
from hourbook.llm.words import gather_runs

NEIGHBOURS = 10
SAMPLE = 2000
ROUNDS = 30
COVERED = 0.97
# A query whose surroundings are sparse looks further, until it has this many rows to rank for each one asked for.
LEAST_RANKED = 10
BITS = 8
# Short vectors are rotated in several ways, until their codes are this long.
LEAST_BITS = 64
WITHIN = [np.flatnonzero(np.bitwise_count(np.arange(256)) <= flips) for flips in range(BITS + 1)]


@dataclass
class Coder:
    """Centre and rotation of the codes, and the radius that holds most close neighbours."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def fit_coder(sample: np.ndarray, neighbours: int) -> Coder:
    """Learn the rotations, and a radius that holds the share COVERED of the sample's neighbour pairs."""
    centre = sample.mean(axis=0)
    moved = sample - centre
    axes = np.linalg.svd(moved, full_matrices=False)[2].T if len(sample) >= sample.shape[1] else np.eye(sample.shape[1])
    draw, turns = np.random.default_rng(0), []
    for _ in range(-(-LEAST_BITS // axes.shape[1])):
        turn = np.linalg.qr(draw.normal(size=(axes.shape[1], axes.shape[1])))[0]
        for _ in range(ROUNDS):
            left, _, right = np.linalg.svd(np.sign(moved @ axes @ turn).T @ (moved @ axes))
            turn = (left @ right).T
        turns.append(axes @ turn)
    coder = Coder(centre, np.hstack(turns), 0)
    codes = coder.codes(sample)
    asked = np.arange(min(len(sample), 200))
    distance = (moved**2).sum(1)[None] - 2 * moved[asked] @ moved.T
    distance[asked, asked] = np.inf
    near = np.argsort(distance, axis=1)[:, : min(neighbours, len(sample) - 1)]
    bits = np.bitwise_count(codes[asked][:, None] ^ codes[near]).sum(-1)
    coder.radius = int(np.quantile(bits, COVERED, method="higher")) if bits.size else 0
    return coder


class SubstringIndex:
    """For each substring of the codes, the rows that have each of its values."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(codes.T, self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from `code` in at most `radius` bits."""
        seen = np.zeros(len(self.codes), bool)
        for value, order, starts in zip(code, self.order, self.starts):
            near = WITHIN[min(radius // len(code), BITS)] ^ value
            seen[order[gather_runs(starts[near], starts[near + 1] - starts[near])]] = True
        rows = np.flatnonzero(seen)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1) <= radius]


def search_block(asked: pa.Table, held: pa.Table, coder: Coder, limit: int) -> pa.Table:
    queries, points = matrix(asked)
    ids, rows = matrix(held)
    index, codes = SubstringIndex(coder.codes(rows)), coder.codes(points)
    numbers, found, scores = [], [], []
    for number, (query, point, code) in enumerate(zip(queries, points, codes)):
        radius = coder.radius
        near = index.within(code, radius)
        while len(near) <= LEAST_RANKED * limit and radius < BITS * len(code):
            radius += len(code)
            near = index.within(code, radius)
        near = near[ids[near] != query]
        distance = np.sqrt(((rows[near] - point) ** 2).sum(1))
        best = np.lexsort((ids[near], distance))[:limit]
        numbers.append(np.full(len(best), number))
        found.append(ids[near][best])
        scores.append(distance[best])
    return hits(queries, np.concatenate(numbers), np.concatenate(found), np.concatenate(scores))


def nearest_vectors(table: DataFrame, query_every: int = 100, limit: int = NEIGHBOURS, sample: int = SAMPLE) -> DataFrame:
    """The nearest vectors to each query by Euclidean distance: query_id, rank, vec_id, score.

    Queries are the vectors whose vec_id is divisible by `query_every`; a vector
    is no neighbour of itself.  The codes are fitted on up to `sample` vectors
    and index all of them.  Where the radius holds few rows, it grows, so a query
    always gets `limit` neighbours if there are as many.  Null and zero vectors
    and those with null or non-finite components take no part.  Equal distances
    go to the smaller vec_id.  An empty table gives no rows.
    """
    vectors = finite_vectors(table).where(F.exists("embedding", lambda x: x != 0))
    coders: dict[int, Coder] = {}
    drawn = vectors.orderBy(F.xxhash64("vec_id")).limit(sample).collect()
    for dims in {len(r["embedding"]) for r in drawn}:
        coders[dims] = fit_coder(np.array([r["embedding"] for r in drawn if len(r["embedding"]) == dims]), limit)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        dims = asked["dims"][0].as_py()
        coder = coders.get(dims) or Coder(np.zeros(dims), np.eye(dims), dims)
        return search_block(asked, held, coder, limit)

    return search_in_blocks(vectors, query_every, limit, False, search)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    return nearest_vectors(read_table(spark, root, "embeddings"))
