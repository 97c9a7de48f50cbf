"""Mine hard negatives with candidate lists that neighbouring anchors share.

Anchors are clustered by direction.  For each cluster, the candidates are put in
order once, by the highest score that any member could have with them: no member is
further from the cluster's centre than a known angle.  Each member walks the list
and stops when what follows provably cannot reach the scores that it already has.

Anchors meet all rows in blocks.  A first walk finds each anchor's positives, a
second one the negatives that are nearly as close.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from hourbook.llm.storage import stored
from hourbook.llm.vectors import ROWS_PER_BLOCK, finite_vectors

ANCHORS_PER_BLOCK = 1024
ANCHORS_PER_CLUSTER = 32
FIRST_STEP = 1024
# Directions that anchors are sorted by before they are dealt to blocks, drawn from them.
LEADERS = 256
POSITIVE = "anchor_id bigint, positive_id bigint, score bigint"
NEGATIVE = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"


def directions(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt((rows**2).sum(1))
    return rows / np.maximum(lengths, 1e-300)[:, None], lengths


def clusters(units: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Members and centre of groups of similar directions."""
    centres = units[::ANCHORS_PER_CLUSTER]
    for _ in range(3):
        nearest = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = directions(sums)[0]
    for number in np.unique(nearest):
        yield np.flatnonzero(nearest == number), centres[number]


def walk(asked: np.ndarray, held: np.ndarray, needed: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]):
    """Scores of each asked row with as many held rows as it needs: its number, their numbers, the scores.

    `needed(members, rows, scores)` gives the least score that could still change each member's result.
    """
    (asked_units, asked_lengths), (units, lengths) = directions(asked), directions(held)
    for members, centre in clusters(asked_units):
        width = np.arccos(np.clip(asked_units[members] @ centre, -1, 1)).max()
        angle = np.arccos(np.clip(units @ centre, -1, 1))
        bound = lengths * np.cos(np.maximum(angle - width, 0))
        order = np.argsort(-bound, kind="stable")
        bound = bound[order] + 1e-9 * lengths.max()
        scores, stop = np.zeros((len(members), 0)), min(FIRST_STEP, len(held))
        while len(members):
            more = order[scores.shape[1] : stop]
            scores = np.hstack((scores, asked[members] @ held[more].T))
            if stop == len(held):
                done = np.ones(len(members), bool)
            else:
                limit = asked_lengths[members] * (bound[stop] if bound[stop] > 0 else 0)
                done = limit < needed(members, order[:stop], scores)
            for k in np.flatnonzero(done):
                yield members[k], order[:stop], scores[k]
            members, scores, stop = members[~done], scores[~done], min(2 * stop, len(held))


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores; ties go to the smaller id."""
    some = np.arange(len(scores))
    if len(scores) > count:
        some = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
    return some[np.lexsort((ids[some], -scores[some]))[:count]]


def highest(scores: np.ndarray, count: int) -> np.ndarray:
    """The `count`-th highest score of each row, minus infinity if it has fewer."""
    if scores.shape[1] < count:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, scores.shape[1] - count, axis=1)[:, scores.shape[1] - count]


def columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table["vec_id"].to_numpy(), table["label"].to_numpy(), flat.reshape(table.num_rows, -1)


def as_table(rows: list[tuple], schema: str) -> pa.Table:
    names = [part.split()[0] for part in schema.split(", ")]
    values = np.array(rows, np.int64).reshape(-1, len(names))
    return pa.table({name: values[:, k] for k, name in enumerate(names)})


def positives_in_block(asked: pa.Table, held: pa.Table, count: int) -> pa.Table:
    anchors, own, points = columns(asked)
    ids, labels, rows = columns(held)

    def allowed(members, some):
        return (labels[some] == own[members][:, None]) & (ids[some] != anchors[members][:, None])

    def needed(members, some, scores):
        return highest(np.where(allowed(members, some), scores, -np.inf), count)

    out = []
    for member, some, scores in walk(points, rows, needed):
        right = np.flatnonzero(allowed(np.array([member]), some)[0])
        found = right[best(ids[some[right]], scores[right], count)]
        out += zip([anchors[member]] * len(found), ids[some[found]].tolist(), scores[found].tolist())
    return as_table(out, POSITIVE)


def negatives_in_block(asked: pa.Table, held: pa.Table, count: int, low: int, high: int) -> pa.Table:
    anchors, own, points = columns(asked)
    ids, labels, rows = columns(held)
    positives = [[(p["positive_id"], p["score"]) for p in some] for some in asked["positives"].to_pylist()]
    width = max(map(len, positives))
    limits = np.array([[s for _, s in some] + [np.nan] * (width - len(some)) for some in positives], float)

    def inside(scores, limit):
        return (100 * scores >= low * limit) & (100 * scores <= high * limit)

    def needed(members, some, scores):
        other = labels[some] != own[members][:, None]
        least = np.full(len(members), np.inf)
        for limit in limits[members].T:
            third = highest(np.where(other & inside(scores, limit[:, None]), scores, -np.inf), count)
            # Nothing lies within the limits of a negative score.
            wanted = np.where(limit >= 0, np.maximum(third, low * limit / 100), np.inf)
            least = np.minimum(least, wanted)
        return least

    out = []
    for member, some, scores in walk(points, rows, needed):
        other = labels[some] != own[member]
        for positive, limit in positives[member]:
            right = np.flatnonzero(other & inside(scores, limit))
            found = right[best(ids[some[right]], scores[right], count)]
            out += [(anchors[member], positive, limit, i, s) for i, s in zip(ids[some[found]].tolist(), scores[found].tolist())]
    return as_table(out, NEGATIVE)


def dealt_to_blocks(anchors: DataFrame) -> tuple[DataFrame, int]:
    """Number the anchors' blocks so that similar ones share a block; returns them and how many blocks there are."""
    drawn = anchors.orderBy(F.xxhash64("vec_id")).limit(LEADERS).collect()
    leaders = {dims: np.array([r["embedding"] for r in drawn if r["dims"] == dims]) for dims in {r["dims"] for r in drawn}}

    def nearest(embedding: pa.Array) -> pa.Array:
        rows = [np.array(x) for x in embedding.to_pylist()]
        return pa.array([int((leaders[len(x)] @ x).argmax()) if len(x) in leaders else 0 for x in rows], pa.int64())

    anchors = stored(anchors.withColumn("leader", F.arrow_udf(nearest, "bigint")("embedding")), "anchors")
    first, held, starts = 0, 0, []
    for row in sorted(anchors.groupBy("leader").count().collect()):
        if held and held + row["count"] > ANCHORS_PER_BLOCK:
            first, held = first + 1, 0
        parts = math.ceil(row["count"] / ANCHORS_PER_BLOCK)
        starts.append((row["leader"], first, parts))
        first, held = first + parts - 1, held + row["count"] if parts == 1 else ANCHORS_PER_BLOCK
    places = anchors.sparkSession.createDataFrame(starts, "leader bigint, first bigint, parts bigint")
    block = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    return anchors.join(F.broadcast(places), "leader").withColumn("block", block).drop("leader", "first", "parts"), first + 1


def in_blocks(anchors: DataFrame, blocks: int, rows: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run `search` on every block of anchors and every block of rows with vectors of the same length."""
    row_blocks = max(1, math.ceil(rows.count() / ROWS_PER_BLOCK))

    def each(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))

    keys = ["dims", "block", "row_block"]
    held = rows.withColumn("row_block", F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks))).withColumn("block", each(blocks))
    asked = anchors.withColumn("row_block", each(row_blocks))

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        return search(asked, held) if asked.num_rows and held.num_rows else as_table([], schema)

    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(run, schema)


def hard_negatives(
    table: DataFrame, anchor_every: int = 50, positives: int = 5, negatives: int = 3, scale: int = 256, low: int = 50, high: int = 95
) -> DataFrame:
    """For each anchor and positive, the closest rows of other labels that are not too close.

    Anchors are the rows whose vec_id is divisible by `anchor_every`; their
    positives are the `positives` rows of the same label with the highest inner
    products, where a component x counts as floor(scale * x).  Negatives score from
    `low` to `high` percent of the positive.  Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.  Ties go to the smaller vec_id,
    and vectors meet only those of their own length.  Rows without label or vector,
    or with null or non-finite components, take no part; an empty table gives no
    rows.  Scores are exact up to 2**46.
    """
    whole = F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))
    rows = finite_vectors(table, "label").select("vec_id", F.col("label").cast("bigint").alias("label"), whole.alias("embedding"))
    rows = stored(rows.withColumn("dims", F.size("embedding")), "vectors")
    anchors, blocks = dealt_to_blocks(rows.where(F.col("vec_id") % anchor_every == 0))

    def ranked(found: DataFrame, keys: list[str], hit: str, score: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), hit)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    near = in_blocks(anchors, blocks, rows, lambda asked, held: positives_in_block(asked, held, positives), POSITIVE)
    near = ranked(near, ["anchor_id"], "positive_id", "score", positives)
    lists = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    anchors = stored(anchors.join(lists, "vec_id"), "positives")
    found = in_blocks(anchors, blocks, rows, lambda asked, held: negatives_in_block(asked, held, negatives, low, high), NEGATIVE)
    found = ranked(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
