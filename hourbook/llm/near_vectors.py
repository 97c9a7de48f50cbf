"""Groups of nearly equal vectors, found through small-world graphs.

Equal vectors form one class, which takes part once.  Classes are dealt to shards.
Each shard gets a graph, whose links join its close vectors into groups.
Every shard's vectors are then searched in the graphs of all later shards.
Where a search meets one member of a group, the vector is compared with all of them,
so even a large group needs only a narrow beam.  A sample is compared with the whole
shard as well; as long as the searches miss too many neighbours, the beam widens.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hourbook.llm.components import stars
from hourbook.llm.small_worlds import MOST_LINKS, PER_STEP, Graph, build_graph, descend
from hourbook.llm.storage import read_table, stored
from hourbook.llm.vectors import finite_vectors

SIMILARITY = 0.9
PER_SHARD = 32768
BEAM = 8
WIDEST_BEAM = 512
RECALL = 0.98
AUDITED = 1024
# Cosines in single precision are this close to those in double precision.
MARGIN = 1e-4
SHARD = "dims int, shard bigint, ids binary, copies binary, vectors binary, levels array<binary>, groups binary"
LINKS = "id bigint, root bigint, links bigint"


def unit(vectors: np.ndarray) -> np.ndarray:
    """Directions in single precision; large and small components don't overflow."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return (vectors / np.sqrt((vectors**2).sum(1, keepdims=True))).astype(np.float32)


def search(graph: Graph, points: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a point and a vector that its search meets, with a cosine of at least `least`."""
    found = [np.zeros((2, 0), np.int64)]
    for start in range(0, len(points), PER_STEP):
        numbers, scores = descend(graph, points[start : start + PER_STEP], beam)
        row, place = np.nonzero(scores >= least)
        found.append(np.vstack((row + start, numbers[row, place])).astype(np.int64))
    return tuple(np.hstack(found))


def sampled_neighbours(graph: Graph, points: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Up to AUDITED points with all their neighbours in the graph, found by comparing them with every vector."""
    some = np.unique(np.linspace(0, len(points) - 1, min(AUDITED, len(points))).astype(int))
    found = []
    for start in range(0, len(some), PER_STEP):
        row, number = np.nonzero(points[some[start : start + PER_STEP]] @ graph.units.T >= least)
        found.append(np.vstack((some[start + row], number)))
    return tuple(np.hstack(found))


def searched(graph: Graph, points: np.ndarray, groups: np.ndarray, least: float, recall: float) -> tuple[np.ndarray, np.ndarray]:
    """Search all points, with the narrowest beam that leads sampled ones to the share `recall` of their neighbours' groups."""
    a, b = sampled_neighbours(graph, points, least)
    wanted, beam = np.unique(a * len(groups) + groups[b]), BEAM
    asked = np.unique(a)
    while len(wanted) and beam < WIDEST_BEAM:
        a, b = search(graph, points[asked], least, beam)
        if np.isin(wanted, asked[a] * len(groups) + groups[b]).mean() >= recall:
            break
        beam *= 2
    return search(graph, points, least, beam)


def grouped(graph: Graph, least: float, recall: float) -> np.ndarray:
    """The groups that neighbours within a shard form, each named by its smallest number.

    Every vector is linked to the closest one that its search met when it was added.
    If these links join too few sampled neighbours, all vectors are searched again.
    """
    units, links = graph.units, graph.levels[-1]
    row, place = np.nonzero(links >= 0)
    a, b = row, links[row, place].astype(np.int64)
    near = np.einsum("kd,kd->k", units[a], units[b]) >= least
    groups = merge(np.arange(len(units)), a[near], b[near])
    a, b = sampled_neighbours(graph, units, least)
    apart = a != b
    if apart.any() and (groups[a] == groups[b])[apart].mean() < recall:
        a, b = search(graph, units, least, WIDEST_BEAM // 4)
        groups = merge(groups, a, b)
    return groups


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of a and b; `parent` leads every member to the smallest one of its group."""
    while True:
        while (parent[parent] != parent).any():
            parent = parent[parent]
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def pack_shard(dims: int, shard: int, table: pa.Table, least: float, recall: float) -> pa.Table:
    """One row with a shard's vectors in random order, its graph and the groups that hang together in it."""
    order = np.random.default_rng(shard).permutation(np.argsort(table["id"].to_numpy()))
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = flat.reshape(-1, dims)[order]
    graph = build_graph(unit(vectors))
    data = [table["id"].to_numpy()[order].tobytes(), table["copies"].to_numpy()[order].tobytes(), vectors.tobytes()]
    values = [dims, shard, *data, [links.tobytes() for links in graph.levels], grouped(graph, least, recall).tobytes()]
    kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 3, pa.list_(pa.binary()), pa.binary()]
    return pa.table([pa.array([v], k) for v, k in zip(values, kinds)], [c.split()[0] for c in SHARD.split(", ")])


def compare_shards(asked: pa.Table, held: pa.Table, similarity: float, recall: float) -> pa.Table:
    """For the vectors of both shards that have links between them: how many, and a member of their group."""

    def column(table: pa.Table, name: str, kind: type) -> np.ndarray:
        return np.frombuffer(table[name][0].as_py(), kind)

    dims, same = asked["dims"][0].as_py(), asked["shard"][0].as_py() == held["shard"][0].as_py()
    ids = [column(table, "ids", np.int64) for table in (asked, held)]
    copies = [column(table, "copies", np.int64) for table in (asked, held)]
    points, vectors = (column(table, "vectors", float).reshape(-1, dims) for table in (asked, held))
    groups = column(held, "groups", np.int64)
    if same:
        met = np.flatnonzero(np.bincount(groups, minlength=len(groups))[groups] > 1)
        hits = np.column_stack((groups[met], met))
    else:
        graph = Graph(unit(vectors), [np.frombuffer(level, np.int32).reshape(-1, MOST_LINKS) for level in held["levels"][0].as_py()])
        a, b = searched(graph, unit(points), groups, similarity - MARGIN, recall)
        hits = np.unique(np.column_stack((groups[b], a)), axis=0)
    hits = hits[np.argsort(hits[:, 0], kind="stable")]
    points, vectors = (x / np.abs(x).max(1, keepdims=True) for x in (points, vectors))
    points, vectors = (x / np.sqrt((x**2).sum(1, keepdims=True)) for x in (points, vectors))
    order = np.argsort(groups, kind="stable")
    first, last = (np.searchsorted(groups[order], hits[:, 0], side) for side in ("left", "right"))
    shift = 0 if same else len(points)
    parent, links = np.arange(shift + len(vectors)), np.zeros(shift + len(vectors), np.int64)
    cuts = np.flatnonzero(np.diff(hits[:, 0])) + 1
    for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(hits)]):
        for k in range(start, stop, PER_STEP):
            own, members = hits[k : min(k + PER_STEP, stop), 1], order[first[start] : last[start]]
            near = points[own] @ vectors[members].T >= similarity
            if same:
                near &= own[:, None] != members
            links[own] += near @ copies[1][members]
            if not same:
                links[members + shift] += copies[0][own] @ near
            i, j = np.nonzero(near)
            parent = merge(parent, own[i], members[j] + shift)
    every, linked = ids[1] if same else np.concatenate(ids), np.flatnonzero(links)
    return pa.table({"id": every[linked], "root": every[parent[linked]], "links": links[linked]})


def near_vectors(table: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Link vectors with a cosine of at least `similarity`: vec_id, n_links, component_id and kept.

    n_links counts the other vectors linked directly, component_id is the smallest
    vec_id that links lead to, and kept marks the vector with that vec_id.  No pair
    below `similarity` is linked; of those above, the share found is measured and at
    least about `recall`.  Vectors of different lengths, null and zero vectors and those
    with null or non-finite components have no links.  A repeated vec_id counts once,
    with its smallest vector; rows without one are left out.  Other columns are not read.
    """
    vectors = finite_vectors(table).where(F.exists("embedding", lambda x: x != 0))
    vectors = stored(vectors, "vectors")
    classes = vectors.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("dims", F.size("embedding")), "classes")
    count = max(1, math.ceil(classes.count() / PER_SHARD))
    dealt = classes.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(count)))

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        return pack_shard(key[0].as_py(), key[1].as_py(), rows, similarity - MARGIN, recall)

    shards = stored(dealt.groupBy("dims", "shard").applyInArrow(pack, SHARD), "shards")

    def each(first: F.Column, last: F.Column) -> F.Column:
        return F.explode(F.sequence(first.cast("bigint"), last.cast("bigint")))

    asked = shards.withColumns({"a": F.col("shard"), "b": each(F.col("shard"), F.lit(count - 1))})
    held = shards.withColumns({"b": F.col("shard"), "a": each(F.lit(0), F.col("shard"))})

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("id", "root", "links")})
        return compare_shards(asked, held, similarity, recall)

    keys = ["dims", "a", "b"]
    found = stored(asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(compare, LINKS), "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = stars(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    classes = classes.join(links, "id", "left").join(groups, "id", "left").select(
        "embedding", F.coalesce("root", "id").alias("root"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")
    )
    linked = vectors.join(classes, "embedding").select("vec_id", "root", "links")
    component = F.coalesce("root", "vec_id")
    return table.where("vec_id is not null").select("vec_id").distinct().join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every embedding, how many are nearly equal to it, and the group that they form."""
    return near_vectors(read_table(spark, root, "embeddings"))
