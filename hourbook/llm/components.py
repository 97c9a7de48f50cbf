"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hourbook.llm.storage import stored

# Keys with more than this share of all rows are few enough to be broadcast.
HOT_SHARE = 1 / 10_000
LEAST_HOT = 500


def join_spread(rows: DataFrame, per_key: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of `rows` with a table of one row per `key`, whose column `n` counts the key's rows.

    `total` is the number of rows, or more.  Rows of frequent keys stay where they
    are: at most 1 / HOT_SHARE keys are that frequent, and these are broadcast.  The
    others are joined by key, so that no task gets many rows of one key.
    """
    hot = F.col("n") > max(LEAST_HOT, total * HOT_SHARE)
    frequent = F.broadcast(per_key.where(hot))
    rest = rows.join(F.broadcast(per_key.where(hot).select(key)), key, "left_anti")
    return rows.join(frequent, key).unionByName(rest.join(per_key.where(~hot), key)).drop("n")


def stars(edges: DataFrame) -> DataFrame:
    """Turn undirected edges (a, b) into one edge (node, root) for each node other than its component's smallest.

    Alternates large-star and small-star steps: every node hands its smallest
    neighbour to the others.  Neighbour lists are never gathered; each step is a
    minimum per node and a join that spreads nodes with many neighbours.  Null ends and loops are ignored.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.where("a <> b").distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"), F.count("*").alias("n"))
        large = join_spread(both, lowest, "a", 2 * state[0]).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        small = join_spread(large, lowest, "a", 2 * state[0]).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = stored(small.where("a <> b").distinct(), "edges")
