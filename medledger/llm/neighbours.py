"""Approximate nearest neighbours by largest inner product: neighbour graphs built by NN-descent, searched greedily.

Vectors are dealt at random into shards of bounded size.  In each, every vector
starts with random neighbours; then Spark joins give it the neighbours of its
neighbours (and of those that it is a neighbour of), and it keeps the best.  A
few rounds make a graph in which nearly all neighbours are right.  A query
walks the graph of every shard from spread-out entry points, always on from the
best vectors found so far, and the best of all shards are its answer.  Close
vectors may have no neighbours but each other, so every connected part of a
graph has an entry point, and a query also starts at its own place.

Inner products become distances by one more component, which gives all vectors
the length of the longest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medledger.session import shared_root

#: Vectors in a shard, at most about so many; neighbours kept of each; rounds; width of a search; queries in a block.
SHARD, NEIGHBOURS, ROUNDS, WIDTH, QUERIES = 8192, 24, 5, 128, 512


def _sound(vector: Column) -> Column:
    value = vector.cast("array<double>")
    return F.coalesce(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(value, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pd.Series, longest: float) -> np.ndarray:
    """Vectors scaled to a longest of 1, with the component that makes them equally long."""
    x = np.stack(vectors.to_numpy()).astype(np.float64) / longest
    return np.hstack([x, np.sqrt(np.maximum(0, 1 - (x**2).sum(axis=1)))[:, None]]).astype(np.float32)


def _start(group: pd.DataFrame) -> pd.DataFrame:
    """Random first neighbours, the same at every run."""
    n = len(group)
    near = np.random.default_rng(n).integers(0, n, (n, min(NEIGHBOURS, n)))
    return group[["shard", "at"]].assign(near=list(near.astype(np.int32)))


def _improve(longest: float):
    def best(seen: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        x = np.empty((len(vectors), len(vectors["vector"].iloc[0]) + 1), np.float32)
        x[vectors["at"].to_numpy()] = _matrix(vectors["vector"], longest)
        near = []
        for at, found in zip(seen["at"], seen["found"], strict=True):
            found = found[found != at]
            if len(found) > NEIGHBOURS:
                found = found[np.argpartition(-(x[found] @ x[at]), NEIGHBOURS)[:NEIGHBOURS]]
            near.append(found.astype(np.int32))
        return seen[["shard", "at"]].assign(near=near)
    return best


def _both_ways(graph: DataFrame) -> DataFrame:
    """``shard, at, other`` for each neighbour, and the other way round."""
    there = graph.select("shard", "at", F.explode("near").alias("other"))
    return there.union(there.select("shard", F.col("other").alias("at"), F.col("at").alias("other"))).distinct()


def neighbour_graph(placed: DataFrame, longest: float) -> DataFrame:
    """``shard, at, near``: neighbours of each vector within its shard, for ``placed`` rows ``shard, at, vector``."""
    graph = placed.select("shard", "at").groupBy("shard").applyInPandas(_start, "shard long, at int, near array<int>").checkpoint()
    for _ in range(ROUNDS):
        offers = graph.select("shard", F.col("at").alias("other"), F.array_append("near", F.col("at")).alias("offered"))
        seen = _both_ways(graph).join(offers, ["shard", "other"]).groupBy("shard", "at").agg(
            F.array_distinct(F.flatten(F.collect_list("offered"))).alias("found"))
        graph = seen.groupBy("shard").cogroup(placed.select("shard", "at", "vector").groupBy("shard")).applyInPandas(
            _improve(longest), "shard long, at int, near array<int>").checkpoint()
    return graph


def entry_points(near: list[np.ndarray]) -> np.ndarray:
    """Every 32nd place, and the first of each connected part; ``near`` holds each edge both ways."""
    start, end = np.repeat(np.arange(len(near)), [len(n) for n in near]), np.concatenate(near)
    part = np.arange(len(near))
    while True:
        least = part.copy()
        np.minimum.at(least, start, part[end])
        least = least[least]
        if (least == part).all():
            return np.union1d(np.arange(0, len(near), 32), part)
        part = least


def walk(x: np.ndarray, near: list[np.ndarray], query: np.ndarray, width: int, found: np.ndarray) -> np.ndarray:
    """Places of the best vectors found for a query from the places ``found`` on, best first; at most ``width``."""
    score = x[found] @ query
    seen, done = np.zeros(len(x), bool), np.zeros(len(x), bool)
    seen[found] = True
    while True:
        top = np.argsort(-score, kind="stable")[:width]
        found, score = found[top], score[top]
        ahead = found[~done[found]][:8]
        if not len(ahead):
            return found
        done[ahead] = True
        new = np.concatenate([near[at] for at in ahead])
        new = np.unique(new[~seen[new]])
        seen[new] = True
        found, score = np.concatenate([found, new]), np.concatenate([score, x[new] @ query])


def _search(longest: float, count: int):
    def answer(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(queries) and len(shard):
            shard = shard.sort_values("at")
            x, near = _matrix(shard["vector"], longest), list(shard["around"])
            node, ids = shard["node"].to_numpy(), shard["id"].to_numpy()
            entries = entry_points(near)
            exact = np.stack(shard["vector"].to_numpy()).astype(np.float64)
            for own, query_id, vector in zip(queries["node"], queries["id"], queries["vector"], strict=True):
                query = np.append(vector / np.abs(vector).max(), 0).astype(np.float32)
                found = walk(x, near, query, max(WIDTH, 2 * count), np.union1d(entries, np.flatnonzero(node == own)))
                found = found[node[found] != own]
                score = exact[found] @ np.asarray(vector, np.float64)
                top = np.lexsort((ids[found], -score))[:count]
                rows += [(own, query_id, ids[at], s) for at, s in zip(found[top], score[top], strict=True)]
        return pd.DataFrame(rows, columns=["node", "query_id", "id", "score"])
    return answer


def nearest(vectors: DataFrame, is_query: Column, count: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``count`` rows with the largest inner product with each query row, as far as found.

    Returns ``query_id, rank`` (from 1), ``<id_column>`` and ``score``, the product in double precision; ties go to the
    smaller id.  Queries are the rows for which ``is_query`` holds; a row is no neighbour of its own, but rows that
    repeat it are.  Rows with a null id, and vectors that are null, empty, zero or hold null or non-finite components,
    take no part; vectors are compared to those of their length.
    """
    shared_root(vectors.sparkSession)
    rows = vectors.where(_sound(F.col(vector_column)) & F.col(id_column).isNotNull()).select(
        F.monotonically_increasing_id().alias("node"), F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.size(vector_column).cast("long").alias("size")).checkpoint()
    length = F.sqrt(F.aggregate(F.col("vector").cast("array<double>"), F.lit(0.0), lambda total, x: total + x * x))
    longest = float(rows.agg(F.max(length)).first()[0] or 1) * (1 + 1e-9)

    shards = rows.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / SHARD).cast("int").alias("shards"),
                                      F.ceil(F.count_if("asks") / QUERIES).cast("int").alias("blocks"))
    placed = rows.join(shards, "size").withColumn("shard", F.col("size") * 2**32 + F.pmod(F.xxhash64("node"), "shards"))
    placed = placed.withColumn("at", F.row_number().over(Window.partitionBy("shard").orderBy("node")) - 1).checkpoint()

    graph = neighbour_graph(placed, longest)
    around = _both_ways(graph).groupBy("shard", "at").agg(F.collect_list("other").alias("around"))
    indexed = placed.where("blocks > 0").join(around, ["shard", "at"]).select(
        "shard", "at", "node", "id", "vector", "around", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    asked = placed.where("asks").select(
        F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("other"), "size",
        *[F.col(c).alias(c) for c in ("node", "id", "vector")],  # columns of their own, apart from those of the index
        F.pmod(F.xxhash64(F.lit(1), "node"), "blocks").cast("int").alias("block")).withColumn(
        "shard", F.col("size") * 2**32 + F.col("other")).drop("other", "size")
    found = asked.groupBy("shard", "block").cogroup(indexed.groupBy("shard", "block")).applyInPandas(
        _search(longest, count), "node long, query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
