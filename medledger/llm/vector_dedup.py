"""Near-duplicate vectors among those with equal labels, by quantised products with exact error bounds.

Vectors of one label are dealt into blocks; every two blocks meet in one tile.
In a tile, unit vectors are rounded to 8-bit steps and multiplied; whole
numbers of that size are exact in single precision.  What rounding took from
each vector bounds the error of its products, so most pairs are decided by
them, and only those possibly at the threshold are computed again in double
precision.  A tile returns each vector's number of links and one parent in a
spanning forest of them, never its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.llm.components import spanning_parents
from medledger.operators.components import connected_components
from medledger.session import shared_root

#: Vectors in a block.
BLOCK = 2048


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Steps (int8), their size, and the lengths of the rounded vector and of what rounding left, per unit vector."""
    size = np.abs(unit).max(axis=1) / 127
    steps = np.rint(unit / size[:, None]).astype(np.int8)
    rounded = steps * size[:, None]
    return steps, size, np.linalg.norm(rounded, axis=1), np.linalg.norm(unit - rounded, axis=1)


def linked_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the cosine of each row of x and each of y (unit vectors, double precision) reaches the threshold."""
    (a, size_a, length_a, left_a), (b, size_b, length_b, left_b) = quantised(x), quantised(y)
    product = np.zeros((len(x), len(y)))
    for start in range(0, x.shape[1], 1024):  # 1024 products of 8-bit steps add up to less than 2**24
        part = slice(start, start + 1024)
        product += a[:, part].astype(np.float32) @ b[:, part].astype(np.float32).T
    product *= size_a[:, None] * size_b
    bound = length_a[:, None] * left_b + left_a[:, None] * length_b + left_a[:, None] * left_b + 1e-9
    linked = product - bound >= threshold
    i, j = np.nonzero(~linked & (product + bound >= threshold))
    for start in range(0, len(i), 100_000):
        own, other = i[start:start + 100_000], j[start:start + 100_000]
        linked[own, other] = np.einsum("ij,ij->i", x[own], y[other]) >= threshold
    return linked


def _tile(threshold: float):
    def links(tile: pd.DataFrame) -> pd.DataFrame:
        unit = np.stack(tile["vector"].to_numpy()).astype(np.float64)
        unit /= np.abs(unit).max(axis=1, keepdims=True)  # so that squares of tiny or huge components stay in range
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        block, n = tile["own"].to_numpy(), len(tile)
        linked = np.zeros((n, n), bool)
        first, second = np.flatnonzero(block == tile["i"].iloc[0]), np.flatnonzero(block == tile["j"].iloc[0])
        if len(first) and len(second):
            found = linked_pairs(unit[first], unit[second], threshold)
            linked[np.ix_(first, second)] = found
            linked[np.ix_(second, first)] = found.T
        np.fill_diagonal(linked, False)
        count = linked.sum(axis=1)
        parent = spanning_parents(np.where(linked, np.float32(0), np.float32(np.inf)))
        node = tile["node"].to_numpy()
        return pd.DataFrame({"node": node, "links": count, "parent": np.where(parent < 0, node, node[parent])})[count > 0]
    return links


def near_vectors(vectors: DataFrame, threshold: float = 0.93, id_column: str = "vec_id",
                 vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Links between vectors of the same label whose cosine is at least ``threshold``.

    Returns for each row ``<id_column>, n_links`` (other rows linked directly), ``component_id`` (smallest id
    reachable over links, itself included) and ``kept`` (whether that is its own id).  A vector that is null, empty,
    zero or holds null or non-finite components links with nothing, nor does one without a label; vectors of different
    length never link.  Rows that repeat an id are vectors of their own; a null id is never kept.
    """
    shared_root(vectors.sparkSession)
    value = F.col(vector_column).cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(
        F.monotonically_increasing_id().alias("node"), F.col(id_column).alias("id"), F.col(label_column).alias("label"),
        F.when(F.coalesce(sound, F.lit(False)) & F.col(label_column).isNotNull(), F.col(vector_column)).alias("vector")).checkpoint()
    able = rows.where("vector IS NOT NULL").withColumn("size", F.size("vector"))
    held = able.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    tiles = able.join(held, ["label", "size"]).withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    tiles = tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "size", "node", "vector", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    found = tiles.groupBy("label", "size", "i", "j").applyInPandas(
        _tile(threshold), "node long, links long, parent long").checkpoint()

    parts = connected_components(found.select(F.col("node").alias("a"), F.col("parent").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    joined = rows.select("node", "id").join(counts, "node", "left").join(parts, "node", "left").withColumn(
        "component", F.coalesce("component", "node")).checkpoint()
    smallest = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    return joined.join(smallest, "component").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
