"""Similarity join of texts on word shingles: which texts are nearly the same, exactly and without all pairs.

A text is its set of distinct word shingles; two texts link when their Jaccard
similarity reaches a percentage.  Candidates come from token-combination
prefixes.  Shingles have one global order (their hash), and similar sets must
share several of their first shingles, the *prefix*:

- shingles that few prefixes hold are indexed singly, and a pair is a candidate
  when it shares two of them;
- shingles that many prefixes hold are indexed as combinations of two.  They
  are dealt into groups by hash and the prefix is extended by the number of
  groups, so that a similar pair sharing at most one rare shingle shares two
  frequent ones of the same group.

Texts with equal sets are one class and are compared once.  The classes that hold
a combination are compared in tiles, on parity sketches whose distance never
exceeds the true one; a tile returns a spanning forest of what it cannot rule
out, never all its pairs.  Every candidate is then verified on full sets, and
pairs that a failed forest edge may have stood for are verified one by one.
No candidate is capped, so the components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.llm.components import spanning_parents
from medledger.llm.words import mix, shingles, word_hashes
from medledger.operators.components import connected_components
from medledger.session import shared_root

#: Prefix shingles held by more classes than this are frequent: combined in twos. Such combinations are compared in tiles.
FREQUENT = 8
#: Combinations held by at most this many classes are compared once for each distinct group of classes.
GROUPED = 64
#: Classes in a block of a tile.
BLOCK = 2048
#: Pieces of 64 cells that sketches are compared by at once.
COMPARED = 1 << 20
#: Rows whose texts a task holds as shingles at once.
ROWS = 512
#: Up to so many rows of ids are sent to the texts; beyond, the texts are shuffled to them.
SENT_ROWS = 200_000


def _level(n: int) -> int:
    return max(n, 1).bit_length() - 1


def _groups(level: int, percent: int) -> int:
    """Groups that frequent shingles are dealt into, for sets of about 2**level shingles."""
    return max(1, round((100 - percent) * 2**level / 200))


def _largest_partner(n: int, percent: int) -> int:
    """Level of the largest set that a set of n shingles can be similar to."""
    return _level(n * 100 // percent)


def _prefix(found: np.ndarray, percent: int) -> np.ndarray:
    n = len(found)
    if not n:
        return found
    return found[: n + (-n * percent // 100) + 2 + _groups(_largest_partner(n, percent), percent)]


def _sketch(found: np.ndarray) -> bytes:
    """Parity of the number of shingles in each of 8 * 2**level cells, at least 256; one shingle changes one bit.

    Two that fall in one cell hide each other, so fewer cells would leave more pairs to verify.
    """
    cells = 8 << max(_level(len(found)), 5)
    counts = np.bincount((found & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _key(found: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None


def _describe(size: int, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                sets = [shingles(hashes, size) for hashes in word_hashes(part.column("text"))]
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"),
                    "n": pa.array([len(s) for s in sets], pa.int64()),
                    "key": pa.array([_key(s) for s in sets], pa.binary()),
                    "tokens": pa.array([_prefix(s, percent).view(np.int64) for s in sets], pa.list_(pa.int64())),
                    "sketch": pa.array([_sketch(s) for s in sets], pa.binary()),
                })
    return rows


def _pairs_in_groups(tokens: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Signatures of all pairs of tokens in the same group; tokens are sorted."""
    order = np.argsort(groups, kind="stable")
    tokens, groups, found = tokens[order], groups[order], []
    for apart in range(1, len(tokens)):
        same = groups[apart:] == groups[:-apart]
        if not same.any():
            break
        found.append(mix(tokens[:-apart][same] * np.uint64(3) + tokens[apart:][same]))
    return np.concatenate(found) if found else tokens[:0]


def _combine(percent: int):
    """Combinations of two frequent prefix shingles of the same group.

    Two sets meet at the level of the larger, so each is combined at its own level and at that of larger partners.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            signatures, sizes, nodes = [np.empty(0, np.uint64)], [], []
            for node, n, tokens in zip(batch["node"], batch["n"], batch["tokens"], strict=True):
                tokens = np.sort(np.asarray(tokens, np.int64).view(np.uint64))
                for level in range(_level(n), _largest_partner(n, percent) + 1):
                    found = _pairs_in_groups(tokens, tokens % np.uint64(_groups(level, percent)))
                    signatures.append(found + np.uint64(level))
                    sizes.append(len(found))
                    nodes.append(node)
            yield pd.DataFrame({"signature": np.concatenate(signatures).view(np.int64),
                                "node": np.repeat(np.array(nodes, np.int64), sizes)})
    return rows


def _distances(n: np.ndarray, sketches: np.ndarray, percent: int) -> np.ndarray:
    """Lower bounds of the number of shingles by which sets differ; infinite where they rule a link out."""
    levels = np.array([_level(int(x)) for x in n])
    cost = np.full((len(n), len(n)), np.inf, np.float32)
    packed = {x: np.array([np.frombuffer(s, np.uint8) for s, y in zip(sketches, levels, strict=True) if y == x])
              for x in set(levels)}
    for low, bits in packed.items():
        own = np.flatnonzero(levels == low)
        for high in (low, low + 1):
            if high not in packed:
                continue
            other, at = packed[high], np.flatnonzero(levels == high)
            width = bits.shape[1]
            if other.shape[1] > width:  # cells are the low bits of a shingle, so halves fold onto each other
                other = other[:, :width] ^ other[:, width:]
            # One row for each 64 cells, so that the counts of all pairs are added row by row.
            a, b = (np.ascontiguousarray(np.ascontiguousarray(x).view(np.uint64).T) for x in (bits, other))
            step = max(1, COMPARED // b.size)
            for start in range(0, len(own), step):
                part = slice(start, start + step)
                apart = np.bitwise_count(a[:, part, None] ^ b[:, None]).sum(axis=0, dtype=np.float32)
                most = (n[own[part], None] + n[None, at]) * ((100 - percent) / (100 + percent)) + 1e-6
                apart[apart > most] = np.inf
                cost[np.ix_(own[part], at)] = apart
                cost[np.ix_(at, own[part])] = apart.T
    np.fill_diagonal(cost, np.inf)
    return cost


def _compare_tiles(percent: int, forest: bool):
    """Candidate pairs of each tile: a spanning forest, or all pairs whose components differ.

    Tiles come whole and in order; one may reach over several batches.
    """
    def pairs(node: np.ndarray, part: np.ndarray, n: np.ndarray, sketches: np.ndarray) -> np.ndarray:
        if (part == part[0]).all():
            return np.empty((2, 0), np.int64)
        cost = _distances(n, sketches, percent)
        cost[part[:, None] == part[None, :]] = np.inf
        if cost.min() == np.inf:
            return np.empty((2, 0), np.int64)
        if forest:
            b = spanning_parents(cost)
            a = np.flatnonzero(b >= 0)
            b = b[a]
        else:
            a, b = np.nonzero(np.triu(cost < np.inf))
        return np.stack([np.minimum(node[a], node[b]), np.maximum(node[a], node[b])])

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in _and_end(batches):
            whole = rest if batch is None else batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if whole is None or not len(whole):
                continue
            keys = whole[["signature", "i", "j"]].to_numpy()
            starts = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(whole)]])
            if batch is not None:
                rest, starts = whole.iloc[starts[-2]:], starts[:-1]
            columns = [whole[c].to_numpy() for c in ("node", "component", "n", "sketch")]
            found = [pairs(*[c[x:y] for c in columns]) for x, y in zip(starts[:-1], starts[1:], strict=True)]
            if found:
                yield pd.DataFrame(np.concatenate(found, axis=1).T, columns=["a", "b"]).drop_duplicates()
    return rows


def _and_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def _compare_in_tiles(members: DataFrame, classes: DataFrame, percent: int, forest: bool) -> DataFrame:
    """Candidates among the classes of each signature; ``members`` has ``signature, node, held, component``."""
    blocks = F.ceil(F.col("held") / BLOCK).cast("int")
    tiled = members.withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    tiled = tiled.join(classes.select("node", "n", "sketch"), "node").select(
        "signature", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        "node", "component", "n", "sketch")
    return (tiled.repartition("signature", "i", "j").sortWithinPartitions("signature", "i", "j")
            .mapInPandas(_compare_tiles(percent, forest), "a long, b long").distinct())


def _full_sets(size: int):
    """Whole shingle set of a text for each pair it is in; a row with the same id and another text is left out."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                texts = part.column("text").fill_null("").dictionary_encode()
                full = [shingles(hashes, size) for hashes in word_hashes(texts.dictionary)]
                keys = [_key(s) for s in full]
                at, wanted = texts.indices.to_pylist(), part.column("key").to_pylist()
                kept = [row for row, (k, key) in enumerate(zip(at, wanted, strict=True)) if keys[k] == key]
                yield pa.RecordBatch.from_pydict({
                    "a": part.column("a").take(pa.array(kept, pa.int64())), "b": part.column("b").take(pa.array(kept, pa.int64())),
                    "shingles": pa.array([full[at[row]].tobytes() for row in kept], pa.binary())})
    return rows


def _verify(percent: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for x, y in batch["sets"]:
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch[["a", "b"]].assign(linked=linked)
    return rows


def _verified(pairs: DataFrame, texts: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """``a, b, linked`` for candidate pairs of classes, by exact similarity of their full sets."""
    wanted = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node")).join(
        classes.select("node", F.col("id").alias("own"), "key"), "node").checkpoint()
    if wanted.count() <= SENT_ROWS:
        wanted = F.broadcast(wanted)
    sets = texts.join(wanted, F.col("id").eqNullSafe(F.col("own"))).select("a", "b", "key", "text").mapInArrow(
        _full_sets(size), "a long, b long, shingles binary")
    # Two classes never have equal sets, so repeated rows of a text leave two sets for each pair.
    return sets.groupBy("a", "b").agg(F.collect_set("shingles").alias("sets")).mapInPandas(
        _verify(percent), "a long, b long, linked boolean")


def _parted(checked: DataFrame, parts: DataFrame) -> DataFrame:
    """``node, component`` of the components that a failed forest edge lies between.

    Two candidates of a tile are joined by edges of its forest.  If they ended in different components, one of these
    edges leads out of the component of each and has failed, so no other class needs to be compared again.
    """
    failed = checked.where("NOT linked").select("a", "b")
    for end in ("a", "b"):
        failed = failed.join(parts.toDF(end, "part"), end, "left").withColumn(end, F.coalesce("part", end)).drop("part")
    # A class without links is a component of its own and not among the parts.
    between = failed.where("a <> b").select(F.explode(F.array("a", "b")).alias("component")).distinct()
    return parts.join(between, "component", "left_semi").select("node", "component").union(
        between.select(F.col("component").alias("node"), "component")).distinct()


def _held(members: DataFrame) -> DataFrame:
    """Members of signatures that at least two classes hold, with their number."""
    held = members.groupBy("signature").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    return members.join(held, "signature")


def similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  size: int = 5, percent: int = 80) -> DataFrame:
    """Component of nearly equal texts for each row of ``docs``.

    Returns ``<id_column>, n_shingles, component_id``: the size of the text's
    set of ``size``-word shingles, and the smallest id reachable over links of
    at least ``percent`` % Jaccard similarity.  Words are runs between ASCII
    white space, A-Z lower-cased; a text with fewer words than ``size`` has
    one shingle, its whole sequence.  Null, empty and blank texts have no
    shingle and link with nothing.  Repeated rows each keep a row; a null id
    stays null and never names a component that has another id.  Other
    columns of ``docs`` play no part.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must be from 75 to 100: smaller sets may link by fewer shingles than are indexed")
    shared_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = texts.mapInArrow(
        _describe(size, percent), "id long, n long, key binary, tokens array<long>, sketch binary").checkpoint()
    classes = described.where("n > 0").groupBy("key").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("tokens").alias("tokens"),
        F.first("sketch").alias("sketch")).withColumn("node", F.monotonically_increasing_id()).checkpoint()

    tokens = _held(classes.select("node", F.explode("tokens").alias("signature"))).checkpoint()
    members = tokens.where(F.col("held") <= FREQUENT).groupBy("signature").agg(
        F.array_sort(F.collect_list("node")).alias("nodes"))
    rare = members.select("nodes", F.posexplode("nodes").alias("at", "a")).select(
        "a", F.explode(F.slice("nodes", F.col("at") + 2, FREQUENT)).alias("b"))
    rare = rare.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")).where("shared > 1")

    frequent = tokens.where(F.col("held") > FREQUENT).groupBy("node").agg(F.collect_list("signature").alias("tokens"))
    combined = _held(frequent.join(classes.select("node", "n"), "node").mapInPandas(
        _combine(percent), "signature long, node long").checkpoint())
    grouped = combined.where(F.col("held") <= GROUPED).groupBy("signature").agg(
        F.array_sort(F.collect_list("node")).alias("nodes")).select("nodes").union(
        rare.select(F.array("a", "b"))).distinct()
    grouped = grouped.select(F.xxhash64("nodes").alias("signature"), F.explode("nodes").alias("node"),
                             F.size("nodes").cast("long").alias("held"))
    combined = combined.where(F.col("held") > GROUPED).select("signature", "node", "held").union(grouped).withColumn(
        "component", F.col("node")).checkpoint()
    pairs = _compare_in_tiles(combined, classes, percent, forest=True).checkpoint()
    checked = _verified(pairs, texts, classes, size, percent).checkpoint()
    links = checked.where("linked").select("a", "b")
    parts = connected_components(links).checkpoint()

    # A forest edge that failed may have stood for others: verify each pair that still lies between two components.
    again = combined.drop("component").join(_parted(checked, parts), "node")
    left = _compare_in_tiles(again, classes, percent, forest=False).join(checked, ["a", "b"], "left_anti").checkpoint()
    if not left.isEmpty():
        more = _verified(left, texts, classes, size, percent).where("linked").select("a", "b")
        # Each component found before is a star by now, which takes fewer steps than its links.
        parts = connected_components(parts.toDF("a", "b").union(more))

    named = classes.select("node", "key", "id").join(parts, "node", "left").withColumn(
        "component", F.coalesce("component", "node")).checkpoint()
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(smallest, "component").select("key", "component_id")
    return described.select("id", "n", "key").join(named, "key", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
