"""Packing of tokenised documents into sequences of a fixed length, by patterns of a few lengths.

Documents become runs of token ids; only those longer than a sequence are cut.
How many pieces there are of each length is a table of at most ``length``
numbers, whatever the corpus size.  From it the driver plans the packing:
patterns of few lengths that fill a sequence are enumerated, non-negative
least squares fits how often each is used, counts are rounded down and the
pieces left over are packed best-fit.  Pieces then take their places by their
rank among those of their length, with joins and no search.

Where documents have an order, as after mixing their sources, sequences keep
it: each stretch of pieces is planned on its own, a sequence takes pieces that
lie near each other, and sequences are numbered by where their pieces lie.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medledger.operators.ids import assign_ids
from medledger.session import shared_root

#: Pieces that are packed together where their order counts; so many leave less than a thousandth of padding.
STRETCH = 8192

Run = tuple[tuple[int, ...], int]  # lengths in one sequence, longest first, and the number of such sequences


#: Rows whose texts are encoded at once.
ROWS = 1024
#: A letter or digit that keeps its form, then marks up to the end of the word.
_MARKED = r"([0-9A-Za-zÀ-ÖØ-öø-ÿА-я])([!-/:-@\[-`{-~]+)(\s|$)"


class _Ids:
    """Token ids of pieces of text between white space, at which this kind of tokenizer always splits.

    Marks at the end of a word are known by themselves where the tokenizer parts them from letters.
    """

    def __init__(self, path: str, limit: int = 300_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        splitter = self.tokenizer.pre_tokenizer
        self.parts_marks = splitter is not None and len(splitter.pre_tokenize_str("a.")) == 2
        self.limit = limit
        self.known: dict[str, bytes] = {}

    def _split(self, texts: pa.Array) -> pa.Array:
        """Words of each text; texts that hold one of the tokenizer's own signs keep their marks."""
        if self.parts_marks:
            whole = pa.array(np.zeros(len(texts), bool))
            for sign in self.added:
                whole = pc.or_(whole, pc.match_substring(texts, sign))
            texts = pc.if_else(whole, texts, pc.replace_substring_regex(texts, _MARKED, r"\1 \2\3"))
        return pc.ascii_split_whitespace(texts)

    def _of_words(self, words: list[str]) -> list[bytes]:
        if len(self.known) > self.limit:
            self.known.clear()
        known = self.known
        new = [word for word in words if word not in known]
        # All in one call, which tells the word of each id.
        coded = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(coded.ids, "<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(np.array(coded.word_ids, np.int64), minlength=len(new)))
        for word, start, end in zip(new, [0, *ends[:-1].tolist()], ends.tolist(), strict=False):
            known[word] = ids[start:end]
        return list(map(known.__getitem__, words))

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another and each with id 0 at its end, and where each text ends."""
        split = self._split(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        found = self._of_words(words.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, starts, at = np.frombuffer(b"".join(found), "<u4"), np.cumsum(sizes) - sizes, words.indices.to_numpy()
        until = np.concatenate([[0], np.cumsum(sizes[at])])
        ids = ids[np.repeat(starts[at] - until[:-1], sizes[at]) + np.arange(until[-1])]
        ends = until[np.cumsum(pc.list_value_length(split).to_numpy())]
        return np.insert(ids, ends, 0), ends + np.arange(1, len(ends) + 1)


@cache
def _known_ids(path: str) -> _Ids:
    """Ids that all tasks of a worker process share."""
    return _Ids(path)


def _cut(path: str, length: int):
    """Pieces of each row's text, which is its last column, beside its other columns."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known_ids(path)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                ids, ends = known.of(part.column(part.num_columns - 1))
                begins = np.concatenate([[0], ends[:-1]])
                pieces = -((begins - ends) // length)
                row = np.repeat(np.arange(len(ends)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * length
                size = np.minimum(ends[row] - begins[row] - start, length)
                sums = [zlib.crc32(ids[x:x + n]) for x, n in zip((begins[row] + start).tolist(), size.tolist(), strict=True)]
                kept = {name: part.column(k).take(pa.array(row)) for k, name in enumerate(part.schema.names[:-1])}
                yield pa.RecordBatch.from_pydict(kept | {
                    "piece": pa.array(piece, pa.int32()), "start": pa.array(start), "length": pa.array(size),
                    "ids_crc32": pa.array(sums, pa.int64())})
    return rows


def patterns(histogram: np.ndarray, length: int, most: int = 3) -> list[tuple[int, ...]]:
    """Up to ``most`` lengths that fill a sequence exactly or nearly, among lengths that occur."""
    there = [int(x) for x in np.flatnonzero(histogram)]
    if not there:
        return []
    known, found = np.array(there), set()

    def below(room: int) -> int:
        at = int(np.searchsorted(known, room, "right"))
        return int(known[at - 1]) if at else 0

    anchors = known[np.unique(np.linspace(0, len(known) - 1, 48).astype(int))]
    for a in there:
        found.add((a,))
        if b := below(length - a):
            found.add(tuple(sorted((a, b), reverse=True)))
        for b in anchors if most > 2 else ():
            if c := below(length - a - int(b)) if a + b < length else 0:
                found.add(tuple(sorted((a, int(b), c), reverse=True)))
    return sorted(found)


def _fit(histogram: np.ndarray, among: list[tuple[int, ...]], length: int, rounds: int = 150) -> np.ndarray:
    """Non-negative least squares of pattern counts against the histogram, by multiplicative updates.

    A last equation holds the filled tokens to their total, which favours full sequences.
    """
    rows = np.concatenate([np.array(p) for p in among])
    columns = np.repeat(np.arange(len(among)), [len(p) for p in among])
    target, counts = histogram.astype(np.float64), np.ones(len(among)) * histogram.sum() / len(among)
    waste = np.array([length - sum(p) for p in among]) / length
    up = np.bincount(columns, target[rows], len(among))
    for _ in range(rounds):
        fitted = np.bincount(rows, counts[columns], len(histogram))
        counts *= up / (np.bincount(columns, fitted[rows], len(among)) + waste * target.mean() + 1e-12)
    return counts


def _best_fit(left: np.ndarray, length: int) -> list[Run]:
    """Best-fit decreasing on counts: sequences that look alike are filled together."""
    runs: list[Run] = []
    left = left.copy()
    for size in range(length, 0, -1):
        while left[size]:
            taken, room = [size], length - size
            use = {size: 1}
            while room:
                fits = np.flatnonzero(left[:room + 1] > [use.get(k, 0) for k in range(room + 1)])
                if not len(fits):
                    break
                best = int(fits[-1])
                taken.append(best)
                use[best] = use.get(best, 0) + 1
                room -= best
            times = min(int(left[k]) // n for k, n in use.items())
            for k, n in use.items():
                left[k] -= times * n
            runs.append((tuple(taken), times))
    return runs


def plan(histogram: np.ndarray, length: int) -> list[Run]:
    """Sequences that hold every piece exactly once; ``histogram[n]`` pieces have length n."""
    left, runs = histogram.astype(np.int64).copy(), []
    if left[length]:
        runs.append(((length,), int(left[length])))
        left[length] = 0
    among = patterns(left, length)
    if among:
        counts = _fit(left, among, length)
        # Fullest patterns first; each takes no more than what is there.
        for at in sorted(range(len(among)), key=lambda k: (length - sum(among[k]), -counts[k])):
            lengths, uses = np.unique(among[at], return_counts=True)
            times = min(int(counts[at]), int((left[lengths] // uses).min()))
            if times > 0 and length - sum(among[at]) <= length // 256:
                left[lengths] -= times * uses
                runs.append((among[at], times))
    return runs + _best_fit(left, length)


def _places(runs: list[Run], length: int) -> dict[int, tuple[np.ndarray, ...]]:
    """Per length: first rank, first sequence and offset of each stretch of pieces that is dealt out together."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    seen, first = np.zeros(length + 1, np.int64), 0
    for lengths, times in runs:
        offset = 0
        for size in lengths:
            found.setdefault(size, []).append((int(seen[size]), first, offset))
            seen[size] += times
            offset += size
        first += times
    return {size: tuple(np.array(x, np.int64) for x in zip(*rows, strict=True)) for size, rows in found.items()}


def _place(places):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = places.value
        for batch in batches:
            sequence, offset = np.empty(len(batch), np.int64), np.empty(len(batch), np.int64)
            size, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            for one in np.unique(size):
                own = np.flatnonzero(size == one)
                ranks, firsts, offsets = table[int(one)]
                at = np.searchsorted(ranks, rank[own], "right") - 1
                sequence[own] = firsts[at] + rank[own] - ranks[at]
                offset[own] = offsets[at]
            yield batch.drop(columns="rank").assign(sequence_id=sequence, offset=offset)
    return rows


def in_order(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, given their lengths in order; sequences are numbered by their mean piece."""
    slots, first = [np.empty((0, 4))], 0
    for number, (lengths, times) in enumerate(plan(np.bincount(sizes, minlength=length + 1), length)):
        # Sequences of a pattern are spread evenly over the stretch, from a start that differs between patterns.
        at = (np.arange(times) + (number + 1) * 0.6180339887 % 1) / times
        offset = 0
        for size in lengths:
            slots.append(np.stack([np.full(times, size), at, first + np.arange(times), np.full(times, offset)], axis=1))
            offset += size
        first += times
    table = np.concatenate(slots)
    table = table[np.lexsort((table[:, 3], table[:, 2], table[:, 1], table[:, 0]))]
    places = np.empty((len(sizes), 2), np.int64)
    places[np.argsort(sizes, kind="stable")] = table[:, 2:]
    sequence, offset = places.T
    mean = np.bincount(sequence, np.arange(len(sizes)), first) / np.bincount(sequence, minlength=first)
    number = np.empty(first, np.int64)
    number[np.argsort(mean, kind="stable")] = np.arange(first)
    return number[sequence], offset


def _pack_in_order(pieces: DataFrame, length: int) -> DataFrame:
    """``pieces`` with their places, packed stretch by stretch in the order of ``rank``."""
    def rows(stretch: pd.DataFrame) -> pd.DataFrame:
        stretch = stretch.sort_values("rank")
        sequence, offset = in_order(stretch["length"].to_numpy(), length)
        return stretch.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    pieces = pieces.withColumn("_stretch", F.floor(F.col("rank") / STRETCH))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "rank")
    placed = pieces.groupBy("_stretch").applyInPandas(rows, f"{fields}, sequence_id long, offset long").checkpoint()
    before = placed.groupBy("_stretch").agg((F.max("sequence_id") + 1).alias("held")).select("_stretch", F.coalesce(F.sum("held").over(
        Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(before), "_stretch").withColumn(
        "sequence_id", F.col("sequence_id") + F.col("_before")).drop("_stretch", "_before")


def pack(docs: DataFrame, tokenizer_path: str, length: int = 2048, keep: list[str] | None = None,
         text_column: str = "text", order_by: list[Column] | None = None) -> DataFrame:
    """Place every document in sequences of at most ``length`` tokens, in as few as the fit finds.

    Returns one row per piece: the columns ``keep`` (``doc_id``), ``piece, start, length, ids_crc32`` (of its
    little-endian 32-bit ids), ``sequence_id`` and ``offset``.  A document's ids end with id 0, so null and empty
    texts are one piece of one token.  Repeated rows are packed each.  Sequences follow the order of ``order_by``
    (columns of ``docs``; any order if absent).  ``tokenizer_path`` must be readable on every executor and name a
    tokenizer that drops white space.
    """
    spark = docs.sparkSession
    shared_root(spark)
    order = [c.alias(f"_order{k}") for k, c in enumerate(order_by or [])]
    kept = docs.select(*[F.col(c) for c in (keep or ["doc_id"])], *order, F.col(text_column).alias("text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    schema = f"{fields}, piece int, start long, length long, ids_crc32 long"
    # Kept first: numbering reads its input twice, to find ranges and to fill them.
    pieces = kept.mapInArrow(_cut(tokenizer_path, length), schema).checkpoint()
    columns = [*(keep or ["doc_id"]), "piece", "start", "length", "ids_crc32", "rank"]
    if order:
        pieces = assign_ids(pieces, [*[F.col(f"_order{k}") for k in range(len(order))], F.col("piece")], name="rank")
        return _pack_in_order(pieces.select(columns), length)
    pieces = assign_ids(pieces, [F.col("length")], name="rank")

    histogram = np.zeros(length + 1, np.int64)
    for size, count in pieces.groupBy("length").count().collect():  # at most one row per length
        histogram[size] = count
    shorter = np.concatenate([[0], np.cumsum(histogram)[:-1]])
    places = {size: (ranks + shorter[size], *rest) for size, (ranks, *rest) in _places(plan(histogram, length), length).items()}
    shared = spark.sparkContext.broadcast(places)
    pieces = pieces.select(columns)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "rank")
    return pieces.mapInPandas(_place(shared), f"{fields}, sequence_id long, offset long")
