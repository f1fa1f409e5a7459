"""Hidden Markov language model: word counts and Baum-Welch counts summed over the corpus, exact text likelihoods.

Words that are frequent in the training texts are symbols of their own; all
others share one symbol, and a smoothed share of its probability by their
count, so every text has a probability.  Latent states learn which words go
together (languages, registers).  Training alternates between expected counts,
computed in parallel over all training texts and summed by Spark, and new
probabilities.  Scoring runs the scaled forward recursion over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medledger.llm.samples import smallest_hashes
from medledger.llm.words import WordHashes, words
from medledger.session import shared_root

#: The end of a text, as a word.
END = 1
#: Symbols with a probability of their own; 0 is all other words. Fits 16 bits.
SYMBOLS = 30_000
STATES = 6
#: Training texts are read in stretches of so many symbols.
STRETCH = 512


class Model(NamedTuple):
    start: np.ndarray  # state probabilities at the start of a text
    move: np.ndarray  # state to state
    emit: np.ndarray  # symbols x states


def _normal(model: Model) -> Model:
    return Model(model.start / model.start.sum(), model.move / model.move.sum(axis=1, keepdims=True),
                 model.emit / model.emit.sum(axis=0))


def expected_counts(model: Model, stretches: list[np.ndarray], first: np.ndarray) -> Model:
    """Expected uses of each probability over stretches of symbols, longest first; ``first`` marks starts of texts.

    A stretch from within a text starts from equal states.
    """
    n, states = len(stretches), model.start.size
    sizes = np.array([len(x) for x in stretches])
    symbols = np.zeros((sizes[0], n), np.int64)
    for k, own in enumerate(stretches):
        symbols[:len(own), k] = own
    long = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")  # how many reach beyond each place
    ahead = np.zeros((sizes[0], n, states))
    at = np.where(first[:, None], model.start, 1 / states)
    for t, m in enumerate(long):
        at = (at if t == 0 else at[:m] @ model.move) * model.emit[symbols[t, :m]]
        at /= at.sum(axis=1, keepdims=True)
        ahead[t, :m] = at
    back, move = np.ones((n, states)), np.zeros_like(model.move)
    for t in range(sizes[0] - 1, 0, -1):
        m = long[t]
        onward = model.emit[symbols[t, :m]] * back[:m]
        before = onward @ model.move.T
        scale = (ahead[t - 1, :m] * before).sum(axis=1, keepdims=True)
        move += (ahead[t - 1, :m] / scale).T @ onward
        ahead[t, :m] *= back[:m]
        ahead[t, :m] /= ahead[t, :m].sum(axis=1, keepdims=True)
        back[:m] = before / scale
    ahead[0] *= back
    ahead[0] /= ahead[0].sum(axis=1, keepdims=True)
    flat = symbols.ravel()
    emit = np.stack([np.bincount(flat, ahead[:, :, s].ravel(), len(model.emit)) for s in range(states)], axis=1)
    return Model(ahead[0][first].sum(axis=0), move * model.move, emit)


def _stretches(texts: list[np.ndarray]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """All texts in stretches of at most STRETCH symbols, longest first, some at a time."""
    found = [(text[start:start + STRETCH], start == 0) for text in texts for start in range(0, len(text), STRETCH)]
    found.sort(key=lambda x: -len(x[0]))
    for start in range(0, len(found), 1024):
        part = found[start:start + 1024]
        yield [x for x, _ in part], np.array([f for _, f in part])


def _add(a: Model, b: Model) -> Model:
    return Model(*(x + y for x, y in zip(a, b, strict=True)))


def first_model(texts: list[np.ndarray], size: int, rounds: int = 12, seed: int = 5) -> Model:
    """Baum-Welch on a few texts from random states, to start from."""
    random = np.random.default_rng(seed)
    seen = np.bincount(np.concatenate([np.zeros(0, np.int64), *texts]), minlength=size) + 0.1
    emit = seen[:, None] * random.uniform(0.5, 1.5, (size, STATES))
    model = _normal(Model(np.ones(STATES), np.ones((STATES, STATES)) + 8 * np.eye(STATES), emit))
    for _ in range(rounds if texts else 0):
        total = Model(np.full(STATES, 0.1), np.full((STATES, STATES), 0.1), seen[:, None] * np.full(STATES, 1e-3))
        for symbols, first in _stretches(texts):
            total = _add(total, expected_counts(model, symbols, first))
        model = _normal(total)
    return model


def log10_likelihood(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Exact log10 probability of each whole symbol sequence, by the scaled forward recursion, many at once."""
    length = np.array([len(x) for x in texts])
    order, total = np.argsort(-length, kind="stable"), np.zeros(len(texts))
    for begin in range(0, len(order), 2048):
        own = order[begin:begin + 2048]
        sizes = length[own]
        at = np.tile(model.start, (len(own), 1))
        flat, offset = np.concatenate([texts[k] for k in own]), np.concatenate([[0], np.cumsum(sizes)[:-1]])
        for t in range(int(sizes[0]) if len(sizes) else 0):
            n = int(np.searchsorted(-sizes, -t, "left"))  # texts longer than t, which come first
            at = (at[:n] if t == 0 else at[:n] @ model.move) * model.emit[flat[offset[:n] + t]]
            scale = at.sum(axis=1)
            total[own[:n]] += np.log10(scale)
            at /= scale[:, None]
    return total


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in batches:
        for start in range(0, len(batch), 2048):
            part = [hashes.of(words(text)) for text in batch["text"].iloc[start:start + 2048]]
            found, count = np.unique(np.concatenate([*part, np.full(len(part), END, np.uint64)]), return_counts=True)
            yield pd.DataFrame({"word": found.view(np.int64), "count": count})


def _encode(symbols):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, logs = symbols.value
        hashes = WordHashes()
        for batch in batches:
            coded, rare, base, there = [], [], [], []
            for text in batch["text"]:
                own = np.append(hashes.of(words(text)), np.uint64(END)).view(np.int64)
                at = np.minimum(np.searchsorted(known, own), len(known) - 1) if len(known) else np.zeros(len(own), int)
                held = known[at] == own if len(known) else np.zeros(len(own), bool)
                coded.append(np.where(held, at + 1, 0).astype("<u2").tobytes())
                rare.append(own[~held])
                base.append(float(logs[at[held]].sum()))
                there.append(int(held.sum()))
            yield batch.drop(columns="text").assign(
                symbols=coded, rare=rare, base=base, known=there, n_tokens=[len(x) // 2 for x in coded])
    return rows


def _texts(batch: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u2").astype(np.int64) for x in batch["symbols"]]


def _expect(model):
    """Expected counts of a whole task: one row per symbol used; starts and moves take the numbers below 0."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for symbols, first in _stretches(_texts(batch)):
                found = expected_counts(model.value, symbols, first)
                total = found if total is None else _add(total, found)
        if total is not None:
            used = np.flatnonzero(total.emit.sum(axis=1))
            table = pd.DataFrame(np.vstack([total.start[None], total.move, total.emit[used]]), columns=[f"s{k}" for k in range(STATES)])
            table.insert(0, "symbol", np.concatenate([-np.arange(1, STATES + 2), used]))
            yield table
    return rows


def _likelihood(model):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="symbols").assign(latent=log10_likelihood(model.value, _texts(batch)))
    return rows


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text",
                rounds: int = 2, start_rows: int = 1000) -> DataFrame:
    """Log10 probability of every whole text under a model of the texts that are not held out.

    Returns ``<id_column>, held_out, n_tokens`` (words and one end), ``n_known`` (tokens that the training texts hold),
    ``train_tokens`` (their number of tokens), ``base_score`` (each token alone, counts plus one) and ``score`` (the
    hidden Markov model).  All training texts count, in word counts and in each of ``rounds`` rounds of Baum-Welch;
    the rounds start from a model of ``start_rows`` texts with the smallest hashes.  Null and empty texts hold only
    their end; where ``held_out`` is null the text is trained on.  Repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    shared_root(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).alias("text"))
    counts = rows.where("NOT held_out").select("text").mapInPandas(_count, "word long, count long").groupBy("word").agg(
        F.sum("count").alias("count")).checkpoint()
    trained, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    top = sorted((r["word"], r["count"]) for r in counts.orderBy(F.desc("count"), "word").limit(SYMBOLS).collect())
    known, uses = np.array([w for w, _ in top], np.int64), np.array([c for _, c in top], np.float64)
    shared = spark.sparkContext.broadcast((known, np.log10(uses + 1)))
    coded = rows.mapInPandas(_encode(shared), "id long, held_out boolean, symbols binary, rare array<long>, base double, "
                             "known long, n_tokens long").withColumn("node", F.monotonically_increasing_id()).checkpoint()

    training = coded.where("NOT held_out").select("symbols")
    sample = training.where(F.length("symbols") <= 20_000)
    sample = smallest_hashes(sample, F.col("symbols"), start_rows).toPandas()
    model = first_model(_texts(sample), len(known) + 1)
    for _ in range(rounds):
        found = training.mapInPandas(_expect(spark.sparkContext.broadcast(model)), "symbol int, " + ", ".join(
            f"s{k} double" for k in range(STATES))).groupBy("symbol").agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(STATES)])
        found = found.toPandas()  # at most one row per symbol
        total = np.zeros((len(known) + 1 + STATES + 1, STATES))
        total[found["symbol"].to_numpy()] = found.drop(columns="symbol").to_numpy()
        # Every symbol keeps a little of its overall share in each state, and the rare one never has none.
        emit = total[:len(known) + 1]
        share = np.append(max(trained - uses.sum(), 0) + 1, uses)[:, None]
        model = _normal(Model(total[-1] + 0.1, total[-2:-STATES - 2:-1] + 0.1, emit + 1e-3 * share))

    # Words without a symbol: their counts, by one join.
    rare = coded.select("node", F.explode("rare").alias("word")).groupBy("node", "word").agg(F.count(F.lit(1)).alias("times"))
    rare = rare.join(counts, "word").groupBy("node").agg(
        F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("rare_base"), F.sum("times").alias("rare_known"))
    scored = coded.select("node", "id", "held_out", "base", "known", "n_tokens", F.size("rare").cast("long").alias("n_rare"), "symbols").mapInPandas(
        _likelihood(spark.sparkContext.broadcast(model)),
        "node long, id long, held_out boolean, base double, known long, n_tokens long, n_rare long, latent double")
    # Counts plus one of all words that share the common symbol, and one for those never seen.
    others = float(trained - uses.sum() + kinds - len(known) + 1)
    alone = F.coalesce("rare_base", F.lit(0.0))
    return scored.join(rare, "node", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(trained)).cast("long").alias("train_tokens"),
        (F.col("base") + alone - F.col("n_tokens") * float(np.log10(trained + kinds + 1))).alias("base_score"),
        (F.col("latent") + alone - F.col("n_rare") * float(np.log10(others))).alias("score"))
