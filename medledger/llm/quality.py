"""Quality classifier of texts on learned subword embeddings.

Words, word pairs and character 3- and 4-grams are hashed into one table of
small vectors.  A text is the average of the vectors of all its features; a
softmax layer turns it into class probabilities.  Vectors and layer are trained
together by stochastic gradient descent in numpy on a bounded sample.  For two
classes the log-odds of a text are an average of one number per feature, so
scoring needs only that table of ``2**BITS`` numbers, whatever the corpus size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.llm.samples import smallest_hashes

BITS = 18
_ODD = np.uint32(2654435761)


def _slots(x: np.ndarray, kind: int) -> np.ndarray:
    return ((x ^ np.uint32(kind * 0x1F123BB5)) * _ODD) >> np.uint32(32 - BITS)


def features(text: str | None) -> np.ndarray:
    """Table slots of all features of the whole text, repeated as often as they occur."""
    data = b" " + (text or "").encode("utf-8", "surrogatepass") + b" "
    x = np.frombuffer(data, np.uint8).astype(np.uint32)
    three = x[:-2] << np.uint32(16) | x[1:-1] << np.uint32(8) | x[2:] if len(x) > 2 else x[:0]
    four = three[:-1] << np.uint32(8) | x[3:]
    found = data.split()
    single = np.fromiter(map(zlib.crc32, found), np.uint32, len(found))
    double = single[:-1] * np.uint32(31) + single[1:]
    return np.concatenate([_slots(three, 1), _slots(four, 2), _slots(single, 3), _slots(double, 4)])


def train(texts: list[str | None], labels: list[int], size: int = 8, epochs: int = 4,
          rate: float = 0.5, seed: int = 1) -> tuple[np.ndarray, float]:
    """Log-odds per feature slot, and their constant, learned from labelled texts (1 or 0).

    Features take many times the memory of their text, so only those of one text are held, and found anew in each epoch.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (1 << BITS, size)).astype(np.float32)
    layer, constant = np.zeros((2, size), np.float32), np.zeros(2, np.float32)
    steps, done = max(1, epochs * len(texts)), 0
    for _ in range(epochs):
        for at in random.permutation(len(texts)):
            slots, counts = np.unique(features(texts[at]), return_counts=True)
            if not len(slots):
                continue
            share = (counts / counts.sum()).astype(np.float32)
            mean = share @ vectors[slots]
            odds = layer @ mean + constant
            wrong = np.exp(odds - odds.max())
            wrong /= wrong.sum()
            wrong[labels[at]] -= 1
            step = np.float32(rate * (1 - done / steps))
            back = wrong @ layer
            layer -= step * np.outer(wrong, mean)
            constant -= step * wrong
            # Each vector moves by its share of the text; scaled so that long texts teach as much as short ones.
            vectors[slots] -= np.outer(step * np.sqrt(len(slots)) * share, back)
            done += 1
    return vectors @ (layer[1] - layer[0]), float(constant[1] - constant[0])


def _score(model, constant: float):
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = model.value
        for texts in batches:
            odds = np.full(len(texts), constant)
            for at, text in enumerate(texts):
                slots = features(text)
                if len(slots):
                    odds[at] += weights[slots].mean(dtype=np.float64)
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -500, 500))))
    return scores


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 4000,
                sample_chars: int = 32_768) -> tuple[np.ndarray, float]:
    """Train on at most ``sample_rows`` labelled texts of at most ``sample_chars`` characters each.

    The sample is the rows with the smallest hashes of their ids, so it is the
    same at every run and spread over the corpus.  Null texts, ids and labels
    are left out, as are ids that are labelled both ways.  Without any label
    every text scores 0.5.
    """
    named = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("most")).where("label = most")
    able = docs.select("doc_id", "text").where(F.length("text").between(1, sample_chars)).join(
        named.select("doc_id", "label"), "doc_id")
    taken = smallest_hashes(able, F.col("doc_id"), sample_rows).collect()
    return train([row["text"] for row in taken], [int(row["label"]) for row in taken])


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], text_column: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` and ``score``, the probability of label 1 of the whole text.

    Null and empty texts score what the model says of no features: its constant.
    Only the text takes part in the score.
    """
    weights, constant = model
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    score = F.pandas_udf(_score(shared, constant), "double")
    return docs.select(*(keep or ["doc_id"]), score(text_column).alias("score"))
