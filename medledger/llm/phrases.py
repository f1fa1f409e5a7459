"""Frequent phrases of two to four words whose words belong together, per language.

Words are counted first, then phrases of two, three and four words.  A longer
phrase can only be frequent if the shorter ones at its start and end are, so
each pass looks only at places where both were.  What the passes remember of
the shorter phrases is a table of bits of fixed size: a wrong hit there costs a
little work and changes no result.

Most places are taken by few phrases.  Those that are frequent in a bounded
sample of texts are put in a double-array trie, which every task gets.  All
places of a text walk through it at once, word by word, and the states they end
in are counted with one ``bincount``.  All other phrases are counted by their
words.  Spark sums both over all tasks, so the sample decides only how much is
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medledger.llm.samples import smallest_hashes
from medledger.llm.words import mix
from medledger.session import shared_root

LONGEST = 4
#: Bytes of text that are looked at together.
SLICE = 1 << 22
_BITS = 26
_DIGIT = 6
_STEP = np.uint64(0x9E3779B97F4A7C15)

# Pieces end at .,;:!? and line breaks, words at spaces and tabs.
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


def numbered_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Distinct words, and the whole texts as numbers into them; number 0 ends a piece."""
    data = "\n".join(["", *texts, ""]).encode().translate(_LETTERS).replace(b"\n", b" \n ")
    found = pc.split_pattern(pa.array([data[1:]], pa.binary()), " ").flatten().dictionary_encode()
    words, line = found.dictionary, found.indices.to_numpy()
    return words, line[line != words.index(b"").as_py()]


class Trie:
    """Double-array trie of phrases of one length, given as rows of word numbers.

    A word is a fixed number of 6-bit digits.  The child of state ``s`` for digit ``d`` lies in the block of 64
    places that ``base[s]`` points into, ``d`` places on and around; it exists if ``check`` holds ``s`` there.
    """

    def __init__(self, phrases: np.ndarray):
        self.digits = max(1, -(-int(phrases.max(initial=0)).bit_length() // _DIGIT))
        node, parents, digits, total = np.zeros(len(phrases), np.int64), [], [], 1  # level by level; 0 is the root
        for word in phrases.T:
            for k in range(self.digits):
                keys, own = np.unique(node << _DIGIT | word >> _DIGIT * k & 63, return_inverse=True)
                parents.append(keys >> _DIGIT)
                digits.append(keys & 63)
                node = total + own
                total += len(keys)
        parent, digit = np.concatenate(parents), np.concatenate(digits)
        base, blocks = self._bases(parent, digit, total)
        place = np.append(0, self._child(base[parent], digit))
        self.base, self.check = np.zeros(64 * blocks, np.int32), np.full(64 * blocks, -1, np.int32)
        self.base[place] = base
        self.check[place[1:]] = place[parent]
        #: The state in which each phrase ends.
        self.ends = place[node]

    @staticmethod
    def _child(base: np.ndarray, digit: np.ndarray) -> np.ndarray:
        return base & -64 | base + digit & 63

    @staticmethod
    def _bases(parent: np.ndarray, digit: np.ndarray, total: int) -> tuple[np.ndarray, int]:
        """Bases under which no two nodes share a place, and the number of blocks; block 0 holds the root alone."""
        need = np.zeros(total, np.uint64)
        np.bitwise_or.at(need, parent, np.uint64(1) << digit.astype(np.uint64))
        children = np.bincount(parent, minlength=total)
        waiting = np.argsort(-children, kind="stable")[:np.count_nonzero(children)]
        base, taken, random = np.zeros(total, np.int64), np.zeros(1, np.uint64), np.random.default_rng(1)
        taken[0] = ~np.uint64(0)
        turn = 0
        while len(waiting):
            if turn % 64 == 0:  # an empty block takes any node, so each of these leaves fewer waiting
                taken = np.append(taken, np.zeros(int(children[waiting].sum()) // 48 + 1, np.uint64))
            some = waiting[:len(taken)]
            blocks = random.permutation(len(taken))[:len(some)]
            shift = random.integers(1, 64, len(some))
            left, right = shift.astype(np.uint64), (64 - shift).astype(np.uint64)
            turned = need[some] << left | need[some] >> right
            fits = taken[blocks] & turned == 0
            taken[blocks[fits]] |= turned[fits]
            base[some[fits]] = blocks[fits] * 64 + shift[fits]
            waiting = np.append(waiting[len(some):], some[~fits])
            turn += 1
        return base, len(taken)

    def walk(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """States after one more word each; -1 where no phrase of the trie goes on like that."""
        for k in range(self.digits):
            to = self._child(self.base[states], words >> _DIGIT * k & 63)
            states = np.where((states >= 0) & (words >= 0) & (self.check[to] == states), to, -1)
        return states


@dataclass
class Head:
    """Phrases that many places are taken by: their words' numbers by language, themselves, and their trie."""

    words: dict[tuple[str, bytes], int]
    phrases: list[tuple[str, str]]
    trie: Trie


def _head(phrases: list[tuple[str, str]]) -> Head:
    words: dict[tuple[str, bytes], int] = {}
    rows = [[words.setdefault((lang, word), len(words)) for word in phrase.encode().split(b" ")]
            for lang, phrase in phrases]
    return Head(words, phrases, Trie(np.array(rows, np.int64)))


def _keys(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _joined(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of a phrase from that of all but its last word, and that word's."""
    return mix(first * _STEP + last)


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - _BITS)
    return bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) > 0


def _rows(lang: str, phrases: pa.Array, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(phrases), 100_000):
        some = phrases[start:start + 100_000].cast(pa.string())
        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(some)), some, pa.array(counts[start:start + 100_000], pa.int64())], ["lang", "phrase", "count"])


def _word_counts(lang: str, texts: list[str]) -> Iterator[pa.RecordBatch]:
    words, line = numbered_words(texts)
    counts = np.bincount(line, minlength=len(words))
    counts[0] = 0
    seen = np.flatnonzero(counts)
    yield from _rows(lang, pa.array([b""], pa.binary()), counts.sum(keepdims=True))
    yield from _rows(lang, words.take(seen), counts[seen])


def _phrase_counts(lang: str, texts: list[str], size: int, bits: list[np.ndarray], head: Head | None,
                   seen: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Phrases of ``size`` words and their counts; those of the head are counted in ``seen``, by state, instead."""
    words, line = numbered_words(texts)
    spelled = words.to_numpy(zero_copy_only=False)
    keys = _keys(lang, spelled)
    known = _has(bits[0], keys)
    known[0] = False
    # Numbers of the frequent phrases that start at some places, longer by a word at each level.
    at = np.flatnonzero(known[line])
    phrases, hashes = line[at], keys
    for k in range(1, size):
        starts = np.zeros(len(line) + 1, bool)
        starts[at] = True
        # Where one phrase starts right after another, the two overlap in all but their ends (or are two words).
        on = starts[at + 1]
        at, last = at[on], line[at[on] + k]
        pairs, first, phrases = np.unique(phrases[on].astype(np.int64) * len(words) + last, return_index=True, return_inverse=True)
        if k + 1 < size:
            hashes = _joined(hashes[pairs // len(words)], keys[pairs % len(words)])
            frequent = _has(bits[k], hashes)[phrases]
            at, phrases = at[frequent], phrases[frequent]
    shown = at[first]
    if head:
        numbers = np.fromiter((head.words.get((lang, word), -1) for word in spelled), np.int64, len(words))
        states = np.zeros(len(at), np.int64)
        for k in range(size):
            states = head.trie.walk(states, numbers[line[at + k]])
        seen += np.bincount(states[states >= 0], minlength=len(seen))
        phrases = phrases[states < 0]
    counts = np.bincount(phrases, minlength=len(shown))
    left = np.flatnonzero(counts)
    parts = [words.take(line[shown[left] + k]) for k in range(size)]
    yield from _rows(lang, pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary())), counts[left])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Texts of one language each, about ``SLICE`` characters at a time."""
    for batch in batches:
        for lang, texts in batch.to_pandas().groupby("lang")["text"]:
            part = texts.str.len().cumsum() // SLICE
            for _, some in texts.groupby(part):
                yield lang, list(some)


def _counter(size: int, bits: list, head):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, top = [b.value for b in bits], head and head.value
        seen = np.zeros(len(top.trie.base), np.int64) if top else None
        for lang, texts in _slices(batches):
            yield from _word_counts(lang, texts) if size == 1 else _phrase_counts(lang, texts, size, tables, top, seen)
        if top:
            counts = seen[top.trie.ends]
            for lang, own in groupby(np.flatnonzero(counts).tolist(), lambda k: top.phrases[k][0]):
                own = list(own)
                yield from _rows(lang, pa.array([top.phrases[k][1] for k in own]), counts[own])
    return rows


def count_phrases(texts: DataFrame, size: int, bits: list, head=None) -> DataFrame:
    """``lang, phrase, count`` of phrases of ``size`` words; with single words also the number of all, as phrase ''."""
    found = texts.mapInArrow(_counter(size, bits, head), "lang string, phrase string, count long")
    return found.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _bit_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys = []
        for lang, phrase in zip(batch["lang"], batch["phrase"], strict=True):
            words = _keys(lang, phrase.encode().split(b" "))
            key = words[:1]
            for k in range(1, len(words)):
                key = _joined(key, words[k:k + 1])
            keys.append(key)
        place = np.concatenate([*keys, np.zeros(0, np.uint64)]) >> np.uint64(64 - _BITS)
        yield pd.DataFrame({"slot": (place >> np.uint64(6)).astype(np.int64),
                            "bit": (np.uint64(1) << (place & np.uint64(63))).view(np.int64)})


def _bits(frequent: DataFrame) -> np.ndarray:
    """Bit table of the phrases' hashes: 8 MB, however many there are."""
    slots = frequent.select("lang", "phrase").mapInPandas(_bit_rows, "slot long, bit long").groupBy("slot").agg(F.bit_or("bit").alias("bits"))
    found = slots.toArrow()
    table = np.zeros(1 << _BITS - 6, np.uint64)
    table[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def frequent_phrases(docs: DataFrame, least: int = 30, id_column: str = "doc_id", sample_rows: int = 2000,
                     head_phrases: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to four words that occur at least ``least`` times, and the number of words, per language.

    Returns ``lang, phrase, size, count`` and ``lang, n``.  ``sample_rows`` texts of at most 32,768 characters decide
    which ``head_phrases`` of each length are counted by trie; counts are exact whatever the sample.
    """
    shared_root(docs.sparkSession)
    share = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = count_phrases(texts, 1, []).where((F.col("phrase") == "") | (F.col("count") >= least)).checkpoint()
    found, bits = words.where("phrase <> ''").withColumn("size", F.lit(1)), []
    level = found
    short = docs.where(F.length("text") <= 32_768)
    some = smallest_hashes(short, F.col(id_column), sample_rows).select(texts.columns).fillna("und", "lang").checkpoint()
    for size in range(2, LONGEST + 1):
        bits.append(share(_bits(level)))
        top = count_phrases(some, size, bits).where("count > 2").orderBy(F.desc("count"), "lang", "phrase").limit(head_phrases).collect()
        head = share(_head(sorted((r["lang"], r["phrase"]) for r in top))) if top else None
        level = count_phrases(texts, size, bits, head).where(F.col("count") >= least).withColumn("size", F.lit(size)).checkpoint()
        found = found.unionByName(level)
    return found, words.where("phrase = ''").select("lang", F.col("count").alias("n"))


def collocations(docs: DataFrame, least: int = 30, inside_percent: int = 80, top: int = 2000, **options) -> DataFrame:
    """The ``top`` phrases of each language whose words keep together most.

    A phrase of two to four words that occurs ``a`` times is cut in two where its parts, with ``l`` and ``r``
    occurrences, hold together least: ``score`` is the whole part of 2000000 a / (l + r), at most a million.  Phrases
    that mostly occur (``inside_percent``) within one longer phrase are left out.  Case counts only beyond A-Z.

    Returns ``lang, rank, phrase, a, l, r, n, score``, with ``n`` the number of words of the language.  A null
    language is ``und``; null and empty texts have no words; repeated rows count each time; columns of ``docs`` other
    than id, language and text play no part.  ``options`` go to ``frequent_phrases``.
    """
    counts, totals = frequent_phrases(docs, least, **options)
    able = counts.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cut = able.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    for name, of in (("l", "first"), ("r", "rest")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(of), F.col("count").alias(name)), ["lang", of])
    score = F.expr("(CAST(2000000 AS DECIMAL(7)) * CAST(a AS DECIMAL(19))) div CAST(l + r AS DECIMAL(20))")
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda start: part(start, n))))
    inner = able.where("size > 2").select("lang", F.explode(spans).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20)") * 100 < F.col("a").cast("decimal(20)") * inside_percent))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
