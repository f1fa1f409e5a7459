"""Phrase mining against plain counting of small made-up texts, and the trie against a dictionary."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from medledger.llm import phrases

DOCS = "doc_id long, text string, lang string, score string, n string"


def plain(rows, least, top):
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        able = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in able.items():
            longer = [b for q, b in able.items() if len(q) > len(p) and any(q[k:k + len(p)] == p for k in range(len(q)))]
            if not any(100 * b >= 80 * a for b in longer):
                score, _, left, right = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_rows():
    rng = random.Random(4)
    words = ["the", "The", "sea", "was", "ÉTÉ", "été", "a　b", "x\x1cy", "\x00", "𝄞", "￮", "of", "course", "New", "york"]
    texts = []
    for _ in range(400):
        line = [rng.choice(words) if rng.random() < 0.6 else "of course the New York" for _ in range(rng.randint(0, 25))]
        texts.append("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b"]) for w in line))
    texts += [None, "", " \n", "...", texts[0], "of course " * 3000, "aaaa " * 7, "a a a a a"]
    return [(k if k % 50 else None, t, [None, "en", "de", "und"][k % 4], "x", "y") for k, t in enumerate(texts)]


@pytest.mark.parametrize(("least", "top", "head"), [(30, 2000, 100_000), (5, 12, 7), (8, 2000, 0)])
def test_collocations_match_plain_counting(spark, least, top, head):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    got = sorted(tuple(r) for r in phrases.collocations(docs, least, top=top, sample_rows=60, head_phrases=head).collect())
    assert got == plain(rows, least, top)
    assert got


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).collect() == []


@pytest.mark.parametrize("words", [2, 70, 5000])
def test_trie_knows_its_phrases_and_no_others(words):
    rng = np.random.default_rng(5)
    rows = np.unique((words * rng.random((3000, 3)) ** 3).astype(int), axis=0)
    trie = phrases.Trie(rows)
    assert len(np.unique(trie.ends)) == len(rows)
    others = (words * rng.random((3000, 3)) ** 3).astype(int)
    known = {tuple(r): end for r, end in zip(rows.tolist(), trie.ends.tolist())}
    asked = np.concatenate([rows, others, [[-1, 0, 0]]])
    states = np.zeros(len(asked), int)
    for word in asked.T:
        states = trie.walk(states, word)
    assert states.tolist() == [known.get(tuple(r), -1) for r in asked.tolist()]
