"""Corpus operators against brute force, exact round trips and held-out accuracy, with odd rows."""

import math
import os
import random
import re
import tracemalloc
from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from medledger.llm import chat, licenses, markov, mixing, neighbours, packing, personal_data, quality, queries, text_join, vector_dedup, words
from medledger.operators.components import connected_components

from ..conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), queries.TOKENIZER)


def documents(spark, texts, ids=None):
    """Rows with a source each; the last column clashes with a result of some operators."""
    ids = ids or range(len(texts))
    return spark.createDataFrame(
        [(i, t, None, f"s{k % 3}" if k % 7 else None, len(t or ""), "x") for k, (i, t) in enumerate(zip(ids, texts, strict=True))], DOCS)


def made_up_texts(seed=3, count=120):
    """Texts of invented words; some are copies with a few words changed."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choice("ab cd ef gh ij kl mn op qr st uv wx".split()) + rng.choice(["", "x", "y"])
                      for _ in range(rng.randint(5, 120))) for _ in range(count // 3)]
    for _ in range(count - len(texts)):
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(["new", "words", "here"])
        texts.append(" ".join(words))
    return texts + [None, "", " \n ", "one", "One", "two words", texts[0], "z" * 200_000]


def components(n, links):
    part = list(range(n))
    for a, b in links:
        old, new = part[max(a, b)], part[min(a, b)]
        part = [new if p == old else p for p in part]
    return part


def test_components_of_a_long_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(200, 200), (5, 3), (None, 1)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {k: 100 for k in range(100, 160)} | {200: 200}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (2, 75)])
def test_text_join_matches_brute_force(spark, monkeypatch, size, percent):
    texts = made_up_texts()
    sets = []
    for text in texts:
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    part = components(len(sets), links)
    first = {p: part.index(p) for p in part}
    got = text_join.similar_texts(documents(spark, texts), size=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), first[part[i]]) for i, s in enumerate(sets)}
    assert len(links) > 20


def test_text_join_with_repeated_and_null_ids(spark):
    text = "a b c d e f g h"
    rows = documents(spark, [text, text, "other words of a text", text], ids=[5, None, 5, 3])
    assert Counter(tuple(r) for r in text_join.similar_texts(rows, size=3, percent=90).collect()) == Counter(
        [(5, 6, 3), (None, 6, 3), (5, 3, 5), (3, 6, 3)])


def test_one_row_of_each_group_of_copies_stays(spark, tmp_path):
    text, other = "a b c d e f g h", "other words of a longer text"
    rows = [(5, text), (5, text), (5, other), (3, text), (None, text), (None, other), (None, "one more"), (None, "one more"),
            (7, None), (7, None), (8, ""), (None, None), (None, "")]
    documents(spark, [t for _, t in rows], [i for i, _ in rows]).repartition(3).write.parquet(f"{tmp_path}/documents")
    got = corpus_pipeline.keep_one_of_near_copies(spark, spark.read.parquet(f"{tmp_path}/documents"), "").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(
        [(3, text), (5, other), (None, "one more"), (7, None), (8, ""), (None, None), (None, "")])


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 12))
    x[100:200] = x[:100] + rng.normal(size=(100, 12)) * rng.uniform(0, 0.6, (100, 1))
    labels = [int(k) for k in rng.integers(0, 2, 100)] * 3
    odd = [(300, None, 1), (301, [0.0] * 12, 1), (302, [float("nan")] * 12, 1), (303, [None] + [1.0] * 11, 1), (304, x[0].tolist(), None), (305, [], 1)]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(x, labels, strict=True))] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = [(i, j) for i in range(300) for j in range(i) if labels[i] == labels[j] and unit[i] @ unit[j] >= 0.93]
    count, part = Counter(k for pair in links for k in pair), components(306, links)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_vectors(table).collect()}
    assert got == {i: (count[i], part.index(part[i]), part.index(part[i]) == i) for i in range(306)}
    assert len(links) > 20


def test_neighbours_are_found(spark):
    x = np.random.default_rng(4).normal(size=(1500, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (None, x[0].tolist())],
                                  "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0, count=10).collect()
    found = {(r.query_id, r.vec_id): r.score for r in got}
    right = 0
    for q in range(0, 1500, 20):
        score = x @ x[q]
        score[q] = -np.inf
        right += sum((q, int(k)) in found for k in np.argsort(-score)[:10])
    assert right >= 0.9 * 750
    assert len(got) == 750
    assert all(math.isclose(s, x[q] @ x[v], rel_tol=1e-9) for (q, v), s in found.items())


def test_neighbours_in_clusters_are_found(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 1600)
    rng = np.random.default_rng(6)
    x = np.repeat(rng.normal(size=(40, 32)), 120, axis=0) + 0.1 * rng.normal(size=(4800, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, F.col("vec_id") % 40 == 0, count=10).collect()}
    score = x[::40] @ x.T
    score[np.arange(120), np.arange(0, 4800, 40)] = -np.inf
    right = sum((40 * q, int(k)) in found for q in range(120) for k in np.argsort(-score[q])[:10])
    assert right >= 0.95 * 1200


def test_quality_is_learned_and_held_out(spark):
    folder = data_dir("sf0.01")
    scores = queries.quality_scores(spark, folder)
    labels = queries.table(spark, folder, "labels")
    hit = scores.where("held_out").join(labels, "doc_id").select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert hit > 0.9
    assert all(0 <= r.score <= 1 for r in quality.score_quality(documents(spark, [None, "", "x"]), quality.train([], [])).collect())


def test_quality_training_holds_the_features_of_one_text_at_a_time():
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=20_000)) for _ in range(80)]

    def peak(count):
        tracemalloc.start()
        quality.train(texts[:count], [k % 2 for k in range(count)], epochs=1)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(80) < 1.2 * peak(8)


def test_chat_reads_back_what_was_written(spark):
    # Invented turns with control strings of several templates.
    turns = [(1, 0, "user", "hi <|end|> &lt; [INST]"), (1, 1, "assistant", "</s>&amp;<|user|>"), (1, 2, "user", None),
             (1, 3, "assistant", "é\n"), (1, 4, "user", "bye"), (2, 0, None, "x"), (None, 1, "assistant", ""), (3, 0, "assistant", "a"), (3, 0, "assistant", "a")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").coalesce(1)
    examples = chat.format_examples(table)
    shown = {(r.conv_id, r.example): r for r in examples.collect()}
    assert [shown[1, k].n_turns for k in range(3)] == [2, 4, 5]
    assert [shown[1, k].formatted[shown[1, k].loss_start:][:shown[1, k].loss_chars] for k in range(3)] == ["&lt;/s>&amp;amp;&lt;&#124;user&#124;>", "é\n", ""]
    read = examples.where("is_last").select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()
    assert {r.conv_id: [(t.role, t.text) for t in r.turns] for r in read} == {
        c: [(r or "", t or "") for k, _, r, t in turns if k == c] for c in (1, 2, None, 3)}
    back = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.read_back(examples).collect()}
    assert back == {1: (5, len("</s>&amp;<|user|>") + 2), 2: (1, 0), None: (1, 0), 3: (2, 2)}


def test_packing_plan_is_exact_and_tight():
    rng = np.random.default_rng(1)
    for sizes in ([], [5], [64] * 9, [33] * 40, rng.integers(1, 65, 3000), [1] * 1000):
        histogram = np.bincount(np.array(sizes, int), minlength=65)
        used, runs = np.zeros(65, int), packing.plan(histogram, 64)
        for lengths, times in runs:
            assert sum(lengths) <= 64
            for n in lengths:
                used[n] += times
        assert (used == histogram).all()
        full = sum(t for _, t in runs)
        assert full <= 1.02 * max(math.ceil(sum(sizes) / 64), int(histogram[33:].sum())) + 1


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="no tokenizer files")
def test_packed_pieces_hold_every_token(spark):
    from tokenizers import Tokenizer

    texts = [*made_up_texts(count=60), "It's\tA\r\nTEST  é é <|endoftext|> 12 3"]
    got = packing.pack(documents(spark, texts), TOKENIZER, length=64).collect()
    tokenizer, pieces = Tokenizer.from_file(TOKENIZER), {(r.doc_id, r.piece): r for r in got}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), 64)):
            row = pieces.pop((i, piece))
            own = np.array(ids[start:start + 64], "<u4").tobytes()
            assert (row.start, row.length, row.ids_crc32) == (start, len(own) // 4, packing.zlib.crc32(own))
    assert not pieces
    end = Counter()
    for row in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == end[row.sequence_id]
        end[row.sequence_id] += row.length
    assert max(end.values()) <= 64


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="no tokenizer files")
def test_words_are_encoded_once_whatever_marks_end_them():
    ids = packing._Ids(TOKENIZER)
    # Made up: marks after letters that change their form, and signs of the tokenizer inside words.
    texts = ["house, house. house", "", " (house)...", "\u0130., \u0958., e\u0301., \u00e9.,", "it's' 1., a<|endoftext|> b.", "x<|endoftext|>.", None]
    found, ends = ids.of(pa.array(texts))
    whole = [ids.tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for text in texts]
    assert [x.tolist() for x in np.split(found, ends[:-1])] == whole
    assert {"house", ",", "."} <= ids.known.keys() and not {"house,", "house."} & ids.known.keys()


def test_only_components_beside_a_failed_edge_are_compared_again(spark):
    checked = spark.createDataFrame(
        [(1, 2, True), (2, 3, True), (1, 3, False), (4, 5, True), (5, 6, False), (7, 8, True), (3, 9, True), (10, 11, False)],
        "a long, b long, linked boolean")
    parts = connected_components(checked.where("linked").select("a", "b"))
    # 1 and 3 met over 2, so their failed edge leaves nothing open.
    assert sorted(map(tuple, text_join._parted(checked, parts).collect())) == [(4, 4), (5, 4), (6, 6), (10, 10), (11, 11)]


def test_sketches_are_compared_in_few_steps_with_exact_counts(monkeypatch):
    rng, count, calls = np.random.default_rng(2), np.bitwise_count, []
    monkeypatch.setattr(np, "bitwise_count", lambda x: calls.append(x.size) or count(x))
    pool = rng.integers(0, 2**63, 1000).astype(np.uint64)
    sets = [pool[k % 7:n + k % 5] for k, n in enumerate([300, 310, 500, 520, 530, 300, 900, 40])]
    n = np.array([len(s) for s in sets])
    levels = [max(int(x).bit_length() - 1, 5) for x in n]
    want = np.full((len(n), len(n)), np.inf)
    for i, j in product(range(len(n)), repeat=2):
        cells = 8 << min(levels[i], levels[j])
        odd = np.bincount((np.concatenate([sets[i], sets[j]]) % np.uint64(cells)).astype(int)) % 2
        if i != j and abs(levels[i] - levels[j]) < 2 and odd.sum() <= (n[i] + n[j]) / 19:
            want[i, j] = odd.sum()
    got = text_join._distances(n, np.array([text_join._sketch(s) for s in sets], object), 90)
    assert (got == want).all() and np.isfinite(want).any()
    assert len(calls) <= 2 * len(set(levels))


def test_word_hashes_and_shingles_of_odd_texts():
    # Made up: a word that ends in a zero byte, repeated runs, other blanks, and texts without words.
    texts = ["a a\0 A a a\0 a", "x", " \t\n", "", None, "\u00c9t\u00e9 a\u3000b \0", "b " * 50]
    found = words.word_hashes(pa.array(texts))
    assert [h.tolist() for h in found] == [[xxhash.xxh64_intdigest(w) for w in words.words(t)] for t in texts]
    sets = [words.shingles(h, 2) for h in found]
    assert [len(s) for s in sets] == [3, 1, 0, 0, 0, 2, 1]
    assert all((s[1:] > s[:-1]).all() and s.dtype == np.uint64 for s in sets)


def test_shingles_are_held_for_few_texts_at_once():
    rows = pa.RecordBatch.from_pydict({"id": pa.array(range(1200)), "text": pa.array([f"a b c {k}" for k in range(1199)] + [None])})
    found = list(text_join._describe(3, 90)(iter([rows])))
    assert max(batch.num_rows for batch in found) <= text_join.ROWS < 1200
    assert [n for batch in found for n in batch.column("n").to_pylist()] == [2] * 1199 + [0]


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="no tokenizer files")
def test_sequences_keep_the_order_of_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "STRETCH", 500)
    texts = ["a " * (63 if k % 3 == 0 else 5 + k % 11) for k in range(1800)]  # one source of long texts, two of short ones
    got = packing.pack(documents(spark, texts), TOKENIZER, length=64, order_by=[F.col("doc_id")]).collect()
    last, end = max(r.sequence_id for r in got), Counter()
    for row in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == end[row.sequence_id]
        end[row.sequence_id] += row.length
    assert set(end) == set(range(last + 1))
    assert max(end.values()) <= 64
    assert sum(end.values()) >= 0.97 * 64 * len(end)
    total = sum(r.length for r in got if r.doc_id % 3 == 0) / sum(end.values())
    for part in range(10):
        own = [r for r in got if r.sequence_id * 10 // (last + 1) == part]
        assert abs(sum(r.length for r in own if r.doc_id % 3 == 0) / sum(r.length for r in own) - total) < 0.05
        assert all(abs(r.doc_id / 1800 - part / 10 - 0.05) < 0.2 for r in own)


def test_patterns_match_plain_expressions():
    # Invented addresses and numbers, mixed at random with what surrounds them.
    parts = ["a.b@c-d.example", "@", "x@y", "1.2.3.4", "1.2.3.4.5", "999.1.1.1", "4111 1111 1111 1111", "4111111111111112",
             "+1 (555) 010-9999", "+1", ".", "-", "%", " ", "é", "0", "\n", "_"]
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", r"[0-9]+(?:\.[0-9]+){3}", r"[0-9](?:[ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"]
    rng = random.Random(5)

    def holds(kind, text):
        digits = re.sub("[^0-9]", "", text)
        doubled = sum(sum(map(int, str(int(d) * (1 + k % 2)))) for k, d in enumerate(reversed(digits)))
        return [True, all(int(p) <= 255 for p in text.split(".")) if kind == 1 else None,
                14 <= len(digits) <= 19 and doubled % 10 == 0, 10 <= len(digits) <= 15][kind]

    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(plain) for m in re.finditer(p, text) if holds(k, m[0]))
        assert [(a, k, b) for a, b, k in personal_data.pattern_spans(text)] == want, text


def test_another_writing_of_a_number_is_found(spark):
    # Invented numbers; the second writing lacks the plus sign.
    texts = [f"call +1-555-010-{n} or mail a{n}@b.example now, later 1-555-010-{n} again" for n in range(1000, 1060)] + [None, "", "7 plain 8 words"]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in personal_data.scan_personal_data(docs, personal_data.learn_field(docs)).collect()}
    start = texts[0].index("later ") + 6
    assert f"phone:{start}:{start + 14}" in got[0].spans.split(",")
    assert (got[0].n_phone, got[0].n_email, got[60].masked, got[61].spans, got[62].spans) == (1, 1, None, "", "")
    assert got[0].masked == "call [PHONE] or mail [EMAIL] now, later [PHONE] again"


def test_other_writings_of_a_spaced_number_are_found(spark):
    # Invented numbers; what follows the first one lacks its country code, or has other signs between the digits.
    others = ["(017) 555-{}", "017 555 {}", "1 017 555 {}", "017-555-{}", "555-{}"]
    texts = [f"call +1 (017) 555-{n} or later {others[n % 5].format(n)}, in 19 020 444 {n}" for n in range(7000, 7060)]
    docs = documents(spark, texts)
    got = personal_data.scan_personal_data(docs, personal_data.learn_field(docs)).collect()
    assert {r.doc_id: r.masked for r in got} == {
        k: f"call [PHONE] or later [PHONE], in 19 020 444 {n}" for k, n in enumerate(range(7000, 7060))}


def test_sources_stay_within_a_document_of_their_share(spark):
    count = {"a": 14_000, "b": 4_000, "c": 1_800, "d": 20}
    weights = {"a": 0.5, "b": 0.3, "c": 0.15, "d": 0.05}
    source = F.expr("CASE WHEN id < 14000 THEN 'a' WHEN id < 18000 THEN 'b' WHEN id < 19800 THEN 'c' ELSE 'd' END")
    docs = spark.range(19_820).select(F.col("id").alias("doc_id"), source.alias("source"))
    order = [r.source for r in mixing.mix_sources(docs, weights=weights).orderBy("mix_position").collect()]
    assert Counter(order) == count
    seen, left = Counter(), dict(weights)
    for at, own in enumerate(order, 1):
        seen[own] += 1
        if seen["d"] < count["d"]:  # until the first source runs out
            assert all(abs(seen[s] - w * at) < 1 for s, w in weights.items())
        if seen[own] == count[own]:  # from here on, the others share in proportion to their weights
            del left[own]
            start, before = at, Counter(seen)
        elif len(left) < len(weights):
            assert all(abs(seen[s] - before[s] - w / sum(left.values()) * (at - start)) < 2 for s, w in left.items())


def shares_by_place(sizes, weights):
    """What each source should have had after each place, by sharing out places in proportion to the weights."""
    had = dict.fromkeys(sizes, Fraction(0))
    for _ in range(sum(sizes.values())):
        place = Fraction(1)
        while place:
            running = {s: weights[s] for s in sizes if had[s] < sizes[s]}
            total = sum(running.values())
            part = min(place, *[(sizes[s] - had[s]) * total / w for s, w in running.items()])
            for s, w in running.items():
                had[s] += part * w / total
            place -= part
        yield had


@pytest.mark.parametrize(("sizes", "weights"), [
    ([500, *[25] * 20], [Fraction(1, 2), *[Fraction(1, 40)] * 20]),
    ([70, 70, 70], [Fraction(1, 3)] * 3),
    ([400, 31, 7, 90, 1], [Fraction(1, 10), Fraction(1, 5), Fraction(3, 10), Fraction(3, 20), Fraction(1, 4)]),
    ([9], [Fraction(1)]),
])
def test_every_source_is_always_less_than_a_document_from_its_share(spark, sizes, weights):
    sizes, weights = ({f"s{k}": x for k, x in enumerate(values)} for values in (sizes, weights))
    docs = spark.createDataFrame([(k, s) for s, n in sizes.items() for k in range(n)], "doc_id long, source string")
    got = mixing.mix_sources(docs, weights={s: float(w) for s, w in weights.items()}).orderBy("mix_position").collect()
    assert [r.mix_position for r in got] == list(range(len(got)))
    seen = Counter()
    for row, due in zip(got, shares_by_place(sizes, weights), strict=True):
        seen[row.source] += 1
        assert all(abs(seen[s] - due[s]) < 1 for s in sizes)


def test_sources_without_a_weight_come_last(spark):
    docs = spark.createDataFrame([(None, s) for s in ["a", None, "b", "a", None, "c", "c"]], "doc_id long, source string")
    got = [r.source for r in mixing.mix_sources(docs, weights={"a": 1, None: 1, "b": 0, "gone": 5}).orderBy("mix_position").collect()]
    assert Counter(got[:4]) == {"a": 2, None: 2} and got[0] != got[1] and Counter(got[4:]) == {"b": 1, "c": 2}


def test_mixing_keeps_every_row(spark):
    docs = documents(spark, made_up_texts()).union(documents(spark, ["again"], [1])).withColumn("mix_position", F.lit("clash"))
    got = mixing.mix_sources(docs).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in got) == Counter((r.doc_id, r.text, r.source) for r in docs.collect())
    assert len({r.mix_position for r in got}) == len(got)


def test_likelihood_is_exact_and_sums_to_one():
    rng = np.random.default_rng(0)
    model = markov._normal(markov.Model(rng.random(3), rng.random((3, 3)), rng.random((4, 3))))
    texts = [np.array(x) for x in product(range(4), repeat=3)] + [np.array([1])]
    total = 10 ** markov.log10_likelihood(model, texts)
    brute = [sum(model.start[s[0]] * model.emit[x[0], s[0]] * model.move[s[0], s[1]] * model.emit[x[1], s[1]]
                 * model.move[s[1], s[2]] * model.emit[x[2], s[2]] for s in product(range(3), repeat=3)) for x in texts[:-1]]
    assert np.allclose(total[:-1], brute)
    assert math.isclose(total[:-1].sum(), 1)


def test_language_scores(spark):
    texts = made_up_texts()
    got = markov.score_texts(documents(spark, texts), F.col("doc_id") % 5 == 2, start_rows=50).collect()
    held = [i % 5 == 2 for i in range(len(texts))]
    tokens = [[*(text or "").lower().split(), 0] for text in texts]
    count = Counter(w for words, out in zip(tokens, held, strict=True) if not out for w in words)
    total = sum(count.values())
    for row in got:
        own = tokens[row.doc_id]
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[row.doc_id], len(own), sum(w in count for w in own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert row.score < 0


def test_licenses_match_brute_force(spark):
    notice = dict(licenses.TEMPLATES)["GPL-3.0"]
    texts = [f"some words\n# {notice.upper()}\nmore", "Released under the\nMIT license!\n\nother text", "the GNU General Public License", None, "", "word",
             notice.replace("version 3", "version 2"), " ".join(["long"] * 50_000)]
    got = {(r.doc_id, r.part, r.position, r.license) for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    want = set()
    for i, text in enumerate(texts):
        blocks = re.split(r"\n[ \t\r]*\n", text or "")
        parts = [("line", k, x) for k, x in enumerate((text or "").split("\n"))] + [("paragraph", k, x) for k, x in enumerate(blocks) if "\n" in x]
        for part, k, own in parts + ([("text", 0, text)] if len(blocks) > 1 else []):
            pairs = set(licenses._word_pairs(own))
            best = max((2 * len(pairs & set(p)) / max(1, len(pairs) + len(p)), name) for name, t in licenses.TEMPLATES for p in [licenses._word_pairs(t)])
            if best[0] >= 0.8:
                want.add((i, part, k, best[1]))
    assert got == want
    assert {(0, "line", 1, "GPL-3.0"), (1, "paragraph", 0, "MIT"), (6, "line", 0, "GPL-2.0")} <= got


def test_empty_tables(spark):
    docs = documents(spark, [])
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    results = [
        text_join.similar_texts(docs), licenses.scan_licenses(docs), mixing.mix_sources(docs), vector_dedup.near_vectors(vectors),
        neighbours.nearest(vectors, F.lit(True)), markov.score_texts(docs, F.lit(False)),
        personal_data.scan_personal_data(docs, personal_data.learn_field(docs)),
        chat.read_back(chat.format_examples(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))),
    ]
    if os.path.isfile(TOKENIZER):
        results.append(packing.pack(docs, TOKENIZER))
    assert [r.count() for r in results] == [0] * len(results)
