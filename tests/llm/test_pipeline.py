"""The stages from raw documents to packed sequences on small made-up tables."""

import random

import pytest

import corpus_pipeline

LABELS = "doc_id long, quality int"
# Columns of these names are also results of operators.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, spans string, label int, component_id long"


@pytest.fixture
def folder(spark, tmp_path):
    rng = random.Random(9)
    rows = []
    for k in range(90):
        good = k % 3 > 0
        words = "the sea was calm and we went on with our work".split() if good else "$$$ ### buy %%% now &&&".split()
        rows.append((k, " ".join(rng.choice(words) + (str(rng.randrange(50)) if good else "") for _ in range(60)), "en", "ab"[k % 2], 1, "s", "p", 1, 2))
    # Invented addresses; a copy; rows without text, id or source.
    rows += [(200, rows[1][1] + " write to jane.roe@mail.example.org", None, None, None, None, None, None, None), (201, rows[2][1], "en", "a", 1, "s", "p", 1, 2)]
    rows += [(None, None, None, None, None, None, None, None, None), (300, "", "en", "a", 0, "s", "p", 1, 2)]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(0, 90, 2)], LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_takes_effect_and_keeps_the_columns(spark, folder):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        left[name] = docs.collect()
        assert name == "packing" or docs.columns == columns
    kept = {r["doc_id"] for r in left["quality"]}
    assert {k for k in range(90) if k % 3} <= kept and {None, 200, 201, 300} <= kept and not {k for k in range(0, 90, 3)} & kept
    after = {r["doc_id"] for r in left["near_copies"]}
    assert kept - after == {200, 201} or kept - after == {1, 201}
    texts = {r["doc_id"]: r["text"] for r in left["personal_data"]}
    assert set(texts) == after and "@" not in "".join(t or "" for t in texts.values())
    assert sorted(map(str, left["mixing"])) == sorted(map(str, left["personal_data"]))
    assert {r["doc_id"] for r in left["packing"]} == after


def test_run_gives_what_the_stages_give(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 60 and packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_no_documents(spark, folder, tmp_path):
    empty = tmp_path / "empty"
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(str(empty / "documents.parquet"))
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(str(empty / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(empty)).collect() == []
