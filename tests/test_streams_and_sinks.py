"""Streams, sinks and distributed algorithms checked against brute force or exact round trips."""

import contextlib
import io
import os
import re
import tempfile
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from medledger.operators.ids import assign_ids
from medledger.operators.places import area_ancestors
from medledger.plans import changes, customers, ingest, inventory, warehouse
from medledger.sources import search
from medledger.sources.tables import read_table
from medledger.streaming import word_count as wc

from .conftest import data_dir

ODD = data_dir("odd")
SF01 = data_dir("sf0.01")


def _scratch():
    return tempfile.mkdtemp(prefix="medledger-t-")


def _cells(df):
    return Counter((r.target, r.rowkey, r.column, r.value) for r in df.collect())


def test_change_capture_job_matches_batch(spark):
    got = _cells(changes.change_capture(spark, ODD))
    assert got == _cells(changes.apply_changes(spark, ODD))
    assert got == _cells(changes.change_capture(spark, ODD))


def _brute_words(texts):
    counts = Counter()
    for t in texts:
        if not t:
            continue
        lines = re.split(r"\r\n|\r|\n", t)
        for line in lines[:-1] if lines[-1] == "" else lines:
            parts = line.split(" ")
            while line and parts and parts[-1] == "":
                parts.pop()
            counts.update(parts)
    return counts


def test_empty_lines_count_as_one_empty_word(spark):
    # Made-up texts: empty lines within and at the end, a line of spaces, and no text.
    texts = spark.createDataFrame([("a\n\nb\r\n",), ("\n",), ("a\n  \n\n",), ("",), (None,)], "text string")
    got = {r.word: r["count"] for r in wc.count_words(wc.document_lines(texts)).collect()}
    assert got == {"a": 2, "b": 1, "": 3}


def test_word_count_matches_brute_force(spark):
    docs = read_table(spark, ODD, "documents")
    want = _brute_words([r.text for r in docs.select("text").collect()])
    got = {r.word: r["count"] for r in ingest.stream_word_count(spark, ODD).collect()}
    assert got == dict(want)


def test_word_count_from_text_files_in_batches(spark):
    folder = _scratch()
    # Made-up lines: leading, doubled and trailing spaces, a tab, and an empty line.
    lines = ["a b  c ", " a\tb", "", "c c"]
    for i, line in enumerate(lines):
        with open(os.path.join(folder, f"part-{i}.txt"), "w", encoding="utf-8") as f:
            f.write(line + "\n")
    base = _scratch()
    q = wc.start_word_count(wc.text_file_lines(spark, folder, max_files_per_trigger=1), base + "/counts",
                            base + "/ckpt", available_now=True)
    q.awaitTermination()
    got = {r.word: r["count"] for r in wc.total_counts(spark, base + "/counts").collect()}
    assert got == dict(_brute_words([line + "\n" for line in lines]))


def _brute_ancestors(rows):
    by_id = {i: (p, n) for i, p, n in rows}
    out = {}
    for i, (p, n) in by_id.items():
        path, seen, cur = [n], {i}, i
        ok = True
        while by_id[cur][0] != 0:
            nxt = by_id[cur][0]
            if nxt not in by_id or nxt in seen:
                ok = False
                break
            seen.add(nxt)
            cur = nxt
            path.insert(0, by_id[cur][1])
        out[i] = (len(path) - 1, cur, by_id[cur][1], path) if ok else (None, None, None, None)
    return out


def test_area_ancestors_matches_brute_force(spark):
    area = read_table(spark, ODD, "area")
    extra = [(90001, 90002, "环甲"), (90002, 90001, "环乙"), (90003, 99999, "断链"), (90004, 90003, "断链下"),
             (90005, 90004, "更深")]
    chain = [(91000 + k, (91000 + k - 1) if k else 0, f"层{k}") for k in range(40)]
    rows = [tuple(r) for r in area.collect()] + extra + chain
    df = spark.createDataFrame(rows, "id BIGINT, pid BIGINT, name STRING")
    got = {r.id: (r.depth, r.root_id, r.root_name, r.path) for r in area_ancestors(df).collect()}
    assert got == _brute_ancestors(rows)
    assert got[91039][0] == 39


def test_assign_ids_gap_free_and_ordered(spark):
    df = customers.assign_ids(spark, ODD, start=100)
    rows = df.collect()
    seqs = sorted(r.seq for r in rows)
    assert seqs == list(range(100, 100 + len(rows)))
    keyed = sorted(rows, key=lambda r: r.seq)

    def k(r):
        return tuple((v is not None, v) for v in (r.system, r.source_id, r.updated_at, r.name, r.address))
    assert all(k(a) <= k(b) for a, b in zip(keyed, keyed[1:]))


def test_assign_ids_spreads_a_hot_key(spark):
    df = spark.range(0, 20000).select((F.col("id") % 3 == 0).cast("int").alias("k"), "id")
    out = assign_ids(df, [F.col("k")], 0, "seq", num_partitions=8).collect()
    assert sorted(r.seq for r in out) == list(range(20000))
    assert max(r.seq for r in out if r.k == 0) < min(r.seq for r in out if r.k == 1)


def test_approx_buyers_within_bounds(spark):
    approx = {(r.goodsid, r.month): r.buyers for r in warehouse.approx_buyers_per_goods_month(spark, SF01).collect()}
    ledger = read_table(spark, SF01, "ledger").where(F.col("saletype") == "销售出库")
    exact = {(r.goodsid, r.month): r.n for r in ledger.groupBy("goodsid", F.date_format("day", "yyyy-MM").alias("month"))
             .agg(F.countDistinct("customerid").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    close = sum(1 for k in exact if abs(approx[k] - exact[k]) <= 0.1 * max(exact[k], 1))
    assert close >= 0.95 * len(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.25 * max(exact[k], 1) for k in exact)


def test_search_upsert_reads_back_without_a_join_where_all_documents_are_new(spark, capsys):
    path, schema = _scratch() + "/docs", "id STRING, body STRING"
    for body in ("a", "b"):  # a first load, then one that replaces every document
        load = search.upsert_documents(spark.createDataFrame([("1", body), ("2", body)], schema), path)
        assert sorted(map(tuple, load.collect())) == [("1", body), ("2", body)]
        load.explain()
        plan = capsys.readouterr().out
        assert "FileScan" in plan and "Join" not in plan and "Exchange" not in plan
    load = search.upsert_documents(spark.createDataFrame([("2", "c"), ("3", "c")], schema), path)
    assert sorted(map(tuple, load.collect())) == [("2", "c"), ("3", "c")]
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == ["1", "2", "3"]


def test_jdbc_write_overwrites(spark):
    a = inventory.jdbc_write(spark, ODD)
    b = inventory.jdbc_write(spark, ODD)
    assert Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.collect())
    assert Counter(tuple(r) for r in b.collect()) == Counter(tuple(r) for r in inventory.stock_on_hand(spark, ODD).collect())


def test_ledger_ingest_rerun_and_quarantine(spark):
    first = Counter(tuple(r) for r in ingest.ledger_ingest(spark, ODD).collect())
    second = Counter(tuple(r) for r in ingest.ledger_ingest(spark, ODD).collect())
    assert first == second
    ids = [k[0] for k in first.elements()]
    assert len(ids) == len(set(ids))
    raw = read_table(spark, ODD, "ledger")
    valid = raw.where("saledtlid is not null and goodsid is not null and warehouseid is not null and saletype "
                      "is not null and qty is not null and day is not null and qty > 0")
    assert len(ids) == valid.select("saledtlid").distinct().count()


def test_sort_rows_order(spark):
    rows = warehouse.sort_rows(spark, ODD).collect()
    keys = [((r.goodsid is not None, r.goodsid), (r.saledtlid is not None, r.saledtlid)) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == read_table(spark, ODD, "ledger").count()


PLANNED = [
    (warehouse.sale_fact, "warehouse"), (warehouse.sale_detail, "warehouse"),
    (inventory.reorder_report, "inventory"), (inventory.slow_movers, "inventory"),
    (customers.locate_customers, "customers"), (changes.apply_changes, "changes"),
]


@pytest.mark.parametrize("job,_", PLANNED)
def test_plans_stay_in_the_jvm(spark, job, _):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        job(spark, ODD).explain(mode="formatted")
    plan = buf.getvalue()
    assert "Scan parquet" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
