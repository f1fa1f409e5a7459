"""Small round trips: a partitioned tab-delimited table, two-table splits, whole-table ORC replacement."""

import tempfile

from pyspark.sql import functions as F

from medledger.operators import customers as cu
from medledger.sources import files


def test_text_table_create_append_and_read(spark):
    path = tempfile.mkdtemp(prefix="medledger-text-") + "/t"
    rows = spark.createDataFrame([(1, "甲\tx", "201901"), (2, None, "201902"), (3, "c", "201902")],
                                 "id INT, content STRING, dt STRING")
    spark.sql("CREATE DATABASE IF NOT EXISTS scratch_text")
    spark.sql("DROP TABLE IF EXISTS scratch_text.t")
    files.text_table_create(spark, "scratch_text.t", rows.schema, "dt", path, "\t")
    files.append_partitions(rows, path, ["dt"], "csv", sep="\t", header="false")
    spark.catalog.recoverPartitions("scratch_text.t")
    back = spark.table("scratch_text.t")
    assert back.columns == ["id", "content", "dt"]
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rows.collect())
    assert {r.partition for r in spark.sql("SHOW PARTITIONS scratch_text.t").collect()} == {"dt=201901", "dt=201902"}


def test_split_by_flag(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, True)], "id INT, ok BOOLEAN")
    yes, no = cu.split_by(df, "ok")
    assert sorted(r.id for r in yes.collect()) == [1, 3] and [r.id for r in no.collect()] == [2]
    assert yes.columns == ["id"]


def test_overwrite_table_replaces_everything(spark):
    path = tempfile.mkdtemp(prefix="medledger-orc-") + "/d"
    files.overwrite_table(spark.range(10).withColumn("x", F.lit("a")), path, files=3)
    files.overwrite_table(spark.range(4).withColumn("x", F.lit("b")), path, files=1)
    back = spark.read.orc(path)
    assert sorted(r.id for r in back.collect()) == [0, 1, 2, 3] and {r.x for r in back.collect()} == {"b"}
    assert back.inputFiles().__len__() == 1


def test_bulk_lines_round_trip(spark):
    import json

    from medledger.sources import search

    docs = spark.createDataFrame([("7", '{"a":"甲"}'), ("8", '{"a":null}')], "id STRING, body STRING")
    path = tempfile.mkdtemp(prefix="medledger-bulk-") + "/b"
    search.write_bulk(docs, path, "goods")
    lines = [r.value for r in spark.read.text(path).collect()]
    pairs = sorted(zip(lines[0::2], lines[1::2]))
    assert [json.loads(a) for a, _ in pairs] == [{"index": {"_index": "goods", "_id": "7"}},
                                                 {"index": {"_index": "goods", "_id": "8"}}]
    assert [b for _, b in pairs] == ['{"a":"甲"}', '{"a":null}']
    plain = search.bulk_lines(docs.select("body"), "w", with_ids=False).collect()
    assert all(json.loads(r.value.split("\n")[0]) == {"index": {"_index": "w"}} for r in plain)
