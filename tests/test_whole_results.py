"""Loads and reports keep every row they should: large values, unknown systems, emptied months, odd text."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from medledger import session
from medledger.functions import dates, measures
from medledger.operators import catalog, customers, inventory, warehouse
from medledger.plans import ingest
from medledger.plans import warehouse as loads
from medledger.sources import files
from medledger.sources.tables import SCHEMAS

from .conftest import data_dir


def test_month_end_stock_beyond_32_bits(spark):
    day = dt.date(2019, 8, 31)
    stock = spark.createDataFrame([(1, Decimal(3_000_000_000), day), (1, Decimal("5.9"), day)],
                                  "goodsid bigint, qty decimal(18,4), day date")
    assert [r.surplusqty for r in warehouse.month_end_stock(stock).collect()] == [3_000_000_005]


def test_stored_reorder_report_keeps_large_product_ids(spark):
    assert dict(inventory.REORDER_STORED_SCHEMA)["goodsid"] == "bigint"


def test_customers_of_an_unknown_system_stay(spark):
    rows = [("8000", "a", "n", "t", None, None, None, None, None, None, None, None, None)]
    raw = spark.createDataFrame(rows, SCHEMAS["source_customers"])
    area = spark.createDataFrame([], SCHEMAS["area"])
    assert [r.id for r in customers.conform(raw, area).collect()] == ["8000a"]


def test_conform_sales_returns_all_months(spark):
    lines = spark.createDataFrame(
        [("1", "20190801", "20007", "2000x", "2000", 2.0, 10.0), ("2", "20190901", "20007", "2000y", "2000", 1.0, 0.5)],
        "id string, sdate string, goodsid string, customerid string, accountid string, productnumber double, amount double")
    links = spark.createDataFrame([("2000x", 9)], "customerid string, pcd_id bigint")
    goods = spark.createDataFrame([("20007", 70, Decimal("2"))], "bus_goodsid string, ownproduct_id bigint, quantity decimal(18,4)")
    got = {(r.id, r.goodsid, r.customerid, r.productnumber, r.is_gift) for r in catalog.conform_sales(lines, links, goods).collect()}
    assert got == {("1", "70", 9, 4.0, 0), ("2", "70", 0, 2.0, 0)}
    assert catalog.conform_sales(lines, links, goods, "201909").count() == 1


def test_text_that_is_no_number(spark):
    texts = ["12D", "1f", "NaN", "Infinity", "", "x", None, "1.2345678E3", "-3.9", " 7 ", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1)
    got = df.select(measures.text_to_int(F.col("t")).alias("i"), dates.epoch_days_to_date(F.col("t")).alias("d")).collect()
    assert [r.i for r in got] == [None] * 7 + [1234, -3, 7, 0]
    assert [r.d for r in got][:7] == [None] * 7


def test_a_table_made_elsewhere_is_never_dropped(spark, tmp_path):
    database = session.catalog_database(spark)
    spark.range(3).write.mode("overwrite").saveAsTable(f"{database}.made_elsewhere")
    with pytest.raises(ValueError):
        files.register_table(spark, f"{database}.made_elsewhere", spark.range(1).schema, str(tmp_path))
    assert spark.table(f"{database}.made_elsewhere").count() == 3


def test_reloading_an_emptied_month_empties_it(spark, tmp_path):
    name = f"{session.catalog_database(spark)}.emptied_month"
    rows = spark.range(3)
    for month in ("2019-07", "2019-08"):
        loads.load_month(spark, rows, month, name, str(tmp_path))
    table = loads.load_month(spark, rows.where("id < 0"), "2019-08", name, str(tmp_path))
    assert {(r.dt, r["count"]) for r in table.groupBy("dt").count().collect()} == {("201907", 3)}


def test_quarantine_shows_the_last_load(spark, tmp_path):
    columns = [c.split(" ")[0] for c in SCHEMAS["ledger"].split(", ")]

    def load(qty):
        row = dict.fromkeys(columns) | {"saledtlid": 1, "goodsid": 1, "warehouseid": 1, "saletype": "x",
                                        "qty": Decimal(qty), "day": dt.date(2019, 8, 1)}
        spark.createDataFrame([tuple(row.values())], SCHEMAS["ledger"]).write.mode("overwrite").parquet(f"{tmp_path}/in")
        out = ingest.ingest_ledger_files(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/bad")
        return out.count(), spark.read.schema("reason string").parquet(f"{tmp_path}/bad").count()

    load(5)
    assert load(-5)[1] == 1
    assert load(5) == (1, 0)


def test_stock_cover_uses_the_stock_of_its_day(spark):
    day, later = dt.date(2019, 5, 31), dt.date(2019, 8, 31)
    lot = (1, 1, "L", "B")
    stock = spark.createDataFrame(
        [(*lot, Decimal(10), day), (*lot, Decimal(10), day), (*lot, Decimal(99), later)],
        "goodsid bigint, warehouseid bigint, lots string, batch string, qty decimal(18,4), day date")
    ledger = spark.createDataFrame([], SCHEMAS["ledger"])
    goods = spark.createDataFrame([(1, "g")], "goodsid bigint, goodsname string")
    assert [r.stock_qty for r in inventory.stock_cover_days(stock, ledger, goods, "2019-06-01").collect()] == [10]


def test_build_of_chosen_months_leaves_the_others(spark):
    folder = data_dir("odd")
    everything = [tuple(r) for r in loads.warehouse_build(spark, folder).collect()]
    at = warehouse.FACT_COLUMNS.index("cfr_month")
    months = sorted({r[at] for r in everything if r[at]})
    first, empty = months[0], "1999-01"
    got = loads.warehouse_build(spark, folder, [f"{first[:4]}-{first[4:]}", empty]).collect()
    assert Counter(map(tuple, got)) == Counter(r for r in everything if r[at] == first)
    assert spark.table("medledger.sale_fact").count() == len(everything)
