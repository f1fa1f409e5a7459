"""Purchase proposals, expected write-offs and the watchlist, with worked values."""

import datetime
from collections import defaultdict
from decimal import ROUND_DOWN, Decimal

import pytest
from medledger.operators import warehouse as wh
from medledger.plans import inventory, warehouse
from medledger.sources.tables import SCHEMAS, Tables

from .conftest import data_dir
from .test_new_reports import day, ledger


def stock(spark, rows):
    """Stock rows from (product, warehouse, lot, qty, amount, expiry) on the as-of day."""
    return spark.createDataFrame([(g, w, Decimal(q), None if a is None else Decimal(a), lot, "b", e and day(e), day("2019-10-20"))
                                  for g, w, lot, q, a, e in rows], SCHEMAS["stock"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_write_offs_equal_selling_lot_by_lot(spark, folder):
    t = Tables(spark, data_dir(folder))
    as_of = day("2019-10-20")
    sold = defaultdict(Decimal)
    for g, kind, qty, _ in {(r["goodsid"], r["saletype"], r["qty"], r["saledtlid"]) for r in t.ledger.collect() if day("2019-07-01") <= r["day"] < as_of}:
        sold[g] += {wh.SALE: qty, wh.SALE_RETURN: -qty}.get(kind, 0)
    rows = {tuple(r) for r in t.stock.collect() if r["day"] <= as_of}
    latest = max(r[-1] for r in rows)
    lots = defaultdict(Decimal)
    for g, _, qty, _, lot, batch, expiry, own in rows:
        if own == latest and expiry:
            lots[g, expiry, lot, batch] += qty
    want, gone = {}, defaultdict(Decimal)
    for (g, expiry, lot, batch), qty in sorted(lots.items()):
        if qty > 0:
            until = max((expiry - as_of).days, 0)
            expected = (max(sold[g], Decimal(0)) * until / 111).quantize(Decimal("0.0001"), ROUND_DOWN)
            sells = min(qty, expected - gone[g])
            gone[g] += sells
            want[g, lot, batch, expiry] = (qty, expected, qty - sells)
    got = inventory.expiry_write_offs(spark, data_dir(folder)).collect()
    assert {tuple(r)[:4]: tuple(r)[4:7] for r in got} == want and len(got) == len(want) > 0


def test_stock_extract_writes_three_tables(spark):
    got = warehouse.keyed_stock_extract(spark, data_dir("odd"))
    assert got.count() == Tables(spark, data_dir("odd")).stock.where("day >= DATE'2018-01-01'").count()
    root = spark.conf.get("spark.medledger.root")
    for name, columns in (("customer_extract", ["customerid", "customername", "customertype"]), ("goods_extract", None)):
        rows = spark.read.orc(f"{root}/medledger/{name}")
        assert rows.count() > 0 and columns in (None, rows.columns)


def test_stock_row_key(spark):
    rows = stock(spark, [(12, 3, "x", "-2.9", None, None)])
    assert tuple(wh.keyed_stock_extract(rows, "2018-01-01").first()) == (
        "123xb2019-10-20", 12, 3, -2, None, "x", "b", None, datetime.date(2019, 10, 20))
