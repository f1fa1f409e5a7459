"""Global rank and running total over range partitions, the ABC classes built on it, and lot recall exposure."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from medledger.operators import inventory as inv
from medledger.operators.ranking import running_total

SALE, SALE_RETURN, PURCHASE = "销售出库", "销退验入", "采购入库"


def test_running_total_matches_a_sorted_prefix_sum(spark):
    # Made-up values with many ties and some nulls; the id makes the order total.
    rng = random.Random(7)
    rows = [(i, None if rng.random() < 0.1 else rng.randint(-5, 20)) for i in range(800)]
    df = spark.createDataFrame(rows, "id bigint, v bigint")
    got = running_total(df, "v", [F.col("v").desc_nulls_last(), F.col("id").asc()], num_partitions=7).collect()

    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    total = sum(v for _, v in rows if v is not None)
    acc, expected = 0, {}
    for rank, (i, v) in enumerate(want, start=1):
        acc += v or 0
        expected[i] = (rank, acc)
    assert len(got) == len(rows)
    assert {r.id: (r.rank, r.cumulative) for r in got} == expected
    assert {r.total for r in got} == {total}


def test_running_total_with_one_dominant_value(spark):
    # A third of the rows share one value; ranks stay a gap-free 1..n across partitions.
    rows = [(i, 100 if i % 3 == 0 else i) for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, v bigint")
    got = running_total(df, "v", [F.col("v").asc(), F.col("id").asc()], num_partitions=5).collect()
    assert sorted(r.rank for r in got) == list(range(1, 301))
    last = max(got, key=lambda r: r.rank)
    assert last.cumulative == sum(v for _, v in rows) == last.total


def test_abc_classes_worked_example(spark):
    # Made-up movements.  Window for 2019-10-20: 2019-07-01 <= day < 2019-10-20.
    day = dt.date(2019, 8, 1)
    ledger_rows = [
        (1, SALE, Decimal("80.00"), day),
        (2, SALE, Decimal("10.00"), day),
        (3, SALE, Decimal("3.00"), day),
        (3, SALE, Decimal("3.00"), day),
        (4, SALE, Decimal("2.00"), day),
        (5, SALE, Decimal("2.00"), day),                     # ties with 4; the smaller id ranks first
        (6, SALE, Decimal("5.00"), day),
        (6, SALE_RETURN, Decimal("15.00"), day),             # net -10: class C, unranked
        (7, SALE, None, day),                                # no amount: class C, unranked
        (8, SALE, Decimal("500.00"), dt.date(2019, 6, 30)),  # before the window
        (9, SALE, Decimal("500.00"), dt.date(2019, 10, 20)),  # on the as-of day, outside
        (10, PURCHASE, Decimal("500.00"), day),              # not a sale
    ]
    ledger_rows = [(i, *row) for i, row in enumerate(ledger_rows)]
    ledger_rows.append(ledger_rows[2])  # a movement delivered twice counts once
    ledger = spark.createDataFrame(
        ledger_rows, "saledtlid bigint, goodsid bigint, saletype string, amount decimal(18,2), day date")
    goods = spark.createDataFrame([(i, f"g{i}") for i in range(1, 11)], "goodsid bigint, goodsname string")
    out = inv.abc_classes(ledger, goods, "2019-10-20", num_partitions=3)
    got = {r.goodsid: (r.net_amount, r.sales_rank, r.cum_share, r.abc_class) for r in out.collect()}
    assert got == {
        1: (Decimal("80.00"), 1, 0.80, "A"),
        2: (Decimal("10.00"), 2, 0.90, "B"),   # products before it hold exactly 80%: not A
        3: (Decimal("6.00"), 3, 0.96, "B"),
        4: (Decimal("2.00"), 4, 0.98, "C"),
        5: (Decimal("2.00"), 5, 1.00, "C"),
        6: (Decimal("-10.00"), None, None, "C"),
        7: (None, None, None, "C"),
    }
    assert out.columns == ["goodsid", "goodsname", "net_amount", "sales_rank", "cum_share", "abc_class", "as_of"]


def test_abc_classes_without_positive_sales(spark):
    rows = [(1, 1, SALE_RETURN, Decimal("4.00"), dt.date(2019, 8, 1))]
    ledger = spark.createDataFrame(rows, "saledtlid bigint, goodsid bigint, saletype string, amount decimal(18,2), day date")
    goods = spark.createDataFrame([(1, "g1")], "goodsid bigint, goodsname string")
    (r,) = inv.abc_classes(ledger, goods, "2019-10-20").collect()
    assert (r.net_amount, r.sales_rank, r.cum_share, r.abc_class) == (Decimal("-4.00"), None, None, "C")


def test_lot_recall_exposure_worked_example(spark):
    # Made-up movements of one product in two lots, and made-up parties.
    d1, d2, d3 = dt.date(2019, 8, 1), dt.date(2019, 8, 5), dt.date(2019, 9, 1)
    rows = [
        (1, 7, "L1", "B", 100, SALE, Decimal("10"), d1),
        (2, 7, "L1", "B", 100, SALE, Decimal("5"), d2),
        (2, 7, "L1", "B", 100, SALE, Decimal("5"), d2),         # a copy of movement 2 counts once
        (3, 7, "L1", "B", 100, SALE_RETURN, Decimal("3"), d3),
        (4, 7, "L1", "B", 200, SALE_RETURN, Decimal("2"), d1),  # returned more than shipped here: net -2
        (5, 7, "L1", "B", None, SALE, Decimal("1"), d1),        # no customer id: kept under null
        (6, 7, "L1", "B", 300, SALE, Decimal("4"), d2),         # customer not in the parties table
        (7, 7, "L1", "B", 100, "销售出库 ", Decimal("50"), d2),  # padded type text is not a sale
        (8, 7, "L1", "B", 100, PURCHASE, Decimal("90"), d1),
        (9, 7, "L2", "B", 100, SALE, Decimal("8"), d3),
    ]
    ledger = spark.createDataFrame(
        rows, "saledtlid bigint, goodsid bigint, lots string, batch string, customerid bigint, saletype string, "
              "qty decimal(18,4), day date")
    parties = spark.createDataFrame(
        [(100, "customer", "甲医院", "医院"), (100, "supplier", "乙药业", "生产"), (200, "customer", "丙药店", "零售")],
        "id bigint, side string, name string, business_type string")
    out = inv.lot_recall_exposure(ledger, parties)
    got = {(r.lots, r.customerid): (r.customername, r.channel_name, r.shipped_qty, r.returned_qty, r.net_qty,
                                    r.first_day, r.last_day) for r in out.collect()}
    assert got == {
        ("L1", 100): ("甲医院", "医疗板块", Decimal("15"), Decimal("3"), Decimal("12"), d1, d3),
        ("L1", 200): ("丙药店", "终端板块", Decimal("0"), Decimal("2"), Decimal("-2"), d1, d1),
        ("L1", None): (None, None, Decimal("1"), Decimal("0"), Decimal("1"), d1, d1),
        ("L1", 300): (None, None, Decimal("4"), Decimal("0"), Decimal("4"), d2, d2),
        ("L2", 100): ("甲医院", "医疗板块", Decimal("8"), Decimal("0"), Decimal("8"), d3, d3),
    }
    assert out.count() == 5
    only = inv.lot_recall_exposure(ledger, parties, lots="L2").collect()
    assert [(r.lots, r.customerid, r.net_qty) for r in only] == [("L2", 100, Decimal("8"))]
