"""Small hand-worked cases: addresses, a ledger with two receipts, cell typing and a change sequence."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from medledger.functions import text
from medledger.operators import customers as cu
from medledger.operators import inventory as inv
from medledger.operators import warehouse as wh

AREA = [
    (1, 0, "北京市"), (7, 0, "吉林省"), (9, 0, "上海市"), (10, 0, "江苏省"), (20, 0, "广西壮族自治区"),
    (40, 1, "朝阳区"), (50, 10, "南京市"), (51, 10, "宿迁市"), (60, 7, "长春市"), (70, 20, "南宁市"),
    (500, 51, "沭阳县"), (600, 60, "朝阳区"),
]
PROVINCE_CITY = [
    ("北京市", "朝阳区"), ("上海市", "上海市"), ("江苏省", "南京市"), ("江苏省", "宿迁市"),
    ("吉林省", "长春市"), ("广西壮族自治区", "南宁市"),
]
# (address, first-pass city, fallback locality, located (province, city) pairs; empty when unresolved)
ADDRESSES = [
    ("江苏省南京市玄武区1号", "南京市", "南京市", {("江苏省", "南京市")}),
    ("北京市朝阳区2号", "朝阳区", "北京市", {("北京市", "朝阳区")}),
    ("上海市南京路", "上海市", "上海市", {("上海市", "上海市")}),
    ("上海市南京路花园小区", "南京路花园小区", "上海市", {("上海市", "上海市")}),
    ("江苏省沭阳县3号", None, "沭阳县", {("江苏省", "宿迁市")}),
    ("广西壮族自治区南宁市4号", "广西壮族自治区南宁市", "广西壮族自治区南宁市", set()),
    ("市场路5号", None, None, set()),
    ("沭阳县好又多超市", "沭阳县好又多超市", "沭阳县好又多超市", set()),
    ("朝阳区6号", None, "朝阳区", {("北京市", "朝阳区"), ("吉林省", "长春市")}),
    (None, None, None, set()),
]


def test_address_rules(spark):
    df = spark.createDataFrame([(i, a) for i, (a, *_rest) in enumerate(ADDRESSES)], "i INT, address STRING")
    rows = df.select(
        "i", text.extract_city(F.col("address")).alias("city"), text.extract_locality(F.col("address")).alias("loc")
    ).collect()
    got = {r.i: (r.city, r.loc) for r in rows}
    for i, (_, city, loc, _located) in enumerate(ADDRESSES):
        assert got[i] == (city, loc), (i, got[i])


def test_municipality_needs_one_line(spark):
    df = spark.createDataFrame([("北京市\n朝阳区1号",), ("北京市",), ("北京市朝阳",)], "address STRING")
    got = [r[0] for r in df.select(text.extract_city(F.col("address"))).collect()]
    assert got == ["北京市", "北京市", "北京市"]


def test_locate_two_passes(spark):
    area = spark.createDataFrame(AREA, "id BIGINT, pid BIGINT, name STRING")
    pc = spark.createDataFrame(PROVINCE_CITY, "province STRING, city STRING")
    rows = spark.createDataFrame(
        [(f"2000{i}", "n", "c", a, "", "", "p", "t") for i, (a, *_r) in enumerate(ADDRESSES)],
        ",".join(f"{c} STRING" for c in cu.CUSTOMER_COLUMNS),
    )
    out = cu.locate(rows, pc, area).collect()
    for i, (_, _c, _l, located) in enumerate(ADDRESSES):
        mine = [r for r in out if r.id == f"2000{i}"]
        resolved = {(r.province, r.city) for r in mine if r.resolved}
        assert resolved == located, (i, mine)
        if not located:
            assert all(r.province is None and not r.resolved for r in mine)
    assert len([r for r in out if r.id == "20008"]) == 2


def _ledger(spark, rows):
    schema = (
        "saledtlid BIGINT, saleid BIGINT, saletype STRING, customerid BIGINT, goodsid BIGINT, warehouseid BIGINT, "
        "goodsunit STRING, price DECIMAL(18,4), qty DECIMAL(18,4), amount DECIMAL(18,2), lots STRING, batch STRING, "
        "expiry DATE, salerid BIGINT, day DATE, balance_qty DECIMAL(18,4), entered_at TIMESTAMP_NTZ"
    )
    full = [
        (i, 1, t, party, 7, 1, "盒", Decimal("10"), Decimal(q), Decimal(a), "L1", "B1", dt.date(2021, 1, 1), 9,
         d, Decimal("0"), dt.datetime(2019, 1, 1))
        for i, t, party, d, q, a in rows
    ]
    return spark.createDataFrame(full, schema)


def _example(spark):
    ledger = _ledger(spark, [
        (1, wh.PURCHASE, 1, dt.date(2019, 8, 5), "60", "600.90"),
        (2, wh.PURCHASE, 2, dt.date(2019, 8, 6), "30", "300.00"),
        (3, wh.PURCHASE_RETURN, 1, dt.date(2019, 8, 20), "15", "150.00"),
        (4, wh.SALE, 3, dt.date(2019, 9, 10), "2.9", "45.99"),
        (5, wh.SALE_RETURN, 3, dt.date(2019, 10, 2), "1", "15.99"),
    ])
    stock = spark.createDataFrame(
        [(7, 1, Decimal(q), None, "L1", "B1", dt.date(2021, 1, 1), d) for d, q in [
            (dt.date(2019, 8, 31), "75"), (dt.date(2019, 9, 15), "40"),
            (dt.date(2019, 9, 30), "18"), (dt.date(2019, 10, 20), "8")]],
        "goodsid BIGINT, warehouseid BIGINT, qty DECIMAL(18,4), amount DECIMAL(18,2), lots STRING, batch STRING, "
        "expiry DATE, day DATE",
    )
    parties = spark.createDataFrame(
        [(1, "supplier", "A", "批发企业"), (2, "supplier", "B", None), (3, "customer", "C", "医院")],
        "id BIGINT, side STRING, name STRING, business_type STRING",
    )
    goods = spark.createDataFrame([(7, "药", "规格", "盒", "厂", "批准", "类")],
                                  "goodsid BIGINT, goodsname STRING, goodsspetype STRING, goodsunit STRING, "
                                  "vendorname STRING, approvedno STRING, goodstype STRING")
    rates = spark.createDataFrame([(7, "箱", "盒", Decimal("12"))],
                                  "goodsid BIGINT, pack_unit STRING, base_unit STRING, rate DECIMAL(18,4)")
    return ledger, stock, parties, goods, rates


def test_fact_worked_ledger(spark):
    ledger, stock, parties, _g, _r = _example(spark)
    rows = wh.sale_fact(ledger, stock, parties).collect()
    assert len(rows) == 10
    want = {1: (60, 600, 75, 0), 2: (30, 300, 75, 0), 3: (-15, -150, 75, 0), 4: (2, 45, 18, 75), 5: (-1, -15, 8, 18)}
    for r in rows:
        assert (r.goodsqty, r.money, r.nowqty, r.lastqty) == want[r.saledtlid]
    assert sorted(r.suppliername for r in rows if r.saledtlid == 4) == ["A", "B"]
    assert {r.channel_name for r in rows if r.saledtlid == 4} == {"医疗板块"}
    one = wh.sale_fact(ledger, stock, parties, one_per_lot=True).collect()
    assert len(one) == 5 and {r.suppliername for r in one} == {"A"}


def test_reorder_worked_ledger(spark):
    ledger, stock, parties, goods, rates = _example(spark)
    avg = {(r.suppliername, r.saletype): r.avgqty
           for r in inv.monthly_purchase_average(ledger, parties, goods, "2019-10-20").collect()}
    assert avg == {("A", wh.PURCHASE): 20.0, ("B", wh.PURCHASE): 10.0, ("A", wh.PURCHASE_RETURN): -5.0}
    got = {(str(r.cfr_date), r.suppliername, r.qty, r.avgqty)
           for r in inv.reorder_alert(stock, ledger, parties, goods, rates, "2019-10-20").collect()}
    assert got == {("2019-09-30", "A", 18.0, 20.0), ("2019-10-20", "A", 8.0, 20.0), ("2019-10-20", "B", 8.0, 10.0)}


# Change records made up for the test: one row key, a write, partial updates, a delete,
# a tombstone, a re-create and an unknown op.
CHANGES = [
    (0, '{"op":"c","source":{"name":"erp","table":"T"},"after":{"X":"p","Y":"q"}}'),
    (1, '{"op":"U","source":{"name":"erp","table":"T"},"after":{"X":"r"}}'),
    (2, '{"op":"u","source":{"name":"erp","table":"T"},"after":{"Y":null}}'),
    (3, '{"op":"d","source":{"name":"erp","table":"T"},"after":null}'),
    (4, None),
    (5, '{"op":"r","source":{"name":"erp","table":"T"},"after":{"Y":"s"}}'),
    (6, '{"op":"t","source":{"name":"erp","table":"T"},"after":null}'),
]


def _records(spark, rows, key='{"b":2,"a":1}'):
    return spark.createDataFrame(
        [("topic", 0, off, dt.datetime(2019, 1, 1), key, v) for off, v in rows],
        "topic STRING, `partition` INT, `offset` BIGINT, ts TIMESTAMP_NTZ, key STRING, value STRING",
    )


def test_conform_sales_rules(spark):
    from medledger.operators import catalog

    lines = spark.createDataFrame(
        [("1", "20190905", "2000a", "2000c1", "2000", 10.0, 50.0),   # mapped product and customer
         ("2", "20190906", "2000a", "2000zz", "2000", 4.0, 1.0),     # unknown customer, cheap line
         ("3", "20190907", "2000b", "2000c1", "2000", 5.0, 9.0),     # product without mapping
         ("4", "20190908", "2000a", "2000c1", "2000", 0.0, 0.0),     # zero count
         ("5", "20190801", "2000a", "2000c1", "2000", 1.0, 1.0)],    # earlier month
        "id STRING, sdate STRING, goodsid STRING, customerid STRING, accountid STRING, productnumber DOUBLE, amount DOUBLE",
    )
    links = spark.createDataFrame(
        [(7, "2000c1", dt.datetime(2019, 1, 1)), (8, "2000c1", dt.datetime(2019, 6, 1)), (9, None, dt.datetime(2019, 1, 1))],
        "master_id BIGINT, customerid STRING, linked_at TIMESTAMP_NTZ",
    )
    goods_map = spark.createDataFrame([("2000a", 55, 2.0)], "bus_goodsid STRING, ownproduct_id BIGINT, quantity DOUBLE")
    september = {"1": ("55", 8, 20.0, 0), "2": ("55", 0, 8.0, 1), "4": ("55", 8, 0.0, 0)}
    for month, expected in (("201909", september), (None, september | {"5": ("55", 8, 2.0, 0)})):
        got = {r.id: (r.goodsid, r.customerid, r.productnumber, r.is_gift)
               for r in catalog.conform_sales(lines, catalog.current_links(links), goods_map, month).collect()}
        assert got == expected
    assert set(r.id for r in catalog.conform_sales(lines, catalog.current_links(links), goods_map, "201908").collect()) == {"5"}


def test_goods_catalog_lookups(spark):
    from medledger.operators import catalog

    goods = spark.createDataFrame(
        [(1, "a", "n", "s", 10, 2.7, 100), (2, "b", "m", "t", 11, None, None)],
        "id BIGINT, approvedno STRING, goodsname STRING, goodsspetype STRING, vendorid BIGINT, classid DOUBLE, formulaid BIGINT",
    )
    for c in ["goodsbusname", "goodsunit", "prodarea", "barcode", "nt_priceflag", "ephedrineflag", "englishname",
              "brand", "otcflag", "drug_purpose"]:
        goods = goods.withColumn(c, F.lit(None).cast("string"))
    vendors = spark.createDataFrame([(10, "厂A")], "id BIGINT, vendor_name STRING")
    classes = spark.createDataFrame([(2, "类")], "id BIGINT, gdtype STRING")
    formulas = spark.createDataFrame([(100, "片剂")], "id BIGINT, formula_name STRING")
    out = {r.id: r for r in catalog.goods_catalog(goods, vendors, classes, formulas).collect()}
    assert (out[1].vendor_name, out[1].gdtype, out[1].classid, out[1].formula_name) == ("厂A", None, 2, "片剂")
    assert (out[2].vendor_name, out[2].gdtype, out[2].formula_name) == (None, None, None)
    assert len(catalog.CATALOG_COLUMNS) == 18


def test_one_pass_conform_equals_stacking_each_system(spark):
    from collections import Counter

    from medledger.functions.rules import SOURCE_SYSTEMS
    from medledger.plans import customers
    from medledger.sources.tables import Tables

    from .conftest import data_dir

    t = Tables(spark, data_dir("odd"))
    for distinct in (False, True):
        stacked = cu.union_sources([cu.conform(t.source_customers, t.area, (s,)) for s in SOURCE_SYSTEMS], distinct)
        one_pass = customers.union_sources(spark, data_dir("odd"), distinct)
        assert one_pass.columns == stacked.columns
        assert Counter(map(tuple, one_pass.collect())) == Counter(map(tuple, stacked.collect()))
