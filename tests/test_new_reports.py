"""Reconciliation, margin, forecast, live totals, fact refresh, row versions and the master list, with worked values."""

import datetime
import random
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from medledger.operators import analysis, masters, versions
from medledger.operators import warehouse as wh
from medledger.plans import customers, inventory, warehouse
from medledger.operators import customers as cu
from medledger.sources.tables import SCHEMAS, Tables
from medledger.streaming import daily_sales

from .conftest import data_dir

ODD = data_dir("odd")
COLUMNS = [c.split(" ")[0] for c in SCHEMAS["ledger"].split(", ")]


def day(text):
    return datetime.date.fromisoformat(text)


def ledger(spark, rows):
    """Ledger rows from (id, type, product, lot, day, qty, amount); all else is the same."""
    full = [dict(saledtlid=i, saleid=1, saletype=t, customerid=5, goodsid=g, warehouseid=1, qty=Decimal(q), amount=None if a is None else Decimal(a),
                 lots=lot, batch="b", day=day(d), entered_at=datetime.datetime(2019, 1, 1)) for i, t, g, lot, d, q, a in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in COLUMNS) for r in full], SCHEMAS["ledger"])


def test_reconciliation_finds_the_gap_between_reports(spark):
    stock = spark.createDataFrame([(1, 1, Decimal(q), None, "x", "b", None, day(d)) for d, q in (
        ("2019-01-31", 10), ("2019-02-10", 13), ("2019-02-10", 13), ("2019-02-28", 7))], SCHEMAS["stock"])
    rows = ledger(spark, [
        (1, wh.PURCHASE, 1, "x", "2019-01-31", 99, 1), (2, wh.PURCHASE, 1, "x", "2019-02-01", 5, 1), (2, wh.PURCHASE, 1, "x", "2019-02-01", 5, 1),
        (3, wh.SALE, 1, "x", "2019-02-10", "1.5", 1), (4, wh.SALE_RETURN, 1, "x", "2019-02-11", 1, 1), (5, wh.PURCHASE_RETURN, 1, "x", "2019-02-28", 7, 1),
        (6, wh.SALE + " ", 1, "x", "2019-02-12", 50, 1), (7, wh.SALE, 1, "x", "2019-03-01", 50, 1), (8, wh.SALE, 1, "y", "2019-02-05", 50, 1)])
    got = sorted((str(r["day"]), str(r["prev_day"]), r["opening"], r["closing"], r["net_in"], r["gap"]) for r in analysis.stock_reconciliation(stock, rows).collect())
    assert got == [("2019-02-10", "2019-01-31", 10, 13, Decimal("3.5"), Decimal("-0.5")), ("2019-02-28", "2019-02-10", 13, 7, -6, 0)]


def test_margin_costs_lots_by_what_was_paid(spark):
    rows = ledger(spark, [
        (1, wh.PURCHASE, 1, "x", "2018-01-01", 10, 20), (2, wh.PURCHASE, 1, "x", "2019-05-01", 10, 40), (3, wh.PURCHASE, 1, "x", "2019-05-01", 10, None),
        (4, wh.SALE, 1, "x", "2019-01-05", 4, 40), (4, wh.SALE, 1, "x", "2019-01-05", 4, 40), (5, wh.SALE_RETURN, 1, "x", "2019-01-09", 1, 10),
        (6, wh.SALE, 1, "x", "2019-01-09", 1, None), (7, wh.SALE, 1, "unknown", "2019-01-09", 1, 5), (8, wh.SALE, 1, "unknown", "2019-02-09", 1, 5)])
    got = sorted(tuple(r) for r in analysis.sales_margin(rows).collect())
    assert got == [(1, "2019-01", 30, 9.0, 21.0, 2), (1, "2019-02", 0, 0.0, 0.0, 1)]


def test_forecast_reads_nothing_later_and_is_no_worse_than_the_last_quarter(spark):
    rows = Tables(spark, data_dir("sf0.1")).ledger
    got = {r["goodsid"]: r["forecast"] for r in analysis.demand_forecast(rows, "2019-09").collect()}
    earlier = rows.where("day < DATE'2019-09-01'")
    assert got == {r["goodsid"]: r["forecast"] for r in analysis.demand_forecast(earlier, "2019-09").collect()}
    once = rows.where(F.col("saletype").isin(wh.SALE, wh.SALE_RETURN)).dropDuplicates(["saledtlid"])
    monthly = defaultdict(float)
    for r in once.groupBy("goodsid", F.date_format("day", "yyyy-MM").alias("m")).agg(
            F.sum(F.when(F.col("saletype") == wh.SALE, F.col("qty")).otherwise(-F.col("qty"))).alias("q")).collect():
        monthly[r["goodsid"], r["m"]] = float(r["q"])
    wrong = sum(abs(f - monthly[g, "2019-09"]) for g, f in got.items())
    plain = sum(abs(sum(monthly[g, m] for m in ("2019-06", "2019-07", "2019-08")) / 3 - monthly[g, "2019-09"]) for g in got)
    assert len(got) > 1000 and wrong <= 1.05 * plain


def test_live_totals_do_not_depend_on_batches_order_or_replays(spark):
    everything = Tables(spark, ODD).ledger.where("day > DATE'2019-06-01'").cache()
    want = Counter(tuple(r) for r in daily_sales.daily_totals(everything).collect())
    parts = everything.randomSplit([1.0, 1.0, 1.0], seed=3)
    for order in ([0, 1, 2], [2, 0, 1]):
        folder = tempfile.mkdtemp(prefix="daily-sales-")
        write = daily_sales.batch_writer(folder)
        for number, part in enumerate(order):
            write(parts[part], number)
            write(parts[part], number)  # delivered again after a stop
        write(parts[order[0]], 3)  # and once more, much later
        write(parts[0].limit(0), 4)
        assert Counter(tuple(r) for r in daily_sales.read_totals(spark, folder).collect()) == want


def test_live_totals_resume(spark):
    first = inventory.live_daily_sales(spark, ODD).count()
    assert inventory.live_daily_sales(spark, ODD).count() == first > 0


def test_refreshed_fact_equals_a_full_build(spark):
    t, until = Tables(spark, ODD), "2019-10-01 00:00:00"
    months = wh.stale_months(t.ledger, until)
    full = wh.sale_fact(t.ledger, t.stock, t.parties)
    before = wh.sale_fact(t.ledger.where(F.col("entered_at") < F.lit(until).cast("timestamp_ntz")), t.stock, t.parties)
    stale = F.col("cfr_month").isin([m.replace("-", "") for m in months])
    got = warehouse.refresh_sale_fact(spark, ODD, until)
    assert Counter(map(tuple, got.collect())) + Counter(map(tuple, before.where(~stale).collect())) == Counter(map(tuple, full.collect()))
    assert 0 < len(months) < full.select("cfr_month").distinct().count()
    assert warehouse.refresh_sale_fact(spark, ODD, "2030-01-01 00:00:00").collect() == []


def test_a_late_receipt_makes_old_months_of_its_lot_stale(spark):
    late = F.when(F.col("saledtlid") == 2, F.lit("2019-09-05")).otherwise("2019-01-01").cast("timestamp_ntz")
    rows = ledger(spark, [(1, wh.SALE, 1, "x", "2019-03-05", 1, 1), (2, wh.PURCHASE, 1, "x", "2019-08-05", 1, 1), (3, wh.SALE, 1, "y", "2019-04-05", 1, 1),
                          (4, "other", 1, "x", "2019-05-05", 1, 1)]).withColumn("entered_at", late)
    assert wh.stale_months(rows, "2019-09-01") == ["2019-03", "2019-08"]


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return a == b
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1:] == b[k + 1:] or a[k:] == b[k + 1:] or a[k + 1:] == b[k:]


def test_master_duplicates_match_comparing_all_pairs(spark):
    rng = random.Random(8)
    # Made-up names over few characters, one of them outside the basic plane.
    rows = [(k, "".join(rng.choice("ab药𠮷 （）　") for _ in range(rng.randint(1, 7))), rng.choice(["p", None]), rng.choice("xy"), None, "0", None) for k in range(300)]
    clean = {r[0]: "".join(c for c in r[1] if c not in " 　()（）") for r in rows}
    want = {(a[0], b[0], a[1], b[1], a[2], a[3], int(clean[a[0]] != clean[b[0]])) for a in rows for b in rows
            if a[0] < b[0] and a[2] and a[2:4] == b[2:4] and clean[a[0]] and clean[b[0]] and one_edit(clean[a[0]], clean[b[0]])}
    got = [tuple(r) for r in masters.master_duplicates(spark.createDataFrame(rows, SCHEMAS["master_customers"])).collect()]
    assert len(got) == len(want) > 100 and set(got) == want


def test_registered_customers_are_numbered_after_the_master(spark):
    master = spark.createDataFrame([(4, "old", "p", "c", None, "0", None), (9, "old", "p", "c", None, "0", None), (7, "old", "p", "d", None, "0", None)], SCHEMAS["master_customers"])
    located = spark.createDataFrame([("s3", "old", "p", "c"), ("s2", "new b", "p", "c"), ("s9", "new b", "p", "c"), ("s2", "new a", "p", "c"), ("s1", "last", "p", "c"),
                                     (None, "x", "p", "c"), ("s5", None, "p", "c")], "id string, customname string, province string, city string")
    links, new = masters.register_customers(located, master)
    assert sorted(map(tuple, links.collect())) == [(4, "s3", False), (10, "s1", True), (11, "s2", True), (12, "s2", True), (12, "s9", True)]
    assert sorted((r["id"], r["customname"], r["customid"]) for r in new.collect()) == [(10, "last", "s1"), (11, "new a", "s2"), (12, "new b", "s2")]


def test_registered_customers_do_not_come_again(spark):
    first = Counter(map(tuple, customers.register_customers(spark, ODD).collect()))
    links = customers.register_customers(spark, ODD)
    assert Counter(map(tuple, links.collect())) == first
    t = Tables(spark, ODD)
    known = t.customer_links.select("customerid").union(links.select("customerid"))
    again = cu.new_rows(cu.conform(t.source_customers, t.area), known)
    assert links.count() > 0 and again.join(links, again["id"] == links["customerid"]).count() == 0


@pytest.mark.parametrize("value", ["a\tb", "a\nb\r\nc", "\\n", "\\\\t\\", '"quoted"', " outer ", "", None, "\\N", "#x"])
def test_text_archive_keeps_any_value(spark, value):
    from medledger.sources import files
    df = spark.createDataFrame([(1, value, "d1"), (None, None, "d2"), (1, value, "d1")], "n long, text string, dt string")
    path = tempfile.mkdtemp(prefix="archive-")
    back = files.archive_as_text(spark, df, "archive_" + path[-8:].replace("-", "_"), path, "dt")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect())) and back.schema["n"].dataType == df.schema["n"].dataType


def test_businesses_follow_chains_of_links_and_names(spark):
    ids = spark.createDataFrame([(i,) for i in ["1a", "1b", "2a", "2b", "3a", "3a", None]], "id string")
    place = ("province", "city")
    located = spark.createDataFrame([("1a", "x", *place), ("1b", "y", *place), ("2a", "x", "", "city"), ("2b", "x", "", "city"), ("3a", "z", *place),
                                     (None, "z", *place)], "id string, customname string, province string, city string")
    times = [datetime.datetime(2019, 1, d) for d in (1, 2)]
    links = spark.createDataFrame([(10, "1b", times[1]), (99, "1b", times[0]), (20, "2a", times[0]), (30, "unknown", times[0])], SCHEMAS["customer_links"])
    master = spark.createDataFrame([(i, n, *place, None, "0", times[0]) for i, n in ((10, "x"), (11, "x"), (20, "w"), (30, "v"))], SCHEMAS["master_customers"])
    got = sorted(tuple(r) for r in masters.customer_identities(ids, located, links, master).collect())
    assert got == [("1a", "1a", None, 2, 2), ("1b", "1a", 10, 2, 2), ("2a", "2a", 20, 1, 1), ("2b", "2b", None, 1, 0), ("3a", "3a", None, 1, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_businesses_equal_joining_one_by_one(spark, folder):
    t = Tables(spark, data_dir(folder))
    rows = cu.conform(t.source_customers, t.area, keep_system=True)
    current = {}
    for r in sorted(t.customer_links.where("customerid IS NOT NULL").collect(), key=lambda r: (r.linked_at, r.master_id)):
        current[r.customerid] = r.master_id
    root = {r.id: r.id for r in rows.select("id").collect() if r.id is not None}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    own = set(root)
    for i in own & set(current):
        root[find(i)] = find(current[i])
    for table in (cu.locate_new_customers(rows, t.province_city, t.area).where("resolved"), t.master_customers):
        for r in table.collect():
            if r.id is not None and r.customname and r.province and r.city:
                root[find(r.id)] = find((r.customname, r.province, r.city))
    groups = defaultdict(list)
    for x in list(root):
        groups[find(x)].append(x)
    want = {}
    for members in groups.values():
        sources = [x for x in members if isinstance(x, str)]
        for i in sources:
            want[i] = (min(sources), current.get(i), len(sources), sum(isinstance(x, int) for x in members))
    got = customers.customer_identities(spark, data_dir(folder)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want) > 0
