"""Report bounds on boundary dates, and scans that receive their filters and read only their columns."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from medledger.functions import dates
from medledger.operators import inventory as inv
from medledger.operators import warehouse as wh
from medledger.plans import warehouse
from medledger.sources.tables import Tables

from .conftest import data_dir

D = dt.date


def _bounds(spark, day):
    df = spark.createDataFrame([(day,)], "day DATE")
    return inv.report_windows(df).first(), inv.load_periods(df).first()


def test_report_bounds_worked_dates(spark):
    w, p = _bounds(spark, D(2019, 10, 20))
    assert (w.lookback_start, w.lookback_end, w.slow_start, w.expiry_limit) == (
        D(2019, 7, 1), D(2019, 9, 30), D(2019, 8, 17), D(2020, 4, 20))
    assert (p.month_start, p.month_end, p.yesterday, p.yesterday_month, p.yesterday_ym, p.three_month_start) == (
        D(2019, 10, 1), D(2019, 10, 31), D(2019, 10, 19), "2019-10", "201910", "2019-08")


def test_report_bounds_month_ends(spark):
    w, _ = _bounds(spark, D(2019, 1, 31))
    assert w.expiry_limit == D(2019, 8, 3)
    w, _ = _bounds(spark, D(2019, 9, 10))
    assert w.lookback_end == D(2019, 8, 30)
    _, p = _bounds(spark, D(2019, 3, 1))
    assert (p.yesterday, p.three_month_start) == (D(2019, 2, 28), "2018-12")


def test_previous_month_and_epoch_days(spark):
    df = spark.createDataFrame([(D(2019, 1, 15), "18000"), (D(2020, 3, 31), "18000.9"), (D(2019, 5, 1), "x"),
                                (D(2019, 5, 2), "null"), (D(2019, 5, 3), "99999999")], "d DATE, t STRING")
    rows = df.select(dates.previous_ym(F.col("d")).alias("p"), dates.epoch_days_to_date(F.col("t")).alias("e")).collect()
    assert [r.p for r in rows] == ["2018-12", "2020-02", "2019-04", "2019-04", "2019-04"]
    assert [r.e for r in rows] == [D(2019, 4, 14), D(2019, 4, 14), None, None, None]


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_month_filter_reaches_the_scan(spark):
    t = Tables(spark, data_dir("sf0.001"))
    plan = _plan(wh.monthly_sale_fact(t.ledger, t.stock, "2019-08"))
    assert "GreaterThanOrEqual(day,2019-08-01)" in plan and "LessThan(day,2019-09-01)" in plan


def test_projection_prunes_columns(spark):
    plan = _plan(warehouse.sort_rows(spark, data_dir("sf0.001")))
    ledger_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "entered_at" not in ledger_schema and "balance_qty" not in ledger_schema


def test_type_filter_reaches_the_scan(spark):
    plan = _plan(warehouse.filter_movements(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(saletype), In(saletype" in plan or "In(saletype" in plan
    assert "GreaterThanOrEqual(day,2019-07-01)" in plan


def test_reorder_report_types_after_the_database_round_trip(spark):
    from medledger.plans import inventory

    df = inventory.reorder_alert(spark, data_dir("sf0.001"))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("qty", "double"), ("avgqty", "double"), ("goodsid", "bigint"), ("goodsname", "string"),
        ("goodsspetype", "string"), ("approvedno", "string"), ("suppliername", "string"), ("batch", "string"),
        ("lots", "string"), ("changel", "decimal(18,4)"), ("cfr_date", "date"),
    ]


def test_loaded_fact_is_not_shuffled_to_find_its_months(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send
    try:
        plan = _plan(warehouse.warehouse_build(spark, data_dir("odd")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
