"""Stock report jobs.  The as-of date is a parameter (default 2019-10-20), never the clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger import session
from medledger.operators import analysis, purchasing
from medledger.operators import inventory as inv
from medledger.sources import jdbc
from medledger.sources.tables import SCHEMAS, Tables, table_location
from medledger.streaming import daily_sales
from medledger.streaming.change_capture import file_change_stream

AS_OF = "2019-10-20"


def report_connection(spark: SparkSession) -> jdbc.Connection:
    """The reporting database that the session conf names."""
    conn = jdbc.connection_from_conf(spark)
    if conn is None:
        raise RuntimeError("set spark.medledger.jdbc.url to the reporting database")
    return conn


def daily_lot_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.daily_lot_stock(Tables(spark, data_dir).stock)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.latest_snapshot(Tables(spark, data_dir).stock)


def net_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.net_movement(Tables(spark, data_dir).ledger)


def stocked_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv.stocked_movements(t.stock, t.ledger)


def report_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.report_windows(Tables(spark, data_dir).ledger.select("day").distinct())


def load_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.load_periods(Tables(spark, data_dir).ledger.select("day").distinct())


def monthly_purchase_average(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv.monthly_purchase_average(t.ledger, t.parties, t.goods, as_of)


def reorder_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv.reorder_alert(t.stock, t.ledger, t.parties, t.goods, t.unit_rates, as_of)


def reorder_alert(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                  connection: jdbc.Connection | None = None) -> DataFrame:
    """Compute the reorder report, overwrite it in the reporting database and read it back."""
    conn = connection or report_connection(spark)
    rows = inv.cast_to_schema(reorder_report(spark, data_dir, as_of), inv.REORDER_STORED_SCHEMA)
    jdbc.jdbc_write(rows, conn, "REORDER_ALERT", "overwrite")
    back = jdbc.jdbc_range_scan(spark, conn, "REORDER_ALERT", "goodsid")
    return inv.cast_to_schema(back.toDF(*[c.lower() for c in back.columns]), inv.REORDER_STORED_SCHEMA)


def cast_to_schema(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return inv.cast_to_schema(reorder_report(spark, data_dir, as_of), inv.REORDER_SINK_SCHEMA)


def slow_movers(spark: SparkSession, data_dir: str, as_of: str = AS_OF, ratio: float = 0.2) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv.slow_movers(t.stock, t.ledger, t.goods, as_of, ratio)


def near_expiry(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv.near_expiry(t.stock, t.ledger, t.goods, as_of)


def stock_on_hand(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv.stock_on_hand(t.stock, t.ledger, t.parties, t.goods, as_of)


def jdbc_write(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
               connection: jdbc.Connection | None = None) -> DataFrame:
    """Overwrite the stock-on-hand table in the reporting database and read it back."""
    conn = connection or report_connection(spark)
    rows = stock_on_hand(spark, data_dir, as_of)
    jdbc.jdbc_write(rows, conn, "STOCK_ON_HAND", "overwrite")
    back = jdbc.jdbc_range_scan(spark, conn, "STOCK_ON_HAND", "goodsid")
    back = back.toDF(*[c.lower() for c in back.columns])
    return back.select(*[back[f.name].cast(f.dataType).alias(f.name) for f in rows.schema.fields])


def stock_cover_days(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Days of stock cover per product at the as-of date."""
    t = Tables(spark, data_dir)
    return inv.stock_cover_days(t.stock, t.ledger, t.goods, as_of)


def abc_classes(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """ABC classes of products by cumulative share of net sales money since the look-back start."""
    t = Tables(spark, data_dir)
    return inv.abc_classes(t.ledger, t.goods, as_of)


def lot_recall_exposure(spark: SparkSession, data_dir: str, lots: str | None = None) -> DataFrame:
    """Per lot and customer, the quantity shipped, returned and still out: whom to call when a lot is recalled."""
    t = Tables(spark, data_dir)
    return inv.lot_recall_exposure(t.ledger, t.parties, lots)


def live_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net sales per warehouse from the ledger read as a stream up to its present end; a second run resumes."""
    source = table_location(data_dir, "ledger")
    base = session.table_path(spark, "daily_sales", session.input_digest(source))
    stream = file_change_stream(spark, source, schema=SCHEMAS["ledger"])
    daily_sales.start_daily_sales(stream, f"{base}/state", f"{base}/checkpoint", available_now=True).awaitTermination()
    return daily_sales.read_totals(spark, f"{base}/state")


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported stock against the movements between two reports of a lot."""
    t = Tables(spark, data_dir)
    return analysis.stock_reconciliation(t.stock, t.ledger)


def sales_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross profit per product and month."""
    return analysis.sales_margin(Tables(spark, data_dir).ledger)


def demand_forecast(spark: SparkSession, data_dir: str, month: str = "2019-09") -> DataFrame:
    """Expected net sales per product of a month, from the months before it."""
    return analysis.demand_forecast(Tables(spark, data_dir).ledger, month)


def purchase_proposal(spark: SparkSession, data_dir: str, as_of: str = AS_OF, months: int = 1) -> DataFrame:
    """Whole packs to order of products whose stock does not cover their expected sales, and from whom."""
    t = Tables(spark, data_dir)
    return purchasing.purchase_proposal(t.ledger, t.stock, t.goods, t.unit_rates, as_of, months)


def expiry_write_offs(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Stock that will expire unsold at the present rate of sales, and what it cost."""
    t = Tables(spark, data_dir)
    return purchasing.expiry_write_offs(t.ledger, t.stock, as_of)


def inventory_watchlist(spark: SparkSession, data_dir: str, as_of: str = AS_OF, lookback_start: str | None = None,
                        lookback_end: str | None = None, slow_start: str | None = None, expiry_limit: str | None = None,
                        connection: jdbc.Connection | None = None) -> DataFrame:
    """One worklist of low lots, slow sellers and stock about to expire.

    Overwrites the slow-mover and near-expiry reports in the reporting database.  Each report bound comes from the
    as-of date unless given.
    """
    conn = connection or report_connection(spark)
    t = Tables(spark, data_dir)
    session.shared_root(spark)
    slow = inv.slow_movers(t.stock, t.ledger, t.goods, as_of, start=slow_start).checkpoint()
    jdbc.jdbc_write(slow, conn, "SLOW_MOVERS", "overwrite")
    jdbc.jdbc_write(inv.near_expiry(t.stock, t.ledger, t.goods, as_of, expiry_limit), conn, "NEAR_EXPIRY", "overwrite")
    low = inv.reorder_alert(t.stock.where(F.col("day") == F.lit(as_of).cast("date")), t.ledger, t.parties, t.goods, t.unit_rates, as_of,
                            lookback_start, lookback_end)
    return purchasing.watchlist(low, slow, inv.expiring_stock(t.stock, as_of, expiry_limit), t.goods)
