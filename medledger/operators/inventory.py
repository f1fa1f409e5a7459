"""Stock reports: reorder alerts, slow movers, near-expiry lots, stock on hand, cover, ABC classes and recall exposure.

Each report is aggregated before it is joined: stock is summed per lot and
day, purchases per lot and supplier, sales per lot, and only those summaries
meet in a join.  Product and party details are looked up last, on the
aggregated rows.  Dates are parameters; bounds come from
``medledger.functions.dates``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medledger.functions import dates
from medledger.functions.rules import channel_of
from medledger.operators.ranking import running_total
from medledger.operators.warehouse import (
    MOVEMENT_TYPES, PURCHASE, PURCHASE_RETURN, SALE, SALE_RETURN, latest_day, supplier_names,
)


def _as_date(d) -> Column:
    return d if isinstance(d, Column) else F.lit(d).cast("date")


def _signed_qty(plus: str, minus: str, qty: Column | None = None) -> Column:
    qty = F.col("qty") if qty is None else qty
    return (
        F.when(F.col("saletype") == plus, qty)
        .when(F.col("saletype") == minus, -qty)
        .otherwise(F.lit(0))
    )


def daily_lot_stock(stock: DataFrame) -> DataFrame:
    """Stock summed per lot key and day over all warehouses."""
    return stock.groupBy("goodsid", "lots", "batch", "day").agg(
        F.sum("qty").cast("decimal(38,4)").alias("qty")
    )


def latest_snapshot(stock: DataFrame) -> DataFrame:
    """Stock rows of the latest stock day (a scalar subquery on ``day``)."""
    return stock.where(F.col("day") == latest_day(stock))


def net_movement(ledger: DataFrame) -> DataFrame:
    """Net sales and net purchases per product and month, returns subtracted."""
    rows = ledger.where(F.col("saletype").isin(*MOVEMENT_TYPES))
    return rows.groupBy("goodsid", dates.ym(F.col("day")).alias("month")).agg(
        F.sum(_signed_qty(SALE, SALE_RETURN)).cast("decimal(38,4)").alias("net_sales"),
        F.sum(_signed_qty(PURCHASE, PURCHASE_RETURN)).cast("decimal(38,4)").alias("net_purchases"),
    )


def stocked_movements(stock: DataFrame, ledger: DataFrame) -> DataFrame:
    """Movements paired with stock rows of the same lot key, warehouse and day."""
    keys = ["goodsid", "lots", "batch", "warehouseid", "day"]
    s = stock.select(*keys, F.col("qty").alias("stock_qty"))
    m = ledger.select(*keys, "saledtlid", "saletype", F.col("qty").alias("movement_qty"))
    return m.join(s, keys).select(*keys, "saledtlid", "saletype", "movement_qty", "stock_qty")


def report_windows(days: DataFrame, col: str = "day") -> DataFrame:
    """Report bounds for each as-of date in ``col``."""
    d = F.col(col)
    return days.select(
        d.alias("as_of"),
        dates.lookback_start(d).alias("lookback_start"),
        dates.lookback_end(d).alias("lookback_end"),
        dates.slow_start(d).alias("slow_start"),
        dates.expiry_limit(d).alias("expiry_limit"),
    )


def load_periods(days: DataFrame, col: str = "day") -> DataFrame:
    """Month bounds, yesterday and its month keys for each as-of date in ``col``."""
    d = F.col(col)
    y = F.date_sub(d, 1)
    return days.select(
        d.alias("as_of"),
        dates.month_start(d).alias("month_start"),
        dates.month_end(d).alias("month_end"),
        y.alias("yesterday"),
        dates.ym(y).alias("yesterday_month"),
        dates.ym_compact(y).alias("yesterday_ym"),
        dates.three_month_start(d).alias("three_month_start"),
    )


def _bound(given, derived: Column) -> Column:
    return derived if given is None else _as_date(given)


def monthly_purchase_average(ledger: DataFrame, parties: DataFrame, goods: DataFrame, as_of, start=None, end=None) -> DataFrame:
    """Signed purchases in the look-back window divided by a fixed 3, per lot, supplier and movement type.

    The window runs from ``start`` to the day before ``end``; both come from the as-of date unless given.

    Grouping by movement type keeps returns in rows of their own, so they never
    lower the receipt rows' average.
    """
    d = _as_date(as_of)
    rows = ledger.where(
        F.col("saletype").isin(PURCHASE, PURCHASE_RETURN)
        & (F.col("day") >= _bound(start, dates.lookback_start(d)))
        & (F.col("day") < _bound(end, dates.lookback_end(d)))
    )
    sums = rows.groupBy("goodsid", "lots", "batch", "customerid", "saletype").agg(
        F.sum(_signed_qty(PURCHASE, PURCHASE_RETURN)).alias("_sum")
    )
    names = supplier_names(parties)
    g = goods.select(
        F.col("goodsid").alias("_gid"), "goodsname", "goodsspetype", "approvedno"
    )
    out = sums.join(names, sums["customerid"] == F.col("_sid"), "left").join(
        g, F.col("goodsid") == F.col("_gid"), "left"
    )
    return out.select(
        "goodsid", "lots", "batch", "customerid", "saletype",
        F.col("_sname").alias("suppliername"),
        "goodsname", "goodsspetype", "approvedno",
        (F.col("_sum").cast("double") / F.lit(3.0)).alias("avgqty"),
    )


def reorder_alert(
    stock: DataFrame, ledger: DataFrame, parties: DataFrame, goods: DataFrame, unit_rates: DataFrame, as_of,
    start=None, end=None,
) -> DataFrame:
    """Lot-days from the look-back start on whose stock is below a supplier's monthly purchase average.

    Each (lot-day, average row) pair with ``qty < avgqty`` is summed per
    product, supplier, day and lot, then repeated once per unit rate of the
    product (a product without rates keeps one row with null ``changel``).
    ``start`` and ``end`` replace the look-back bounds.
    """
    d = _as_date(as_of)
    a = daily_lot_stock(stock.where(F.col("day") >= _bound(start, dates.lookback_start(d))))
    b = monthly_purchase_average(ledger, parties, goods, d, start, end).select(
        "goodsid", "lots", "batch", "suppliername", "goodsname", "goodsspetype", "approvedno", "avgqty"
    )
    pairs = a.join(b, ["goodsid", "lots", "batch"]).where(F.col("qty") < F.col("avgqty"))
    grouped = pairs.groupBy(
        "goodsid", "suppliername", "day", "batch", "lots", "goodsname", "goodsspetype", "approvedno"
    ).agg(F.sum("qty").alias("qty"), F.sum("avgqty").alias("avgqty"))
    rates = unit_rates.select(F.col("goodsid").alias("_rid"), F.col("rate").alias("changel"))
    out = grouped.join(rates, grouped["goodsid"] == F.col("_rid"), "left")
    return out.select(
        F.col("qty").cast("double").alias("qty"),
        F.col("avgqty").cast("double").alias("avgqty"),
        "goodsid", "goodsname", "goodsspetype", "approvedno", "suppliername", "batch", "lots",
        "changel",
        F.col("day").alias("cfr_date"),
    )


def cast_to_schema(df: DataFrame, schema: list[tuple[str, str | None]]) -> DataFrame:
    """Select columns in order and cast each to its sink type (``None`` keeps the type).

    Integer targets use ``try_cast`` so an out-of-range value becomes null
    instead of failing the load.
    """
    cols = []
    for name, typ in schema:
        c = F.col(name)
        cols.append((c if typ is None else c.try_cast(typ)).alias(name))
    return df.select(*cols)


REORDER_SINK_SCHEMA = [
    ("qty", "double"), ("avgqty", "double"), ("goodsid", "int"), ("goodsname", "string"),
    ("goodsspetype", "string"), ("approvedno", "string"), ("suppliername", "string"),
    ("batch", "string"), ("lots", "string"), ("changel", None), ("cfr_date", "date"),
]
#: The stored report keeps whole product ids.
REORDER_STORED_SCHEMA = [(name, "bigint" if name == "goodsid" else typ) for name, typ in REORDER_SINK_SCHEMA]


def slow_movers(stock: DataFrame, ledger: DataFrame, goods: DataFrame, as_of, ratio: float = 0.2, start=None) -> DataFrame:
    """Products whose net sales in the slow window are below ``ratio`` of their net purchases.

    The window runs from ``start`` (from the as-of date unless given) to the day before the as-of date.

    A movement counts once per stock row with the same lot key, warehouse and
    day.  Stock rows are counted per key first, so the join meets one row per
    key and weights the movement by that count.  Sales and purchase sides pair
    by name, specification, maker and approval number, not by id.
    """
    d = _as_date(as_of)
    start = _bound(start, dates.slow_start(d))
    keys = ["goodsid", "lots", "batch", "warehouseid", "day"]
    window = (F.col("day") >= start) & (F.col("day") < d)
    stock_keys = stock.where(window).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    moves = ledger.where(window & F.col("saletype").isin(*MOVEMENT_TYPES)).select(*keys, "saletype", "qty")
    weighted = moves.join(stock_keys, keys).withColumn("_w", F.col("qty") * F.col("_n"))
    per_goods = weighted.groupBy("goodsid").agg(
        F.sum(_signed_qty(SALE, SALE_RETURN, F.col("_w"))).alias("saleqty"),
        F.sum(_signed_qty(PURCHASE, PURCHASE_RETURN, F.col("_w"))).alias("suqty"),
        F.max(F.col("saletype").isin(SALE, SALE_RETURN)).alias("_has_sales"),
        F.max(F.col("saletype").isin(PURCHASE, PURCHASE_RETURN)).alias("_has_purchases"),
    )
    attrs = ["goodsname", "goodsspetype", "vendorname", "approvedno"]
    g = goods.select("goodsid", *attrs, "goodsunit", "goodstype")
    complete = F.col("goodsname").isNotNull()
    for a in attrs[1:]:
        complete = complete & F.col(a).isNotNull()
    sales = per_goods.where("_has_sales").join(g, "goodsid").where(complete).select(
        "goodsid", *attrs, "goodsunit", "goodstype", F.col("saleqty").cast("double").alias("saleqty")
    )
    purchases = per_goods.where("_has_purchases").join(g, "goodsid").where(complete).select(
        *attrs, F.col("suqty").cast("double").alias("suqty")
    )
    paired = sales.join(purchases, attrs)
    offline = F.lit(ratio) * F.col("suqty")
    return paired.where(F.col("saleqty") < offline).select(
        "goodsid", "goodsname", "goodsspetype", "goodsunit", "vendorname", "approvedno",
        "saleqty", offline.alias("offline"), "goodstype", d.alias("cfr_date"),
    )


def expiring_stock(stock: DataFrame, as_of, limit=None) -> DataFrame:
    """Stock rows of the as-of day that expire before ``limit``, which comes from that day unless given."""
    d = _as_date(as_of)
    return stock.where((F.col("day") == d) & (F.col("expiry") < _bound(limit, dates.expiry_limit(d))))


def near_expiry(stock: DataFrame, ledger: DataFrame, goods: DataFrame, as_of, limit=None) -> DataFrame:
    """Stock rows of the as-of day expiring before the limit, with that day's net sales of the lot.

    Sales are grouped per lot and expiry; a stock row matches its lot's groups
    whatever their expiry, and a row without sales appears once with 0.
    """
    d = _as_date(as_of)
    rows = expiring_stock(stock, d, limit)
    sales = (
        ledger.where((F.col("day") == d) & F.col("saletype").isin(SALE, SALE_RETURN))
        .groupBy("goodsid", "batch", "lots", "expiry")
        .agg(F.sum(_signed_qty(SALE, SALE_RETURN)).alias("_sale"))
        .drop("expiry")
    )
    g = goods.select("goodsid", "goodsname", "goodsspetype", "goodsunit", "vendorname", "approvedno", "goodstype")
    out = rows.join(sales, ["goodsid", "batch", "lots"], "left").join(g, "goodsid", "left")
    return out.select(
        "goodsid", "goodsname", "goodsspetype", "goodsunit", "vendorname", "approvedno",
        F.coalesce(F.col("_sale"), F.lit(0)).cast("double").alias("saleqty"),
        F.col("qty").cast("double").alias("surqty"),
        "lots", "batch", "goodstype",
        d.alias("cfr_date"),
        F.col("expiry").alias("latest_date"),
    )


def stock_on_hand(stock: DataFrame, ledger: DataFrame, parties: DataFrame, goods: DataFrame, as_of) -> DataFrame:
    """Latest snapshot summed per lot, expiry and receiving supplier, with product details.

    A lot received n times counts its stock n times.  Receipts are counted per
    lot and supplier name before the join, and the count weights the sum.
    """
    d = _as_date(as_of)
    snap = latest_snapshot(stock)
    receipts = ledger.where(F.col("saletype") == PURCHASE).groupBy("goodsid", "lots", "batch", "customerid").agg(
        F.count(F.lit(1)).alias("_n")
    )
    named = (
        receipts.join(supplier_names(parties), receipts["customerid"] == F.col("_sid"), "left")
        .groupBy("goodsid", "lots", "batch", F.col("_sname").alias("supplyer_name"))
        .agg(F.sum("_n").alias("_n"))
    )
    paired = snap.join(named, ["goodsid", "lots", "batch"], "left").withColumn(
        "_w", F.col("qty") * F.coalesce(F.col("_n"), F.lit(1))
    )
    g = goods.select(
        "goodsid", "goodsname", F.col("goodsspetype").alias("goods_spetype"),
        F.col("vendorname").alias("vendor"), "approvedno", F.col("goodsunit").alias("unit"),
    )
    summed = paired.groupBy("goodsid", "lots", "batch", "expiry", "supplyer_name").agg(
        F.sum("_w").cast("decimal(38,4)").alias("goodsqty")
    )
    out = summed.join(g, "goodsid", "left")
    return out.select(
        "goodsid", "goodsname", "goods_spetype", "lots", "batch",
        F.col("expiry").alias("endvalidate"),
        "vendor", "approvedno", "supplyer_name", "goodsqty", "unit",
        d.alias("update_time"),
    )


def stock_cover_days(stock: DataFrame, ledger: DataFrame, goods: DataFrame, as_of) -> DataFrame:
    """Days of stock cover per product: latest stock over average daily net sales since the look-back start.

    Stock is the sum over the latest stock day up to the as-of date; sales are net of returns over
    ``lookback_start <= day < as_of``, divided by the days in that window.  Both
    are aggregated per product before they meet in one join; cover is null
    without positive sales.
    """
    d = _as_date(as_of)
    start = dates.lookback_start(d)
    stock = stock.where(F.col("day") <= d).select("goodsid", "warehouseid", "lots", "batch", "day", "qty")
    on_hand = latest_snapshot(stock).distinct().groupBy("goodsid").agg(F.sum("qty").alias("stock_qty"))
    sold = (
        ledger.where((F.col("day") >= start) & (F.col("day") < d) & F.col("saletype").isin(SALE, SALE_RETURN))
        .select("saledtlid", "goodsid", "saletype", "qty").distinct()
        .groupBy("goodsid")
        .agg(F.sum(_signed_qty(SALE, SALE_RETURN)).alias("_net"))
    )
    days = F.datediff(d, start)
    both = on_hand.join(sold, "goodsid", "full")
    daily = (F.coalesce(F.col("_net"), F.lit(0)).cast("double") / days).alias("daily_sales")
    g = goods.select("goodsid", "goodsname")
    out = both.select(
        "goodsid", F.coalesce(F.col("stock_qty"), F.lit(0)).cast("decimal(38,4)").alias("stock_qty"), daily
    ).join(g, "goodsid", "left")
    return out.select(
        "goodsid", "goodsname", "stock_qty", "daily_sales",
        F.when(F.col("daily_sales") > 0, F.col("stock_qty").cast("double") / F.col("daily_sales")).alias("cover_days"),
        d.alias("as_of"),
    )


# Cumulative shares of net sales at which classes A and B end (80% and 95%).
ABC_LIMITS = (0.80, 0.95)


def abc_classes(ledger: DataFrame, goods: DataFrame, as_of, limits=ABC_LIMITS,
                num_partitions: int | None = None) -> DataFrame:
    """ABC classes of products by their share of net sales money since the look-back start.

    Net sales are sale amounts minus sales-return amounts over
    ``lookback_start <= day < as_of``, per product; a movement delivered twice
    counts once.  Products with positive net sales are
    ranked by net sales descending, then by id; a product is class A while the
    products ranked before it hold less than 80% of all positive net sales, B
    while they hold less than 95%, and C after that.  Products with no positive
    net sales are class C without a rank or share.

    Sales are summed per product first (combined map-side), so only one row
    per product reaches the ranking, which runs over range partitions rather
    than in one task.
    """
    d = _as_date(as_of)
    start = dates.lookback_start(d)
    net = (
        ledger.where((F.col("day") >= start) & (F.col("day") < d) & F.col("saletype").isin(SALE, SALE_RETURN))
        .select("saledtlid", "goodsid", "saletype", "amount").distinct()
        .groupBy("goodsid")
        .agg(F.sum(_signed_qty(SALE, SALE_RETURN, F.col("amount"))).cast("decimal(38,2)").alias("net_amount"))
    )
    # One ranking over every product: positive net sales first (descending), the rest after them unranked.
    positive = F.when(F.col("net_amount") > 0, F.col("net_amount"))
    ranked = running_total(
        net.withColumn("_positive", positive), "_positive",
        [F.col("_positive").desc_nulls_last(), F.col("goodsid").asc()], num_partitions,
        rank="_rank", cumulative="_cum", total="_total",
    )
    before = F.col("_cum") - F.col("net_amount")
    a_limit, b_limit = (F.lit(x).cast("decimal(3,2)") for x in limits)
    ranked = ranked.withColumn("sales_rank", F.when(F.col("_positive").isNotNull(), F.col("_rank")))
    cls = (
        F.when(F.col("sales_rank").isNull(), F.lit("C"))
        .when(before < a_limit * F.col("_total"), F.lit("A"))
        .when(before < b_limit * F.col("_total"), F.lit("B"))
        .otherwise(F.lit("C"))
    )
    share = F.when(F.col("sales_rank").isNotNull(), F.col("_cum").cast("double") / F.col("_total").cast("double"))
    out = ranked.join(goods.select("goodsid", "goodsname"), "goodsid", "left")
    return out.select(
        "goodsid", "goodsname", "net_amount", "sales_rank", share.alias("cum_share"), cls.alias("abc_class"),
        d.alias("as_of"),
    )


def lot_recall_exposure(ledger: DataFrame, parties: DataFrame, lots: str | None = None) -> DataFrame:
    """Per lot key and customer: quantity shipped, returned and still out, with the first and last movement day.

    Traces a recalled lot to the customers that received it.  Movements are
    sales and sales returns (exact type text); copies of a movement (same
    movement id, equal rows) count once.  Movements without a customer id stay
    under a null customer, so every shipped unit of a lot is accounted for.
    ``lots`` restricts the report to one lot number, filtered at the scan.

    Copies are removed and quantities summed per lot and customer in two
    aggregates that Spark combines map-side, so a lot shipped to one customer
    thousands of times reaches its task as partial sums, not raw rows.
    """
    keys = ["goodsid", "lots", "batch", "customerid"]
    moves = ledger.where(F.col("saletype").isin(SALE, SALE_RETURN))
    if lots is not None:
        moves = moves.where(F.col("lots") == lots)
    once = moves.select(*keys, "saledtlid", "saletype", "qty", "day").distinct()
    per = once.groupBy(*keys).agg(
        F.sum(F.when(F.col("saletype") == SALE, F.col("qty"))).alias("_shipped"),
        F.sum(F.when(F.col("saletype") == SALE_RETURN, F.col("qty"))).alias("_returned"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    shipped = F.coalesce(F.col("_shipped"), F.lit(0)).cast("decimal(38,4)")
    returned = F.coalesce(F.col("_returned"), F.lit(0)).cast("decimal(38,4)")
    customers = parties.where(F.col("side") == "customer").select(
        F.col("id").alias("customerid"), F.col("name").alias("customername"),
        channel_of(F.col("business_type")).alias("channel_name"),
    )
    return per.join(customers, "customerid", "left").select(
        *keys, "customername", "channel_name", shipped.alias("shipped_qty"), returned.alias("returned_qty"),
        (shipped - returned).cast("decimal(38,4)").alias("net_qty"), "first_day", "last_day",
    )
