"""Sales and purchase star schema built from the stock ledger and daily stock reports.

The fact has one row per movement of the four movement types, carrying its
product's closing stock for the movement's month and the month before, the
sales channel of its party and the supplier of its lot.

Plan shape: the ledger is read for its movements and once more for the
receipts of lots.  Stock levels are pre-aggregated to
one row per product and month (current and previous closing in the same row),
so the fact needs one join for both levels instead of two.  Lot suppliers are
pre-aggregated to one row per lot key and supplier with a receipt count, and
the fact row is repeated by that count after the join, so a lot received many
times never ships its receipts through the shuffle one by one.  Dimension
sides are small after aggregation; adaptive execution broadcasts them when
their measured size allows and otherwise runs a sort-merge join whose skewed
partitions it splits.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medledger.functions import dates, measures
from medledger.functions.rules import channel_of
from medledger.functions.text import joined_key

# Movement types of the ledger, as the ERP spells them.
SALE = "销售出库"
SALE_RETURN = "销退验入"
PURCHASE = "采购入库"
PURCHASE_RETURN = "采退出库"
MOVEMENT_TYPES = (SALE, SALE_RETURN, PURCHASE, PURCHASE_RETURN)
SALES_TYPES = (SALE, SALE_RETURN)
PURCHASE_TYPES = (PURCHASE, PURCHASE_RETURN)
RETURN_TYPES = (SALE_RETURN, PURCHASE_RETURN)

# Supplier name of a lot that has no receipt or whose supplier is unknown.
NO_SUPPLIER = "其他"

FACT_COLUMNS = [
    "saledtlid", "saleid", "saletype", "customerid", "goodsid", "warehouseid", "price",
    "goodsqty", "money", "lots", "batch", "latestdate", "salerid", "cfr_date", "cfr_month",
    "surplusqty", "nowqty", "lastqty", "channel_name", "suppliername",
]

MONTHLY_FACT_COLUMNS = [
    "saledtlid", "saleid", "saletype", "customerid", "goodsid", "warehouseid", "goodsunit", "price",
    "goodsqty", "money", "lots", "batch", "latestdate", "salerid", "cfr_date", "cfr_month",
    "surplusqty", "nowqty", "lastqty",
]


def is_return(saletype: Column) -> Column:
    return saletype.isin(*RETURN_TYPES)


def normalize_ledger(ledger: DataFrame, signed: bool = True, truncate_money: bool = True) -> DataFrame:
    """Rename movements to fact columns, truncate quantities and add month keys.

    ``signed`` negates quantity and money of returns; ``truncate_money`` cuts
    money toward zero (it stays a double either way).
    """
    neg = is_return(F.col("saletype")) if signed else F.lit(False)
    qty = measures.trunc_int(F.col("qty"))
    money = F.col("amount")
    if truncate_money:
        money = F.col("amount").try_cast("bigint")
    money = money.cast("double")
    if signed:
        qty = measures.signed(qty, neg)
        money = F.when(neg, F.lit(0.0) - money).otherwise(money)
    return ledger.select(
        "saledtlid", "saleid", "saletype", "customerid", "goodsid", "warehouseid", "goodsunit",
        F.col("price").cast("double").alias("price"),
        qty.alias("goodsqty"),
        money.alias("money"),
        "lots", "batch",
        F.col("expiry").alias("latestdate"),
        "salerid",
        F.col("day").alias("cfr_date"),
        dates.ym_compact(F.col("day")).alias("cfr_month"),
        dates.ym(F.col("day")).alias("nowmonth"),
        dates.previous_ym(F.col("day")).alias("lastmonth"),
        measures.trunc_int(F.col("balance_qty")).alias("surplusqty"),
    )


def normalize_stock(stock: DataFrame) -> DataFrame:
    """Rename stock snapshots to fact columns, truncate quantity and add the month."""
    return stock.select(
        "goodsid", "warehouseid",
        measures.trunc_int(F.col("qty")).alias("surplusqty"),
        F.col("amount").cast("double").alias("money"),
        "lots", "batch",
        F.col("expiry").alias("latestdate"),
        F.col("day").alias("cfr_date"),
        dates.ym(F.col("day")).alias("cfr_month"),
    )


def filter_movements(ledger: DataFrame, types=MOVEMENT_TYPES, start=None, end=None) -> DataFrame:
    """Movements whose type equals one of ``types`` exactly and ``start <= day < end``.

    Plain comparisons on ``day`` reach the Parquet scan as pushed filters.
    """
    cond = F.col("saletype").isin(*types)
    if start is not None:
        cond = cond & (F.col("day") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("day") < F.lit(end).cast("date"))
    return ledger.where(cond)


def latest_day(stock: DataFrame) -> Column:
    """Greatest stock day as a scalar subquery: a one-column aggregate, no driver round trip."""
    return stock.select(F.max("day")).scalar()


def closing_calendar(stock: DataFrame, start_month=None, end_month=None, include_latest: bool = True) -> DataFrame:
    """Every month's last day from the first to the last stock month, plus the latest stock day.

    ``start_month``/``end_month`` (yyyy-MM) override the range.  Built from a
    single-row aggregate, so the calendar costs one pass over ``day`` only.
    """
    bounds = stock.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    lo = F.to_date(F.lit(start_month), "yyyy-MM") if start_month else F.trunc("lo", "MM")
    hi = F.to_date(F.lit(end_month), "yyyy-MM") if end_month else F.trunc("hi", "MM")
    months = bounds.select(
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("m"), "hi"
    )
    ends = months.select(F.last_day("m").alias("date"))
    if include_latest:
        ends = ends.unionByName(bounds.where(F.col("hi").isNotNull()).select(F.col("hi").alias("date")))
    return ends.where(F.col("date").isNotNull()).distinct()


def closing_stock_rows(stock: DataFrame, include_latest: bool = True) -> DataFrame:
    """Stock rows dated on a closing date.

    The calendar spans every stock month, so a stock day is a closing date
    exactly when it is its month's last day or the latest stock day: a filter,
    not a join.
    """
    cond = F.col("day") == F.last_day("day")
    if include_latest:
        cond = cond | (F.col("day") == latest_day(stock))
    return stock.where(cond)


def month_end_stock(stock: DataFrame, include_latest: bool = True) -> DataFrame:
    """Per product and closing date, the sum of per-row truncated stock quantities."""
    return (
        closing_stock_rows(stock, include_latest)
        .groupBy("goodsid", F.col("day").alias("cfr_date"))
        .agg(F.sum(measures.trunc_long(F.col("qty"))).alias("surplusqty"))
        .select("goodsid", "cfr_date", dates.ym("cfr_date").alias("cfr_month"), "surplusqty")
    )


def stock_levels(closings: DataFrame) -> DataFrame:
    """One row per product and month: that month's closing (``nowqty``) and the previous one (``lastqty``).

    A month has at most one closing date with stock, so the month is the key.
    Each closing counts as ``nowqty`` of its own month and as ``lastqty`` of the
    next month; one aggregate then gathers both, with no join.  Shifting by a
    month stays right when a month has no closing (a ``lag`` would pick an
    older one).
    """
    month = F.to_date(F.col("cfr_month"), "yyyy-MM")
    none = F.lit(None).cast("bigint")
    both = closings.select(
        "goodsid",
        F.explode(F.array(
            F.struct(F.col("cfr_month").alias("month"), F.col("surplusqty").alias("now"), none.alias("last")),
            F.struct(F.date_format(F.add_months(month, 1), "yyyy-MM").alias("month"), none.alias("now"),
                     F.col("surplusqty").alias("last")),
        )).alias("e"),
    )
    return both.groupBy("goodsid", F.col("e.month").alias("month")).agg(
        F.sum("e.now").alias("nowqty"), F.sum("e.last").alias("lastqty")
    )


def attach_levels(df: DataFrame, levels: DataFrame, day_col: str) -> DataFrame:
    """Add ``nowqty``/``lastqty`` by product and the month of ``day_col``; 0 where there is no closing."""
    keyed = df.withColumn("_month", dates.ym(F.col(day_col)))
    lv = levels.withColumnRenamed("month", "_month")
    return (
        keyed.join(lv, ["goodsid", "_month"], "left")
        .withColumn("nowqty", F.coalesce(F.col("nowqty"), F.lit(0)).cast("bigint"))
        .withColumn("lastqty", F.coalesce(F.col("lastqty"), F.lit(0)).cast("bigint"))
        .drop("_month")
    )


def attach_stock_levels(ledger: DataFrame, stock: DataFrame) -> DataFrame:
    """Each movement with its product's closing stock for its month and the month before."""
    levels = stock_levels(month_end_stock(stock))
    out = attach_levels(ledger.select("saledtlid", "goodsid", "day", "saletype", "qty"), levels, "day")
    return out.select("saledtlid", "goodsid", "day", "saletype", "qty", "nowqty", "lastqty")


def supplier_names(parties: DataFrame) -> DataFrame:
    return parties.where(F.col("side") == "supplier").select(
        F.col("id").alias("_sid"), F.col("name").alias("_sname")
    )


def lot_suppliers(ledger: DataFrame, parties: DataFrame) -> DataFrame:
    """Per lot key and supplier name, the number of purchase receipts.

    Receipts are counted per supplier id before the name lookup, so the join
    to parties sees one row per lot and supplier rather than one per receipt.
    """
    receipts = (
        ledger.where(F.col("saletype") == PURCHASE)
        .groupBy("goodsid", "lots", "batch", "customerid")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    named = receipts.join(
        supplier_names(parties), receipts["customerid"] == F.col("_sid"), "left"
    ).select(
        "goodsid", "lots", "batch",
        F.coalesce(F.col("_sname"), F.lit(NO_SUPPLIER)).alias("suppliername"), "_n",
    )
    return named.groupBy("goodsid", "lots", "batch", "suppliername").agg(
        F.sum("_n").alias("receipts")
    )


def first_lot_supplier(ledger: DataFrame, parties: DataFrame) -> DataFrame:
    """Per lot key, the supplier of the earliest receipt (then the smallest movement id)."""
    first = (
        ledger.where(F.col("saletype") == PURCHASE)
        .groupBy("goodsid", "lots", "batch")
        .agg(F.min_by("customerid", F.struct("day", "saledtlid")).alias("customerid"))
    )
    return first.join(
        supplier_names(parties), first["customerid"] == F.col("_sid"), "left"
    ).select(
        "goodsid", "lots", "batch",
        F.coalesce(F.col("_sname"), F.lit(NO_SUPPLIER)).alias("suppliername"),
        F.lit(1).cast("bigint").alias("receipts"),
    )


def attach_lot_supplier(df: DataFrame, ledger: DataFrame, parties: DataFrame, one_per_lot: bool = False,
                        per_receipt: bool = True) -> DataFrame:
    """Name the supplier of each row's lot from purchase receipts with the same lot key.

    By default a row repeats once per receipt of its lot, without
    ``per_receipt`` once per supplier name; with ``one_per_lot`` the earliest
    receipt names the supplier.  Rows without a receipt appear once with 其他.
    """
    lots = first_lot_supplier(ledger, parties) if one_per_lot else lot_suppliers(ledger, parties)
    joined = df.join(lots, ["goodsid", "lots", "batch"], "left")
    if per_receipt:
        repeat = F.coalesce(F.col("receipts"), F.lit(1)).cast("int")
        joined = joined.withColumn("_rep", F.explode(F.array_repeat(F.lit(True), repeat))).drop("_rep")
    return joined.withColumn("suppliername", F.coalesce(F.col("suppliername"), F.lit(NO_SUPPLIER))).drop("receipts")


def party_channels(parties: DataFrame) -> DataFrame:
    """Parties with the sales channel of their business type."""
    return parties.select(
        "id", "side", "name", "business_type", channel_of(F.col("business_type")).alias("channel_name")
    )


def of_months(months: list[str]) -> Column:
    """Whether ``day`` lies in one of ``months`` (yyyy-MM), as date ranges that reach the scan."""
    starts = [F.to_date(F.lit(month), "yyyy-MM") for month in months]
    return reduce(or_, [(F.col("day") >= start) & (F.col("day") < F.add_months(start, 1)) for start in starts], F.lit(False))


def signed_movements(ledger: DataFrame, parties: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Movements of the four types (of some months, yyyy-MM, if given) with the channel of their party.

    Quantity, money and balance are truncated toward zero; quantity and money
    are negated for returns, the balance is not.  The channel comes from the customer for sales types and from the
    supplier for purchase types.
    """
    if months is not None:
        ledger = ledger.where(of_months(months))
    neg = is_return(F.col("saletype"))
    base = ledger.where(F.col("saletype").isin(*MOVEMENT_TYPES)).select(
        "saledtlid", "saleid", "saletype", "customerid", "goodsid", "warehouseid",
        F.col("price").cast("double").alias("price"),
        measures.signed(measures.trunc_int(F.col("qty")), neg).alias("goodsqty"),
        measures.signed(measures.trunc_int(F.col("amount")), neg).alias("money"),
        "lots", "batch",
        F.col("expiry").alias("latestdate"),
        "salerid",
        F.col("day").alias("cfr_date"),
        dates.ym_compact(F.col("day")).alias("cfr_month"),
        measures.trunc_int(F.col("balance_qty")).alias("surplusqty"),
        F.when(F.col("saletype").isin(*SALES_TYPES), F.lit("customer"))
        .otherwise(F.lit("supplier")).alias("_side"),
    )
    channels = party_channels(parties).select(
        F.col("id").alias("_pid"), F.col("side").alias("_pside"), "channel_name"
    )
    return base.join(
        channels, (base["customerid"] == F.col("_pid")) & (base["_side"] == F.col("_pside")), "left"
    ).drop("_side", "_pid", "_pside")


def sale_fact(ledger: DataFrame, stock: DataFrame, parties: DataFrame, one_per_lot: bool = False,
              per_receipt: bool = True, months: list[str] | None = None) -> DataFrame:
    """The signed sales and purchase fact, of some months (yyyy-MM) if given.

    Lots keep the receipts of all months.  ``one_per_lot`` and ``per_receipt``
    say how often a movement repeats for the receipts of its lot.
    """
    levels = stock_levels(month_end_stock(stock))
    fact = attach_levels(signed_movements(ledger, parties, months), levels, "cfr_date")
    return attach_lot_supplier(fact, ledger, parties, one_per_lot, per_receipt).select(*FACT_COLUMNS)


def stale_months(ledger: DataFrame, loaded_until: str) -> list[str]:
    """Months (yyyy-MM) whose fact rows change by what was entered at or after ``loaded_until``.

    A month is stale if a movement dated in it is new, or if a new purchase receipt belongs to the lot of one: the
    receipt adds a supplier to that lot's movements of all months.  There is one value per month of the ledger.
    """
    new = F.col("entered_at") >= F.lit(loaded_until).cast("timestamp_ntz")
    lots = ["goodsid", "lots", "batch"]
    moved = ledger.where(F.col("saletype").isin(*MOVEMENT_TYPES)).select(*lots, dates.ym("day").alias("month"), "entered_at")
    received = ledger.where((F.col("saletype") == PURCHASE) & new).select(*lots).distinct()
    # One row per lot and month meets the receipts.
    touched = moved.select(*lots, "month").distinct().join(received, lots, "left_semi")
    found = moved.where(new).select("month").union(touched.select("month")).where("month IS NOT NULL").distinct()
    return sorted(r["month"] for r in found.collect())


def channel_month_sales(ledger: DataFrame, parties: DataFrame) -> DataFrame:
    """Net sales quantity and money per channel and month, as the fact sums them.

    The fact repeats a movement for each receipt of its lot; here receipts are
    counted per lot and weight the movement, so no row is repeated.  The
    distinct movement count is exact: it counts (month, channel, saledtlid)
    groups, which aggregate map-side first.
    """
    lots = ["goodsid", "lots", "batch"]
    receipts = lot_suppliers(ledger, parties).groupBy(*lots).agg(F.sum("receipts").alias("_n"))
    sales = signed_movements(ledger.where(F.col("saletype").isin(*SALES_TYPES)), parties).join(receipts, lots, "left")
    n = F.coalesce(F.col("_n"), F.lit(1))
    per_movement = sales.groupBy("cfr_month", "channel_name", "saledtlid").agg(
        F.sum(F.col("goodsqty") * n).alias("q"), F.sum(F.col("money") * n).alias("m")
    )
    return per_movement.groupBy("cfr_month", "channel_name").agg(
        F.sum("q").cast("bigint").alias("qty"), F.sum("m").cast("bigint").alias("money"),
        F.count(F.col("saledtlid")).alias("movements"),
    )


def unsigned_fact(rows: DataFrame, stock: DataFrame) -> DataFrame:
    """Movements of any type, unsigned, with stock levels from true month-ends only.

    Only month-end closings count, never the latest stock day, so an open month
    has ``nowqty`` 0.
    """
    fact = rows.select(
        "saledtlid", "saleid", "saletype", "customerid", "goodsid", "warehouseid", "goodsunit",
        F.col("price").cast("double").alias("price"),
        measures.trunc_int(F.col("qty")).alias("goodsqty"),
        F.col("amount").cast("double").alias("money"),
        "lots", "batch",
        F.col("expiry").alias("latestdate"),
        "salerid",
        F.col("day").alias("cfr_date"),
        dates.ym_compact(F.col("day")).alias("cfr_month"),
        measures.trunc_int(F.col("balance_qty")).alias("surplusqty"),
    )
    levels = stock_levels(month_end_stock(stock, include_latest=False))
    return attach_levels(fact, levels, "cfr_date").select(*MONTHLY_FACT_COLUMNS)


def monthly_sale_fact(ledger: DataFrame, stock: DataFrame, month: str) -> DataFrame:
    """One month (yyyy-MM) of movements of any type, unsigned, with true month-end stock levels.

    The month filter is a plain date range on ``day`` and reaches the scan; so
    does the two-month range of stock it needs.
    """
    start = F.to_date(F.lit(month), "yyyy-MM")
    rows = ledger.where((F.col("day") >= start) & (F.col("day") < F.add_months(start, 1)))
    month_stock = stock.where(
        (F.col("day") >= F.add_months(start, -1)) & (F.col("day") < F.add_months(start, 1))
    )
    return unsigned_fact(rows, month_stock)


def monthly_sale_facts(ledger: DataFrame, stock: DataFrame) -> DataFrame:
    """Every month's unsigned movements with their month-end stock levels, in one pass over the ledger."""
    return unsigned_fact(ledger.where(F.col("day").isNotNull()), stock)


def keyed_extract(ledger: DataFrame, cutoff: str) -> DataFrame:
    """Unsigned movements from ``cutoff`` on, each with a row key of goods, warehouse, lot, batch and day."""
    rows = ledger.where(F.col("day") >= F.lit(cutoff).cast("date"))
    key = joined_key(
        [
            F.col("goodsid").cast("string"), F.col("warehouseid").cast("string"),
            F.col("lots"), F.col("batch"), dates.ymd(F.col("day")),
        ]
    )
    return rows.select(
        key.alias("rowkey"),
        "saledtlid", "saleid", "saletype", "customerid", "goodsid", "warehouseid", "goodsunit",
        F.col("price").cast("double").alias("price"),
        measures.trunc_int(F.col("qty")).alias("goodsqty"),
        F.col("amount").cast("double").alias("money"),
        "lots", "batch",
        F.col("expiry").alias("latestdate"),
        "salerid",
        F.col("day").alias("cfr_date"),
        measures.trunc_int(F.col("balance_qty")).alias("surplusqty"),
    )


def keyed_stock_extract(stock: DataFrame, cutoff: str) -> DataFrame:
    """Stock rows from ``cutoff`` on, each with a row key of goods, warehouse, lot, batch and day."""
    key = joined_key([F.col("goodsid").cast("string"), F.col("warehouseid").cast("string"), F.col("lots"), F.col("batch"), dates.ymd(F.col("day"))])
    return stock.where(F.col("day") >= F.lit(cutoff).cast("date")).select(
        key.alias("rowkey"), "goodsid", "warehouseid",
        measures.trunc_int(F.col("qty")).alias("surplusqty"),
        F.col("amount").cast("double").alias("money"),
        "lots", "batch",
        F.col("expiry").alias("latestdate"),
        F.col("day").alias("cfr_date"),
    )


def party_dimension(parties: DataFrame) -> DataFrame:
    """Customers and suppliers as one distinct list of id, name and business type."""
    return parties.select(
        F.col("id").alias("customerid"),
        F.col("name").alias("customername"),
        F.col("business_type").alias("customertype"),
    ).distinct()


def largest_pack_unit(goods: DataFrame, unit_rates: DataFrame) -> DataFrame:
    """Per product, the largest rate converting to its own unit and that pack's unit (greatest on ties)."""
    rates = unit_rates.where(F.col("rate").isNotNull()).select(
        "goodsid", F.col("base_unit").alias("goodsunit"), "rate", "pack_unit"
    )
    best = (
        goods.select("goodsid", "goodsunit")
        .join(rates, ["goodsid", "goodsunit"])
        .groupBy("goodsid")
        .agg(F.max(F.struct("rate", "pack_unit")).alias("_best"))
    )
    return goods.select("goodsid", "goodsunit").join(best, "goodsid", "left").select(
        "goodsid", "goodsunit",
        F.col("_best.pack_unit").alias("bigunit"),
        F.col("_best.rate").alias("changel"),
    )


def goods_dimension(goods: DataFrame, unit_rates: DataFrame) -> DataFrame:
    """Products with their largest pack unit and rate, maker, approval number and type."""
    packs = largest_pack_unit(goods, unit_rates).drop("goodsunit")
    return goods.join(packs, "goodsid", "left").select(
        "goodsid", "goodsname", "goodsspetype", "goodsunit", "bigunit", "changel",
        "vendorname", "approvedno", "goodstype",
    )


def sale_detail(fact: DataFrame, goods_dim: DataFrame, party_dim: DataFrame) -> DataFrame:
    """Flatten the fact with goods and party dimensions into search-ready columns.

    Each fact row repeats once per party row with its id (customer and supplier
    ids overlap); a row without a party appears once.
    """
    g = goods_dim.select(
        "goodsid",
        F.trim(F.col("goodsname")).alias("goodsname"),
        "goodsspetype", "goodsunit", "goodstype", "bigunit", "vendorname", "approvedno",
    )
    p = party_dim.select(F.col("customerid").alias("_cid"), "customername", "customertype")
    rows = fact.join(g, "goodsid", "left")
    rows = rows.join(p, rows["customerid"] == F.col("_cid"), "left")
    return rows.select(
        "customername", "saledtlid", "goodsname", "goodsspetype", "lots", "batch",
        F.col("goodsqty").alias("saleqty"),
        "goodsunit",
        F.col("money").cast("decimal(18,2)").alias("salemoney"),
        F.lit("元").alias("moneyunity"),
        "cfr_date", "customertype", "goodstype", "channel_name", "bigunit", "vendorname",
        "suppliername", "approvedno",
        dates.ym(F.col("cfr_date")).alias("ym"),
    )
