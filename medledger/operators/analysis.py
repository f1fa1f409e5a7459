"""Reports that check and explain the ledger: stock reconciliation, gross profit and a demand forecast.

A movement delivered again counts once.  Movements are summed per lot and day
or month before they meet anything else, so a product with a large share of
the ledger is reduced in many tasks first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medledger.functions import dates
from medledger.operators.warehouse import MOVEMENT_TYPES, PURCHASE, SALE, SALE_RETURN, SALES_TYPES

POSITION = ["goodsid", "warehouseid", "lots", "batch"]
LOT = ["goodsid", "lots", "batch"]


def _once(ledger: DataFrame, types, *columns: str) -> DataFrame:
    """Movements of ``types``, each once."""
    return ledger.where(F.col("saletype").isin(*types)).select("saledtlid", "saletype", *columns).dropDuplicates(["saledtlid"])


def _net(value: str, plus=(SALE,)) -> Column:
    return F.when(F.col("saletype").isin(*plus), F.col(value)).otherwise(-F.col(value))


def stock_reconciliation(stock: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per stored lot and report, the change since the report before, the net movement in between, and the gap.

    Reports and movements become one row per position and day.  A running sum
    over a position's days then gives what moved between two reports as a
    difference, without a join on ranges.  A position has at most one row a
    day, so its window stays small however many movements it had.
    """
    reports = stock.groupBy(*POSITION, "day").agg(F.max("qty").alias("closing"))
    moved = _once(ledger, MOVEMENT_TYPES, *POSITION, "day", "qty").groupBy(*POSITION, "day").agg(
        F.sum(_net("qty", (PURCHASE, SALE_RETURN)).cast("decimal(28,4)")).alias("net"))
    days = reports.withColumn("net", F.lit(None).cast("decimal(38,4)")).unionByName(moved.withColumn("closing", F.lit(None).cast("decimal(18,4)")))
    days = days.groupBy(*POSITION, "day").agg(F.max("closing").alias("closing"), F.max("net").alias("net"))
    ordered = Window.partitionBy(*POSITION).orderBy("day")
    summed = days.withColumn("moved", F.coalesce(F.sum("net").over(ordered), F.lit(0)).cast("decimal(38,4)")).where("closing IS NOT NULL")
    before = summed.select("*", *[F.lag(c).over(ordered).alias(name) for c, name in (
        ("day", "prev_day"), ("closing", "opening"), ("moved", "moved_before"))]).where("prev_day IS NOT NULL")
    net = (F.col("moved") - F.col("moved_before")).cast("decimal(38,4)")
    return before.select(*POSITION, "day", "prev_day", "opening", "closing", net.alias("net_in"),
                         (F.col("closing") - F.col("opening") - net).cast("decimal(38,4)").alias("gap"))


def lot_costs(ledger: DataFrame) -> DataFrame:
    """Total amount and quantity of each lot's purchase receipts that have an amount; lots without quantity have no cost."""
    received = _once(ledger, (PURCHASE,), *LOT, "qty", "amount").where("amount IS NOT NULL")
    return received.groupBy(*LOT).agg(F.sum("amount").alias("paid"), F.sum("qty").alias("received")).where("received > 0")


def sales_margin(ledger: DataFrame) -> DataFrame:
    """Revenue, cost and profit per product and month, returns subtracted.

    Sold lots cost what was paid for them per unit.  Movements without an amount or whose lot has no cost are only
    counted, in ``uncosted``.
    """
    sold = _once(ledger, SALES_TYPES, *LOT, "day", "qty", "amount").groupBy(*LOT, dates.ym(F.col("day")).alias("month")).agg(
        F.sum(_net("amount")).alias("revenue"), F.sum(F.when(F.col("amount").isNotNull(), _net("qty"))).alias("qty"),
        F.count("amount").alias("priced"), F.count(F.lit(1)).alias("movements"))
    # Each lot and month meets its cost as one row.
    costed = sold.join(lot_costs(ledger), LOT, "left")
    known = F.col("paid").isNotNull()
    cost = F.col("qty").cast("double") * F.col("paid").cast("double") / F.col("received").cast("double")
    out = costed.groupBy("goodsid", "month").agg(
        F.coalesce(F.sum(F.when(known, F.col("revenue"))), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.coalesce(F.sum(F.when(known, cost)), F.lit(0.0)).alias("cost"),
        F.sum(F.col("movements") - F.when(known, F.col("priced")).otherwise(0)).alias("uncosted"))
    return out.select("goodsid", "month", "revenue", "cost", (F.col("revenue").cast("double") - F.col("cost")).alias("profit"), "uncosted")


#: Weights of the latest months, newest first, that a forecast may be made with: even means of several spans, and one that forgets.
FORECASTS = {
    "quarter": [1 / 3] * 3,
    "half year": [1 / 6] * 6,
    "year": [1 / 12] * 12,
    "fading": [0.4, 0.24, 0.144, 0.0864, 0.0648, 0.0648],
}
#: Months before the forecast one on which the candidates are tried.
TRIALS = 3


def demand_forecast(ledger: DataFrame, month: str) -> DataFrame:
    """Expected net sales of ``month`` (yyyy-MM) for every product that was sold or returned before it.

    Each of ``FORECASTS`` is tried on the ``TRIALS`` months before: what it would have said from the months before
    those, against what was sold.  A product takes the one with the least error over all products, unless its own
    errors speak clearly (by half) for another.  Only movements dated before the month are read.
    """
    start = F.to_date(F.lit(month), "yyyy-MM")
    sold = _once(ledger.where(F.col("day") < start), SALES_TYPES, "goodsid", "day", "qty")
    ago = F.months_between(start, F.trunc("day", "MM")).cast("int")
    monthly = sold.groupBy("goodsid", ago.alias("ago")).agg(F.sum(_net("qty")).cast("double").alias("qty"))
    depth = TRIALS + max(map(len, FORECASTS.values()))
    # One row per product: net sales of each of the latest months, newest first.
    wide = monthly.groupBy("goodsid").agg(F.array(*[
        F.coalesce(F.sum(F.when(F.col("ago") == k, F.col("qty"))), F.lit(0.0)) for k in range(1, depth + 1)]).alias("months"))

    def said(weights: list[float], skip: int) -> Column:
        return sum((F.get("months", F.lit(skip + k)) * w for k, w in enumerate(weights)), F.lit(0.0))

    errors = [sum((F.abs(F.get("months", F.lit(k)) - said(w, k + 1)) for k in range(TRIALS)), F.lit(0.0)) for w in FORECASTS.values()]
    tried = wide.select("goodsid", F.array(*errors).alias("errors"), F.array(*[said(w, 0) for w in FORECASTS.values()]).alias("said"))
    overall = tried.agg(F.array(*[F.sum(F.get("errors", F.lit(k))) for k in range(len(FORECASTS))]).alias("total"))
    best = overall.select((F.array_position("total", F.array_min("total")) - 1).cast("int")).scalar()
    own = (F.array_position("errors", F.array_min("errors")) - 1).cast("int")
    chosen = tried.withColumn("best", best).withColumn("own", own)
    clear = F.array_min("errors") * 2 < F.get("errors", F.col("best"))
    return chosen.select("goodsid", F.lit(month).alias("month"), F.get("said", F.when(clear, F.col("own")).otherwise(F.col("best"))).alias("forecast"))
