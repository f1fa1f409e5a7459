"""Daily net sales per warehouse, corrected as ledger movements stream in late, repeated and out of order.

Each batch's movements are stored under their month and batch, sorted by day,
so a batch that is delivered again replaces itself.  Then the days it touches
are summed anew from all that is stored for them, each movement once.  These
totals are stored under the batch, and the newest ones of a day hold.  Copies
of a movement have the same day, so the work of a batch is bounded by the days
it touches and no watermark is needed: nothing is ever too late, and neither
the order nor the cut of batches changes a total.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medledger.functions import dates
from medledger.operators.warehouse import SALE, SALES_TYPES

MOVEMENTS = "saledtlid BIGINT, saletype STRING, warehouseid BIGINT, qty DECIMAL(18,4), amount DECIMAL(18,2), day DATE, month STRING, batch_id BIGINT"
TOTALS = "day DATE, warehouseid BIGINT, qty DECIMAL(38,4), money DECIMAL(38,2), movements BIGINT, batch_id BIGINT"


def daily_totals(movements: DataFrame) -> DataFrame:
    """Net quantity and money of sales and returns per day and warehouse, and their number; copies count once."""
    sign = F.when(F.col("saletype") == SALE, 1).otherwise(-1)
    once = movements.where(F.col("saletype").isin(*SALES_TYPES)).dropDuplicates(["day", "saledtlid"])
    return once.groupBy("day", "warehouseid").agg(
        F.sum(F.col("qty") * sign).cast("decimal(38,4)").alias("qty"), F.sum(F.col("amount") * sign).cast("decimal(38,2)").alias("money"),
        F.count(F.lit(1)).alias("movements"))


def _replace(df: DataFrame, path: str, *partitions: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def batch_writer(folder: str):
    """The ``foreachBatch`` function that stores a batch of ledger rows and corrects the totals of its days."""
    stored, totals = os.path.join(folder, "movements"), os.path.join(folder, "totals")

    def write(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("bigint")
        sales = batch.where(F.col("saletype").isin(*SALES_TYPES) & F.col("day").isNotNull()).select(
            "saledtlid", "saletype", "warehouseid", "qty", "amount", "day", dates.ym_compact(F.col("day")).alias("month"), number.alias("batch_id"))
        _replace(sales.hint("rebalance", "month").sortWithinPartitions("month", "day"), stored, "month", "batch_id")
        every = batch.sparkSession.read.schema(MOVEMENTS).parquet(stored)
        # One value per day of the batch, as literals: they choose folders and row groups before anything is read.
        days = [r["day"] for r in every.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        months = sorted({day.strftime("%Y%m") for day in days})
        touched = every.where(F.col("month").isin(months) & F.col("day").isin(days))
        _replace(daily_totals(touched).withColumn("batch_id", number).coalesce(1), totals, "batch_id")

    return write


def start_daily_sales(ledger: DataFrame, folder: str, checkpoint: str, available_now: bool = False, trigger: str = "1 minute") -> StreamingQuery:
    """Keep the totals in ``folder`` current with ``ledger``, a streaming DataFrame; a restart goes on at ``checkpoint``."""
    writer = ledger.writeStream.foreachBatch(batch_writer(folder)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The current totals: of each day, those of the last batch that touched it."""
    found = spark.read.schema(TOTALS).parquet(os.path.join(folder, "totals"))
    last = F.max("batch_id").over(Window.partitionBy("day"))
    return found.withColumn("last", last).where("batch_id = last").drop("batch_id", "last")
