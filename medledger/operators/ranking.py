"""Global rank and running total in a fixed order, without a single-task window.

A window ``ORDER BY`` with no ``PARTITION BY`` sorts every row in one task.
Here rows are range-partitioned on the order keys, sorted within each
partition and checkpointed, which fixes every partition's content (a
recomputation after a lost executor reads the same rows back).  Each
partition's row count and value total become offsets in a table with one row
per partition, which is broadcast: its size is the partition count, not the
data.  A row's rank and running total are its partition's offsets plus its
position and running sum inside the partition.

The order keys must make the order total (end them with a unique column);
rows equal in all keys would take their ranks in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medledger.session import shared_root


def running_total(df: DataFrame, value: str, order_by: list[Column], num_partitions: int | None = None,
                  rank: str = "rank", cumulative: str = "cumulative", total: str = "total") -> DataFrame:
    """Add 1-based ``rank``, inclusive running sum ``cumulative`` of ``value`` and the grand ``total``."""
    spark = df.sparkSession
    shared_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    pos = ordered.withColumn("_part", F.spark_partition_id())
    per_part = pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"), F.sum(value).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_cnt_off"),
        F.sum("_sum").over(before).alias("_sum_off"),
        F.sum("_sum").over(everything).alias(total),
    )
    inside = Window.partitionBy("_part").orderBy(*order_by)
    inside_sum = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = pos.select(
        "*",
        F.row_number().over(inside).alias("_row"),
        F.sum(value).over(inside_sum).alias("_run"),
    )
    joined = local.join(F.broadcast(offsets), "_part")
    run = F.col("_run") + F.coalesce(F.col("_sum_off"), F.lit(0))
    return joined.select(
        *df.columns,
        (F.col("_cnt_off") + F.col("_row")).cast("bigint").alias(rank),
        run.alias(cumulative),
        F.col(total),
    )
