"""Gap-free sequence numbers without a single-task window.

A global ``row_number()`` sorts every row in one task, and
``monotonically_increasing_id()`` leaves gaps.  Here rows are range-partitioned
on the order keys (plus a random tie-breaker, so a heavily repeated key still
spreads over several tasks; rows equal in all keys may take their numbers in
any order), sorted within each partition and checkpointed, which fixes every
partition's content.  Each partition is counted, the counts become offsets in
a table with one row per partition, and a row's number is its offset plus its
position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from medledger.session import shared_root

_ROW_BITS = 33


def assign_ids(df: DataFrame, order_by: list[Column], start: int = 0, name: str = "seq",
               num_partitions: int | None = None) -> DataFrame:
    """Add column ``name`` numbering rows ``start, start+1, ...`` in the order ``order_by``."""
    spark = df.sparkSession
    shared_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(order_by) + [F.rand(17)]
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    pos = ordered.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_mid"), _ROW_BITS).alias("_part"),
        (F.col("_mid") - F.shiftleft(F.shiftright(F.col("_mid"), _ROW_BITS), _ROW_BITS)).alias("_row"),
    )
    counts = pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        (F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    numbered = pos.join(F.broadcast(offsets), "_part")
    seq = F.lit(start).cast("bigint") + F.coalesce(F.col("_off"), F.lit(0)) + F.col("_row")
    return numbered.withColumn(name, seq.cast("bigint")).drop("_mid", "_part", "_row", "_off")
