"""Bounded samples of large tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def smallest_hashes(rows: DataFrame, key: Column, count: int) -> DataFrame:
    """About ``count`` rows, never more, with the smallest hashes of ``key``.

    All but twice as many are left out before sorting, so tasks send few rows to the driver however many tasks there are.
    """
    share = min(1.0, (2 * count + 100) / max(1, rows.count()))
    near = rows.where(F.xxhash64(key) <= int(min(2**63 - 1, -2**63 + share * 2**64)))
    return near.orderBy(F.xxhash64(key), key).limit(count)
