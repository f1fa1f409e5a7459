"""Ledger ingest: validate raw movements, set invalid rows aside and keep one row per movement id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.functions import dates

REQUIRED = ("saledtlid", "goodsid", "warehouseid", "saletype", "qty", "day")


def invalid_reason(required=REQUIRED) -> F.Column:
    """First problem of a raw movement: a missing required field, or a quantity that is not positive."""
    reason = None
    for c in required:
        cond = F.col(c).isNull()
        msg = F.lit(f"missing {c}")
        reason = F.when(cond, msg) if reason is None else reason.when(cond, msg)
    return reason.when(F.col("qty") <= 0, F.lit("qty not positive"))


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid movements deduplicated by id with their month, and invalid rows with their reason."""
    flagged = raw.withColumn("_reason", invalid_reason())
    valid = (
        flagged.where(F.col("_reason").isNull())
        .drop("_reason")
        .dropDuplicates(["saledtlid"])
        .withColumn("month", dates.ym_compact(F.col("day")))
    )
    invalid = flagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, invalid
