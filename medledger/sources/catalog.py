"""Catalog tables: read a table registered under a database and table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def catalog_table_scan(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(f"`{database}`.`{table}`")
