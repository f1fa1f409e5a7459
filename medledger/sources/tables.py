"""Declared schemas of the input tables and a reader that applies them.

Every table is read with its declared schema, never an inferred one, so a
malformed file fails loudly instead of silently changing column types.  One
Parquet file or folder per table, named ``<table>.parquet`` under a data folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "ledger": (
        "saledtlid BIGINT, saleid BIGINT, saletype STRING, customerid BIGINT, goodsid BIGINT, "
        "warehouseid BIGINT, goodsunit STRING, price DECIMAL(18,4), qty DECIMAL(18,4), "
        "amount DECIMAL(18,2), lots STRING, batch STRING, expiry DATE, salerid BIGINT, day DATE, "
        "balance_qty DECIMAL(18,4), entered_at TIMESTAMP_NTZ"
    ),
    "stock": (
        "goodsid BIGINT, warehouseid BIGINT, qty DECIMAL(18,4), amount DECIMAL(18,2), "
        "lots STRING, batch STRING, expiry DATE, day DATE"
    ),
    "goods": (
        "goodsid BIGINT, goodsname STRING, goodsspetype STRING, goodsunit STRING, "
        "vendorname STRING, approvedno STRING, goodstype STRING"
    ),
    "unit_rates": "goodsid BIGINT, pack_unit STRING, base_unit STRING, rate DECIMAL(18,4)",
    "parties": "id BIGINT, side STRING, name STRING, business_type STRING",
    "source_customers": (
        "system STRING, source_id STRING, name STRING, type_code STRING, address STRING, "
        "province_id BIGINT, city_id BIGINT, province STRING, city STRING, contact STRING, "
        "mobile STRING, landline STRING, updated_at TIMESTAMP_NTZ"
    ),
    "customer_links": "master_id BIGINT, customerid STRING, linked_at TIMESTAMP_NTZ",
    "master_customers": (
        "id BIGINT, customname STRING, province STRING, city STRING, customid STRING, "
        "isexcel STRING, created_at TIMESTAMP_NTZ"
    ),
    "area": "id BIGINT, pid BIGINT, name STRING",
    "province_city": "province STRING, city STRING",
    "change_log": (
        "topic STRING, `partition` INT, `offset` BIGINT, ts TIMESTAMP_NTZ, key STRING, value STRING"
    ),
    "wholesale_cells": "rowkey STRING, cells MAP<STRING,STRING>",
    "catalog_goods": (
        "id BIGINT, approvedno STRING, goodsname STRING, goodsspetype STRING, vendorid BIGINT, classid BIGINT, "
        "formulaid BIGINT, goodsbusname STRING, goodsunit STRING, prodarea STRING, barcode STRING, "
        "nt_priceflag STRING, ephedrineflag STRING, englishname STRING, brand STRING, otcflag STRING, drug_purpose STRING"
    ),
    "catalog_codes": "id BIGINT, kind STRING, name STRING",
    "goods_map": "bus_goodsid STRING, ownproduct_id BIGINT, quantity DECIMAL(18,4)",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
}


def table_location(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(data_dir, name))


class Tables:
    """Lazy accessor for the input tables of one data folder: ``Tables(spark, d).ledger``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
