"""A lot key holding a third of all movements: the fact and the lot reports stay exact when partitions are split."""

import contextlib
import datetime as dt
import io
import shutil
import tempfile

from pyspark.sql import functions as F

from medledger import plans
from medledger.plans import inventory
from medledger.sources.tables import SCHEMAS

from .compare import assert_same
from .conftest import data_dir

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _skewed_tables(spark, folder):
    """Ledger rows built for the test: the odd ledger plus as many again on one hot lot (receipts included)."""
    src = data_dir("odd")
    ledger = spark.read.schema(SCHEMAS["ledger"]).parquet(f"{src}/ledger.parquet")
    n = ledger.count()
    hot = ledger.where(F.col("saletype").isin("销售出库", "采购入库")).limit(1).collect()[0]
    extra = spark.range(n // 2).select(
        (F.lit(90_000_000) + F.col("id")).alias("saledtlid"),
        F.lit(hot.saleid).alias("saleid"),
        F.when(F.col("id") % 50 == 0, F.lit("采购入库")).otherwise(F.lit("销售出库")).alias("saletype"),
        F.lit(hot.customerid).alias("customerid"), F.lit(hot.goodsid).alias("goodsid"),
        F.lit(hot.warehouseid).alias("warehouseid"), F.lit(hot.goodsunit).alias("goodsunit"),
        F.lit(hot.price).alias("price"), F.lit(hot.qty).alias("qty"), F.lit(hot.amount).alias("amount"),
        F.lit(hot.lots).alias("lots"), F.lit(hot.batch).alias("batch"), F.lit(hot.expiry).alias("expiry"),
        F.lit(hot.salerid).alias("salerid"), F.date_add(F.lit(hot.day), (F.col("id") % 30).cast("int")).alias("day"),
        F.lit(hot.balance_qty).alias("balance_qty"), F.lit(dt.datetime(2019, 1, 1)).alias("entered_at"),
    )
    ledger.unionByName(extra).repartition(8).write.parquet(f"{folder}/ledger.parquet")
    for name in ("stock", "parties", "goods", "unit_rates"):
        shutil.copy(f"{src}/{name}.parquet", f"{folder}/{name}.parquet")


@contextlib.contextmanager
def _skew_settings(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_lot_key_reports_exact_with_small_partitions(spark):
    folder = tempfile.mkdtemp(prefix="medledger-skew-")
    _skewed_tables(spark, folder)
    with _skew_settings(spark):
        for name in ("lot_recall_exposure", "abc_classes"):
            assert_same(getattr(inventory, name)(spark, folder), folder, plans.expected_sql(name), require_rows=True)
