"""The command-line runner resolves jobs and writes their rows."""

import tempfile

import pytest

from medledger.__main__ import main, resolve
from medledger.plans import inventory

from .conftest import data_dir


def test_resolve_jobs():
    assert resolve("inventory.reorder_report") is inventory.reorder_report
    for bad in ("nothing", "inventory.", "os.path", "inventory._no_such"):
        with pytest.raises(SystemExit):
            resolve(bad)


def test_run_writes_output(spark):
    out = tempfile.mkdtemp(prefix="medledger-cli-") + "/r"
    main(["inventory.near_expiry", data_dir("sf0.001"), "--as-of", "2019-10-20", "--output", out])
    assert spark.read.parquet(out).count() == inventory.near_expiry(spark, data_dir("sf0.001")).count()


def test_run_passes_the_lot_filter(spark):
    lot = spark.read.parquet(data_dir("sf0.001") + "/ledger.parquet").where("saletype = '销售出库'").first().lots
    out = tempfile.mkdtemp(prefix="medledger-cli-") + "/r"
    main(["inventory.lot_recall_exposure", data_dir("sf0.001"), "--lots", lot, "--output", out])
    back = spark.read.parquet(out)
    assert back.count() > 0
    assert {r.lots for r in back.select("lots").distinct().collect()} == {lot}
    assert back.count() == inventory.lot_recall_exposure(spark, data_dir("sf0.001")).where(f"lots = '{lot}'").count()
