"""Change-stream jobs: decoding, rejects, applying changes, the streaming mirror and typed reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger import session
from medledger.operators import changes as ch
from medledger.operators import versions
from medledger.sources import files
from medledger.sources.tables import Tables, table_location
from medledger.streaming import change_capture as cc

ORDER_LINES = "sale_order_dtl"


def decode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.decode_changes(Tables(spark, data_dir).change_log)


def change_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.change_rejects(Tables(spark, data_dir).change_log)


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.apply_changes(ch.decode_changes(Tables(spark, data_dir).change_log, distinct=False))


def row_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every mirrored row with the time it was valid."""
    log = Tables(spark, data_dir).change_log.dropDuplicates(ch.RECORD_KEY)
    return versions.row_versions(ch.decode_changes(log, distinct=False, keep=("ts",)))


def text_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw change records in a tab-delimited text table by day, and read it back by its name."""
    log = Tables(spark, data_dir).change_log
    session.catalog_database(spark, "medledger")
    name = f"medledger.change_archive_{session.input_digest(data_dir)}"
    path = session.table_path(spark, "change_archive", session.input_digest(data_dir))
    return files.archive_as_text(spark, log.withColumn("dt", F.date_format("ts", "yyyyMMdd")), name, path, "dt")


def decode_epoch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.decode_epoch_days(ch.decode_changes(Tables(spark, data_dir).change_log), ORDER_LINES)


def wide_column_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines read back from the applied change state."""
    return ch.wide_rows(apply_changes(spark, data_dir), ORDER_LINES)


def change_capture(spark: SparkSession, data_dir: str, available_now: bool = True) -> DataFrame:
    """Mirror the change log as a stream into state and rejects tables; return the state.

    The stream reads the change log from its start; the checkpoint makes a
    second call resume (finding nothing new) rather than re-apply anything.
    """
    source = table_location(data_dir, "change_log")
    base = session.table_path(spark, "change_capture", session.input_digest(source))
    query = cc.start_change_capture(
        cc.file_change_stream(spark, source),
        state_dir=f"{base}/state",
        checkpoint_dir=f"{base}/checkpoint",
        available_now=available_now,
    )
    query.awaitTermination()
    return cc.read_state(spark, f"{base}/state")
