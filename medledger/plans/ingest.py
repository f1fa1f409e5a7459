"""Ingest jobs: the clean, month-partitioned movement table and the streaming word count."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger import session
from medledger.functions import dates
from medledger.operators.ingest import invalid_reason, split_valid
from medledger.sources import files
from medledger.sources.tables import SCHEMAS, table_location
from medledger.streaming import word_count as wc

DB = "medledger"


def ingest_ledger_files(spark: SparkSession, source: str, target: str, quarantine: str, table: str | None = None) -> DataFrame:
    """Load raw ledger Parquet files into a month-partitioned movement table.

    Files are read with the declared ledger schema.  Invalid rows replace the
    whole quarantine table, with a reason, so it always shows the last load;
    valid rows, one per movement id, replace
    the months they cover (dynamic partition overwrite), so rerunning the
    same input, or restarting after a stop, leaves the same table.
    """
    raw = spark.read.schema(SCHEMAS["ledger"]).parquet(source)
    valid, invalid = split_valid(raw)
    files.overwrite_table(
        invalid.withColumn("month", F.coalesce(F.date_format("day", "yyyyMM"), F.lit("unknown"))), quarantine, "parquet")
    if table:
        files.register_table(spark, table, valid.schema, target, "parquet", ["month"])
    files.overwrite_partitions(valid, target, ["month"], "parquet")
    if table:
        spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(table)
        stored = spark.table(table)
    else:
        stored = spark.read.schema(valid.schema).parquet(target)
    # The table keeps months other loads wrote; return the months of this load.
    months = raw.where(invalid_reason().isNull()).select(dates.ym_compact(F.col("day")).alias("month")).distinct()
    return stored.join(months, "month", "left_semi")


def ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    session.catalog_database(spark, DB)
    out = ingest_ledger_files(
        spark, table_location(data_dir, "ledger"),
        session.table_path(spark, "movements"), session.table_path(spark, "movements_quarantine"),
        f"{DB}.movements",
    )
    cols = [c for c in SCHEMAS["ledger"].split(", ")]
    names = [c.split(" ")[0] for c in cols]
    return out.select(*names, "month")


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words of the documents' lines, read as a stream to its present end; per-batch counts are summed.

    Each run counts its input from the start, in a folder of its own, so replaced input leaves no old words.
    """
    path = table_location(data_dir, "documents")
    base = session.table_path(spark, "word_count", uuid.uuid4().hex)
    reader = spark.readStream.schema(SCHEMAS["documents"])
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        docs = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        docs = reader.parquet(path)
    query = wc.start_word_count(wc.document_lines(docs), f"{base}/counts", f"{base}/checkpoint", available_now=True)
    query.awaitTermination()
    return wc.total_counts(spark, f"{base}/counts")
