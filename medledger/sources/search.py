"""Search documents: JSON bodies built JVM-side with ``to_json``, kept in Parquet tables or sent to a search cluster.

A document is ``(id, body)``.  ``upsert_documents`` replaces the documents of a
table by id; ``append_documents`` adds documents without ids.  ``write_bulk``
renders the bulk NDJSON (action line, then document line) that a search
cluster's bulk endpoint accepts, one file per task, and ``post_bulk`` sends it.

A null id fails the job (``raise_error`` inside the plan, so no extra pass is
needed to check), and any failed write fails it too.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.session import shared_root

NULL_FIELDS = {"ignoreNullFields": "false"}


def json_body(cols: list[Column]) -> Column:
    """JSON object of ``cols`` in order; nulls are written as JSON null."""
    return F.to_json(F.struct(*cols), NULL_FIELDS)


def sorted_map_body(m: Column) -> Column:
    """JSON object of a map's entries with names in ascending order."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(m))))


def require_id(id_col: Column) -> Column:
    return F.when(id_col.isNull(), F.raise_error(F.lit("search document without id"))).otherwise(id_col)


def one_per_id(docs: DataFrame) -> DataFrame:
    """Keep one document per id: the one whose body text is greatest (a map-side combinable max)."""
    return docs.groupBy("id").agg(F.max("body").alias("body"))


def bulk_lines(docs: DataFrame, index: str, with_ids: bool = True) -> DataFrame:
    """Bulk NDJSON: an index action line followed by the document line."""
    if with_ids:
        action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("id").alias("_id")).alias("index")))
    else:
        action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index")).alias("index")))
    return docs.select(F.concat_ws("\n", action, F.col("body")).alias("value"))


def write_bulk(docs: DataFrame, path: str, index: str, with_ids: bool = True) -> None:
    bulk_lines(docs, index, with_ids).write.mode("overwrite").text(path)


def upsert_documents(docs: DataFrame, path: str) -> DataFrame:
    """Put ``docs`` into the Parquet table at ``path``, replacing those of the same id; return ``docs`` as stored.

    Of several documents with one id the one whose body text is greatest counts.  Documents of other ids stay; they are
    written to a checkpoint first, since the table cannot be read while it is replaced.  Whole documents are shuffled
    once to find the greatest, and again only where the table already holds some.
    """
    spark = docs.sparkSession
    shared_root(spark)
    new = one_per_id(docs.select(require_id(F.col("id")).alias("id"), "body"))
    table = spark.read.schema("id STRING, body STRING")
    try:
        old = table.parquet(path)
    except AnalysisException as missing:  # the first load
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        new.write.mode("overwrite").parquet(path)
        return table.parquet(path)
    new = new.checkpoint()
    others = old.join(new.select("id"), "id", "left_anti").checkpoint()
    others.unionByName(new).write.mode("overwrite").parquet(path)
    stored = table.parquet(path)
    return stored if others.isEmpty() else stored.join(new.select("id"), "id", "left_semi")


def append_documents(docs: DataFrame, path: str) -> DataFrame:
    """Add documents without ids below ``path``, in a folder of their own; return them as stored."""
    own = os.path.join(path, f"load={uuid.uuid4().hex}")
    docs.select("body").write.parquet(own)
    return docs.sparkSession.read.schema("body STRING").parquet(own)


def post_bulk(docs: DataFrame, endpoint: str, index: str, batch_lines: int = 5000, with_ids: bool = True) -> None:
    """Deliver documents to a search cluster's ``_bulk`` endpoint from the executors.

    Each task posts its rows in batches and fails when the response reports
    an error, so a rejected document fails the job instead of being dropped.
    """
    url = endpoint.rstrip("/") + "/_bulk"

    def send(rows):
        import urllib.request

        def flush(buf):
            if not buf:
                return
            req = urllib.request.Request(url, data=("\n".join(buf) + "\n").encode("utf-8"),
                                         headers={"Content-Type": "application/x-ndjson"})
            with urllib.request.urlopen(req) as resp:
                reply = json.loads(resp.read().decode("utf-8"))
            if reply.get("errors"):
                raise RuntimeError("search cluster rejected documents")

        buf = []
        for row in rows:
            buf.append(row.value)
            if len(buf) >= batch_lines:
                flush(buf)
                buf = []
        flush(buf)

    bulk_lines(docs, index, with_ids).foreachPartition(send)
