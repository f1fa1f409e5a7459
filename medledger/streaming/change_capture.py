"""Mirror a database change stream into keyed wide-column state.

Each micro-batch is reduced to per-cell last writes and per-row last deletes
(``medledger.operators.changes.reduce_changes``) and written under
``batch_id=N`` with dynamic partition overwrite.  A batch that is delivered
again after a failure overwrites its own folder, so replays have no double
effect; the checkpoint records which input was consumed, so a restart resumes
where it stopped.  Rejected records go to a rejects table the same way.

Reading the state folds all batches with the same per-cell and per-row
aggregates, which gives the same cells whatever the batch boundaries, since
offsets order the changes of a key (a key stays in one partition).
``compact`` writes a snapshot so later reads only fold the newer batches.
No watermark is used: mirrored rows never expire.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medledger.operators import changes as ch
from medledger.sources.tables import SCHEMAS

RECORD_SCHEMA = SCHEMAS["change_log"]


def file_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1000,
                       schema: str = RECORD_SCHEMA) -> DataFrame:
    """Change records, or rows of another ``schema``, from Parquet files arriving under ``path``.

    ``path`` is a folder of Parquet files, or a single local file, which is
    streamed as its folder filtered to that file name.  A batch takes at most
    ``max_files_per_trigger`` files, so a backlog is worked off in parts.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def kafka_change_stream(spark: SparkSession, servers: str, topics: str, **options) -> DataFrame:
    """Change records from Kafka topics, from the earliest offset (needs the Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        "topic", "partition", "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def _paths(state_dir: str) -> dict[str, str]:
    return {name: os.path.join(state_dir, name) for name in ("cells", "rejects", "snapshots", "published")}


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def batch_writer(state_dir: str, routed_source: str = ch.ROUTED_SOURCE, excluded=ch.EXCLUDED_CELL,
                 compact_every: int | None = None):
    """The ``foreachBatch`` function: write one batch's reduced changes and rejects.

    With ``compact_every`` the state is folded into a snapshot after every that
    many batches, so reading it stays bounded however long the stream runs.
    """
    p = _paths(state_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _write_batch(ch.change_rejects(batch, routed_source), p["rejects"], batch_id)
            decoded = ch.decode_changes(batch, routed_source, excluded, distinct=False)
            _write_batch(ch.reduce_changes(decoded), p["cells"], batch_id)
        finally:
            batch.unpersist()
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact(batch.sparkSession, state_dir)

    return write


def start_change_capture(
    records: DataFrame, state_dir: str, checkpoint_dir: str, trigger: str | None = "30 seconds",
    available_now: bool = False, routed_source: str = ch.ROUTED_SOURCE, excluded=ch.EXCLUDED_CELL,
    compact_every: int | None = 100,
) -> StreamingQuery:
    """Start mirroring ``records`` (a streaming DataFrame) into ``state_dir``."""
    writer = records.writeStream.foreachBatch(
        batch_writer(state_dir, routed_source, excluded, compact_every)
    ).option(
        "checkpointLocation", checkpoint_dir
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


_REDUCED_SCHEMA = (
    "target STRING, rowkey STRING, column STRING, value STRING, "
    "at STRUCT<partition: INT, offset: BIGINT>, is_delete BOOLEAN, batch_id BIGINT"
)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # a folder that no batch has written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _published(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row: the batch id of the newest published snapshot, or null."""
    return _read(spark, _paths(state_dir)["published"], "batch_id BIGINT").select(F.max("batch_id"))


def _reduced(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest published snapshot plus every batch written after it."""
    p = _paths(state_dir)
    batches = _read(spark, p["cells"], _REDUCED_SCHEMA)
    upto = _published(spark, state_dir).scalar()
    snap = _read(spark, p["snapshots"], _REDUCED_SCHEMA).where(F.col("batch_id") == upto)
    newer = batches.where(F.col("batch_id") > F.coalesce(upto, F.lit(-1)))
    return snap.unionByName(newer).drop("batch_id")


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current cells ``(target, rowkey, column, value)`` of the mirrored tables."""
    return ch.cell_state(_reduced(spark, state_dir))


def read_rejects(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rejected records, each once, with their reason."""
    rejects = _read(spark, _paths(state_dir)["rejects"],
                    "topic STRING, `partition` INT, `offset` BIGINT, reason STRING, batch_id BIGINT")
    return rejects.drop("batch_id").dropDuplicates(ch.RECORD_KEY)


def compact(spark: SparkSession, state_dir: str) -> None:
    """Fold all batches into a snapshot tagged with the newest batch id; readers then skip older batches.

    The snapshot keeps delete markers, so a replay of an old batch still cannot
    bring back cells its row lost later.  It is written to a folder of its own
    and published last, so readers keep to the previous snapshot until then and
    after a compaction that failed.  A published snapshot is never rewritten.
    """
    p = _paths(state_dir)
    last = _read(spark, p["cells"], _REDUCED_SCHEMA).select(F.max("batch_id")).first()[0]
    if last is None or _published(spark, state_dir).first()[0] == last:
        return
    folded = ch.latest_per_cell(_reduced(spark, state_dir).drop("is_delete"))
    _write_batch(folded, p["snapshots"], last)
    spark.createDataFrame([(last,)], "batch_id BIGINT").write.mode("append").parquet(p["published"])
