"""Count space-separated words in a stream of text lines.

Lines come from text files arriving in a folder, or from a stream of
documents whose text is split into lines at \\n, \\r\\n or \\r; a line break at
the end of a text starts no further line, and an empty text has no lines.  A
line is split at every U+0020 space; empty pieces at the line end are dropped
and other empty pieces count as the empty word.  An empty line is one empty
word; a line of spaces has no words.  Each micro-batch's counts are written
under ``batch_id=N`` (a replayed batch overwrites itself); the total is the
sum over batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


_LINE_BREAK = r"\r\n|\r|\n"


def lines_of_text(text: Column) -> Column:
    """Split text into lines at \\n, \\r\\n or \\r."""
    body = F.regexp_replace(text, rf"({_LINE_BREAK})\z", "")
    return F.explode(F.when(text != "", F.split(body, _LINE_BREAK, -1)))


def words_of_line(line: Column) -> Column:
    """Words of a line: split at spaces, trailing empty pieces dropped."""
    stripped = F.regexp_replace(line, r" +\z", "")
    return F.when((stripped == "") & (line != ""), F.array().cast("array<string>")).otherwise(F.split(stripped, " ", -1))


def count_words(lines: DataFrame, col: str = "value") -> DataFrame:
    """Word counts of a (batch) DataFrame of lines."""
    words = lines.select(F.explode(words_of_line(F.col(col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def text_file_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def document_lines(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Lines of a (streaming) DataFrame of documents."""
    return documents.select(lines_of_text(F.col(text_col)).alias("value"))


def start_word_count(lines: DataFrame, counts_dir: str, checkpoint_dir: str, trigger: str | None = "1 second",
                     available_now: bool = False) -> StreamingQuery:
    """Write per-batch word counts of a streaming DataFrame of lines (column ``value``)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            count_words(batch)
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(counts_dir)
        )

    w = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger:
        w = w.trigger(processingTime=trigger)
    return w.start()


def total_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Sum of the per-batch counts: one row per distinct word."""
    per_batch = spark.read.schema("word STRING, count BIGINT, batch_id BIGINT").parquet(counts_dir)
    return per_batch.groupBy("word").agg(F.sum("count").alias("count"))
