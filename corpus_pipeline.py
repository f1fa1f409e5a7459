"""From raw documents to packed training sequences.

Stages run in order.  Each takes the documents that the one before kept, as
read back from storage, and the folder with the other tables.  All but the last
return the columns of ``documents``:

1. ``quality`` leaves out documents that a classifier learned from labels rejects.
2. ``near_copies`` keeps one document of each group that shares 80 % of its 5-word shingles.
3. ``personal_data`` replaces addresses and numbers of persons by their kind.
4. ``mixing`` orders documents so that every source keeps to its target weight all along.
5. ``packing`` places them, in that order, in sequences of 2048 tokens.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm import mixing, packing, quality, queries, text_join
from medledger.llm import personal_data as persons
from medledger.session import table_path


def _rows(docs: DataFrame) -> DataFrame:
    """Each row whole in one column, beside its text, so that no other column can clash with those of an operator."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality score of at least 0.5, or without text to judge."""
    model = quality.fit_quality(docs, queries.table(spark, sf_dir, "labels"))
    scored = quality.score_quality(_rows(docs), model, keep=["row"])
    return scored.where("score >= 0.5 OR row.text IS NULL OR row.text = ''").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The row with the smallest id of each group; rows without words stay, those that repeat an id once.

    Ids may repeat or be null, so a row is known by its place in the stored files.
    """
    rows = docs.withColumn("_row", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    groups = text_join.similar_texts(rows, id_column="_row", size=5, percent=80)
    by_id = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy(
        F.when(by_id, F.col("doc_id")).alias("id"), F.when(~by_id, F.col("component_id")).alias("component")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and their new number of characters."""
    found = persons.scan_personal_data(_rows(docs), persons.learn_field(docs), keep=["row"])
    size = F.when(F.col("spans") != "", F.length("masked").cast("long")).otherwise(F.col("row.n_chars"))
    new = {"text": F.col("masked"), "n_chars": size}
    return found.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def order_by_source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, stored in an order that keeps sources at their target weights."""
    return mixing.mix_sources(docs).repartitionByRange("mix_position").sortWithinPartitions("mix_position").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in sequences, which follow the stored order of documents."""
    stored = [F.input_file_name(), F.input_file_block_start(), F.monotonically_increasing_id()]
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    return packing.pack(docs, path, length=2048, order_by=stored)


STAGES = [
    ("quality", keep_quality),
    ("near_copies", keep_one_of_near_copies),
    ("personal_data", mask_personal_data),
    ("mixing", order_by_source_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; what each returns is written to the shared folder and read again."""
    docs = queries.table(spark, sf_dir, "documents")
    root = table_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        path = os.path.join(root, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
