"""Each corpus operator applied to a whole table, given the folder that holds it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm import html, licenses, markov, mixing, neighbours, packing, personal_data, phrases, quality, text_join as joins, vector_dedup

#: Vocabulary of the packed sequences, in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def remainder(divisor: int, value: int):
    """Whether a document belongs to a fold, by the checksum of its id; the same in every run and corpus."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == value, F.lit(False))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and texts in documents, to know under which terms each may be used."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def vector_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label with a cosine of at least 0.93, so that one of each group is kept."""
    return vector_dedup.near_vectors(table(spark, folder, "embeddings"), threshold=0.93)


def text_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their 3-word shingles, to find copies with small edits."""
    return joins.similar_texts(table(spark, folder, "documents"), size=3, percent=90)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, count=20)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones; the rest stay held out for testing."""
    docs = table(spark, folder, "documents").withColumn("held_out", remainder(3, 1))
    model = quality.fit_quality(docs.where("NOT held_out"), table(spark, folder, "labels"))
    scored = quality.score_quality(docs, model, keep=["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 2048-token training sequences with little padding."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.pack(table(spark, folder, "documents"), path, length=2048)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold e-mail and network addresses, card and phone numbers."""
    docs = table(spark, folder, "documents")
    return personal_data.scan_personal_data(docs, personal_data.learn_field(docs)).drop("masked")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """An order of all documents in which small sources are not drowned by large ones."""
    return mixing.mix_sources(table(spark, folder, "documents").select("doc_id", "source", "n_chars"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model of six sevenths of them."""
    return markov.score_texts(table(spark, folder, "documents"), remainder(7, 2))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, without what surrounds it."""
    return html.extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of each language whose words keep together, to find names, terms and repeated wordings."""
    return phrases.collocations(table(spark, folder, "documents"))
