"""Corpus table schemas, readers and settings shared by the queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.encoding import BroadcastTokenizer, tokenizer_path
from wordmill.llm.packing import split_into_pieces, pack_pieces
from wordmill.llm.quality_classifier import OrdinalModel, fit_ordinal_model
from wordmill.operators.joins import repartition_if_small
from wordmill.storage.files import escape_glob

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

JUNK, TOXIC, GOOD = range(3)
SEQUENCE_TOKENS = 4_096
# A table with fewer bytes per core than this is repartitioned, as it may be a single row group.
SMALL_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{folder}/{name}.parquet")
    )


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores."""
    return repartition_if_small(
        read_table(spark, folder, "documents"), ["doc_id"], SMALL_SPLIT_BYTES
    )


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Return ``(doc_id, grade)``: junk, well written but toxic, or good; null if undetermined."""
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when((F.col("quality") == 1) & (F.col("toxic") == 1), TOXIC)
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), GOOD)
    )
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(spark: SparkSession, folder: str) -> OrdinalModel:
    """Fit the quality classifier on the original text of the folder's labelled documents."""
    grades = labels_to_grades(read_table(spark, folder, "labels"))
    return fit_ordinal_model(read_table(spark, folder, "documents"), grades)


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Assign each piece a position in a training sequence, replacing token ids with a checksum."""
    tokenizer = BroadcastTokenizer.load(
        documents.sparkSession, tokenizer_path("word_bpe_49k.json")
    )
    pieces = split_into_pieces(documents, tokenizer, SEQUENCE_TOKENS, end_id=1)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
