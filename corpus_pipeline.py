"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame``, where ``sf_dir`` is the corpus
directory containing the labels and the benchmark. Every stage but the last filters the documents
and preserves the input schema. The first stage drops null, empty and short texts, the third drops
duplicate rows, and empty input yields empty output. See each operator for its edge-case handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm import corpus
from wordmill.llm.decontamination import drop_contaminated
from wordmill.llm.near_duplicates import drop_near_duplicates
from wordmill.llm.quality_classifier import filter_by_grade
from wordmill.llm.quality_rules import clean_documents
from wordmill.storage.scratch import IterationCheckpoint


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules."""
    cleaned_df = clean_documents(docs)
    if "n_chars" in docs.columns:
        return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))
    return cleaned_df


def apply_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose predicted probability of a good grade exceeds 0.5."""
    return filter_by_grade(docs, corpus.fit_quality_model(spark, sf_dir), corpus.GOOD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, corpus.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document, or each piece of a long one, a position in a training sequence."""
    return corpus.build_packing_plan(docs)


STAGES = [
    ("quality_rules", apply_rules),
    ("quality_classifier", apply_classifier),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet."""
    docs = corpus.read_corpus(spark, sf_dir)
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
