"""Word count aggregations. All counts are 64-bit and partially aggregated before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.operators.joins import skew_join
from wordmill.operators.tasks import transform_per_group
from wordmill.storage.scratch import materialize
from wordmill.tokenizer import Tokenizer


def term_counts(words: DataFrame, *keys: str) -> DataFrame:
    """Aggregate one row per occurrence into ``(keys..., word, cnt)``."""
    return words.groupBy(*keys, "word").agg(F.count("*").alias("cnt"))


def count_words(lines: DataFrame, tokenizer: Tokenizer, *keys: str) -> DataFrame:
    """Tokenise text and return ``(keys..., word, cnt)``, corpus-wide or grouped by ``keys``."""
    return term_counts(tokenizer.words(lines, *keys), *keys)


def materialize_document_counts(lines: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Write ``(file_name, word, cnt)`` to a scratch table, for analyses that read it repeatedly."""

    def count_per_file(df: DataFrame) -> DataFrame:
        return count_words(df, tokenizer, "file_name")

    return materialize(
        transform_per_group(lines, "file_name", count_per_file, F.octet_length("text"))
    )


def merge_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum partial counts into one ``(keys..., word, cnt)`` row per group."""
    return counts.groupBy(*keys, "word").agg(F.sum("cnt").alias("cnt"))


def aggregate_word_totals(document_counts: DataFrame, *keys: str) -> DataFrame:
    """Return ``(keys..., word, cnt, n_files)``: each word's total count and document frequency."""
    return document_counts.groupBy(*keys, "word").agg(
        F.sum("cnt").alias("cnt"), F.count("*").alias("n_files")
    )


def token_total(counts: DataFrame) -> DataFrame:
    """Return a single ``(input_words)`` row: the total word count after all filtering rules."""
    return counts.agg(F.coalesce(F.sum("cnt"), F.lit(0)).alias("input_words"))


def count_files(document_counts: DataFrame) -> int:
    """Count the files that contain at least one word."""
    return document_counts.select("file_name").distinct().count()


def remove_stop_words(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop rows whose ``word`` is in a stop word table, which may be too large for a tokenizer."""
    return skew_join(df, stop_words.select("word"), "word", "left_anti")


def count_listed_words(
    lines: DataFrame, tokenizer: Tokenizer, vocabulary: DataFrame
) -> DataFrame:
    """Return ``(file_name, word, cnt)``, grouping out-of-vocabulary words under null.

    This gives both the requested counts and the file lengths in one pass with a small shuffle.
    """
    flags = vocabulary.select("word", F.lit(True).alias("listed")).distinct()
    words = skew_join(
        tokenizer.words(lines, "file_name", "line_no"), flags, "word", "left"
    )
    return term_counts(
        words.withColumn("word", F.when(words.listed, words.word)), "file_name"
    )
