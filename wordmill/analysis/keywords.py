"""Keyword extraction for documents, genres and authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.operators.counts import count_files, count_words, aggregate_word_totals
from wordmill.operators.joins import skew_join, scalar_aggregate
from wordmill.operators.ranking import descending_score_order, top_per_group
from wordmill.operators.tasks import transform_per_group
from wordmill.storage.scratch import materialize
from wordmill.tokenizer import Tokenizer

# Critical value of the log-likelihood ratio for p < 0.0001 with one degree of freedom.
SIGNIFICANT_KEYNESS = 15.13


def tfidf_weights(
    document_counts: DataFrame, min_files: int = 1, reread: bool = False
) -> DataFrame:
    """Add ``n_files`` and ``weight = cnt * ln(N / n_files)`` to materialized document counts.

    Words that occur in fewer than ``min_files`` files or in every file (zero weight) are dropped.
    """
    total_files = count_files(document_counts)
    doc_freqs = aggregate_word_totals(document_counts).select("word", "n_files")
    vocab = materialize(
        doc_freqs.filter(doc_freqs.n_files.between(min_files, total_files - 1))
    )
    weight = F.col("cnt") * F.log(total_files / F.col("n_files"))
    return skew_join(document_counts, vocab, "word", reread=reread).withColumn(
        "weight", weight
    )


def tfidf_keywords(document_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` words per file by TF-IDF ``score``."""
    scored = tfidf_weights(document_counts, reread=True).withColumnRenamed(
        "weight", "score"
    )
    order = descending_score_order("score", "word")
    top_words = transform_per_group(
        scored, "file_name", lambda df: top_per_group(df, ["file_name"], order, k)
    )
    return top_words.select("file_name", "rank", "word", "cnt", "n_files", "score")


def group_keywords(
    counts: DataFrame, key: str, min_keyness: float = SIGNIFICANT_KEYNESS
) -> DataFrame:
    """Find words overrepresented in each group relative to the rest, by log-likelihood ratio.

    Intended for a low-cardinality ``key``, such as genre.
    """
    counts = materialize(counts)
    group_sizes = materialize(
        counts.groupBy(key).agg(F.sum("cnt").cast("double").alias("size"))
    )
    contingency = skew_join(counts, group_sizes, key).withColumns(
        {
            "other_cnt": F.sum("cnt").over(Window.partitionBy("word")) - F.col("cnt"),
            "other_size": scalar_aggregate(group_sizes, F.sum("size")) - F.col("size"),
        }
    )
    rate = F.col("cnt") / F.col("size")
    other_rate = F.try_divide("other_cnt", "other_size")
    pooled_rate = (F.col("cnt") + F.col("other_cnt")) / (
        F.col("size") + F.col("other_size")
    )
    other_term = F.coalesce(
        F.col("other_cnt") * F.log(other_rate / pooled_rate), F.lit(0.0)
    )
    keyness = 2 * (F.col("cnt") * F.log(rate / pooled_rate) + other_term)
    overrepresented = contingency.filter(rate > other_rate).withColumn(
        "keyness", keyness
    )
    return overrepresented.filter(overrepresented.keyness >= min_keyness).select(
        key, "word", "cnt", "other_cnt", "keyness"
    )


def author_exclusive_words(
    lines: DataFrame, catalogue: DataFrame, tokenizer: Tokenizer, min_files: int = 2
) -> DataFrame:
    """Find words used by exactly one author, in at least ``min_files`` of that author's files.

    ``n_unsigned_files`` counts the files with no known author that also contain the word.
    """
    with_author = skew_join(
        lines, catalogue.select("file_name", "author"), "file_name", "left"
    )
    per_author = aggregate_word_totals(
        count_words(with_author, tokenizer, "author", "file_name"), "author"
    )
    has_author = F.col("author").isNotNull()
    words = per_author.groupBy("word").agg(
        F.max("author").alias("author"),
        F.sum(F.when(has_author, F.col("cnt"))).alias("cnt"),
        F.sum(F.when(has_author, F.col("n_files"))).alias("n_files"),
        F.sum(F.when(~has_author, F.col("n_files")).otherwise(0)).alias(
            "n_unsigned_files"
        ),
        F.count("author").alias("n_authors"),
    )
    return words.filter((words.n_authors == 1) & (words.n_files >= min_files)).drop(
        "n_authors"
    )
