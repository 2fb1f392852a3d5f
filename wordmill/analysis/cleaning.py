"""Text cleaning for downstream tools that need full text instead of word counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.text import (
    count_stop_words,
    fold_case,
    scrub_patterns,
    scrub_stop_words,
    split_lines,
    strip_digits,
    strip_punctuation,
)


def scrub_documents(
    documents: DataFrame, regexes: Sequence[str], *keys: str
) -> DataFrame:
    """Apply regex rules to each line of a document and return ``(keys..., clean_text, n_changed)``.

    Lines are processed as an array column, so reassembling a document needs no shuffle.
    """
    line_arrays = documents.select(*keys, split_lines(F.col("text")).alias("before"))
    scrubbed = line_arrays.withColumn(
        "after", F.transform("before", lambda line: scrub_patterns(line, regexes))
    )
    is_changed = F.zip_with("before", "after", lambda before, after: before != after)
    n_changed = F.coalesce(F.array_size(F.array_remove(is_changed, False)), F.lit(0))
    return scrubbed.select(
        *keys,
        F.array_join("after", "\n").alias("clean_text"),
        n_changed.cast("long").alias("n_changed"),
    )


def blank_phrases(lines: DataFrame, phrases: Sequence[str], *keys: str) -> DataFrame:
    """Lowercase text and blank out punctuation, digits and the given phrases.

    Returns ``(keys..., clean_text, n_blanked)``.
    """
    text = F.col("text")
    normalized = lines.select(
        *keys, strip_digits(strip_punctuation(fold_case(text))).alias("text")
    )
    n_blanked = F.coalesce(count_stop_words(text, phrases), F.lit(0)).cast("long")
    counted = normalized.withColumn("n_blanked", n_blanked)
    clean_text = F.when(
        counted.n_blanked > 0, scrub_stop_words(text, phrases)
    ).otherwise(text)
    return counted.select(*keys, clean_text.alias("clean_text"), "n_blanked")
