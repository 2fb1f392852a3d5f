"""Approximate queries that trade accuracy for bounded-size summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.analysis import sketches
from wordmill.operators.catalogue import with_decade, with_shelf
from wordmill.sinks.tables import write_table
from wordmill.sources.library import Library
from wordmill.storage.scratch import scratch_path


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the corpus top 100 words, with count errors within 1/10,000 of all occurrences."""
    library = Library(spark, folder)
    return sketches.approx_top_words(library.tokenizer().words(library.lines()))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct word counts per shelf and overall from one stored sketch per shelf."""
    library = Library(spark, folder)
    words = library.tokenizer().words(
        with_shelf(library.lines(), library.catalogue()), "shelf"
    )
    shelf_sketches = sketches.vocabulary_sketches(words, "shelf")
    stored_sketches = write_table(shelf_sketches, scratch_path(spark, "sketches"))
    return sketches.vocabulary_sizes(stored_sketches, "shelf")


def approx_watch_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the frequency of each watch list term from a stored count-min sketch."""
    library = Library(spark, folder)
    sketch = sketches.count_min_sketch(library.tokenizer().words(library.lines()))
    stored_sketch = write_table(sketch, scratch_path(spark, "sketch"))
    terms = library.table("watch_terms").select(F.lower("term").alias("term")).dropna()
    return sketches.estimate_counts(stored_sketch, terms)


def approx_vocabulary_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the vocabulary overlap between each pair of decades."""
    library = Library(spark, folder)
    lines = with_decade(library.lines(), library.catalogue())
    return sketches.decade_overlap(library.tokenizer().words(lines, "decade"))


def approx_file_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate file length and vocabulary size quantiles to assess the top-100 cutoff."""
    library = Library(spark, folder)
    return sketches.file_length_quantiles(library.lines(), library.tokenizer())


def sampled_corpus_report(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the corpus top 100 words from a 10% random sample of lines."""
    library = Library(spark, folder)
    return sketches.sampled_top_words(
        library.table("corpus_lines"), library.tokenizer()
    )
