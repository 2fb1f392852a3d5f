"""Word usage over time. Window partitions stay small, with one row per year or decade."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.functions.text import fold_case
from wordmill.operators.catalogue import with_decade, with_catalogue_attribute
from wordmill.operators.counts import count_words, aggregate_word_totals
from wordmill.operators.joins import skew_join, scalar_aggregate
from wordmill.sources.stored_counts import check_subtotals
from wordmill.storage.scratch import materialize
from wordmill.tokenizer import Tokenizer


def vocabulary_growth(
    lines: DataFrame, catalogue: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Count the words first and last seen in each year, and the cumulative vocabulary size."""
    year = F.col("year_written")
    counts = count_words(
        with_catalogue_attribute(lines, catalogue, "year_written"),
        tokenizer,
        "year_written",
    )
    by_word = Window.partitionBy("word")
    year_ranges = counts.withColumns(
        {"first": F.min(year).over(by_word), "last": F.max(year).over(by_word)}
    )
    yearly_stats = year_ranges.groupBy(year).agg(
        F.sum("cnt").alias("n_words"),
        F.count("*").alias("n_distinct"),
        F.count_if(year == F.col("first")).alias("n_new"),
        F.count_if(year == F.col("last")).alias("n_last"),
    )
    by_year = Window.orderBy(year)
    return yearly_stats.withColumns(
        {
            "cum_words": F.sum("n_words").over(by_year),
            "vocabulary": F.sum("n_new").over(by_year),
        }
    )


def word_trends(
    lines: DataFrame, catalogue: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Compute word frequency per million by decade, both raw and smoothed over adjacent decades."""
    per_file = count_words(
        with_decade(lines, catalogue), tokenizer, "decade", "file_name"
    )
    counts = materialize(aggregate_word_totals(per_file, "decade"))
    rolling_window = Window.orderBy(F.col("decade").cast("long")).rangeBetween(-10, 10)
    totals = counts.groupBy("decade").agg(F.sum("cnt").alias("total"))
    decades = materialize(
        totals.withColumn("pooled_total", F.sum("total").over(rolling_window))
    )
    pooled_cnt = F.sum("cnt").over(rolling_window.partitionBy("word"))
    return skew_join(counts, decades, "decade").select(
        "word",
        "decade",
        "cnt",
        "n_files",
        (1e6 * F.col("cnt") / F.col("total")).alias("per_million"),
        (1e6 * pooled_cnt / F.col("pooled_total")).alias("smoothed_per_million"),
    )


def frequency_shift(
    lines: DataFrame, subtotals: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Compute each word's ratio of current to archived frequency, with add-one smoothing."""
    archived = check_subtotals(subtotals).accepted.select(
        fold_case(F.col("word"), tokenizer.case_sensitive).alias("word"),
        F.lit(0).alias("today"),
        F.col("cnt").alias("archived"),
    )
    current = tokenizer.words(lines).withColumns(
        {"today": F.lit(1), "archived": F.lit(0)}
    )
    counts = materialize(
        current.unionByName(archived.filter(tokenizer.is_word(archived.word)))
        .groupBy("word")
        .agg(F.sum("today").alias("corpus_cnt"), F.sum("archived").alias("archive_cnt"))
    )
    new_freq, old_freq = (
        (F.col(count_col) + 1) / scalar_aggregate(counts, F.sum(F.col(count_col) + 1.0))
        for count_col in ("corpus_cnt", "archive_cnt")
    )
    status = F.when(counts.archive_cnt == 0, "new").when(counts.corpus_cnt == 0, "gone")
    return counts.withColumns(
        {"status": status.otherwise("both"), "ratio": new_freq / old_freq}
    )
