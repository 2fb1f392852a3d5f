"""Vocabulary statistics: frequency ranks, coverage and word dispersion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.operators.joins import skew_join, scalar_aggregate
from wordmill.operators.ranking import frequency_order, rank_globally
from wordmill.session import get_cpu_bound_partitions
from wordmill.storage.scratch import materialize

# Maximum number of ranks one row explodes into when tied words are expanded for the regression.
RANKS_PER_ROW = 10_000


def frequency_spectrum(counts: DataFrame, *keys: str) -> DataFrame:
    """Count the words at each frequency, and what a minimum-count threshold there would retain.

    N occurrences yield at most sqrt(2N) distinct counts, a few million for the largest corpus, so
    the spectrum can be summed in a single window partition.
    """
    spectrum = counts.groupBy(*keys, "cnt").agg(F.count("*").alias("n_words"))
    occurrences = F.sum(F.col("cnt") * F.col("n_words"))
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(F.desc("cnt"))
    return spectrum.withColumns(
        {
            "words_kept": F.sum("n_words").over(cumulative_window),
            "occurrences_kept": occurrences.over(cumulative_window),
            "share_kept": occurrences.over(cumulative_window)
            / occurrences.over(group_window),
        }
    )


def frequency_dictionary(counts: DataFrame) -> DataFrame:
    """Return ``(rank, word, cnt, cum_cnt, coverage)`` for every word.

    Tied words contribute equally, so the running total is derived from the rank and the spectrum.
    """
    ranked = rank_globally(counts, frequency_order())
    remaining_ties = F.col("words_kept") - F.col("rank")
    cum_cnt = F.col("occurrences_kept") - remaining_ties * F.col("cnt")
    coverage = cum_cnt / scalar_aggregate(ranked, F.sum("cnt"))
    return skew_join(ranked, materialize(frequency_spectrum(ranked)), "cnt").select(
        "rank", "word", "cnt", cum_cnt.alias("cum_cnt"), coverage.alias("coverage")
    )


def zipf_fit(counts: DataFrame, key: str) -> DataFrame:
    """Fit a least-squares regression of ln(count) on ln(rank) for each value of ``key``.

    The frequency spectrum gives the rank range of each count, which avoids sorting the words.
    """
    first_rank = F.col("words_kept") - F.col("n_words") + 1
    last_rank = F.col("words_kept")
    starts = F.explode(F.sequence(first_rank, last_rank, F.lit(RANKS_PER_ROW)))
    ranges = frequency_spectrum(counts, key).withColumn("start", starts)
    ranges = ranges.repartition(
        get_cpu_bound_partitions(counts.sparkSession), key, "start"
    )
    ranks = F.sequence("start", F.least(last_rank, F.col("start") + RANKS_PER_ROW - 1))
    points = ranges.select(key, "cnt", F.explode(ranks).alias("rank"))
    y, x = F.log("cnt"), F.log("rank")
    fits = points.groupBy(key).agg(
        F.count("*").alias("n_distinct"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r_squared"),
        (F.min("cnt") < F.max("cnt")).alias("varies"),
    )
    return fits.filter("varies").drop("varies")


def word_dispersion(document_counts: DataFrame) -> DataFrame:
    """Compute each word's dispersion across files and its dispersion-adjusted count.

    ``evenness`` is one minus the deviation of proportions, so 1 means proportional to file size.
    """
    sizes = materialize(
        document_counts.groupBy("file_name").agg(F.sum("cnt").alias("size"))
    )
    word_totals = materialize(
        document_counts.groupBy("word").agg(
            F.sum("cnt").alias("total"), F.max("cnt").alias("most")
        )
    )
    counts_with_totals = skew_join(document_counts, word_totals, "word", reread=True)
    overlap = F.least(
        F.col("cnt") / F.col("total"),
        F.col("size") / scalar_aggregate(sizes, F.sum("size")),
    )
    dispersion = (
        skew_join(counts_with_totals, sizes, "file_name")
        .groupBy("word")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.count("*").alias("n_files"),
            (F.max("cnt") / F.sum("cnt")).alias("top_share"),
            F.sum(overlap).alias("evenness"),
        )
    )
    # Aggregated separately because min() on strings would make the large aggregation sort-based.
    top_files = counts_with_totals.filter(F.col("cnt") == F.col("most")).groupBy("word")
    adjusted_cnt = (F.col("cnt") * F.col("evenness")).alias("adjusted_cnt")
    return dispersion.join(
        top_files.agg(F.min("file_name").alias("top_file")), "word"
    ).select(
        "word", "cnt", "n_files", "top_file", "top_share", "evenness", adjusted_cnt
    )
