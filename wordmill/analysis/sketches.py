"""Approximate statistics from sketches whose size is independent of the vocabulary size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.operators import kernels
from wordmill.operators.counts import count_words, merge_counts
from wordmill.operators.joins import skew_join, scalar_aggregate
from wordmill.operators.ranking import REPORT_LENGTH, rank_terms
from wordmill.storage.scratch import materialize
from wordmill.tokenizer import Tokenizer

# HyperLogLog sketches have 2**15 registers: 16 KB each, with a standard error of 0.6%.
HLL_PRECISION = 15
# Count-min overestimates by more than 1/10,000 of the total word count with probability < 0.0005.
COUNT_MIN_ROWS = 3
COUNT_MIN_WIDTH = 1 << 17
PERCENTS = (1, 10, 25, 50, 75, 90, 99)


def approx_top_words(
    words: DataFrame, k: int = REPORT_LENGTH, counters: int = 10_000
) -> DataFrame:
    """Return the approximate top ``k`` words as ``(rank, word, est_cnt)``.

    Counts are underestimated by at most total occurrences / ``counters``. Each task builds a
    Misra-Gries summary. Their errors add up to the same bound, so a distributed sum merges them.
    """
    capacity = max(counters, k)
    summaries = words.select("word").mapInArrow(
        lambda batches: kernels.frequent_items(batches, capacity),
        "word string, cnt long",
    )
    estimates = merge_counts(summaries).withColumn("cnt", F.greatest("cnt", F.lit(1)))
    return rank_terms(estimates, k).withColumnRenamed("cnt", "est_cnt")


def vocabulary_sketches(words: DataFrame, key: str) -> DataFrame:
    """Return ``(key, n_words, sketch)`` with a mergeable HLL sketch of each group's words."""
    return words.groupBy(key).agg(
        F.count("*").alias("n_words"),
        F.hll_sketch_agg("word", HLL_PRECISION).alias("sketch"),
    )


def vocabulary_sizes(sketches: DataFrame, key: str) -> DataFrame:
    """Estimate distinct word counts per group and for the corpus, using only stored sketches."""
    corpus_sketch = sketches.groupBy(
        F.lit("corpus").alias("scope"), F.lit("").alias(key)
    ).agg(F.sum("n_words").alias("n_words"), F.hll_union_agg("sketch").alias("sketch"))
    all_sketches = corpus_sketch.unionByName(sketches.withColumn("scope", F.lit(key)))
    return all_sketches.withColumn(
        "est_distinct", F.hll_sketch_estimate("sketch")
    ).drop("sketch")


def decade_overlap(words: DataFrame) -> DataFrame:
    """Estimate the vocabulary union and intersection sizes for each pair of decades.

    Only the per-decade sketches are paired, and there are at most a few hundred of them.
    """
    sketches = materialize(vocabulary_sketches(words, "decade")).select(
        "decade", "sketch"
    )
    later_window = Window.orderBy("decade").rowsBetween(1, Window.unboundedFollowing)
    pairs = sketches.withColumn(
        "later", F.collect_list("decade").over(later_window)
    ).select(F.col("decade").alias("decade_a"), F.explode("later").alias("decade_b"))
    for side in "ab":
        pairs = skew_join(
            pairs, sketches.toDF(f"decade_{side}", side), f"decade_{side}"
        )
    size_a = F.hll_sketch_estimate("a")
    size_b = F.hll_sketch_estimate("b")
    unions = pairs.withColumn("est_union", F.hll_sketch_estimate(F.hll_union("a", "b")))
    overlap = F.greatest(
        F.least(size_a + size_b - unions.est_union, unions.est_union), F.lit(0)
    )
    return unions.select(
        "decade_a", "decade_b", "est_union", overlap.alias("est_shared")
    )


def _count_min_cells(word: Column) -> Column:
    """Hash a word to one cell per sketch row, as flattened row-major indices."""
    return F.array(
        *[
            row * COUNT_MIN_WIDTH
            + F.pmod(F.xxhash64(F.lit(row), word), F.lit(COUNT_MIN_WIDTH))
            for row in range(COUNT_MIN_ROWS)
        ]
    )


def count_min_sketch(words: DataFrame) -> DataFrame:
    """Build a count-min sketch as a ``(cell, cnt)`` table that can be queried with a join."""
    cells = words.select(F.explode(_count_min_cells(F.col("word"))).alias("cell"))
    return cells.groupBy("cell").agg(F.count("*").alias("cnt"))


def estimate_counts(sketch: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``(term, est_cnt, n_words)`` from a stored count-min sketch; never underestimates."""
    probes = terms.select(
        "term", F.explode(_count_min_cells(F.col("term"))).alias("cell")
    )
    estimates = (
        skew_join(probes, sketch, "cell", "left")
        .groupBy("term")
        .agg(F.min(F.coalesce("cnt", F.lit(0))).alias("est_cnt"))
    )
    n_words = scalar_aggregate(
        sketch.filter(sketch.cell < COUNT_MIN_WIDTH), F.sum("cnt")
    )
    return estimates.withColumn("n_words", F.coalesce(n_words, F.lit(0)))


def file_length_quantiles(
    lines: DataFrame, tokenizer: Tokenizer, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute approximate percentiles of the total and distinct word counts per file."""
    all_files = lines.select("file_name").distinct()
    counts = count_words(lines, tokenizer, "file_name").unionByName(all_files, True)
    file_stats = counts.groupBy("file_name").agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).alias("words"),
        F.count("cnt").alias("distinct_words"),
    )
    measures = file_stats.unpivot([], ["words", "distinct_words"], "measure", "value")
    summaries = measures.groupBy("measure").agg(
        F.percentile_approx("value", [percent / 100 for percent in percents]).alias(
            "est_value"
        ),
        F.count("*").alias("n_files"),
    )
    percentiles = F.arrays_zip(F.lit(list(percents)).alias("percent"), "est_value")
    return summaries.select("measure", F.inline(percentiles), "n_files")


def sampled_top_words(
    lines: DataFrame,
    tokenizer: Tokenizer,
    modulus: int = 10,
    k: int = REPORT_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Return ``(rank, word, est_cnt)`` from a sample of about 1 / ``modulus`` of the lines.

    Sampling hashes each line's key, so it is deterministic regardless of partitioning or retries.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), "file_name", "line_no"), F.lit(modulus))
    ranked = rank_terms(count_words(lines.filter(bucket == 0), tokenizer), k)
    return ranked.select("rank", "word", (F.col("cnt") * modulus).alias("est_cnt"))
