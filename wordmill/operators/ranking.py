"""Ranking operators. Ranks are consecutive from 1, and ties on count are broken by word."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.operators.joins import skew_join
from wordmill.storage.scratch import materialize

REPORT_LENGTH = 100


def frequency_order() -> list[Column]:
    """Return the sort order: count descending, then word ascending by code point."""
    return [F.desc("cnt"), F.asc("word")]


def sort_by_frequency(counts: DataFrame) -> DataFrame:
    """Sort all counts by frequency using a range-partitioned sort."""
    return counts.orderBy(*frequency_order())


def top_terms(counts: DataFrame, k: int = REPORT_LENGTH) -> DataFrame:
    """Return the ``k`` most frequent words, using a per-partition top-k to avoid a full sort."""
    return sort_by_frequency(counts).limit(k)


def rank_terms(counts: DataFrame, k: int = REPORT_LENGTH) -> DataFrame:
    """Return ``(rank, word, cnt)`` for the ``k`` most frequent words."""
    rank = F.row_number().over(Window.orderBy(*frequency_order())).cast("long")
    return top_terms(counts, k).select(rank.alias("rank"), "word", "cnt")


def compare_top_terms(
    before: DataFrame, after: DataFrame, k: int = REPORT_LENGTH
) -> DataFrame:
    """Compare the top ``k`` words of two materialized count tables.

    Returns ``(word, old_rank, new_rank, old_cnt, new_cnt)``. A rank is null if the word is outside
    that table's top ``k``, but counts always come from the full tables.
    """
    old_ranks = rank_terms(before, k).selectExpr("word", "rank AS old_rank")
    new_ranks = rank_terms(after, k).selectExpr("word", "rank AS new_rank")
    old_counts = before.selectExpr("word", "cnt AS old_cnt", "0 AS new_cnt")
    new_counts = after.selectExpr("word", "0 AS old_cnt", "cnt AS new_cnt")
    return (
        old_counts.union(new_counts)
        .join(F.broadcast(old_ranks.join(new_ranks, "word", "full")), "word")
        .groupBy("word", "old_rank", "new_rank")
        .agg(F.sum("old_cnt").alias("old_cnt"), F.sum("new_cnt").alias("new_cnt"))
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a ``rank`` column.

    Spark's window group limit keeps ``k`` rows per group in each partition before the shuffle, so
    no task receives an entire skewed group. That optimization only applies up to a threshold on
    ``k``; above it, fall back to range partitioning.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return rank_within_groups(df, keys, order_by).filter(F.col("rank") <= k)
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("long")
    )


def top_terms_by(counts: DataFrame, *keys: str, k: int = REPORT_LENGTH) -> DataFrame:
    """Return ``(keys..., rank, word, cnt)`` for the ``k`` most frequent words of each group."""
    return top_per_group(counts, keys, frequency_order(), k).select(
        *keys, "rank", "word", "cnt"
    )


def rank_terms_by(counts: DataFrame, *keys: str) -> DataFrame:
    """Return ``(keys..., rank, word, cnt)`` for every word of each group."""
    ranked = rank_within_groups(counts, keys, frequency_order())
    return ranked.select(*keys, "rank", "word", "cnt")


def cap_total_rows(rankings: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Keep the ``max_rows`` highest counts across groups. Each group's ranks stay consecutive."""
    return rankings.orderBy(*frequency_order(), *keys).limit(max_rows)


def rank_globally(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global ``rank`` under a total order, without shuffling to a single partition.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the partition
    sizes, one row per shuffle partition, are combined and broadcast.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    indexed = materialize(sorted_df.withColumns(id_cols))
    stats = indexed.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_id").alias("last_id")
    )
    last_rank = F.sum("size").over(Window.orderBy("_range"))
    offsets = stats.select("_range", (last_rank - F.col("last_id")).alias("_shift"))
    rank = F.col("_id") + F.col("_shift")
    return indexed.join(F.broadcast(offsets), "_range").select(
        *df.columns, rank.alias("rank")
    )


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add each row's ``rank`` within its group. Large groups can span multiple partitions."""
    # Wrap the keys in a struct to make the join null-safe.
    ranked = rank_globally(df, [*keys, *order_by]).withColumn("_group", F.struct(*keys))
    start_ranks = materialize(
        ranked.groupBy("_group").agg(F.min("rank").alias("_start"))
    )
    rank = F.col("rank") - F.col("_start") + 1
    return skew_join(ranked, start_ranks, "_group").select(
        *df.columns, rank.alias("rank")
    )


def descending_score_order(score_col: str, tiebreak_col: str) -> list[Column]:
    """Order by descending score, rounded to ignore floating-point error from summation order."""
    return [F.rint(F.col(score_col) * 1e9).desc(), F.asc(tiebreak_col)]
