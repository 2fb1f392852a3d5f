"""Repartitioning helpers that bound partition size by scaling partition count with the input.

Stored text and counts expand about 100x when their words are grouped or sorted. Spark sizes
partitions by compressed bytes, so by default tasks spill most of their data.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.operators.joins import skew_join, scalar_aggregate
from wordmill.session import TASK_BYTES
from wordmill.storage.scratch import materialize

# The size Spark reports for a source without size statistics.
UNKNOWN_BYTES = (1 << 63) - 1
# Groups larger than this fraction of a partition are skewed and are not sent to a single task.
SKEW_THRESHOLD = 0.5
# A sort-only task can handle this multiple of the usual input size.
SORT_SIZE_FACTOR = 4


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the partition count for the largest source of ``df``, or 0 if no size is known."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]
    max_bytes = max((size for size in sizes if size < UNKNOWN_BYTES), default=0)
    return math.ceil(max_bytes / TASK_BYTES.of(df.sparkSession))


def is_large(df: DataFrame) -> bool:
    """Return whether ``df`` needs more than one partition per core."""
    return estimate_num_partitions(df) > df.sparkSession.sparkContext.defaultParallelism


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition by ``keys`` with bounded partition size, so grouping needs no more shuffles."""
    if is_large(df):
        return df.repartition(estimate_num_partitions(df), *keys)
    return df.repartition(*keys)


def repartition_by_range(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ``keys`` with bounded partition size."""
    if not is_large(df):
        return df.repartitionByRange(*keys)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_cores, estimate_num_partitions(df) // SORT_SIZE_FACTOR)
    return df.repartitionByRange(num_partitions, *keys)


def transform_per_group(
    df: DataFrame,
    key: str,
    func: Callable[[DataFrame], DataFrame],
    row_size: Column | int = 1,
) -> DataFrame:
    """Apply ``func``, whose groupings and windows must all include ``key``, to materialized ``df``.

    Each group is co-located in one partition of bounded size, so ``func`` needs no further shuffle.
    Skewed groups, whose total ``row_size`` is too large for that, stay distributed and are shuffled
    by ``func`` itself.
    """
    if not is_large(df):
        return func(df)
    sizes = df.groupBy(key).agg(F.sum(F.lit(row_size)).alias("_size"))
    limit = (
        scalar_aggregate(sizes, F.sum("_size"))
        * SKEW_THRESHOLD
        / estimate_num_partitions(df)
    )
    skewed_keys = materialize(sizes.filter(F.col("_size") > limit).select(key))
    non_skewed_df = repartition_by_keys(
        skew_join(df, skewed_keys, key, "left_anti"), key
    )
    return func(non_skewed_df).unionByName(
        func(skew_join(df, skewed_keys, key, "left_semi"))
    )
