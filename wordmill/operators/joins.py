"""Size-aware join and repartitioning strategies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.session import BROADCAST_BYTES, MAX_ROWS_PER_KEY
from wordmill.storage.scratch import materialize

# Capping the number of hot keys bounds the size of their broadcast. Any other key holds less than
# 1 / MAX_HOT_KEYS of the rows and is shuffled.
MAX_HOT_KEYS = 20_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate. Reliable for file scans, including filtered or grouped ones."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast."""
    return estimate_size_bytes(df) <= BROADCAST_BYTES.of(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits. Use for joins without hot keys."""
    return F.broadcast(df) if fits_broadcast(df) else df


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    reread: bool = False,
    hot_rows: int | None = None,
) -> DataFrame:
    """Join a skewed ``df`` to a materialized ``lookup`` table that has few rows per key.

    A small lookup table is broadcast. For a large one, only the hot keys use a broadcast join,
    which avoids shuffling their many rows in ``df``; the other keys are shuffled. This scans ``df``
    up to three times, so it should be cheap to read. ``reread`` materializes the result if it
    needed a shuffle, keeping it cheap to read too. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``. If ``hot_rows`` is set, a key with more rows is hot even if it fits in one task.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_keys, how)

    hot_keys = _find_hot_keys(df, join_keys, hot_rows)
    joined = (
        df.join(lookup, join_keys, how)
        if hot_keys.isEmpty()
        else _split_join(df, lookup, hot_keys, how)
    )
    return materialize(joined) if reread else joined


def _find_hot_keys(
    df: DataFrame, join_keys: list[str], hot_rows: int | None
) -> DataFrame:
    """Return the keys whose row count exceeds the per-task limit or ``hot_rows``."""
    task_limit = MAX_ROWS_PER_KEY.of(df.sparkSession)
    key_counts = df.groupBy(*join_keys).agg(F.count("*").alias("_rows"))
    hot_keys = key_counts.filter(
        F.col("_rows") > min(task_limit, hot_rows or task_limit)
    )
    return materialize(
        hot_keys.orderBy(F.desc("_rows"), *join_keys)
        .limit(MAX_HOT_KEYS)
        .select(*join_keys)
    )


def _split_join(
    df: DataFrame, lookup: DataFrame, hot_keys: DataFrame, how: str
) -> DataFrame:
    join_keys = hot_keys.columns
    flagged = df.join(
        F.broadcast(hot_keys.withColumn("_hot", F.lit(True))), join_keys, "left"
    )
    is_hot_or_null = F.col("_hot").isNotNull()
    for key in join_keys:
        is_hot_or_null |= F.col(key).isNull()
    hot_lookup = F.broadcast(lookup.join(F.broadcast(hot_keys), join_keys, "left_semi"))
    hot_joined = (
        flagged.filter(is_hot_or_null).drop("_hot").join(hot_lookup, join_keys, how)
    )
    return hot_joined.union(
        flagged.filter(~is_hot_or_null).drop("_hot").join(lookup, join_keys, how)
    )


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery."""
    return df.agg(aggregate).scalar()


def repartition_if_small(
    df: DataFrame, partition_cols: Sequence[Column | str], split_bytes: int
) -> DataFrame:
    """Repartition ``df`` across all cores if it is too small to give each core an input split.

    Tokenising costs far more than reading. Larger tables are returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_cols)
        if estimate_size_bytes(df) < parallelism * split_bytes
        else df
    )
