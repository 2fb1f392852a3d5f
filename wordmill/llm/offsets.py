"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hash unordered rows into this many blocks so that no single task sums an entire group.
HASH_BLOCKS = 4_096


def hash_bucket(*columns: Column | str, blocks: int = HASH_BLOCKS) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(blocks))


def running_total(
    df: DataFrame,
    weight: Column,
    block: Column,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight`` within each group.

    Rows are ordered by ``block`` and then ``order_by``. Blocks are summed independently, and only
    the block totals are combined across the group. ``df`` is read twice, and its ``partition_by``
    columns must not be null.
    """
    keys = [*partition_by, "_block"]
    with_blocks = df.withColumns({"_block": block, "_weight": weight.cast("long")})
    block_totals = with_blocks.groupBy(*keys).agg(F.sum("_weight").alias("_weight"))
    block_offsets = block_totals.select(
        *keys, _preceding_weight_sum(partition_by, ["_block"]).alias("_base")
    )
    prefix_sum = F.col("_base") + _preceding_weight_sum(keys, order_by)
    return with_blocks.join(block_offsets, keys).select(
        *df.columns, prefix_sum.alias("before")
    )


def _preceding_weight_sum(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_weight").over(window) - F.col("_weight")
