"""Exact nearest-neighbour search by cosine similarity within groups of sparse vectors.

Vectors are given as ``(group, item, feature, weight)`` entries. Each group is split into tiles of
bounded size. A task multiplies one query tile by one candidate tile and returns only the top k per
query, so the full set of pairs is never written or shuffled. Vectors too long for a tile, such as
that of a collected edition, stay distributed and are matched by a join on their features.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wordmill.operators import kernels
from wordmill.operators.joins import skew_join
from wordmill.operators.ranking import descending_score_order, top_per_group
from wordmill.session import TILE_VECTORS, VECTOR_ENTRIES, get_cpu_bound_partitions
from wordmill.storage.scratch import materialize

# Approximate number of entries per tile, as a multiple of the maximum packed vector length.
LONG_VECTORS_PER_TILE = 10
# Features shared by more items than this are hot keys. They are few but account for most entries,
# which then avoid the shuffle.
COMMON_FEATURE_ITEMS = 100


class _Vectors(NamedTuple):
    """Unit vectors: all entries, the packed short vectors, and the groups with long vectors."""

    entries: DataFrame
    packed: DataFrame
    long_groups: DataFrame
    has_long: bool


def normalize_vectors(entries: DataFrame, *keys: str) -> DataFrame:
    """L2-normalize ``weight`` for each vector identified by ``keys`` in materialized entries."""
    norms = entries.groupBy(*keys).agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    with_norms = skew_join(entries, materialize(norms), keys)
    return with_norms.withColumn("weight", F.col("weight") / F.col("norm")).drop("norm")


def find_most_similar(
    queries: DataFrame, k: int, candidates: DataFrame | None = None
) -> DataFrame:
    """Find each item's top ``k`` matches with a positive cosine similarity.

    Returns ``(group, item, match, cosine, rank)``. Without ``candidates``, items are matched
    against the rest of their group. Both inputs are scanned more than once and must not contain
    zero weights.
    """
    skip_self = candidates is None
    left = _prepare(queries, k)
    right = left if skip_self else _prepare(candidates, k)
    matches = match_packed_vectors(
        left.packed, right.packed.filter("can_win"), k, skip_self
    )
    if left.has_long or right.has_long:
        groups = materialize(left.long_groups.union(right.long_groups).distinct())
        left = _materialize_groups(left, groups)
        right = left if skip_self else _materialize_groups(right, groups)
    eligible = right.entries.filter("can_win")
    if right.has_long:
        matches = matches.unionByName(
            inner_products(left.entries, eligible.filter("is_long"))
        )
    if left.has_long:
        swapped = inner_products(
            eligible.filter("NOT is_long"), left.entries.filter("is_long")
        )
        matches = matches.unionByName(swapped.toDF("group", "match", "item", "cosine"))
    if skip_self:
        matches = matches.filter(F.col("item") != F.col("match"))
    positive = matches.filter(F.col("cosine") > 0)
    return top_per_group(
        positive, ["group", "item"], descending_score_order("cosine", "match"), k
    )


def inner_products(entries: DataFrame, match_entries: DataFrame) -> DataFrame:
    """Compute ``(group, item, match, cosine)`` between unit vectors by joining on features.

    ``match_entries`` should contain only a small number of vectors.
    """
    right = materialize(match_entries.select("group", "feature", "item", "weight"))
    right = right.toDF("group", "feature", "match", "match_weight")
    return (
        skew_join(entries, right, ["group", "feature"], hot_rows=COMMON_FEATURE_ITEMS)
        .groupBy("group", "item", "match")
        .agg(F.sum(F.col("weight") * F.col("match_weight")).alias("cosine"))
    )


def _materialize_groups(vectors: _Vectors, groups: DataFrame) -> _Vectors:
    """Materialize the entries of ``groups``, since the long-vector joins scan them repeatedly."""
    entries = skew_join(vectors.entries, groups, "group", "left_semi")
    return vectors._replace(entries=materialize(entries))


def _prepare(entries: DataFrame, k: int) -> _Vectors:
    """Normalize and pack the vectors, flagging possible top-``k`` matches with ``can_win``.

    Duplicate vectors, identified by a 128-bit digest, have equal scores, and ties are broken by
    item name. Only the first ``k + 1`` of each set of duplicates therefore need to be candidates.
    Features are hashed to 64 bits because each vector is replicated to many tiles.
    """
    entries = entries.withColumn("feature", F.xxhash64("feature"))
    digest = [
        F.bit_xor(F.xxhash64(F.lit(seed), "feature", "weight")) for seed in range(2)
    ]
    items = materialize(
        entries.groupBy("group", "item").agg(
            F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"),
            (F.count("*") > VECTOR_ENTRIES.of(entries.sparkSession)).alias("is_long"),
            F.array(*digest).alias("digest"),
        )
    )
    long_groups = items.filter("is_long").select("group")
    has_long = not long_groups.isEmpty()
    eligible = top_per_group(items, ["group", "digest"], [F.asc("item")], k + 1)
    ranked = items.join(
        eligible.select("group", "item", "rank"), ["group", "item"], "left"
    )
    items = ranked.selectExpr(
        "group", "item", "norm", "is_long", "rank IS NOT NULL AS can_win"
    )
    normalized = skew_join(
        entries, materialize(items), ["group", "item"], reread=has_long
    )
    normalized = normalized.withColumn("weight", F.col("weight") / F.col("norm")).drop(
        "norm"
    )
    packed = (
        normalized.filter("NOT is_long")
        .groupBy("group", "item", "can_win")
        .agg(F.collect_list(F.struct("feature", "weight")).alias("cells"))
        .withColumns(
            {"features": F.col("cells.feature"), "weights": F.col("cells.weight")}
        )
        .select(
            "group",
            "item",
            "can_win",
            "features",
            "weights",
            F.size("cells").alias("size"),
        )
    )
    return _Vectors(normalized, materialize(packed), long_groups, has_long)


def match_packed_vectors(
    queries: DataFrame, candidates: DataFrame, k: int, skip_self: bool
) -> DataFrame:
    """Return each query's top ``k`` matches from every candidate tile in its group.

    Both inputs must be materialized unit vectors: ``(group, item, features, weights, size)``.
    """
    spark = queries.sparkSession
    n_tiles = F.greatest(
        F.ceil(F.count("*") / TILE_VECTORS.of(spark)),
        F.ceil(F.sum("size") / (LONG_VECTORS_PER_TILE * VECTOR_ENTRIES.of(spark))),
    )
    grid_rows = queries.groupBy("group").agg(n_tiles.alias("n_row"))
    grid_columns = candidates.groupBy("group").agg(n_tiles.alias("n_column"))
    grid_shapes = materialize(grid_rows.join(grid_columns, "group"))

    def group_by_tile(
        vectors: DataFrame, hash_axis: str, replica_axis: str
    ) -> GroupedData:
        tile_coords = {
            hash_axis: F.pmod(F.xxhash64("item"), F.col(f"n_{hash_axis}")),
            replica_axis: F.explode(
                F.sequence(F.lit(0), F.col(f"n_{replica_axis}") - 1)
            ),
        }
        keys = ["group", "row", "column"]
        replicas = skew_join(vectors, grid_shapes, "group").withColumns(tile_coords)
        # Re-alias the columns to avoid ambiguous references when both sides share a source table.
        cols = [
            F.col(name).alias(name) for name in [*keys, "item", "features", "weights"]
        ]
        return (
            replicas.select(cols)
            .repartition(get_cpu_bound_partitions(spark), *keys)
            .groupBy(*keys)
        )

    output_template = queries.selectExpr(
        "group", "item", "item AS match", "0D AS cosine"
    )
    tile_pairs = group_by_tile(queries, "row", "column").cogroup(
        group_by_tile(candidates, "column", "row")
    )
    return tile_pairs.applyInArrow(
        lambda left, right: kernels.best_matches(left, right, k, skip_self),
        output_template.schema,
    )
