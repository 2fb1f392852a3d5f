"""Resolve rare and archaic spelling variants transitively to their most frequent form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.operators.joins import skew_join
from wordmill.operators.ranking import frequency_order, rank_globally
from wordmill.session import get_cpu_bound_partitions
from wordmill.storage.scratch import materialize

# Maximum number of characters stored literally in a wildcard pattern. The rest of a longer word is
# replaced by a SHA-256 digest, so that its thousands of patterns do not each repeat the whole word.
SEGMENT_LETTERS = 64


def spelling_variant_groups(
    counts: DataFrame, min_length: int = 6, min_ratio: int = 2
) -> DataFrame:
    """Return ``(word, cnt, parent, head, n_steps, group_cnt)`` for each word that has a parent.

    A word's parent is its most frequent neighbour at edit distance one, if that is at least
    ``min_ratio`` times as frequent. ``head`` is the root of the parent chain.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must exceed 1, or a word could be its own ancestor")
    long_words = counts.filter(F.length("word") >= min_length)
    words = materialize(
        rank_globally(long_words, frequency_order()).withColumnRenamed("rank", "id")
    )
    neighbours = materialize(_find_best_neighbours(words))
    parents = materialize(
        skew_join(
            neighbours.join(words, "id"), words.toDF("parent", "parent_cnt", "up"), "up"
        ).filter(F.col("parent_cnt") >= min_ratio * F.col("cnt"))
    )
    variants = _resolve_roots(parents)
    variant_totals = variants.groupBy(F.col("up").alias("id")).agg(
        F.sum("cnt").alias("below")
    )
    roots = words.join(variant_totals, "id").select(
        F.col("id").alias("up"),
        F.col("word").alias("head"),
        (F.col("cnt") + F.col("below")).alias("group_cnt"),
    )
    return skew_join(variants, materialize(roots), "up").select(
        "word", "cnt", "parent", "head", "n_steps", "group_cnt"
    )


def _find_best_neighbours(words: DataFrame) -> DataFrame:
    """Return ``(id, up)``, where ``up`` is the word's lowest neighbour id, if lower than its own.

    Wildcard patterns are generated by substituting or inserting a space at each position. Two
    words are neighbours if and only if they share a pattern. Only the minimum id per pattern is
    needed, which avoids a self-join, and at most one word per alphabet letter shares a pattern.
    """
    patterns = _generate_wildcard_patterns(
        words.repartition(get_cpu_bound_partitions(words.sparkSession), "id")
    )
    candidates = patterns.withColumn(
        "up", F.min("id").over(Window.partitionBy("pattern", "rest"))
    )
    return (
        candidates.filter(F.col("up") < F.col("id"))
        .groupBy("id")
        .agg(F.min("up").alias("up"))
    )


def _generate_wildcard_patterns(words: DataFrame) -> DataFrame:
    """Return ``(id, pattern, rest)``: the segment with the wildcard and a digest of the others."""
    inserted = F.col("inserted")
    start = F.col("start")
    wildcard_pos = F.col("gap")
    pattern_length = F.length("word") + inserted
    segments = words.withColumn("inserted", F.explode(F.lit([0, 1]))).withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), pattern_length - 1, F.lit(SEGMENT_LETTERS))),
    )
    width = SEGMENT_LETTERS - inserted
    rest = F.concat_ws(" ", F.left("word", start), F.substr("word", start + width + 1))
    positions = segments.select(
        "id",
        "inserted",
        F.substr("word", start + 1, width).alias("letters"),
        F.when(pattern_length > SEGMENT_LETTERS, F.sha2(rest, 256)).alias("rest"),
    ).withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.length("letters") + inserted - 1))
    )
    pattern = F.concat_ws(
        " ",
        F.left("letters", wildcard_pos),
        F.substr("letters", wildcard_pos + 2 - inserted),
    )
    return positions.select("id", pattern.alias("pattern"), "rest")


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each ``up`` pointer to its root by pointer jumping, doubling the stride each pass."""
    variants = parents.withColumn("n_steps", F.lit(1))
    while True:
        next_hops = variants.select("id", "up", "n_steps").toDF(
            "up", "further", "more_steps"
        )
        joined = skew_join(variants, next_hops, "up", "left")
        if joined.filter(F.col("further").isNotNull()).isEmpty():
            return variants
        updates = {
            "up": F.coalesce("further", "up"),
            "n_steps": F.col("n_steps") + F.coalesce("more_steps", F.lit(0)),
        }
        variants = materialize(
            joined.withColumns(updates).drop("further", "more_steps")
        )
