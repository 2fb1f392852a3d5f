"""Algorithms for undirected graphs stored as edge-list DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.operators.joins import skew_join
from wordmill.storage.scratch import IterationCheckpoint, materialize, scratch_scope


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return distinct ``(node, other)`` edges in both directions, dropping self-loops and nulls."""
    valid_edges = edges.toDF("node", "other").filter(F.col("node") != F.col("other"))
    reverse_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return valid_edges.select(
        F.inline(F.array(F.struct("node", "other"), reverse_edge))
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for each non-isolated node; the label is a node of its component.

    Each iteration ranks the nodes in a new random order and contracts those that elect the same
    leader within two hops. A path takes logarithmically many iterations and a star one (Łącki,
    Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    """
    with scratch_scope(edges.sparkSession) as retain:
        checkpoint = IterationCheckpoint()
        contractions = []
        remaining_edges = checkpoint.store(symmetrize_edges(edges))
        while not remaining_edges.isEmpty():
            leaders = materialize(_elect_leaders(remaining_edges, len(contractions)))
            contracted_edges = _relabel(
                _relabel(remaining_edges, "node", leaders), "other", leaders
            )
            remaining_edges = checkpoint.store(symmetrize_edges(contracted_edges))
            contractions.append(leaders)
        labels = (
            contractions.pop()
            if contractions
            else remaining_edges.toDF("node", "label")
        )
        for leaders in reversed(contractions):
            labels = materialize(_relabel(leaders, "label", labels))
        return retain(labels)


def _elect_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def rank(node: Column | str) -> Column:
        return F.xxhash64(F.lit(iteration), node)

    min_endpoint = F.when(rank("node") < rank("other"), F.col("node")).otherwise(
        F.col("other")
    )
    one_hop_leaders = materialize(
        edges.groupBy("other").agg(
            F.min_by(min_endpoint, rank(min_endpoint)).alias("label")
        )
    )
    candidates = skew_join(edges, one_hop_leaders, "other")
    return candidates.groupBy("node").agg(
        F.min_by("label", rank("label")).alias("label")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    with_labels = skew_join(
        df, labels.toDF(column, "_label"), column, "left", reread=True
    )
    return with_labels.withColumn(column, F.coalesce("_label", column)).select(
        *df.columns
    )
