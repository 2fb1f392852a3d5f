"""Clustering and latent semantic analysis of the documents' TF-IDF vectors."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.analysis.keywords import tfidf_weights
from wordmill.functions.vectors import sparse_vector
from wordmill.operators.matrices import TiledMatrix, truncated_svd
from wordmill.operators.similarity import normalize_vectors
from wordmill.operators.tasks import transform_per_group
from wordmill.storage.scratch import IterationCheckpoint, materialize, scratch_scope

# The initial clustering holds its centroids in one process, so their dimension must be bounded.
HASHED_WIDTH = 1 << 15
ROUGH_ITERATIONS = 10


def document_matrix(document_counts: DataFrame, min_files: int = 5) -> DataFrame:
    """Materialize each file's unit-length TF-IDF vector as ``(row, column, weight)`` entries.

    Columns are 64-bit hashes of the words, since the models join on them many times.
    """
    weights = tfidf_weights(document_counts, min_files, reread=True)
    entries = weights.selectExpr(
        "file_name AS row", "xxhash64(word) AS column", "weight"
    )
    return materialize(normalize_vectors(entries, "row"))


def compute_lsa(matrix: DataFrame, dimensions: int = 10) -> DataFrame:
    """Return ``(file_name, dimension, singular_value, coordinate)`` by latent semantic analysis."""
    with scratch_scope(matrix.sparkSession) as retain, TiledMatrix(matrix) as tiled:
        singular_values, coordinates = truncated_svd(tiled, dimensions)
        coordinates = retain(coordinates)
    exploded = coordinates.select(
        "row", F.posexplode("vector").alias("index", "coordinate")
    )
    return exploded.select(
        F.col("row").alias("file_name"),
        (F.col("index") + 1).alias("dimension"),
        F.get(F.lit(singular_values).cast("array<double>"), "index").alias(
            "singular_value"
        ),
        "coordinate",
    )


def cluster_files(
    matrix: DataFrame,
    k: int = 12,
    tolerance: float = 0.03,
    max_iterations: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Cluster files with k-means and return ``(file_name, cluster_id, sq_distance)``.

    Approximate iterations on hashed vectors need no shuffle and do most of the work. Exact
    iterations, with centroids in a vocabulary-sized table, follow until the fraction of files
    closer to another centroid is at most ``tolerance``. Failure to converge is an error.
    """
    assignments = _fit_initial_clusters(matrix, k, seed)
    assigned_distance = F.get("distances", "cluster")
    is_stable = assigned_distance <= F.array_min("distances") + 1e-12
    nearest_cluster = (
        F.array_position("distances", F.array_min("distances")) - 1
    ).cast("int")
    output_cols = [
        F.col("row").alias("file_name"),
        F.col("cluster").alias("cluster_id"),
        F.greatest(assigned_distance, F.lit(0.0)).alias("sq_distance"),
    ]
    with scratch_scope(matrix.sparkSession) as retain, TiledMatrix(matrix) as tiled:
        state_checkpoint = IterationCheckpoint()
        sums_checkpoint = IterationCheckpoint()
        for _ in range(max_iterations):
            distances = state_checkpoint.store(
                _compute_centroid_distances(
                    tiled, assignments, k, sums_checkpoint
                ).join(assignments, "row")
            )
            n_files, n_unstable = distances.agg(
                F.count("*"), F.count_if(~is_stable)
            ).first()
            if n_unstable <= tolerance * n_files:
                return retain(distances.select(output_cols))
            assignments = distances.select("row", nearest_cluster.alias("cluster"))
    raise ArithmeticError(
        f"{n_unstable} of {n_files} files still move; raise max_iterations"
    )


def _fit_initial_clusters(matrix: DataFrame, k: int, seed: int) -> DataFrame:
    """Run MLlib's k-means on feature-hashed vectors and return ``(row, cluster)``."""
    index = F.pmod("column", F.lit(HASHED_WIDTH)).alias("index")
    signed_sum = F.sum(F.signum("column") * F.col("weight")).alias("value")
    sorted_cells = F.sort_array(F.collect_list(F.struct("index", "value"))).alias(
        "cells"
    )

    def hash_features(entries: DataFrame) -> DataFrame:
        return (
            entries.groupBy("row", index)
            .agg(signed_sum)
            .groupBy("row")
            .agg(sorted_cells)
        )

    hashed = transform_per_group(matrix, "row", hash_features)
    features = sparse_vector(HASHED_WIDTH, F.col("cells.index"), F.col("cells.value"))
    vectors = materialize(
        hashed.select(
            "row", features.alias("features"), F.xxhash64("cells").alias("digest")
        )
    )
    if vectors.isEmpty():
        return vectors.select("row", F.lit(0).alias("cluster"))

    # Deduplicate vectors and weight them by count, so that no two initial centroids are the same.
    unique_vectors = vectors.groupBy("digest").agg(
        F.first("features").alias("features"), F.count("*").alias("copies")
    )
    # The default init favours distant points, which in text are outliers that stay singletons.
    kmeans = KMeans(
        k=k, seed=seed, initMode="random", maxIter=ROUGH_ITERATIONS, weightCol="copies"
    )
    predictions = kmeans.fit(_with_shared_shuffle(unique_vectors)).transform(vectors)
    return materialize(predictions.selectExpr("row", "prediction AS cluster"))


def _with_shared_shuffle(df: DataFrame) -> DataFrame:
    """Rebuild ``df`` on a single RDD, so that the queries of a model fit reuse its shuffle."""
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _compute_centroid_distances(
    matrix: TiledMatrix, assignments: DataFrame, k: int, checkpoint: IterationCheckpoint
) -> DataFrame:
    """Return ``(row, distances)``: the squared distance from each unit vector to each centroid."""
    clusters = range(k)
    membership = [(F.col("cluster") == cluster).cast("double") for cluster in clusters]
    indicators = assignments.select("row", F.array(membership).alias("vector"))
    cluster_sums = checkpoint.store(matrix.times(indicators, k, routed=True))
    components = [F.col("vector")[cluster] for cluster in clusters]
    sq_norms = cluster_sums.agg(
        *[F.sum(component * component) for component in components]
    ).first()
    sizes = assignments.agg(*map(F.sum, membership)).first()

    dot_products = matrix.times(cluster_sums, k)
    distances = [
        1 + sq_norm / size**2 - 2 / size * dot_product if size else F.lit(math.inf)
        for dot_product, sq_norm, size in zip(components, sq_norms, sizes)
    ]
    return dot_products.select("row", F.array(*distances).alias("distances"))
