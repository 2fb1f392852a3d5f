"""Models that predict a document's genre, year and author from its word counts.

A quarter of the files, selected by a hash of the file name, is held out of training, so that every
result can also be used to evaluate the model's accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.operators.joins import skew_join, scalar_aggregate
from wordmill.operators.ranking import descending_score_order, top_per_group
from wordmill.operators.similarity import (
    inner_products,
    find_most_similar,
    normalize_vectors,
)
from wordmill.operators.tasks import repartition_by_keys
from wordmill.storage.scratch import materialize


def is_held_out(file_name: Column) -> Column:
    """Return whether a file is in the holdout set: the MD5 of its name starts with 0 to 3."""
    return F.md5(file_name) < "4"


def _build_labelled_files(
    document_counts: DataFrame,
    catalogue: DataFrame,
    target: str,
    group_col: str | None = None,
) -> DataFrame:
    """Return each file that has words, with its vector ``norm`` and training ``label``.

    The label is null for held-out files. Candidate labels are scoped to a ``group``: the catalogue
    column ``group_col``, or the whole corpus by default.
    """
    norm = F.sqrt(F.sum(F.pow("cnt", 2))).alias("norm")
    files = (
        document_counts.groupBy("file_name")
        .agg(norm)
        .join(catalogue, "file_name", "left")
    )
    held_out = is_held_out(F.col("file_name"))
    return materialize(
        files.select(
            "file_name",
            "norm",
            target,
            held_out.alias("held_out"),
            F.when(~held_out, F.col(target)).alias("label"),
            (F.col(group_col) if group_col else F.lit("")).alias("group"),
        )
    )


def _build_file_vectors(document_counts: DataFrame, files: DataFrame) -> DataFrame:
    """Divide counts by ``sqrt(norm)``, so that long documents weigh more but do not dominate."""
    file_metadata = files.select("file_name", "group", "label", "norm")
    return skew_join(
        document_counts, file_metadata, "file_name", reread=True
    ).selectExpr(
        "group",
        "file_name AS item",
        "word AS feature",
        "cnt / sqrt(norm) AS weight",
        "label",
    )


def _build_label_profiles(vectors: DataFrame) -> DataFrame:
    """Sum the training files' vectors for each label."""
    training = vectors.dropna(subset="label").withColumn("item", F.col("label"))
    keys = ["group", "item", "feature"]
    return materialize(
        repartition_by_keys(training, *keys)
        .groupBy(*keys)
        .agg(F.sum("weight").alias("weight"))
    )


def _predict_labels(files: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``predicted``. A file sharing no word with any profile gets its group's majority label."""
    label_counts = files.dropna(subset="label").groupBy("group", "label").count()
    majority_labels = top_per_group(
        label_counts, ["group"], [F.desc("count"), F.asc("label")], k=1
    )
    fallback = majority_labels.select("group", F.col("label").alias("fallback"))
    best_matches = matches.select(F.col("item").alias("file_name"), "match")
    return (
        skew_join(files, fallback, "group", "left")
        .join(best_matches, "file_name", "left")
        .withColumn("predicted", F.coalesce("match", "fallback"))
    )


def classify_genres(document_counts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Predict each file's genre as the one whose word profile has the highest cosine similarity."""
    files = _build_labelled_files(document_counts, catalogue, "genre")
    vectors = _build_file_vectors(document_counts, files)
    similarities = inner_products(
        vectors, normalize_vectors(_build_label_profiles(vectors), "item")
    )
    matches = top_per_group(
        similarities, ["item"], descending_score_order("cosine", "match"), k=1
    )
    return _predict_labels(files, matches).select(
        "file_name", "held_out", "genre", F.col("predicted").alias("predicted_genre")
    )


def attribute_authors(token_counts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Attribute each unlabelled or held-out file to the most similar author on its shelf.

    Pass unfiltered token counts: the function words that reports discard are the best style signal.
    """
    files = _build_labelled_files(token_counts, catalogue, "author", "shelf").dropna(
        subset="group"
    )
    vectors = _build_file_vectors(token_counts, files)
    is_unlabelled = F.col("label").isNull()
    matches = find_most_similar(
        vectors.filter(is_unlabelled).drop("label"), 1, _build_label_profiles(vectors)
    )
    predictions = _predict_labels(files, matches).filter(is_unlabelled)
    return predictions.selectExpr(
        "file_name",
        "group AS shelf",
        "held_out",
        "author",
        "predicted AS predicted_author",
    )


def estimate_years(
    document_counts: DataFrame, catalogue: DataFrame, shrinkage: float = 10.0
) -> DataFrame:
    """Estimate each file's year from the mean years of its words.

    Each word's mean is shrunk towards the global mean with a pseudo-count of ``shrinkage`` files.
    Averaging biases all files towards the mean, which a linear regression corrects. It is fitted on
    leave-one-out scores, as a training file's rare words would otherwise leak its year.
    """
    files = _build_labelled_files(document_counts, catalogue, "year_written")
    offset = F.col("label") - scalar_aggregate(files, F.avg("label"))
    year_offsets = files.select("file_name", offset.alias("offset"))
    file_words = skew_join(
        document_counts.drop("cnt"), year_offsets, "file_name", reread=True
    )
    word_stats = materialize(
        file_words.dropna(subset="offset")
        .groupBy("word")
        .agg(F.sum("offset").alias("offsets"), F.count("*").alias("works"))
    )

    def compute_score(offset_sum: Column, n_files: Column) -> Column:
        weight = 1 / (n_files + shrinkage)
        return F.coalesce(
            F.try_divide(F.sum(offset_sum * weight), F.sum(n_files * weight)),
            F.lit(0.0),
        )

    features = skew_join(file_words, word_stats, "word", "left")
    scores = features.groupBy("file_name").agg(
        compute_score(F.col("offsets"), F.col("works")).alias("score"),
        F.round(
            compute_score(F.col("offsets") - F.col("offset"), F.col("works") - 1), 6
        ).alias("blind"),
    )
    scored = materialize(files.join(scores, "file_name"))
    regression = scalar_aggregate(
        scored.dropna(subset="label"),
        F.struct(
            F.greatest(F.regr_slope("label", "blind"), F.lit(0.0)).alias("slope"),
            F.avg("blind").alias("mean_score"),
            F.avg("label").alias("mean_year"),
            F.min("label").alias("earliest"),
            F.max("label").alias("latest"),
        ),
    )
    year = regression.mean_year + regression.slope * (
        F.col("score") - regression.mean_score
    )
    year = F.round(F.least(F.greatest(year, regression.earliest), regression.latest), 2)
    return scored.select(
        "file_name", "held_out", "year_written", year.alias("predicted_year")
    )
