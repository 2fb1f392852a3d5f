"""Labels that identify each document's report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.functions.formats import doc_label
from wordmill.operators.joins import skew_join
from wordmill.storage.scratch import materialize


def label_files(files: DataFrame) -> DataFrame:
    """Add ``label``, ``n_sharing`` and ``usable`` to a table with one row per ``file_name``.

    Different names can map to the same label (``a-b.txt`` and ``ab.txt``). Colliding and empty
    labels are not usable, because documents must never be merged by label.
    """
    labelled = materialize(files.withColumn("label", doc_label(F.col("file_name"))))
    label_counts = labelled.groupBy("label").agg(F.count("*").alias("n_sharing"))
    is_usable = (F.col("label") != "") & (F.col("n_sharing") == 1)
    return skew_join(labelled, label_counts, "label").withColumn("usable", is_usable)


def label_error() -> Column:
    """Return the error message for an unusable ``label``."""
    return (
        F.when(F.col("label") == "", "empty label")
        .otherwise("shared label")
        .alias("error")
    )


def document_labels(lines: DataFrame) -> DataFrame:
    """Return each file's label and line count, to detect collisions before writing any report."""
    files = lines.groupBy("file_name").agg(F.count("*").alias("n_lines"))
    return label_files(files).select(
        "file_name", "label", "n_sharing", "usable", "n_lines"
    )
