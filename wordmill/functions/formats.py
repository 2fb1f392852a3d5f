"""Column expressions for file names, labels and report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Padding after the colon and the separator for each report line style.
STYLE_PADDING = {"spaced": " ", "compact": ""}


def report_line(style: str = "spaced", separator: str = ",") -> Column:
    """Render ``rank``, ``word`` and ``cnt`` as ``1: word, 9`` (spaced) or ``1:word,9``."""
    pad = STYLE_PADDING[style]
    rank = F.col("rank").cast("string")
    count = F.col("cnt").cast("string")
    return F.concat(rank, F.lit(":" + pad), "word", F.lit(separator + pad), count)


def doc_label(file_name: Column) -> Column:
    """The name without extension and hyphens: ``play-one-1.txt`` becomes ``playone1``."""
    return F.translate(F.regexp_replace(file_name, r"\.[^.]*\z", ""), "-", "")


def base_name(path: Column) -> Column:
    """Return the path component after the last slash."""
    return F.substring_index(path, "/", -1)


def is_hidden(file_name: Column) -> Column:
    """Check whether the name indicates a temporary or metadata file."""
    return file_name.startswith("_") | file_name.startswith(".")
