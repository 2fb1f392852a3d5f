"""Enrich text with catalogue attributes.

Attributes are joined before lines are tokenised, so words are counted directly per attribute and no
per-file counts need to be shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.periods import floor_to
from wordmill.operators.joins import skew_join

UNSHELVED = "unshelved"


def with_catalogue_attribute(
    df: DataFrame, catalogue: DataFrame, attribute: str
) -> DataFrame:
    """Add ``attribute``, keeping only the files that have a value for it in the catalogue."""
    return skew_join(df, catalogue.select("file_name", attribute).dropna(), "file_name")


def with_decade(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the ``decade`` of ``year_written``, dropping files without a year."""
    decades = catalogue.withColumn("decade", floor_to(F.col("year_written"), 10))
    return with_catalogue_attribute(df, decades, "decade")


def with_shelf(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the ``shelf``, defaulting to ``unshelved`` for files without one."""
    joined = skew_join(df, catalogue.select("file_name", "shelf"), "file_name", "left")
    return joined.withColumn("shelf", F.coalesce("shelf", F.lit(UNSHELVED)))
