"""Table writers. Writing to an existing path fails, so earlier results are never overwritten."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.storage.files import escape_glob


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet and return the stored table, with the same columns and types."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
    return stored_df.select(*rows.columns) if partition_by else stored_df


def write_counts_tsv(
    counts: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write one unquoted ``word<tab>count`` line per word, sorted by word within each file."""
    lines = counts.sortWithinPartitions("word").select(F.concat_ws("\t", "word", "cnt"))
    lines.write.text(path, compression=compression, lineSep="\n")
