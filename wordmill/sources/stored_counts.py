"""Parsing and validation of word counts written by previous runs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.storage.files import escape_glob

# A word without tabs, a tab delimiter, and a positive count of up to ten digits.
COUNT_LINE_PATTERN = r"\A[^\t]+\t(?!0+\z)[0-9]{1,10}\z"


class ValidationResult(NamedTuple):
    """The result of a validation: every input row is either accepted or rejected."""

    accepted: DataFrame
    rejected: DataFrame


def validate_rows(df: DataFrame, is_valid: Column) -> ValidationResult:
    """Split rows by a predicate, rejecting those for which it is false or null."""
    return ValidationResult(df.filter(is_valid), df.filter(~is_valid.eqNullSafe(True)))


def _parse_count_line(line_col: str) -> list[Column]:
    return [
        F.substring_index(line_col, "\t", 1).alias("word"),
        F.substring_index(line_col, "\t", -1).try_cast("long").alias("cnt"),
    ]


def read_counts_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(word, cnt)`` from the output of :func:`wordmill.sinks.tables.write_counts_tsv`."""
    return spark.read.text(escape_glob(path), lineSep="\n").select(
        *_parse_count_line("value")
    )


def _classify_count_line(raw_line: Column) -> Column:
    return (
        F.when(raw_line.rlike(COUNT_LINE_PATTERN), "valid")
        .when(raw_line.isNull() | (raw_line == ""), "empty")
        .when(F.regexp_count(raw_line, F.lit("\t")) != 1, "not two fields")
        .when(raw_line.startswith("\t"), "no word")
        .otherwise("bad count")
    )


def audit_count_lines(count_lines: DataFrame) -> DataFrame:
    """Return ``(run_id, verdict, n_lines, n_copies, first_line_no)`` to identify faulty runs."""
    grouped = count_lines.groupBy(
        "run_id", _classify_count_line(F.col("raw_line")).alias("verdict")
    )
    return grouped.agg(
        F.count_distinct("line_no").alias("n_lines"),
        (F.count("*") - F.count_distinct("line_no")).alias("n_copies"),
        F.min("line_no").alias("first_line_no"),
    )


def check_count_lines(count_lines: DataFrame) -> ValidationResult:
    """Validate, deduplicate and parse ``(run_id, line_no, raw_line)`` into ``(run_id, word, cnt)``.

    Words are kept verbatim, without trimming, unquoting or case folding.
    """
    accepted_df, rejected_df = validate_rows(
        count_lines, F.col("raw_line").rlike(COUNT_LINE_PATTERN)
    )
    counts_df = accepted_df.distinct().select("run_id", *_parse_count_line("raw_line"))
    return ValidationResult(counts_df, rejected_df.distinct())


def parse_count_files(lines_df: DataFrame) -> ValidationResult:
    """Validate and parse the ``text`` of count files into ``(word, cnt)``, keeping duplicates."""
    accepted_df, rejected_df = validate_rows(
        lines_df, F.col("text").rlike(COUNT_LINE_PATTERN)
    )
    return ValidationResult(accepted_df.select(*_parse_count_line("text")), rejected_df)


def check_subtotals(subtotals: DataFrame) -> ValidationResult:
    """Validate ``(run_id, file_name, word, cnt)`` rows, keeping duplicates.

    ``file_name`` and ``word`` must be non-null, and ``cnt`` must be positive.
    """
    is_complete = F.col("file_name").isNotNull() & F.col("word").isNotNull()
    return validate_rows(subtotals, is_complete & (F.col("cnt") > 0))
