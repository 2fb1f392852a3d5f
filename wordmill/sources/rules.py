"""Readers for rule files: Java regexes or stop words, one per line, used verbatim."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.functions.text import (
    DIGIT_RUN,
    PUNCTUATION_MARK,
    decode_file,
    split_lines,
)
from wordmill.storage.files import SharedPath, escape_glob
from wordmill.tokenizer import Tokenizer

PATTERN = "pattern"
STOP_WORD = "stop_word"
RULE_LINES_SCHEMA = (
    "kind string, file_no int, rule_file string, line_no long, rule string"
)

# Rules are inlined as literals in the query plan. Store longer stop word lists in a table and
# apply them with the join in `operators.counts.remove_stop_words`.
MAX_RULE_LINES = 100_000


def read_rule_lines(
    spark: SparkSession,
    pattern_files: Sequence[str] = (),
    stop_word_files: Sequence[str] = (),
) -> DataFrame:
    """Read each line as ``(kind, file_no, rule_file, line_no, rule)``; raise on a missing file."""
    rule_files = [(PATTERN, path) for path in pattern_files]
    rule_files += [(STOP_WORD, path) for path in stop_word_files]
    dfs = [
        _read_rule_file(spark, str(path), kind, file_no)
        for file_no, (kind, path) in enumerate(dict.fromkeys(rule_files), start=1)
    ]
    return (
        reduce(DataFrame.union, dfs)
        if dfs
        else spark.createDataFrame([], RULE_LINES_SCHEMA)
    )


def _read_rule_file(
    spark: SparkSession, path: str, kind: str, file_no: int
) -> DataFrame:
    file_name = posixpath.basename(path)
    if not SharedPath(spark, path).is_file():
        raise FileNotFoundError(f"no such rule file: {path}")
    if file_name.startswith(("_", ".")):
        raise ValueError(f"Spark would skip the hidden rule file {path}")
    lines_df = spark.read.text(escape_glob(path), wholetext=True).select(
        F.posexplode(split_lines(decode_file(F.col("value")))).alias("index", "rule")
    )
    return lines_df.select(
        F.lit(kind).alias("kind"),
        F.lit(file_no).alias("file_no"),
        F.lit(file_name).alias("rule_file"),
        (F.col("index") + 1).cast("long").alias("line_no"),
        "rule",
    )


def _is_valid_rule() -> Column:
    """Validate each regex by compiling it in the JVM, since Python's regex dialect differs."""
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col("rule")
    )
    return (F.col("kind") != PATTERN) | compiled.isNotNull()


def build_rule_table(rule_lines_df: DataFrame) -> DataFrame:
    """Deduplicate rules per file, number them by first occurrence and flag invalid regexes."""
    file_cols = ["kind", "file_no", "rule_file"]
    grouped = rule_lines_df.filter(F.col("rule") != "").groupBy(*file_cols, "rule")
    rules_df = grouped.agg(
        F.min("line_no").alias("line_no"), F.count("*").alias("times_listed")
    )
    rule_no = (
        F.row_number()
        .over(Window.partitionBy(*file_cols).orderBy("line_no"))
        .cast("long")
    )
    return rules_df.withColumns({"rule_no": rule_no, "valid": _is_valid_rule()}).select(
        "kind", "rule_file", "rule_no", "rule", "times_listed", "valid"
    )


def collect_ordered_rules(rule_lines_df: DataFrame) -> list[Row]:
    """Collect each file's distinct rules in the order they apply; raise on an invalid regex."""
    rules_df = rule_lines_df.filter(F.col("rule") != "").withColumn(
        "valid", _is_valid_rule()
    )
    rows = (
        rules_df.orderBy("kind", "file_no", "line_no")
        .limit(MAX_RULE_LINES + 1)
        .collect()
    )
    if len(rows) > MAX_RULE_LINES:
        raise ValueError(
            f"more than {MAX_RULE_LINES} rules; keep so long a stop list in a table"
        )
    distinct_rules = {}
    for row in rows:
        if not row.valid:
            raise ValueError(
                f"invalid regex in {row.rule_file}, line {row.line_no}: {row.rule}"
            )
        distinct_rules.setdefault((row.kind, row.file_no, row.rule), row)
    return list(distinct_rules.values())


def tokenizer_from_rules(rule_lines_df: DataFrame, **settings) -> Tokenizer:
    """Build a tokenizer that applies the regexes in order, then the combined stop word list."""
    rules = collect_ordered_rules(rule_lines_df)
    return Tokenizer(
        patterns=tuple(row.rule for row in rules if row.kind == PATTERN),
        stop_words=tuple(row.rule for row in rules if row.kind == STOP_WORD),
        **settings,
    )


def read_tokenizer(
    spark: SparkSession,
    pattern_files: Sequence[str] = (),
    stop_word_files: Sequence[str] = (),
    strip_marks: bool = False,
    language: str | None = None,
    **settings,
) -> Tokenizer:
    """Build a tokenizer from zero or more rule files, passing ``settings`` to :class:`Tokenizer`.

    Two presets can extend the rules: ``strip_marks`` replaces ASCII punctuation and digits with
    spaces, and a ``language`` such as ``english`` adds Spark's default stop words for it.
    """
    rule_lines_df = read_rule_lines(spark, pattern_files, stop_word_files)
    tokenizer = tokenizer_from_rules(rule_lines_df, **settings)
    preset_patterns = (PUNCTUATION_MARK, DIGIT_RUN) if strip_marks else ()
    default_stop_words = (
        StopWordsRemover.loadDefaultStopWords(language) if language else ()
    )
    return replace(
        tokenizer,
        patterns=(*tokenizer.patterns, *preset_patterns),
        stop_words=(*tokenizer.stop_words, *default_stop_words),
    )
