"""Reader for a library: a folder of Parquet tables for the corpus, catalogue, rules and so on."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators.counts import count_words, materialize_document_counts
from wordmill.operators.joins import repartition_if_small
from wordmill.session import get_min_split_bytes
from wordmill.sources.rules import (
    PATTERN,
    STOP_WORD,
    collect_ordered_rules,
    tokenizer_from_rules,
)
from wordmill.sources.streams import create_file_stream_reader
from wordmill.storage.files import escape_glob
from wordmill.tokenizer import Tokenizer

log = logging.getLogger(__name__)

SCHEMAS = {
    "corpus_lines": "file_name string, line_no long, text string",
    "corpus_files": "file_name string, shelf string, author string, genre string, year_written int",
    "inbox_files": "file_path string, modified_at timestamp, file_bytes binary",
    "file_changes": (
        "change_id long, file_name string, changed_at timestamp, change_kind string, text string"
    ),
    "line_feed": (
        "event_id long, file_name string, written_at timestamp, arrived_at timestamp, text string"
    ),
    "count_lines": "run_id long, line_no long, raw_line string",
    "archive_counts": "run_id long, file_name string, word string, cnt long",
    "skip_patterns": "rule_file string, line_no long, regex string",
    "stop_words": "rule_file string, line_no long, word string",
    "watch_terms": "list_id long, term string",
    "documents": "doc_id long, text string, source string",
}

# Typical Parquet row group size. A row group cannot be split across tasks.
ROW_GROUP_BYTES = 128 << 20


@dataclass(frozen=True)
class Library:
    """Reader for the tables at ``<folder>/<name>.parquet``, each a file or a folder of files."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        path = escape_glob(f"{self.folder}/{name}.parquet")
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def stream(self, name: str, **rate_limits) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        reader = create_file_stream_reader(self.spark, **rate_limits).schema(
            SCHEMAS[name]
        )
        # A streaming source must be a folder or a glob; using a glob also supports a single file.
        return reader.parquet(f"{escape_glob(self.folder)}/{{{name}.parquet}}")

    def lines(self) -> DataFrame:
        """Read the corpus lines, partitioned for tokenising on all cores."""
        keys = ["file_name", F.shiftright("line_no", 10)]
        return repartition_if_small(
            self.table("corpus_lines"), keys, get_min_split_bytes(self.spark)
        )

    def documents(self) -> DataFrame:
        """Read one full-text row per document, partitioned for tokenising on all cores."""
        return repartition_if_small(
            self.table("documents"), ["doc_id"], ROW_GROUP_BYTES
        )

    def catalogue(self) -> DataFrame:
        """Return one row per file, with its shelf, author, genre and year."""
        return self.table("corpus_files")

    def rule_lines(
        self, patterns: Sequence[str] = (), stop_words: Sequence[str] = ()
    ) -> DataFrame:
        """Return the lines of the named rule files in the same format as ``read_rule_lines``."""
        stop_word_lines = self._rule_lines("stop_words", "word", STOP_WORD, stop_words)
        if not patterns:
            return stop_word_lines
        return self._rule_lines("skip_patterns", "regex", PATTERN, patterns).union(
            stop_word_lines
        )

    def _rule_lines(
        self, table: str, column: str, kind: str, files: Sequence[str]
    ) -> DataFrame:
        file_no = F.array_position(F.lit(list(files)), F.col("rule_file")).cast("int")
        lines = self.table(table).select(
            F.lit(kind).alias("kind"),
            file_no.alias("file_no"),
            "rule_file",
            "line_no",
            F.col(column).alias("rule"),
        )
        return lines.filter(F.col("file_no") > 0)

    def rules(
        self, patterns: Sequence[str] = (), stop_words: Sequence[str] = ()
    ) -> list[str]:
        """Return the distinct rules from the named files, in the order they are applied.

        Logs a warning for each file with no rules, as it may be empty or its name misspelt.
        """
        rules = collect_ordered_rules(self.rule_lines(patterns, stop_words))
        for name in sorted({*patterns, *stop_words} - {row.rule_file for row in rules}):
            log.warning("%s holds no rules for the rule file %r", self.folder, name)
        return [row.rule for row in rules]

    def tokenizer(self) -> Tokenizer:
        """Build the standard tokenizer with the library's ``standard`` stop list."""
        return Tokenizer.standard(self.rules(stop_words=["standard"]))

    def report_tokenizer(self, **settings) -> Tokenizer:
        """Build the published reports' tokenizer: ``marks`` regexes and ``standard`` stop words."""
        return tokenizer_from_rules(
            self.rule_lines(["marks"], ["standard"]), **settings
        )

    def word_counts(self, *keys: str) -> DataFrame:
        """Return ``(keys..., word, cnt)`` for the corpus, using the standard tokenizer."""
        return count_words(self.lines(), self.tokenizer(), *keys)

    def document_counts(self) -> DataFrame:
        """Materialize ``(file_name, word, cnt)`` for reuse, using the standard tokenizer."""
        return materialize_document_counts(self.lines(), self.tokenizer())
