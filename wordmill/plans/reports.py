"""Main jobs for corpus-level and per-document word frequency reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.formats import STYLE_PADDING, doc_label, report_line
from wordmill.operators.catalogue import with_shelf
from wordmill.operators.counts import count_words, merge_counts, token_total
from wordmill.operators.joins import skew_join
from wordmill.operators.labels import label_error, label_files
from wordmill.operators.ranking import (
    REPORT_LENGTH,
    cap_total_rows,
    rank_terms,
    top_terms_by,
)
from wordmill.sinks.reports import (
    CODECS,
    read_reports_by,
    report_file,
    write_report,
    write_reports_by,
)
from wordmill.sinks.tables import write_table
from wordmill.sources.rules import read_tokenizer
from wordmill.sources.text_files import read_documents
from wordmill.storage.scratch import materialize
from wordmill.tokenizer import Tokenizer

log = logging.getLogger(__name__)

CORPUS_REPORT_FILE = "corpus_report.txt"
DOCUMENT_REPORTS = "document_reports"


@dataclass(frozen=True)
class ReportOptions:
    """Report size and formatting options.

    ``k`` is the length of each ranking, and ``max_rows`` caps the total across all documents.
    ``style`` is ``spaced`` or ``compact``. ``compression`` is ``gzip``, ``bzip2`` or ``deflate``.
    """

    k: int = REPORT_LENGTH
    max_rows: int | None = None
    style: str = "spaced"
    separator: str = ","
    compression: str | None = None

    def __post_init__(self) -> None:
        if self.style not in STYLE_PADDING:
            raise ValueError(f"unknown report style: {self.style!r}")
        if self.compression not in CODECS:
            raise ValueError(f"unknown compression: {self.compression!r}")
        if self.k < 1 or (self.max_rows is not None and self.max_rows < 1):
            raise ValueError("k and max_rows must be at least 1")

    def rank(self, counts: DataFrame, *keys: str) -> DataFrame:
        """Rank the top ``k`` words of the corpus, or of each group if ``keys`` are given."""
        if not keys:
            return rank_terms(counts, self.k)
        ranked = top_terms_by(counts, *keys, k=self.k)
        return cap_total_rows(ranked, self.max_rows, *keys) if self.max_rows else ranked

    def report(self, counts: DataFrame, *keys: str) -> DataFrame:
        """Return the result of :meth:`rank` with a formatted ``report_line`` column."""
        line = report_line(self.style, self.separator)
        return self.rank(counts, *keys).withColumn("report_line", line)


@dataclass(frozen=True)
class CountResult:
    """The persisted output rows and total token count of a completed job."""

    rows: DataFrame
    words_counted: int


def finish_job(df: DataFrame, total_df: DataFrame, out: str) -> CountResult:
    """Log and return a job's result. Each ``total_df`` row must hold the run's ``input_words``."""
    row = total_df.select("input_words").first()
    result = CountResult(df, row.input_words if row else 0)
    log.info("counted %d words; results are in %s", result.words_counted, out)
    return result


def _with_total(ranking: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``input_words``, reusing the ranking's shuffle. Accumulators overcount on retries."""
    return ranking.withColumn("input_words", token_total(counts).scalar())


def corpus_report(
    lines: DataFrame,
    out: str,
    tokenizer: Tokenizer = Tokenizer(),
    options: ReportOptions = ReportOptions(),
) -> CountResult:
    """Write the most frequent words of all ``lines`` to ``<out>/corpus_report.txt``.

    The table ``<out>/corpus_ranking`` has the same rows, and the run's total as ``input_words``.
    """
    counts = count_words(lines, tokenizer)
    ranking = write_table(
        _with_total(options.report(counts), counts), f"{out}/corpus_ranking"
    )
    write_report(ranking, f"{out}/{CORPUS_REPORT_FILE}", options.compression)
    return finish_job(ranking.drop("input_words"), ranking, out)


def document_report(
    lines: DataFrame,
    out: str,
    tokenizer: Tokenizer = Tokenizer(),
    options: ReportOptions = ReportOptions(),
) -> CountResult:
    """Write each document's most frequent words to a single table at ``out``.

    Use this when there are too many documents for one report file each. The written rows also
    include the run's token total as ``input_words``.
    """
    counts = count_words(lines, tokenizer, "file_name")
    rankings = write_table(
        _with_total(options.report(counts, "file_name"), counts), out
    )
    return finish_job(rankings.drop("input_words"), rankings, out)


def write_labelled_reports(
    rankings: DataFrame, out: str, compression: str | None
) -> DataFrame:
    """Write materialized per-document rankings to ``<out>/document_reports/<label>.txt``.

    ``<out>/report_files`` maps documents to files, since a label may be too long for a file name.
    Documents with an empty or duplicate label are skipped and recorded in ``<out>/label_errors``.
    Returns the rankings with ``label`` and ``written`` columns.
    """
    labels = label_files(rankings.filter(F.col("rank") == 1).select("file_name"))
    file_col = F.when(F.col("usable"), report_file(F.col("label"), compression)).alias(
        "report_file"
    )
    manifest = write_table(
        labels.select("file_name", "label", file_col), f"{out}/report_files"
    )
    invalid = manifest.filter("report_file IS NULL").select(
        "file_name", "label", label_error()
    )
    errors = write_table(invalid, f"{out}/label_errors")

    labelled = skew_join(rankings, errors.drop("label"), "file_name", "left").select(
        *rankings.columns,
        doc_label(F.col("file_name")).alias("label"),
        F.col("error").isNull().alias("written"),
    )
    write_reports_by(
        labelled.filter("written"), "label", f"{out}/{DOCUMENT_REPORTS}", compression
    )
    return labelled


def union_rankings(
    corpus_ranking: DataFrame, document_rankings: DataFrame
) -> DataFrame:
    """Union the corpus and document rankings, adding a ``scope`` column to distinguish them."""
    corpus = corpus_ranking.select(
        F.lit("corpus").alias("scope"), F.lit("").alias("file_name"), "*"
    )
    return corpus.unionByName(document_rankings.withColumn("scope", F.lit("document")))


def full_report(
    spark: SparkSession,
    inputs: str | Sequence[str],
    out: str,
    pattern_files: Sequence[str] = (),
    stop_word_files: Sequence[str] = (),
    options: ReportOptions = ReportOptions(),
    unpack: bool = False,
    **tokenizer_settings,
) -> CountResult:
    """Read files, folders or globs and write corpus and document reports and counts under ``out``.

    Documents are identified by base name, regardless of subfolder. The text is tokenized only once,
    since corpus counts are aggregated from the stored document counts. Set ``unpack`` to decompress
    gzip, bzip2 and zip files.
    """
    tokenizer = read_tokenizer(
        spark, pattern_files, stop_word_files, **tokenizer_settings
    )
    counts = count_words(read_documents(spark, inputs, unpack), tokenizer, "file_name")
    document_counts = write_table(counts, f"{out}/document_counts")
    corpus_counts = write_table(merge_counts(document_counts), f"{out}/corpus_counts")

    corpus_ranking = options.report(corpus_counts)
    write_report(corpus_ranking, f"{out}/{CORPUS_REPORT_FILE}", options.compression)
    document_rankings = write_table(
        options.report(document_counts, "file_name"), f"{out}/document_rankings"
    )
    write_labelled_reports(document_rankings, out, options.compression)
    return finish_job(
        union_rankings(corpus_ranking, document_rankings),
        token_total(corpus_counts),
        out,
    )


def write_shelf_reports(
    lines: DataFrame,
    catalogue: DataFrame,
    out: str,
    tokenizer: Tokenizer = Tokenizer(),
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Write one corpus report per shelf and read them back as ``(shelf, rank, report_line)``."""
    counts = count_words(with_shelf(lines, catalogue), tokenizer, "shelf")
    rankings = materialize(options.report(counts, "shelf"))
    write_reports_by(rankings, "shelf", out, options.compression)
    return read_reports_by(
        rankings.filter("rank = 1").select("shelf"), out, options.compression
    )


def text_column_report(
    df: DataFrame,
    text_col: str,
    key_col: str,
    tokenizer: Tokenizer = Tokenizer(),
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Rank the words in ``text_col`` of any DataFrame, both overall and grouped by ``key_col``.

    ``scope`` is ``corpus`` or the name of the key column. Null keys form their own group.
    """
    lines = tokenizer.as_lines(df.select(key_col, F.col(text_col).alias("text")))
    counts = count_words(lines, tokenizer, key_col)
    by_key = options.rank(counts, key_col).select(F.lit(key_col).alias("scope"), "*")
    corpus = options.rank(merge_counts(counts)).withColumn("scope", F.lit("corpus"))
    return by_key.unionByName(corpus, allowMissingColumns=True)
