"""Top-100 word reports with different options, and pre-run validation checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill.operators import labels
from wordmill.plans import ingest, reports, resumable
from wordmill.plans.reports import ReportOptions
from wordmill.queries import sql
from wordmill.sources.library import Library
from wordmill.storage.scratch import scratch_path
from wordmill.tokenizer import Tokenizer

# The most common English function words of three or more letters.
BASIC_ENGLISH_STOP_WORDS = (
    "the and that with for was from this have not but are".split()
)


def case_sensitive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the case-sensitive corpus top 100, counting names and capitalised forms separately."""
    library = Library(spark, folder)
    tokenizer = library.report_tokenizer(case_sensitive=True)
    return reports.corpus_report(
        library.lines(), scratch_path(spark, "report"), tokenizer
    ).rows


CASE_SENSITIVE_REPORT_SQL = sql.report(
    sql.counts(of=sql.words_after_rules(text="text"))
)


def no_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the corpus top 100 without cleaning rules, as a baseline before a stop list exists."""
    return reports.corpus_report(
        Library(spark, folder).lines(), scratch_path(spark, "report")
    ).rows


NO_RULES_REPORT_SQL = rf"""
WITH pieces AS (
    SELECT unnest(regexp_extract_all(lower(text), '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
{sql.report(sql.counts(of="pieces WHERE length(word) >= 3"))}"""


def text_column_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the words in the ``documents`` table, overall and per ``source``."""
    tokenizer = Tokenizer.standard(BASIC_ENGLISH_STOP_WORDS)
    documents = Library(spark, folder).documents()
    return reports.text_column_report(documents, "text", "source", tokenizer)


TEXT_COLUMN_REPORT_SQL = f"""
WITH scoped AS (
    SELECT unnest(['corpus', 'source']) AS scope, unnest([NULL, source]) AS source, word
    FROM {sql.tokens("documents")}
    WHERE length(word) >= 3 AND NOT list_contains({BASIC_ENGLISH_STOP_WORDS}, word))
SELECT * FROM {sql.top_k(sql.counts("scope", "source", of="scoped"), "scope", "source")}"""


def resume_report_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Build corpus and document rankings by resuming a run stopped after writing its counts."""
    library = Library(spark, folder)
    output_dir = scratch_path(spark, "stages")
    lines = library.lines()
    tokenizer = library.report_tokenizer()
    resumable.run_stages(lines, output_dir, tokenizer, stop_after="corpus_counts")
    return resumable.run_resumable_report(lines, output_dir, tokenizer)


RESUME_REPORT_AFTER_STOP_SQL = (
    f"SELECT * FROM {sql.scoped_rankings(sql.words_after_rules())}"
)


def compressed_shelf_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write one compact, semicolon-separated gzip report per shelf and return the lines."""
    library = Library(spark, folder)
    output_dir = scratch_path(spark, "reports")
    options = ReportOptions(style="compact", separator=";", compression="gzip")
    tokenizer = library.tokenizer()
    return reports.write_shelf_reports(
        library.lines(), library.catalogue(), output_dir, tokenizer, options
    )


COMPRESSED_SHELF_REPORTS_SQL = f"""
WITH shelved AS (SELECT coalesce(shelf, 'unshelved') AS shelf, text FROM {sql.CATALOGUED_LINES})
SELECT shelf, rank, rank || ':' || word || ';' || cnt AS report_line
FROM {sql.top_k(sql.counts("shelf", of=sql.words("shelved")), "shelf")}"""


def capped_document_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's top 100 words, limited to the 4,000 highest-count rows overall."""
    counts = Library(spark, folder).word_counts("file_name")
    return ReportOptions(max_rows=4_000).rank(counts, "file_name")


CAPPED_DOCUMENT_RANKING_SQL = f"""
SELECT * FROM {sql.top_k(sql.counts("file_name"), "file_name")}
ORDER BY cnt DESC, word, file_name LIMIT 4000"""


def document_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's report label and flag label collisions."""
    return labels.document_labels(Library(spark, folder).table("corpus_lines"))


DOCUMENT_LABELS_SQL = f"""
WITH files AS (
    SELECT file_name, {sql.LABEL} AS label, count(*) AS n_lines FROM corpus_lines GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY label) AS n_sharing, label <> '' AND n_sharing = 1 AS usable
FROM files"""


def audit_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Flag hidden, unreadable, empty or badly encoded inbox files and duplicate paths or names."""
    return ingest.audit_listing(Library(spark, folder).table("inbox_files"))


AUDIT_TEXT_FOLDER_SQL = r"""
WITH paths AS (
    SELECT file_path, file_bytes, string_split(file_path, '/')[-1] AS file_name,
           regexp_replace(hex(file_bytes), '..', '\0 ', 'g') AS codes, count(*) AS times_listed
    FROM inbox_files GROUP BY ALL),
ends AS (
    SELECT *, contains(codes, '0D 0A') AS crlf,
           contains(replace(codes, '0D 0A', '-'), '0D') AS cr,
           contains(replace(codes, '0D 0A', '-'), '0A') AS lf
    FROM paths)
SELECT file_path, times_listed,
       CASE WHEN file_name[1] IN ('_', '.') THEN 'hidden'
            WHEN file_bytes IS NULL THEN 'unreadable'
            WHEN codes = '' THEN 'empty'
            WHEN try(decode(file_bytes)) IS NULL THEN 'malformed' ELSE 'ok' END AS status,
       octet_length(file_bytes) AS n_bytes, starts_with(codes, 'EF BB BF') AS has_bom,
       CASE WHEN crlf::INT + cr::INT + lf::INT > 1 THEN 'mixed' WHEN crlf THEN 'crlf'
            WHEN cr THEN 'cr' WHEN lf THEN 'lf' WHEN NOT lf THEN 'none' END AS line_ends,
       count(*) OVER (PARTITION BY file_name) > 1 AS name_shared
FROM ends"""
