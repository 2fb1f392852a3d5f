"""Queries that rank, merge and update stored counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill.plans import incremental, publishing, stages
from wordmill.plans.reports import ReportOptions
from wordmill.queries import sql
from wordmill.sources.library import Library
from wordmill.sources.stored_counts import audit_count_lines
from wordmill.storage.scratch import scratch_path
from wordmill.storage.store import Store

_VALID_COUNT_LINES = r"""(
    SELECT run_id, split_part(raw_line, chr(9), 1) AS word,
           try_cast(split_part(raw_line, chr(9), 2) AS BIGINT) AS cnt
    FROM (SELECT DISTINCT * FROM count_lines)
    WHERE regexp_full_match(raw_line, '[^\t]+\t[0-9]{1,10}') AND cnt > 0)"""


def audit_count_files(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid and invalid lines of each stored count file, by rejection reason."""
    return audit_count_lines(Library(spark, folder).table("count_lines"))


AUDIT_COUNT_FILES_SQL = """
WITH lines AS (
    SELECT run_id, line_no, string_split(raw_line, chr(9)) AS fields, count(*) - 1 AS copies
    FROM count_lines GROUP BY ALL)
SELECT run_id,
       CASE WHEN fields IS NULL OR fields = [''] THEN 'empty'
            WHEN len(fields) <> 2 THEN 'not two fields'
            WHEN fields[1] = '' THEN 'no word'
            WHEN regexp_full_match(fields[2], '[0-9]{1,10}') AND try_cast(fields[2] AS BIGINT) > 0
            THEN 'valid' ELSE 'bad count' END AS verdict,
       count(*) AS n_lines, sum(copies)::BIGINT AS n_copies, min(line_no) AS first_line_no
FROM lines GROUP BY ALL"""


def rank_stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top 100 words across all valid stored count lines, in the compact style."""
    count_lines = Library(spark, folder).table("count_lines")
    out = scratch_path(spark, "report")
    return stages.rank_count_lines(count_lines, out, ReportOptions(style="compact"))


RANK_STORED_COUNTS_SQL = f"""
WITH sums AS (SELECT word, sum(cnt)::BIGINT AS cnt FROM {_VALID_COUNT_LINES} GROUP BY ALL)
SELECT *, rank || ':' || word || ',' || cnt AS report_line FROM {sql.top_k("sums")}"""


def rank_stored_document_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each archived file's top 100 words and write the report under the file's label.

    Reports with an empty or duplicate label are returned but not written.
    """
    subtotals = Library(spark, folder).table("archive_counts")
    return stages.rank_subtotals(subtotals, scratch_path(spark, "reports"))


RANK_STORED_DOCUMENT_COUNTS_SQL = f"""
WITH sums AS (
    SELECT file_name, {sql.LABEL} AS label, word, sum(cnt)::BIGINT AS cnt
    FROM {sql.VALID_SUBTOTALS} GROUP BY ALL)
SELECT *, label <> '' AND count(DISTINCT file_name) OVER (PARTITION BY label) = 1 AS written
FROM ({sql.report("sums", "file_name")})"""


def merge_stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the count files, then the archived runs, into the master word table and return it."""
    library = Library(spark, folder)
    master_store = Store(spark, scratch_path(spark, "master"))
    stages.merge_runs(master_store, "count_lines", library.table("count_lines"))
    return stages.merge_runs(master_store, "subtotals", library.table("archive_counts"))


MERGE_STORED_COUNTS_SQL = f"""
WITH entries AS (
    SELECT 'count_lines' AS kind, run_id, word, cnt FROM {_VALID_COUNT_LINES}
    UNION ALL SELECT 'subtotals', run_id, word, cnt FROM {sql.VALID_SUBTOTALS})
SELECT word, sum(cnt)::BIGINT AS cnt, count(DISTINCT (kind, run_id)) AS n_runs
FROM entries GROUP BY ALL"""


def upsert_document_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the file change log to the stored per-file counts and return the updated counts."""
    library = Library(spark, folder)
    out = scratch_path(spark, "counts")
    tokenizer = library.tokenizer()
    store = incremental.open_count_store(
        library.lines(), out, tokenizer, corpus_totals=False
    )
    return incremental.update_document_counts(
        store, library.table("file_changes"), tokenizer
    )


UPSERT_DOCUMENT_COUNTS_SQL = f"""
SELECT * FROM {sql.counts("file_name", of=sql.words(sql.CHANGED_CORPUS))}"""


def refresh_corpus_report(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the file change log; return words that enter, leave or move in the corpus top 100."""
    library = Library(spark, folder)
    tokenizer = library.tokenizer()
    store = incremental.open_count_store(
        library.lines(), scratch_path(spark, "counts"), tokenizer
    )
    return incremental.refresh_corpus_report(
        store, library.table("file_changes"), tokenizer
    )


REFRESH_CORPUS_REPORT_SQL = sql.rank_changes(sql.words(), sql.words(sql.CHANGED_CORPUS))


def sync_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Sync per-document reports with the file change log; return each action and final text."""
    library = Library(spark, folder)
    out = scratch_path(spark, "published")
    tokenizer = library.tokenizer()
    store = incremental.open_count_store(
        library.lines(), out, tokenizer, corpus_totals=False
    )
    publishing.publish_reports(store)
    incremental.update_document_counts(store, library.table("file_changes"), tokenizer)
    return publishing.with_published_texts(store, publishing.publish_reports(store))


def _report_texts_sql(lines_sql: str) -> str:
    return f"""(
    SELECT {sql.LABEL} AS label, file_name,
           string_agg(report_line || chr(10), '' ORDER BY rank) AS report_text
    FROM ({sql.report(sql.counts("file_name", of=sql.words(lines_sql)), "file_name")})
    GROUP BY file_name QUALIFY label <> '' AND count(*) OVER (PARTITION BY label) = 1)"""


SYNC_REPORT_FOLDER_SQL = f"""
WITH earlier AS {_report_texts_sql("corpus_lines")}, later AS {_report_texts_sql(sql.CHANGED_CORPUS)}
SELECT label,
       CASE WHEN earlier.file_name IS NULL THEN 'added' WHEN later.file_name IS NULL THEN 'removed'
            WHEN earlier.report_text = later.report_text THEN 'kept' ELSE 'replaced' END AS action,
       later.file_name, later.report_text
FROM earlier FULL JOIN later USING (label)"""
