"""Queries that run each report step in isolation to show its effect on a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions import formats, text
from wordmill.operators import counts, ranking
from wordmill.plans.reports import CORPUS_REPORT_FILE, ReportOptions
from wordmill.queries import sql
from wordmill.sinks.reports import read_reports_by, write_report, write_reports_by
from wordmill.sinks.tables import write_counts_tsv, write_table
from wordmill.sources.library import Library
from wordmill.sources.stored_counts import check_subtotals, read_counts_tsv
from wordmill.storage.scratch import materialize, scratch_path
from wordmill.tokenizer import Tokenizer

LINE_KEY = ("file_name", "line_no")


def _transform_lines(library: Library, text_expr: Column) -> DataFrame:
    return library.lines().select(*LINE_KEY, text_expr.alias("text"))


def fold_case(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each line to lower case."""
    return _transform_lines(Library(spark, folder), text.fold_case(F.col("text")))


FOLD_CASE_SQL = "SELECT file_name, line_no, lower(text) AS text FROM corpus_lines"


def scrub_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the ``markup`` regexes to each line, in rule order."""
    library = Library(spark, folder)
    return _transform_lines(
        library, text.scrub_patterns(F.col("text"), library.rules(["markup"]))
    )


SCRUB_PATTERNS_SQL = f"""
SELECT file_name, line_no, {sql.apply_patterns("text")} AS text
FROM {sql.with_patterns("corpus_lines", ["markup"])}"""


def strip_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each ASCII punctuation character with a space."""
    return _transform_lines(
        Library(spark, folder), text.strip_punctuation(F.col("text"))
    )


STRIP_PUNCTUATION_SQL = """
SELECT file_name, line_no, regexp_replace(text, '[[:punct:]]', ' ', 'g') AS text
FROM corpus_lines"""


def strip_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each sequence of ASCII digits with a space."""
    return _transform_lines(Library(spark, folder), text.strip_digits(F.col("text")))


STRIP_DIGITS_SQL = """
SELECT file_name, line_no, regexp_replace(text, '[0-9]+', ' ', 'g') AS text FROM corpus_lines"""


def scrub_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Blank out the ``archaic`` stop words in each line, matching on word boundaries."""
    library = Library(spark, folder)
    stop_words = library.rules(stop_words=["archaic"])
    return _transform_lines(library, text.scrub_stop_words(F.col("text"), stop_words))


SCRUB_STOP_WORDS_SQL = f"""
SELECT file_name, line_no, {sql.blank_stop_words("text", ["archaic"])} AS text FROM corpus_lines"""


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Split lines on whitespace into one row per token, without normalisation."""
    raw_tokenizer = Tokenizer(case_sensitive=True, min_length=1)
    return raw_tokenizer.words(Library(spark, folder).lines(), *LINE_KEY)


TOKENIZE_SQL = r"""
SELECT file_name, line_no, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word
FROM corpus_lines"""


def filter_min_length(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per token that has at least three code points after cleaning."""
    return Tokenizer.standard().words(Library(spark, folder).lines(), *LINE_KEY)


FILTER_MIN_LENGTH_SQL = f"""
SELECT file_name, line_no, word FROM {sql.tokens()} WHERE length(word) >= 3"""


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tokens that are in no stop list, using an anti join with ``stop_words``."""
    library = Library(spark, folder)
    tokens = Tokenizer.standard(min_length=1).words(library.lines(), *LINE_KEY)
    return counts.remove_stop_words(tokens, library.table("stop_words")).select(
        *LINE_KEY, "word"
    )


REMOVE_STOP_WORDS_SQL = f"""
SELECT file_name, line_no, word FROM {sql.tokens()} ANTI JOIN stop_words USING (word)"""


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each word in the corpus."""
    return Library(spark, folder).word_counts()


TERM_COUNTS_SQL = f"SELECT * FROM {sql.counts()}"


def term_counts_by_doc(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each word per file."""
    return Library(spark, folder).word_counts("file_name")


TERM_COUNTS_BY_DOC_SQL = f"SELECT * FROM {sql.counts('file_name')}"


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the archive's valid subtotals by file and word."""
    subtotals = check_subtotals(Library(spark, folder).table("archive_counts")).accepted
    return counts.merge_counts(subtotals, "file_name")


MERGE_COUNTS_SQL = f"""
SELECT file_name, word, sum(cnt)::BIGINT AS cnt FROM {sql.VALID_SUBTOTALS} GROUP BY ALL"""


def token_total(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens that remain after all rules are applied."""
    library = Library(spark, folder)
    tokens = library.tokenizer().words(library.lines())
    return counts.token_total(tokens.withColumn("cnt", F.lit(1)))


TOKEN_TOTAL_SQL = f"SELECT count(*) AS input_words FROM {sql.words()}"


def sort_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the full vocabulary by descending frequency."""
    return ranking.sort_by_frequency(term_counts(spark, folder))


SORT_BY_FREQUENCY_SQL = f"{TERM_COUNTS_SQL} ORDER BY cnt DESC, word"


def top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most frequent words."""
    return ranking.top_terms(term_counts(spark, folder))


TOP_TERMS_SQL = f"{SORT_BY_FREQUENCY_SQL} LIMIT 100"


def rank_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most frequent words with their ranks."""
    return ranking.rank_terms(term_counts(spark, folder))


RANK_TERMS_SQL = f"SELECT * FROM {sql.top_k(sql.counts())}"


def rank_terms_by_doc(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all words by frequency within each file."""
    return ranking.rank_terms_by(term_counts_by_doc(spark, folder), "file_name")


RANK_TERMS_BY_DOC_SQL = (
    f"SELECT * FROM {sql.top_k(sql.counts('file_name'), 'file_name', k=None)}"
)


def top_terms_by_doc(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most frequent words per file."""
    return ranking.top_terms_by(term_counts_by_doc(spark, folder), "file_name")


TOP_TERMS_BY_DOC_SQL = (
    f"SELECT * FROM {sql.top_k(sql.counts('file_name'), 'file_name')}"
)


def cap_total_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 4,000 highest counts across the top-100 rankings of the archived files."""
    rankings = ranking.top_terms_by(merge_counts(spark, folder), "file_name")
    return ranking.cap_total_rows(rankings, 4_000, "file_name")


CAP_TOTAL_ROWS_SQL = f"""
SELECT * FROM {sql.top_k(f"({MERGE_COUNTS_SQL})", "file_name")}
ORDER BY cnt DESC, word, file_name LIMIT 4000"""


def doc_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report label for each file in the catalogue."""
    label = formats.doc_label(F.col("file_name")).alias("label")
    return Library(spark, folder).catalogue().select("file_name", label)


DOC_LABEL_SQL = f"SELECT file_name, {sql.LABEL} AS label FROM corpus_files"


def format_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Format each file's top 100 words as report lines in both styles."""
    style_columns = [
        formats.report_line(style).alias(style) for style in formats.STYLE_PADDING
    ]
    return top_terms_by_doc(spark, folder).select("file_name", "rank", *style_columns)


FORMAT_RANKED_SQL = f"""
SELECT file_name, rank, {sql.SPACED_LINE} AS spaced, rank || ':' || word || ',' || cnt AS compact
FROM ({TOP_TERMS_BY_DOC_SQL})"""


def counts_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus counts as Parquet and read them back."""
    return write_table(term_counts(spark, folder), scratch_path(spark, "counts"))


COUNTS_STORE_SQL = TERM_COUNTS_SQL


def sink_counts_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus counts as TSV and read them back."""
    out_dir = scratch_path(spark, "counts")
    write_counts_tsv(term_counts(spark, folder), out_dir)
    return read_counts_tsv(spark, out_dir)


SINK_COUNTS_TSV_SQL = TERM_COUNTS_SQL


def _round_trip_report(
    spark: SparkSession, folder: str, compression: str | None
) -> DataFrame:
    report = ReportOptions().report(term_counts(spark, folder))
    path = f"{scratch_path(spark, 'report')}/{CORPUS_REPORT_FILE}"
    return spark.read.text(write_report(report, path, compression)).toDF("report_line")


def sink_ranked_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus report and read its lines back."""
    return _round_trip_report(spark, folder, compression=None)


SINK_RANKED_TEXT_SQL = f"SELECT report_line FROM ({sql.report(sql.counts())})"


def sink_compressed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus report with gzip compression and read its lines back."""
    return _round_trip_report(spark, folder, compression="gzip")


SINK_COMPRESSED_SQL = SINK_RANKED_TEXT_SQL


def sink_ranked_by_doc(spark: SparkSession, folder: str) -> DataFrame:
    """Write one report file per document and read the lines back."""
    library = Library(spark, folder)
    out_dir = scratch_path(spark, "reports")
    rankings = materialize(
        ReportOptions().report(library.word_counts("file_name"), "file_name")
    )
    write_reports_by(rankings, "file_name", out_dir)
    return read_reports_by(rankings.filter("rank = 1").select("file_name"), out_dir)


SINK_RANKED_BY_DOC_SQL = f"""
SELECT file_name, rank, report_line FROM ({sql.report(sql.counts("file_name"), "file_name")})"""
