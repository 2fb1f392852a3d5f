"""Queries that clean text and audit the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill.analysis import cleaning, rule_effects
from wordmill.operators.line_order import number_words
from wordmill.queries import sql
from wordmill.sinks.tables import write_table
from wordmill.sources.library import Library
from wordmill.sources.rules import tokenizer_from_rules
from wordmill.storage.scratch import scratch_path
from wordmill.tokenizer import Tokenizer


def scrub_multiline_text(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the ``markup`` regexes line by line to the text of each change log record."""
    library = Library(spark, folder)
    documents = library.table("file_changes").select("change_id", "text").distinct()
    cleaned = cleaning.scrub_documents(
        documents, library.rules(["markup"]), "change_id"
    )
    return write_table(cleaned, scratch_path(spark, "documents"))


SCRUB_MULTILINE_TEXT_SQL = rf"""
WITH cut AS (
    SELECT DISTINCT change_id, regexp_split_to_array(text, '\r\n|\r|\n') AS pieces
    FROM file_changes),
cleaned AS (
    SELECT change_id, place, piece, {sql.apply_patterns("piece")} AS clean
    FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
          FROM {sql.with_patterns("cut", ["markup"])}))
SELECT change_id, string_agg(clean, chr(10) ORDER BY place) AS clean_text,
       count(*) FILTER (clean <> piece) AS n_changed
FROM cut LEFT JOIN cleaned USING (change_id) GROUP BY change_id"""


def blank_stop_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase the corpus and replace punctuation, digits and stop ``phrases`` with spaces."""
    library = Library(spark, folder)
    phrase_rules = library.rules(stop_words=["phrases"])
    cleaned = cleaning.blank_phrases(
        library.lines(), phrase_rules, "file_name", "line_no"
    )
    return write_table(cleaned, scratch_path(spark, "lines"))


BLANK_STOP_PHRASES_SQL = f"""
WITH plain AS (
    SELECT file_name, line_no, regexp_replace(lower(text), '[[:punct:]]|[0-9]+', ' ', 'g') AS line
    FROM corpus_lines)
SELECT file_name, line_no, {sql.blank_stop_words("line", ["phrases"])} AS clean_text,
       coalesce(len(regexp_extract_all({sql.mark_boundaries("line")}, {sql.stop_regex(["phrases"])})), 0)
           AS n_blanked
FROM plain"""


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write a table of all retained words and their positions for downstream jobs."""
    library = Library(spark, folder)
    words = number_words(library.table("corpus_lines"), library.tokenizer())
    return write_table(words, scratch_path(spark, "words"))


TOKEN_TABLE_SQL = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no, place) AS word_no,
       line_no, word
FROM {sql.words()}"""


def token_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each file's token count into stop words, short tokens and retained words."""
    library = Library(spark, folder)
    return rule_effects.token_funnel(library.lines(), library.tokenizer())


TOKEN_FUNNEL_SQL = f"""
WITH files AS (SELECT file_name, count(*) AS n_lines FROM corpus_lines GROUP BY ALL)
SELECT file_name, n_lines, count(word) AS n_tokens,
       count(*) FILTER (word IN {sql.STANDARD_STOP_LIST}) AS n_stop,
       count(*) FILTER (length(word) < 3 AND word NOT IN {sql.STANDARD_STOP_LIST}) AS n_short,
       count(*) FILTER ({sql.is_word("word")}) AS input_words
FROM files LEFT JOIN {sql.tokens()} USING (file_name) GROUP BY file_name, n_lines"""


def skip_pattern_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Count matches per ``markup`` and ``marks`` regex to find unused or overly broad rules."""
    library = Library(spark, folder)
    return rule_effects.count_pattern_matches(
        library.lines(), library.rule_lines(["markup", "marks"])
    )


SKIP_PATTERN_HITS_SQL = f"""
WITH RECURSIVE rules AS {sql.ordered_patterns(["markup", "marks"])},
passes AS (
    SELECT 0::BIGINT AS step, file_name, lower(text) AS line, 0::BIGINT AS matches
    FROM corpus_lines
    UNION ALL
    SELECT rules.step, file_name, regexp_replace(line, regex, ' ', 'g'),
           len(regexp_extract_all(line, regex))
    FROM passes JOIN rules ON rules.step = passes.step + 1)
SELECT rule_file, line_no, regex, coalesce(sum(matches), 0)::BIGINT AS n_matches,
       count(matches) AS n_lines, count(DISTINCT file_name) AS n_files
FROM rules LEFT JOIN (FROM passes WHERE matches > 0) USING (step) GROUP BY ALL"""


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the corpus top 100 before and after adding the ``markup`` and ``archaic`` rules."""
    library = Library(spark, folder)
    rule_lines = library.rule_lines(["markup", "marks"], ["standard", "archaic"])
    new_tokenizer = tokenizer_from_rules(rule_lines)
    return rule_effects.rule_change_impact(
        library.lines(), library.report_tokenizer(), new_tokenizer
    )


RULE_CHANGE_IMPACT_SQL = sql.rank_changes(
    sql.words_after_rules(),
    sql.words_after_rules(
        pattern_files=("markup", "marks"), stop_files=("standard", "archaic")
    ),
)


def stop_list_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens removed by each entry of each stop list."""
    library = Library(spark, folder)
    stop_lists = library.table("stop_words")
    return rule_effects.stop_list_usage(
        library.lines(), stop_lists, Tokenizer.standard()
    )


STOP_LIST_USAGE_SQL = f"""
WITH tokens AS {sql.tokens()}
SELECT rule_file, word, count(file_name) AS cnt, count(DISTINCT file_name) AS n_files,
       count(file_name) / greatest((SELECT count(*) FROM tokens), 1) AS token_share
FROM (SELECT DISTINCT rule_file, word FROM stop_words WHERE word <> '')
LEFT JOIN tokens USING (word) GROUP BY rule_file, word"""


def stop_word_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find words that remain after cleaning and occur in at least half of all files."""
    return rule_effects.stop_word_candidates(Library(spark, folder).document_counts())


STOP_WORD_CANDIDATES_SQL = f"""
WITH ranks AS {sql.top_k(sql.counts("file_name"), "file_name", k=None)}
SELECT * FROM (
    SELECT word, sum(cnt)::BIGINT AS cnt, count(*) AS n_files,
           count(*) / (SELECT count(DISTINCT file_name) FROM ranks) AS file_share,
           count(*) FILTER (rank <= 100) AS n_reports
    FROM ranks GROUP BY word)
WHERE file_share >= 0.5"""


def case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise variants merged by case folding; a capitalised dominant form indicates a name."""
    library = Library(spark, folder)
    return rule_effects.case_variants(library.lines(), library.tokenizer())


CASE_VARIANTS_SQL = f"""
WITH forms AS (
    SELECT form, lower(form) AS word, count(*) AS uses
    FROM (SELECT unnest({sql.pieces("text")}) AS form FROM corpus_lines) GROUP BY ALL)
SELECT word, sum(uses)::BIGINT AS cnt, count(*) AS n_forms,
       coalesce(sum(uses) FILTER (form = word), 0)::BIGINT AS lower_cnt,
       first(form ORDER BY uses DESC, form) AS usual_form, max(uses) AS usual_cnt
FROM forms WHERE {sql.is_word("word")} GROUP BY word HAVING bool_or(form <> word)"""
