"""Queries that profile documents, document sections and document groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill.analysis import documents, groups, keywords
from wordmill.operators.catalogue import with_catalogue_attribute
from wordmill.operators.counts import count_words
from wordmill.queries import sql
from wordmill.sinks.tables import write_table
from wordmill.sources.library import Library
from wordmill.storage.scratch import scratch_path

_TFIDF = f"""(
    WITH cells AS {sql.counts("file_name")}
    SELECT *, count(*) OVER (PARTITION BY word) AS n_files,
           cnt * ln((SELECT count(DISTINCT file_name) FROM cells) / n_files) AS score
    FROM cells)"""


def catalogue_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 words for each author, genre and century."""
    library = Library(spark, folder)
    return groups.catalogue_top_words(
        library.lines(), library.catalogue(), library.tokenizer()
    )


CATALOGUE_TOP_WORDS_SQL = f"""
WITH grouped AS (
    SELECT unnest(['author', 'genre', 'century']) AS dimension,
           unnest([author, genre, (floor(year_written / 100) * 100)::BIGINT::TEXT]) AS group_name,
           word
    FROM {sql.words(sql.CATALOGUED_LINES)}),
sums AS {sql.counts("dimension", "group_name", of="grouped")}
SELECT * FROM {sql.top_k("sums", "dimension", "group_name")}"""


def section_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 words for each section (work or chapter) of a file."""
    library = Library(spark, folder)
    return groups.section_top_words(library.table("corpus_lines"), library.tokenizer())


SECTION_TOP_WORDS_SQL = f"""
WITH placed AS (
    SELECT file_name, text, title, count(title) OVER so_far AS section_no,
           last_value(title IGNORE NULLS) OVER so_far AS heading
    FROM (SELECT *, CASE WHEN starts_with(text, '== ') THEN text END AS title FROM corpus_lines)
    WINDOW so_far AS (PARTITION BY file_name ORDER BY line_no)),
body AS {sql.words("placed WHERE title IS NULL")},
sums AS {sql.counts("file_name", "section_no", "heading", of="body")}
SELECT * FROM {sql.top_k("sums", "file_name", "section_no")}"""


def speaker_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 words for each speaker in each play."""
    library = Library(spark, folder)
    return groups.speaker_top_words(library.table("corpus_lines"), library.tokenizer())


SPEAKER_TOP_WORDS_SQL = rf"""
WITH tagged AS (
    SELECT *, CASE WHEN regexp_matches(text, '^[A-Z][A-Z]+\t') THEN split_part(text, chr(9), 1)
                   WHEN starts_with(text, '== ') THEN '' END AS tag
    FROM corpus_lines),
speeches AS (
    SELECT file_name, regexp_replace(text, '^[A-Z][A-Z]+\t', '') AS text,
           last_value(tag IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no) AS speaker
    FROM tagged WHERE NOT starts_with(tagged.text, chr(9) || '[') QUALIFY speaker <> ''),
sums AS {sql.counts("file_name", "speaker", of=sql.words("speeches"))}
SELECT * FROM {sql.top_k("sums", "file_name", "speaker")}"""


def top_list_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the overlap between each file's top 100 words and the corpus top 100."""
    return documents.top_words_overlap(Library(spark, folder).document_counts())


TOP_LIST_OVERLAP_SQL = f"""
WITH corpus_list AS {sql.top_k(sql.counts())},
cells AS (
    SELECT *, word IN (SELECT word FROM corpus_list) AS shared
    FROM {sql.top_k(sql.counts("file_name"), "file_name", k=None)})
SELECT file_name, count(*) FILTER (rank <= 100) AS n_top,
       count(*) FILTER (rank <= 100 AND shared) AS n_shared,
       n_shared / (n_top - n_shared + (SELECT count(*) FROM corpus_list)) AS jaccard,
       sum(cnt * shared::INT) / sum(cnt) AS covered_share,
       arg_min(word, rank) FILTER (rank <= 100 AND NOT shared) AS first_own_word
FROM cells GROUP BY file_name"""


def lexical_richness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lexical richness metrics per file; some are comparable across file lengths."""
    library = Library(spark, folder)
    return documents.lexical_richness(
        library.table("corpus_lines"), library.tokenizer()
    )


LEXICAL_RICHNESS_SQL = f"""
WITH words AS {sql.words()},
runs AS (
    SELECT file_name, count(DISTINCT word) OVER run AS n_types FROM words
    WINDOW run AS (PARTITION BY file_name ORDER BY line_no, place ROWS 99 PRECEDING)
    QUALIFY count(*) OVER run = 100),
cells AS (
    SELECT *, (sum(cnt) OVER (PARTITION BY file_name))::BIGINT AS n_words
    FROM {sql.counts("file_name", of="words")})
SELECT file_name, n_words, count(*) AS n_distinct, count(*) FILTER (cnt = 1) AS n_once,
       sum(cnt / n_words * log2(n_words / cnt)) AS entropy_bits,
       10000 * (sum(cnt * cnt) - n_words) / (n_words * n_words) AS yule_k, moving_ttr
FROM cells
LEFT JOIN (SELECT file_name, avg(n_types / 100) AS moving_ttr FROM runs GROUP BY ALL)
    USING (file_name)
GROUP BY file_name, n_words, moving_ttr"""


def tfidf_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten keywords for each file by TF-IDF score."""
    return keywords.tfidf_keywords(Library(spark, folder).document_counts())


TFIDF_KEYWORDS_SQL = f"""
WITH scored AS (FROM {_TFIDF} WHERE score > 0)
SELECT * FROM {sql.top_k("scored", "file_name", k=10, order="round(score, 9) DESC, word")}"""


def genre_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Find the words that are significantly more frequent in each genre than in the others."""
    library = Library(spark, folder)
    lines = with_catalogue_attribute(library.lines(), library.catalogue(), "genre")
    return keywords.group_keywords(
        count_words(lines, library.tokenizer(), "genre"), "genre"
    )


GENRE_KEYWORDS_SQL = f"""
WITH sides AS (
    SELECT *, (sum(cnt) OVER (PARTITION BY word) - cnt)::BIGINT AS other_cnt,
           sum(cnt) OVER (PARTITION BY genre) AS own, sum(cnt) OVER () - own AS other,
           (cnt + other_cnt) / (own + other) AS pooled
    FROM {sql.counts("genre", of=sql.words(sql.CATALOGUED_LINES))} WHERE genre IS NOT NULL)
SELECT genre, word, cnt, other_cnt,
       2 * (cnt * ln(cnt / (own * pooled))
            + if(other_cnt = 0, 0, other_cnt * ln(other_cnt / (other * pooled)))) AS keyness
FROM sides WHERE cnt * other > other_cnt * own AND keyness >= 15.13"""


def author_exclusive_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find words only one author uses, in multiple works, and count anonymous works using them."""
    library = Library(spark, folder)
    tokenizer = library.tokenizer()
    return keywords.author_exclusive_words(
        library.lines(), library.catalogue(), tokenizer
    )


AUTHOR_EXCLUSIVE_WORDS_SQL = f"""
SELECT word, max(uses.author) AS author, count(uses.author) AS cnt,
       count(DISTINCT file_name) FILTER (uses.author IS NOT NULL) AS n_files,
       count(DISTINCT file_name) FILTER (uses.author IS NULL) AS n_unsigned_files
FROM {sql.words(sql.CATALOGUED_LINES)} AS uses
GROUP BY word HAVING count(DISTINCT uses.author) = 1 AND n_files >= 2"""


def document_term_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Write per-file word counts as a sparse document-term matrix with an indexed vocabulary."""
    library = Library(spark, folder)
    output_dir = scratch_path(spark, "matrix")
    counts = library.document_counts()
    vocabulary = write_table(
        documents.build_vocabulary(counts), f"{output_dir}/vocabulary"
    )
    matrix = documents.build_term_matrix(
        library.table("corpus_lines"), counts, vocabulary
    )
    return write_table(matrix, f"{output_dir}/matrix")


DOCUMENT_TERM_MATRIX_SQL = f"""
WITH cells AS {sql.counts("file_name")},
vocabulary AS (
    SELECT word, row_number() OVER (ORDER BY sum(cnt) DESC, word) - 1 AS term_id
    FROM cells GROUP BY word HAVING count(*) >= 2)
SELECT file_name,
       coalesce(list(term_id ORDER BY term_id) FILTER (term_id IS NOT NULL), []) AS term_ids,
       coalesce(list(cnt ORDER BY term_id) FILTER (term_id IS NOT NULL), []) AS counts,
       coalesce(sum(cnt) FILTER (term_id IS NULL), 0)::BIGINT AS n_outside
FROM (SELECT DISTINCT file_name FROM corpus_lines)
LEFT JOIN cells USING (file_name) LEFT JOIN vocabulary USING (word) GROUP BY file_name"""


def related_files_on_shelf(spark: SparkSession, folder: str) -> DataFrame:
    """Find each file's three most similar files on the same shelf by TF-IDF cosine similarity."""
    library = Library(spark, folder)
    return documents.find_similar_files(library.document_counts(), library.catalogue())


RELATED_FILES_ON_SHELF_SQL = f"""
WITH units AS (
    SELECT shelf, file_name, word,
           score / sqrt(sum(score * score) OVER (PARTITION BY file_name)) AS weight
    FROM {_TFIDF} JOIN corpus_files USING (file_name) WHERE score > 0),
pairs AS (
    SELECT a.file_name, b.file_name AS other_file, sum(a.weight * b.weight) AS cosine
    FROM units AS a JOIN units AS b USING (shelf, word)
    WHERE a.file_name <> b.file_name GROUP BY ALL)
SELECT * FROM {sql.top_k("pairs", "file_name", k=3, order="round(cosine, 9) DESC, other_file")}"""
