"""Word context queries: n-grams, co-occurrence, inverted indexes and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill.analysis import networks, phrases, search
from wordmill.queries import sql
from wordmill.sources.library import Library
from wordmill.storage.scratch import scratch_path
from wordmill.tokenizer import Tokenizer

_WORD_GRAPH_EDGES = f"""(
    WITH adjacent AS (
        SELECT word AS a, lead(word) OVER (PARTITION BY file_name, line_no ORDER BY place) AS b
        FROM {sql.words()} QUALIFY a <> b)
    SELECT word, partner, count(*) AS weight
    FROM (SELECT unnest([a, b]) AS word, unnest([b, a]) AS partner FROM adjacent) GROUP BY ALL)"""


def phrase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the n-grams of two to four tokens that occur at least five times."""
    library = Library(spark, folder)
    return phrases.phrase_counts(library.table("corpus_lines"), library.tokenizer())


PHRASE_COUNTS_SQL = f"""
WITH runs AS (
    SELECT file_name, list(word) OVER (
        PARTITION BY file_name ORDER BY line_no, place
        ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM {sql.tokens()})
SELECT array_to_string(run[:n_tokens], ' ') AS phrase, n_tokens, count(*) AS cnt,
       count(DISTINCT file_name) AS n_files
FROM (SELECT *, unnest([2, 3, 4]) AS n_tokens FROM runs)
WHERE {sql.is_word("run[1]")} AND {sql.is_word("run[n_tokens]")} GROUP BY ALL HAVING cnt >= 5"""


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Find word pairs that co-occur within four positions at least five times."""
    library = Library(spark, folder)
    return phrases.collocations(library.lines(), library.tokenizer())


COLLOCATIONS_SQL = f"""
WITH ahead AS (
    SELECT word, list(word) OVER (
        PARTITION BY file_name, line_no ORDER BY place
        ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING) AS partners
    FROM {sql.words()}),
pairs AS (
    SELECT least(word, partner) AS word_a, greatest(word, partner) AS word_b, count(*) AS cnt
    FROM (SELECT word, unnest(partners) AS partner FROM ahead) WHERE word <> partner GROUP BY ALL),
totals AS (
    SELECT word, sum(cnt)::BIGINT AS meetings
    FROM (SELECT unnest([word_a, word_b]) AS word, cnt FROM pairs) GROUP BY ALL)
SELECT pairs.*, a.meetings AS meetings_a, b.meetings AS meetings_b,
       2 * (SELECT sum(cnt) FROM pairs) * cnt / (meetings_a * meetings_b) AS lift,
       2 * cnt / (meetings_a + meetings_b) AS dice
FROM pairs JOIN totals AS a ON a.word = word_a JOIN totals AS b ON b.word = word_b WHERE cnt >= 5"""


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write an inverted index mapping each word to the files and lines that contain it."""
    library = Library(spark, folder)
    return search.write_index(
        library.lines(), scratch_path(spark, "index"), library.tokenizer()
    )


INVERTED_INDEX_SQL = f"""
SELECT word, file_name, count(*) AS cnt, list_sort(list(DISTINCT line_no)) AS line_nos,
       count(*) OVER (PARTITION BY word) AS n_files
FROM {sql.words()} GROUP BY word, file_name"""


def index_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the files and lines of each watch list word using only a stored index."""
    library = Library(spark, folder)
    index_path = scratch_path(spark, "index")
    search.write_index(library.lines(), index_path, library.tokenizer())
    return search.find_watched_lines(library.table("watch_terms"), index_path)


INDEX_LOOKUP_SQL = f"""
SELECT DISTINCT word, file_name, line_no, count(*) OVER (PARTITION BY word, file_name) AS file_cnt,
       count(DISTINCT file_name) OVER (PARTITION BY word) AS n_files
FROM {sql.words()} SEMI JOIN {sql.WATCHED_WORDS} USING (word)"""


def rank_files_for_watch_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten files for each watch list by BM25 score."""
    library = Library(spark, folder)
    return search.rank_files(
        library.lines(), library.table("watch_terms"), library.tokenizer()
    )


RANK_FILES_FOR_WATCH_LISTS_SQL = f"""
WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS df, count(DISTINCT file_name) OVER () AS n,
           sum(cnt) OVER (PARTITION BY file_name) / (sum(cnt) OVER () / n) AS relative_length
    FROM {sql.counts("file_name")}),
scores AS (
    SELECT list_id, file_name, count(*) AS n_terms,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5))
               * 2.2 * cnt / (cnt + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM cells JOIN {sql.WATCHED_WORDS} USING (word) GROUP BY ALL)
SELECT * FROM {sql.top_k("scores", "list_id", k=10, order="round(score, 9) DESC, file_name")}"""


def concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match of a watch list word or phrase with five context tokens on each side."""
    library = Library(spark, folder)
    lines = library.table("corpus_lines")
    watch_terms = library.table("watch_terms")
    return search.concordance(lines, watch_terms, Tokenizer.standard())


CONCORDANCE_SQL = f"""
WITH terms AS (SELECT DISTINCT {sql.pieces("lower(term)")} AS wanted FROM watch_terms),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no, place) AS token_no
    FROM {sql.tokens()}),
surroundings AS (
    SELECT wanted, file_name, token_no, line_no, unnest(range(-5, len(wanted) + 5)) AS step
    FROM numbered JOIN terms ON word = wanted[1])
SELECT array_to_string(wanted, ' ') AS term, hit.file_name, hit.token_no, hit.line_no,
       coalesce(string_agg(word, ' ' ORDER BY step) FILTER (step < 0), '') AS left_context,
       coalesce(string_agg(word, ' ' ORDER BY step) FILTER (step >= len(wanted)), '')
           AS right_context
FROM surroundings AS hit
JOIN numbered ON numbered.file_name = hit.file_name AND numbered.token_no = hit.token_no + step
GROUP BY wanted, hit.file_name, hit.token_no, hit.line_no
HAVING list(word ORDER BY step) FILTER (step BETWEEN 0 AND len(wanted) - 1) = wanted"""


def word_graph_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each word's PageRank in the word adjacency graph."""
    library = Library(spark, folder)
    return networks.word_graph_rank(library.lines(), library.tokenizer())


WORD_GRAPH_RANK_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT *, weight / sum(weight) OVER (PARTITION BY word) AS portion,
           count(DISTINCT word) OVER () AS n
    FROM {_WORD_GRAPH_EDGES}),
scores AS (
    SELECT 0 AS iteration, word, count(*) AS n_links, 1 / n AS score FROM links GROUP BY word, n
    UNION ALL
    SELECT iteration + 1, partner, count(*), 0.15 / n + 0.85 * sum(score * portion)
    FROM scores JOIN links USING (word) WHERE iteration < 20 GROUP BY iteration, partner, n)
SELECT word, n_links, score FROM scores WHERE iteration = 20"""


def watch_list_expansion(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each watch list by up to four hops along the strongest word associations."""
    library = Library(spark, folder)
    watch_terms = library.table("watch_terms")
    return networks.expand_watch_lists(
        library.lines(), watch_terms, library.tokenizer()
    )


WATCH_LIST_EXPANSION_SQL = f"""
WITH RECURSIVE totals AS {sql.counts()},
bonds AS (
    SELECT links.word, partner, weight / (own.cnt + theirs.cnt) AS bond
    FROM {_WORD_GRAPH_EDGES} AS links JOIN totals AS own USING (word)
    JOIN totals AS theirs ON theirs.word = partner WHERE weight >= 2),
pointers AS MATERIALIZED {sql.top_k("bonds", "word", k=3, order="bond DESC, partner")},
reached AS (
    SELECT list_id, word, 0 AS hops FROM {sql.WATCHED_WORDS} JOIN totals USING (word)
    UNION SELECT list_id, partner, hops + 1 FROM reached JOIN pointers USING (word) WHERE hops < 4)
SELECT list_id, word, min(hops) AS hops FROM reached GROUP BY ALL"""
