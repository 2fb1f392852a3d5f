"""Queries for vocabulary statistics and their trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill.analysis import history, spelling, vocabulary
from wordmill.operators.catalogue import with_catalogue_attribute
from wordmill.operators.counts import count_words
from wordmill.queries import sql
from wordmill.sinks.tables import write_table
from wordmill.sources.library import Library
from wordmill.storage.scratch import scratch_path


def frequency_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a table of each word's rank and cumulative coverage, sorted by rank."""
    dictionary = vocabulary.frequency_dictionary(Library(spark, folder).word_counts())
    return write_table(dictionary.orderBy("rank"), scratch_path(spark, "dictionary"))


FREQUENCY_DICTIONARY_SQL = f"""
SELECT *, (sum(cnt) OVER (ORDER BY rank))::BIGINT AS cum_cnt, cum_cnt / sum(cnt) OVER () AS coverage
FROM {sql.top_k(sql.counts(), k=None)}"""


def frequency_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words per frequency and the coverage at each minimum-count threshold."""
    return vocabulary.frequency_spectrum(Library(spark, folder).word_counts())


FREQUENCY_SPECTRUM_SQL = f"""
SELECT *, (sum(n_words) OVER (ORDER BY cnt DESC))::BIGINT AS words_kept,
       (sum(cnt * n_words) OVER (ORDER BY cnt DESC))::BIGINT AS occurrences_kept,
       occurrences_kept / sum(cnt * n_words) OVER () AS share_kept
FROM (SELECT cnt, count(*) AS n_words FROM {sql.counts()} GROUP BY cnt)"""


def zipf_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a rank-frequency power law (Zipf's law) for each genre."""
    library = Library(spark, folder)
    lines = with_catalogue_attribute(library.lines(), library.catalogue(), "genre")
    return vocabulary.zipf_fit(
        count_words(lines, library.tokenizer(), "genre"), "genre"
    )


ZIPF_FIT_SQL = f"""
SELECT genre, count(*) AS n_distinct, regr_slope(ln(cnt), ln(rank)) AS slope,
       regr_intercept(ln(cnt), ln(rank)) AS intercept, regr_r2(ln(cnt), ln(rank)) AS r_squared
FROM {sql.top_k(sql.counts("genre", of=sql.words(sql.CATALOGUED_LINES)), "genre", k=None)}
WHERE genre IS NOT NULL GROUP BY genre HAVING min(cnt) < max(cnt)"""


def word_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how evenly each word is distributed across files."""
    return vocabulary.word_dispersion(Library(spark, folder).document_counts())


WORD_DISPERSION_SQL = f"""
WITH shares AS (
    SELECT file_name, word, cnt AS uses, cnt / sum(cnt) OVER (PARTITION BY word) AS of_word,
           sum(cnt) OVER (PARTITION BY file_name) / sum(cnt) OVER () AS of_text
    FROM {sql.counts("file_name")})
SELECT word, sum(uses)::BIGINT AS cnt, count(*) AS n_files,
       first(file_name ORDER BY uses DESC, file_name) AS top_file, max(of_word) AS top_share,
       sum(least(of_word, of_text)) AS evenness, cnt * evenness AS adjusted_cnt
FROM shares GROUP BY word"""


def vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return vocabulary growth by year, with the number of words first and last seen in each."""
    library = Library(spark, folder)
    return history.vocabulary_growth(
        library.lines(), library.catalogue(), library.tokenizer()
    )


VOCABULARY_GROWTH_SQL = f"""
WITH cells AS {sql.counts("year_written", of=sql.words(sql.DATED_LINES))},
spans AS (
    SELECT word, min(year_written) AS born, max(year_written) AS died FROM cells GROUP BY ALL),
years AS (
    SELECT year_written, sum(cnt)::BIGINT AS n_words, count(*) AS n_distinct,
           count(*) FILTER (year_written = born) AS n_new,
           count(*) FILTER (year_written = died) AS n_last
    FROM cells JOIN spans USING (word) GROUP BY year_written)
SELECT *, (sum(n_words) OVER (ORDER BY year_written))::BIGINT AS cum_words,
       (SELECT count(*) FROM spans WHERE born <= year_written) AS vocabulary
FROM years"""


def word_trends_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Return each word's raw and smoothed relative frequency by decade."""
    library = Library(spark, folder)
    return history.word_trends(
        library.lines(), library.catalogue(), library.tokenizer()
    )


WORD_TRENDS_BY_DECADE_SQL = f"""
WITH cells AS (
    SELECT word, decade, count(*) AS cnt, count(DISTINCT file_name) AS n_files
    FROM {sql.words(sql.DATED_LINES)} GROUP BY ALL)
SELECT *, 1e6 * cnt / sum(cnt) OVER (PARTITION BY decade) AS per_million,
       1e6 * sum(cnt) OVER (
               PARTITION BY word ORDER BY decade RANGE BETWEEN 10 PRECEDING AND 10 FOLLOWING)
           / sum(cnt) OVER (ORDER BY decade RANGE BETWEEN 10 PRECEDING AND 10 FOLLOWING)
           AS smoothed_per_million
FROM cells"""


def archive_frequency_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare corpus and archive frequencies to find new, removed, rising and falling words."""
    library = Library(spark, folder)
    archive_counts = library.table("archive_counts")
    return history.frequency_shift(library.lines(), archive_counts, library.tokenizer())


ARCHIVE_FREQUENCY_SHIFT_SQL = f"""
WITH archived AS (
    SELECT lower(word) AS word, sum(cnt)::BIGINT AS uses FROM {sql.VALID_SUBTOTALS} GROUP BY 1),
sides AS (
    SELECT word, coalesce(cnt, 0) AS corpus_cnt, coalesce(uses, 0) AS archive_cnt,
           CASE WHEN uses IS NULL THEN 'new' WHEN cnt IS NULL THEN 'gone' ELSE 'both' END AS status
    FROM {sql.counts()} FULL JOIN (FROM archived WHERE {sql.is_word("word")}) USING (word))
SELECT *, ((corpus_cnt + 1) / sum(corpus_cnt + 1) OVER ())
          / ((archive_cnt + 1) / sum(archive_cnt + 1) OVER ()) AS ratio
FROM sides"""


def spelling_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map rare spellings to their most frequent form through chains of single-character edits."""
    return spelling.spelling_variant_groups(Library(spark, folder).word_counts())


SPELLING_VARIANT_GROUPS_SQL = f"""
WITH RECURSIVE long_words AS (FROM {sql.counts()} WHERE length(word) >= 6),
shortened AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM long_words)),
neighbours AS (
    SELECT a.word, b.word AS other FROM shortened AS a JOIN shortened AS b USING (place, rest)
    UNION SELECT word, rest FROM shortened UNION SELECT rest, word FROM shortened),
parents AS (
    SELECT own.word, own.cnt, first(other ORDER BY theirs.cnt DESC, other) AS parent
    FROM neighbours JOIN long_words AS own USING (word)
    JOIN long_words AS theirs ON theirs.word = other AND theirs.cnt >= 2 * own.cnt GROUP BY ALL),
chains AS (
    SELECT *, parent AS head, 1 AS n_steps FROM parents
    UNION ALL
    SELECT chains.word, chains.cnt, chains.parent, parents.parent, n_steps + 1
    FROM chains JOIN parents ON parents.word = head)
SELECT chains.*, (heads.cnt + sum(chains.cnt) OVER (PARTITION BY head))::BIGINT AS group_cnt
FROM chains JOIN long_words AS heads ON heads.word = head
WHERE head NOT IN (SELECT word FROM parents)"""
