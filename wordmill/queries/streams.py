"""Queries that run each streaming job over all available input and return its output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordmill.plans.incremental import corpus_counts
from wordmill.queries import sql
from wordmill.sources.library import Library
from wordmill.storage.scratch import scratch_path
from wordmill.storage.store import Store
from wordmill.streaming import feed, files
from wordmill.streaming.jobs import StreamJob

_EVENTS = """(
    SELECT DISTINCT *, make_timestamp(epoch_us(written_at))::DATE AS day FROM line_feed)"""
_DATED_WORDS = sql.words(f"{_EVENTS} WHERE written_at IS NOT NULL")


def _run_available_now(
    library: Library,
    start_job: Callable[..., StreamJob],
    source: str,
    *static_tables: DataFrame,
) -> Store:
    job = StreamJob(library.spark, scratch_path(library.spark, "stream"))
    return start_job(
        job, library.stream(source), *static_tables, library.tokenizer()
    ).wait()


def stream_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running word counts of the feed."""
    store = _run_available_now(
        Library(spark, folder), feed.keep_word_counts, "line_feed"
    )
    return store.read("word_counts")


STREAM_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS cnt, count(DISTINCT event_id) AS n_lines
FROM {sql.words(_EVENTS)} GROUP BY ALL"""


def stream_rolling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 words over the feed's latest seven days, by arrival time."""
    store = _run_available_now(
        Library(spark, folder), feed.keep_rolling_report, "line_feed"
    )
    return store.read("ranking").drop("report_line")


STREAM_ROLLING_REPORT_SQL = f"""
WITH live AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(arrived_at))::DATE AS day,
           max(day) OVER () AS last_day
    FROM line_feed QUALIFY last_day - day < 7)
FROM {sql.top_k(sql.counts("last_day", of=sql.words("live")))}"""


def stream_document_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 words for each document in the feed."""
    store = _run_available_now(
        Library(spark, folder), feed.keep_document_reports, "line_feed"
    )
    return store.read("rankings")


STREAM_DOCUMENT_REPORTS_SQL = f"""
SELECT * FROM {sql.top_k(sql.counts("file_name", of=sql.words(_EVENTS)), "file_name")}
WHERE file_name IS NOT NULL"""


def stream_daily_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 words per day, excluding events that arrived over an hour late."""
    store = _run_available_now(
        Library(spark, folder), feed.keep_daily_top_words, "line_feed"
    )
    return store.read("rankings")


STREAM_DAILY_TOP_WORDS_SQL = f"""
WITH timely AS (FROM {_EVENTS} WHERE epoch_us(arrived_at) - epoch_us(written_at) <= 3600e6)
SELECT * FROM {sql.top_k(sql.counts("day", of=sql.words("timely")), "day")}"""


def stream_watch_list_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the matches for each watch list in six-hour windows that slide hourly."""
    library = Library(spark, folder)
    watch_terms = library.table("watch_terms")
    store = _run_available_now(
        library, feed.keep_watch_list_windows, "line_feed", watch_terms
    )
    return feed.watch_list_windows(store)


STREAM_WATCH_LIST_WINDOWS_SQL = f"""
WITH hits AS (
    SELECT *, (floor(epoch(written_at) / 3600) - unnest(range(6))) * 3600 AS start
    FROM {_DATED_WORDS} JOIN {sql.WATCHED_WORDS} USING (word))
SELECT list_id, to_timestamp(start) AS window_start, to_timestamp(start + 6 * 3600) AS window_end,
       count(*) AS n_hits, count(DISTINCT event_id) AS n_lines, count(DISTINCT word) AS n_terms
FROM hits GROUP BY ALL"""


def stream_trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words whose relative frequency in the feed at least triples day over day."""
    store = _run_available_now(
        Library(spark, folder), feed.keep_trending_words, "line_feed"
    )
    return store.read("trending")


STREAM_TRENDING_WORDS_SQL = f"""
WITH cells AS {sql.counts("day", of=_DATED_WORDS)},
totals AS (SELECT day, sum(cnt) AS total FROM cells GROUP BY ALL)
SELECT today.day, today.word, today.cnt, coalesce(eve.cnt, 0) AS prev_cnt,
       (today.cnt * earlier.total) / ((prev_cnt + 1) * own.total) AS lift
FROM cells AS today
JOIN totals AS own ON own.day = today.day JOIN totals AS earlier ON earlier.day = today.day - 1
LEFT JOIN cells AS eve ON eve.day = today.day - 1 AND eve.word = today.word
WHERE today.cnt >= 5 AND lift >= 3"""


def stream_new_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed words that are absent from the corpus, with their first occurrence."""
    library = Library(spark, folder)
    return _run_available_now(
        library, feed.keep_new_words, "line_feed", library.lines()
    ).read("new_words")


STREAM_NEW_WORDS_SQL = f"""
SELECT word, count(*) OVER (PARTITION BY word) AS cnt, written_at AS first_written_at,
       event_id AS first_event_id, file_name AS first_file
FROM {_DATED_WORDS} WHERE word NOT IN (SELECT word FROM {sql.words()})
QUALIFY row_number() OVER (PARTITION BY word ORDER BY written_at, event_id) = 1"""


def stream_writing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's writing sessions, split by inactivity gaps of over 30 minutes."""
    store = _run_available_now(
        Library(spark, folder), feed.keep_writing_sessions, "line_feed"
    )
    return store.read("sittings")


STREAM_WRITING_SESSIONS_SQL = f"""
WITH sizes AS (SELECT event_id, count(*) AS size FROM {_DATED_WORDS} GROUP BY ALL),
pauses AS (
    SELECT *, epoch_us(written_at) - lag(epoch_us(written_at)) OVER (
        PARTITION BY file_name ORDER BY written_at) AS pause
    FROM {_EVENTS} LEFT JOIN sizes USING (event_id)
    WHERE file_name IS NOT NULL AND written_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (
        PARTITION BY file_name ORDER BY written_at) AS sitting
    FROM pauses)
SELECT file_name, min(written_at) AS started_at, max(written_at) AS ended_at, count(*) AS n_lines,
       coalesce(sum(size), 0)::BIGINT AS n_words
FROM numbered GROUP BY file_name, sitting"""


def stream_file_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the corpus word counts, updated incrementally from the file change stream."""
    library = Library(spark, folder)
    store = _run_available_now(
        library, files.keep_corpus_counts, "file_changes", library.lines()
    )
    return corpus_counts(store)


STREAM_FILE_CHANGE_COUNTS_SQL = (
    f"SELECT * FROM {sql.counts(of=sql.words(sql.CHANGED_CORPUS))}"
)
