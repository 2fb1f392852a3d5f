"""Tests for streaming jobs across multiple input batches, with restarts and crash recovery."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.batches import run_concurrently, selected_names
from tests.compare import fetch_rows, rows
from tests.conftest import settings
from tests.libraries import make_arrow_table, at
from wordmill import Library, Tokenizer
from wordmill.plans.incremental import corpus_counts
from wordmill.session import CLUSTER_BYTES, ROCKSDB_STATE_CONF
from wordmill.storage.store import Store
from wordmill.streaming import feed, files
from wordmill.streaming.jobs import StreamJob

TOKENIZER = Tokenizer.standard()


def make_table_reader(table_name):
    return lambda store: store.read(table_name)


# Query name -> (job function, streaming source table, static tables, result reader).
JOBS = {
    "stream_word_counts": (
        feed.keep_word_counts,
        "line_feed",
        [],
        make_table_reader("word_counts"),
    ),
    "stream_document_reports": (
        feed.keep_document_reports,
        "line_feed",
        [],
        make_table_reader("rankings"),
    ),
    "stream_daily_top_words": (
        feed.keep_daily_top_words,
        "line_feed",
        [],
        make_table_reader("rankings"),
    ),
    "stream_trending_words": (
        feed.keep_trending_words,
        "line_feed",
        [],
        make_table_reader("trending"),
    ),
    "stream_writing_sessions": (
        feed.keep_writing_sessions,
        "line_feed",
        [],
        make_table_reader("sittings"),
    ),
    "stream_new_words": (
        feed.keep_new_words,
        "line_feed",
        ["corpus_lines"],
        make_table_reader("new_words"),
    ),
    "stream_rolling_report": (
        feed.keep_rolling_report,
        "line_feed",
        [],
        lambda store: store.read("ranking").drop("report_line"),
    ),
    "stream_watch_list_windows": (
        feed.keep_watch_list_windows,
        "line_feed",
        ["watch_terms"],
        feed.watch_list_windows,
    ),
    "stream_file_change_counts": (
        files.keep_corpus_counts,
        "file_changes",
        ["corpus_lines"],
        corpus_counts,
    ),
}


class StreamHarness:
    """Appends files to a streaming source and restarts the job to process each one."""

    def __init__(self, spark, base_dir: Path, source, start, *args):
        self.library = Library(spark, str(base_dir))
        self.source = source
        self.start, self.arguments = start, args
        self.inbox = base_dir / f"{source}.parquet"
        self.out = base_dir / "out"
        self.inbox.mkdir(parents=True)

    def deliver(self, table) -> Store:
        pq.write_table(table, self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet")
        return self.catch_up()

    def catch_up(self) -> Store:
        job = StreamJob(self.library.spark, str(self.out))
        return self.start(job, self.library.stream(self.source), *self.arguments).wait()

    def forget_batch(self, batch_id: int) -> None:
        """Delete commit markers to simulate a crash after the sink's commit but before Spark's."""
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            for marker in self.out.glob(f"checkpoints/*/commits/{name}"):
                marker.unlink()


@pytest.fixture(scope="module")
def in_three_deliveries(request, spark, odd_library, tmp_path_factory):
    library = Library(spark, odd_library)
    base_dir = tmp_path_factory.mktemp("streams")

    def run_job(name):
        start, source, static_tables, read_result = JOBS[name]
        args = [*map(library.table, static_tables), library.tokenizer()]
        harness = StreamHarness(spark, base_dir / name, source, start, *args)
        table = pq.read_table(f"{odd_library}/{source}.parquet")
        batch_size = len(table) // 3
        harness.deliver(table[:batch_size])
        last_batch_id = harness.deliver(table[batch_size : 2 * batch_size]).notes[
            "batch_id"
        ]
        harness.forget_batch(last_batch_id)
        store = harness.deliver(table[2 * batch_size :])
        # Advancing the watermark triggers an extra no-data micro-batch.
        max_empty_batches = 3 if start is feed.keep_rolling_report else 0
        assert 2 <= store.notes["batch_id"] <= 2 + max_empty_batches
        return read_result(store), harness.out

    with settings(spark, {CLUSTER_BYTES.key: "0"}):
        return run_concurrently(run_job, selected_names(request))


@pytest.mark.parametrize(
    ("name", "reason"),
    [
        (
            "stream_document_reports",
            "CASE WHEN file_name IS NULL THEN 'no file name' END",
        ),
        (
            "stream_daily_top_words",
            "CASE WHEN written_at IS NULL THEN 'undated' "
            "WHEN epoch(arrived_at) - epoch(written_at) > 3600 THEN 'late' END",
        ),
    ],
)
def test_rejected_events_are_quarantined_once(
    spark, in_three_deliveries, odd_library, name, reason
):
    _, output_dir = in_three_deliveries[name].result()
    sql = f"SELECT DISTINCT event_id, {reason} AS why FROM line_feed WHERE why IS NOT NULL"
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine"))
    assert rows(quarantine_df.select("event_id", "reason")) == sorted(
        fetch_rows(odd_library, sql)
    )


def make_feed_events(*events):
    return make_arrow_table(
        "line_feed", [(event_id, "work", ts, ts, text) for event_id, ts, text in events]
    )


def test_partially_failed_batch_is_replayed(spark, tmp_path, monkeypatch):
    harness = StreamHarness(
        spark, tmp_path, "line_feed", feed.keep_document_reports, TOKENIZER, 1
    )
    harness.deliver(make_feed_events((1, at(), "king king fool")))
    original_upsert = Store.upsert

    def upsert_and_fail(*args):
        original_upsert(*args)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "upsert", upsert_and_fail)
        harness.deliver(make_feed_events((2, at(), "fool fool")))
    assert rows(Store(spark, str(harness.out)).read("rankings")) == [
        ("work", 1, "king", 2)
    ]
    assert rows(harness.catch_up().read("rankings")) == [("work", 1, "fool", 3)]


def test_arrival_watermark_evicts_event_ids_but_keeps_counts(spark, tmp_path):
    def start(job, lines):
        return feed.keep_word_counts(
            job, lines.withWatermark("arrived_at", "1 day"), TOKENIZER
        )

    harness = StreamHarness(spark, tmp_path, "line_feed", start)
    harness.deliver(make_feed_events((1, at(), "king"), (2, at(days=5), "king")))
    store = harness.deliver(
        make_feed_events((2, at(days=5), "king"), (3, at(days=5), "king king"))
    )
    assert rows(store.read("word_counts")) == [("king", 4, 3)]
    state_reader = spark.read.format("statestore").option("operatorId", 1)
    dedup_state = state_reader.load(str(harness.out / "checkpoints/tables"))
    assert rows(dedup_state.select("key.event_id")) == [(2,), (3,)]


def read_state_keys(harness, operator_id, column):
    state_reader = harness.library.spark.read.format("statestore").option(
        "operatorId", operator_id
    )
    return rows(
        state_reader.load(str(harness.out / "checkpoints/tables")).select(
            f"key.{column}"
        )
    )


def test_rolling_report_evicts_expired_days_from_output_and_state(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "line_feed", feed.keep_rolling_report, TOKENIZER
    )
    old_event = (1, at(), "king king")
    recent_event = (2, at(days=13), "fool")
    harness.deliver(make_feed_events(old_event, recent_event))
    harness.deliver(make_feed_events((3, at(days=19), None)))
    store = harness.deliver(make_feed_events(old_event, recent_event))
    assert (harness.out / "corpus_report.txt").read_text() == "1: fool, 1\n"
    assert store.read("leaders").filter("word = 'king'").isEmpty()
    assert read_state_keys(harness, 1, "event_id") == [(2,), (3,)]
    assert ("king",) not in read_state_keys(harness, 0, "word")


def test_known_words_are_excluded_from_state_store(
    spark, corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(feed, "MAX_HOT_KEYS", 1)
    known_lines = corpus({"play": ["king king queen"]})
    harness = StreamHarness(
        spark, tmp_path, "line_feed", feed.keep_new_words, known_lines, TOKENIZER
    )
    harness.deliver(make_feed_events((1, at(), "king queen comet")))
    assert read_state_keys(harness, 0, "word") == [("comet",)]


def test_job_uses_rocksdb_in_any_session_and_rejects_changed_options(spark, tmp_path):
    session = spark.newSession()
    for key in ROCKSDB_STATE_CONF:
        session.conf.unset(key)
    harness = StreamHarness(
        session, tmp_path, "line_feed", feed.keep_document_reports, TOKENIZER, 1
    )
    harness.deliver(make_feed_events((1, at(), "king")))
    assert "RocksDB" in (harness.out / "checkpoints/tables/offsets/0").read_text()
    assert not any(session.conf.get(key, None) for key in ROCKSDB_STATE_CONF)
    for harness.arguments in [(TOKENIZER, 3), (Tokenizer.standard(["king"]), 1)]:
        with pytest.raises(ValueError, match="other rules or options"):
            harness.catch_up()


def test_late_event_merges_two_sessions(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "line_feed", feed.keep_writing_sessions, TOKENIZER
    )
    store = harness.deliver(
        make_feed_events((1, at(), "one"), (2, at(minutes=60), "two"))
    )
    assert store.read("sittings").count() == 2
    merged_sessions = harness.deliver(make_feed_events((3, at(minutes=30), None))).read(
        "sittings"
    )
    duration_minutes = F.timestamp_diff("minute", "started_at", "ended_at")
    assert rows(merged_sessions.select(duration_minutes, "n_lines", "n_words")) == [
        (60, 3, 2)
    ]


def test_late_event_for_previous_day_retracts_trending_word(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "line_feed", feed.keep_trending_words, TOKENIZER
    )
    store = harness.deliver(
        make_feed_events((1, at(), "calm " * 3), (2, at(days=1), "comet " * 5))
    )
    assert rows(store.read("trending").drop("day")) == [("comet", 5, 0, 3.0)]
    assert (
        harness.deliver(make_feed_events((3, at(), "comet"))).read("trending").isEmpty()
    )


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    (tmp_path / "in").mkdir()
    job = StreamJob(spark, str(tmp_path / "out"), interval="200 milliseconds")
    files.maintain_corpus_report(
        job, files.stream_documents(job, str(tmp_path / "in")), TOKENIZER
    )
    deadline = time.monotonic() + 300
    try:
        for file_number in (1, 2):
            (tmp_path / "in/.arriving").write_text("king")
            (tmp_path / "in/.arriving").rename(tmp_path / f"in/{file_number}.txt")
            while Store(spark, job.out).notes.get("batch_id") != file_number - 1:
                assert time.monotonic() < deadline and all(
                    query.isActive for query in job.queries
                )
                time.sleep(0.2)
            assert (
                tmp_path / "out/corpus_report.txt"
            ).read_text() == f"1: king, {file_number}\n"
    finally:
        job.stop()
    assert rows(job.wait().read("ranking")) == [(1, "king", 2, "1: king, 2")]
