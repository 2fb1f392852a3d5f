"""Tests that published reports stay in sync with their documents across failures and reruns."""

import pytest

from tests.compare import rows
from tests.libraries import at, make_dataframe
from wordmill import ReportOptions, Tokenizer
from wordmill.plans import incremental, publishing
from wordmill.storage.store import Store

TOKENIZER = Tokenizer.standard()


@pytest.fixture
def published(corpus, tmp_path):
    def build_published_store(files):
        store = incremental.open_count_store(
            corpus(files), str(tmp_path), TOKENIZER, False
        )
        publishing.publish_reports(store)
        return store

    return build_published_store


def apply_document_changes(store, text_by_name):
    """Upsert each document by name, or delete it if its text is null or empty."""
    change_log = [
        (100 * store.version + i, name, at(), "put" if text else "delete", text)
        for i, (name, text) in enumerate(text_by_name.items())
    ]
    incremental.update_document_counts(
        store, make_dataframe(store.spark, "file_changes", change_log), TOKENIZER
    )


def get_file_stats(directory):
    return {
        path.name: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in directory.iterdir()
    }


def test_only_new_and_changed_reports_are_written(published, tmp_path):
    report_dir = tmp_path / "document_reports"
    long_name = "n" * 255
    store = published(
        {name: ["king"] for name in ["same.txt", "edit.txt", "gone.txt", "ab.txt"]}
    )
    stats_before = get_file_stats(report_dir)
    edits = {"same.txt": "KING", "edit.txt": "fool", "gone.txt": None}
    apply_document_changes(
        store, edits | dict.fromkeys(["a-b.txt", "-.txt", long_name], "crown")
    )

    assert rows(
        publishing.with_published_texts(store, publishing.publish_reports(store))
    ) == [
        ("ab", "removed", None, None),
        ("edit", "replaced", "edit.txt", "1: fool, 1\n"),
        ("gone", "removed", None, None),
        (long_name, "added", long_name, "1: crown, 1\n"),
        ("same", "kept", "same.txt", "1: king, 1\n"),
    ]
    assert rows(store.read("label_errors")) == [
        ("-.txt", "", "empty label"),
        ("a-b.txt", "ab", "shared label"),
        ("ab.txt", "ab", "shared label"),
    ]
    stats_after = get_file_stats(report_dir)
    tracked_files = {row.report_file for row in store.read("report_files").collect()}
    assert stats_after["same.txt"] == stats_before["same.txt"] and set(
        stats_after
    ) == tracked_files | {"ab.txt", "gone.txt"}

    assert {row.action for row in publishing.publish_reports(store).collect()} == {
        "kept"
    }
    assert rows(store.read("withdrawn_reports")) == [
        ("ab", "ab.txt"),
        ("gone", "gone.txt"),
    ]
    assert get_file_stats(report_dir) == stats_after

    apply_document_changes(store, {"a-b.txt": None})
    publishing.publish_reports(store)
    assert rows(store.read("withdrawn_reports")) == [("gone", "gone.txt")]
    with pytest.raises(ValueError, match="another compression"):
        publishing.publish_reports(store, ReportOptions(compression="gzip"))


def test_interrupted_publish_recovers_after_change_is_reverted(
    published, tmp_path, monkeypatch
):
    store = published({"one.txt": ["king"]})
    original_write = publishing.write_texts_by
    report_path = tmp_path / "document_reports" / "one.txt"

    def write_and_fail(*args):
        original_write(*args)
        raise InterruptedError("made-up failure")

    apply_document_changes(store, {"one.txt": "fool", "two.txt": "fool"})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publishing, "write_texts_by", write_and_fail)
        publishing.publish_reports(store)
    assert report_path.read_text() == "1: fool, 1\n"

    store = Store(store.spark, store.folder)
    apply_document_changes(store, {"one.txt": "king", "two.txt": None})
    assert rows(publishing.publish_reports(store)) == [("one", "kept", "one.txt")]
    assert report_path.read_text() == "1: king, 1\n"
    assert rows(store.read("withdrawn_reports")) == [("two", "two.txt")]
