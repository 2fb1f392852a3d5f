"""Tests for mutable tables: commits, partial failures and idempotent reprocessing."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import rows
from tests.libraries import at, make_dataframe
from wordmill import ReportOptions, Tokenizer
from wordmill.plans import incremental, resumable, stages
from wordmill.storage import scratch
from wordmill.storage import store as store_module
from wordmill.storage.store import Store

TOKENIZER = Tokenizer.standard()
FILES = {"one": ["king king queen"], "two": ["fool king"]}


@pytest.fixture
def table(spark):
    def build_df(*pairs):
        return spark.sql(f"VALUES {', '.join(map(str, pairs))} AS pairs(key, value)")

    return build_df


def with_failing_column(df, column):
    """Replace ``column`` with an expression that raises an error when evaluated."""
    data_type = df.schema[column].dataType
    return df.withColumn(
        column, F.raise_error(F.lit("made-up failure")).cast(data_type)
    )


def test_failed_transaction_rolls_back_all_tables(spark, table, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.transaction(step=1):
        store.append("first", table((1, 1)))
    with pytest.raises(PySparkException), store.transaction(step=2):
        store.overwrite("first", table((2, 2)))
        store.append("second", with_failing_column(table((3, 3)), "value"))
    for reader in (store, Store(spark, str(tmp_path))):
        assert rows(reader.read("first")) == [(1, 1)]
        assert "second" not in reader and reader.notes == {"step": 1}


def test_concurrent_writer_cannot_overwrite_commit(spark, table, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    with first_writer.transaction():
        first_writer.append("rows", table((1, 1)))
    with pytest.raises(FileExistsError), second_writer.transaction():
        second_writer.append("rows", table((2, 2)))
    assert rows(Store(spark, str(tmp_path)).read("rows")) == [(1, 1)]


def test_updates_and_compaction_match_reference_dict(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    rng = random.Random(1)
    expected = {key: key for key in range(500)}
    store = Store(spark, str(tmp_path))
    with store.transaction():
        store.append(
            "rows", spark.range(0, 500, 1, 1).selectExpr("int(id) key", "int(id) value")
        )
    for step in range(12):
        upsert_key, delete_key = rng.sample(range(6), 2)
        store = Store(spark, str(tmp_path))
        with store.transaction():
            expected[upsert_key] = -step
            if step % 2:
                store.upsert("rows", table((upsert_key, -step)), ["key"])
            else:
                expected.pop(delete_key, None)
                store.replace(
                    "rows",
                    table((upsert_key, -step)),
                    table((upsert_key, 0), (delete_key, 0))[["key"]],
                )
        assert rows(store.read("rows")) == sorted(expected.items())
    assert store.version == 13
    files = [
        Path(uri.removeprefix("file://")) for uri in store.read("rows").inputFiles()
    ]
    scanned_dirs = {str(file.parent) for file in files}
    assert (
        scanned_dirs <= store.folders_in_use() < set(map(str, tmp_path.glob("rows/*")))
    )


def test_interrupted_report_resumes_without_recounting(
    spark, corpus, tmp_path, monkeypatch
):
    lines, output_dir = corpus(FILES), str(tmp_path)
    original_rank = ReportOptions.rank
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(
            ReportOptions,
            "rank",
            lambda *args: with_failing_column(original_rank(*args), "cnt"),
        )
        resumable.run_resumable_report(lines, output_dir, TOKENIZER)
    assert "corpus_counts" in Store(
        spark, output_dir
    ) and "corpus_ranking" not in Store(spark, output_dir)

    for _ in range(2):
        assert rows(
            resumable.run_resumable_report(
                with_failing_column(lines, "text"), output_dir, TOKENIZER
            )
        ) == [
            ("corpus", "", 1, "king", 3),
            ("corpus", "", 2, "fool", 1),
            ("corpus", "", 3, "queen", 1),
            ("document", "one", 1, "king", 2),
            ("document", "one", 2, "queen", 1),
            ("document", "two", 1, "fool", 1),
            ("document", "two", 2, "king", 1),
        ]
        assert Store(spark, output_dir).version == 4
    with pytest.raises(ValueError, match="other rules"):
        resumable.run_resumable_report(lines, output_dir, Tokenizer.standard(["king"]))


def test_merge_runs_is_idempotent(spark, tmp_path):
    first_run = [(1, 1, "king\t2"), (1, 2, "broken")]
    second_run = [(2, 1, "king\t3"), (2, 2, "fool\t1")]
    store = Store(spark, str(tmp_path))
    for batch in (first_run, first_run + second_run, second_run):
        stages.merge_runs(
            store, "count_lines", make_dataframe(spark, "count_lines", batch)
        )
    subtotals = make_dataframe(spark, "archive_counts", [(1, "file", "king", 10)] * 2)
    merged_df = stages.merge_runs(store, "subtotals", subtotals)
    assert rows(merged_df) == [("fool", 1, 1), ("king", 25, 3)]
    assert rows(store.read("count_lines_rejected")) == [(1, 2, "broken")]


def test_refresh_updates_only_changed_documents_and_is_idempotent(
    spark, corpus, tmp_path
):
    change_log = [
        (1, "one", at(), "put", "castle castle"),
        (2, "two", at(), "touch", None),
    ]
    changes = make_dataframe(spark, "file_changes", change_log)
    store = incremental.open_count_store(corpus(FILES), str(tmp_path), TOKENIZER)
    initial_files = set(store.read("document_counts").inputFiles())

    rank_changes = incremental.refresh_corpus_report(
        store, changes, TOKENIZER, ReportOptions(k=1)
    )
    assert rows(rank_changes) == [("castle", None, 1, 0, 2), ("king", 1, None, 3, 1)]
    store = incremental.open_count_store(
        with_failing_column(corpus(FILES), "text"), str(tmp_path), TOKENIZER
    )
    incremental.refresh_corpus_report(store, changes, TOKENIZER)

    counts = store.read("document_counts")
    assert rows(counts) == [
        ("one", "castle", 2),
        ("two", "fool", 1),
        ("two", "king", 1),
    ]
    assert initial_files <= set(counts.inputFiles())
    assert rows(store.read("rejected_changes").select("change_id")) == [(2,)]
    assert (
        tmp_path / "corpus_report.txt"
    ).read_text() == "1: castle, 2\n2: fool, 1\n3: king, 1\n"
    with pytest.raises(ValueError, match="other rules"):
        incremental.update_document_counts(
            store, changes, Tokenizer(case_sensitive=True)
        )


def test_scratch_scope_deletes_its_tables_on_exit(spark, table):
    outer_df = scratch.materialize(table((1, 1)))
    with scratch.scratch_scope(spark):
        inner_path = Path(
            scratch.materialize(outer_df).inputFiles()[0].removeprefix("file://")
        )
        assert inner_path.exists()
    assert not inner_path.exists() and rows(outer_df) == [(1, 1)]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=cluster_context
    )
    assert scratch.get_scratch_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=cluster_context))
