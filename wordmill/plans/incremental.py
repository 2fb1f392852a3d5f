"""Incremental word counts that apply file changes without re-tokenizing unchanged files.

The store contains ``document_counts``, optionally ``corpus_counts``, the latest version applied to
each file (``file_versions``) and the changes that failed validation (``rejected_changes``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.operators.counts import count_words, merge_counts
from wordmill.operators.joins import estimate_size_bytes
from wordmill.operators.ranking import compare_top_terms, top_per_group
from wordmill.plans.reports import CORPUS_REPORT_FILE, ReportOptions
from wordmill.session import CLUSTER_BYTES
from wordmill.sinks.reports import write_report
from wordmill.sources.stored_counts import validate_rows
from wordmill.storage.scratch import materialize
from wordmill.storage.store import Store, cluster_by_key
from wordmill.tokenizer import Tokenizer

PUT = "put"
DELETE = "delete"


def open_count_store(
    lines: DataFrame, folder: str, tokenizer: Tokenizer, corpus_totals: bool = True
) -> Store:
    """Open the count store in ``folder``, initializing it from ``lines`` if it is new."""
    store = Store(lines.sparkSession, folder)
    store.require_settings(tokenizer)
    if "document_counts" not in store:
        counts = count_words(lines, tokenizer, "file_name")
        if estimate_size_bytes(lines) > CLUSTER_BYTES.of(store.spark):
            counts = cluster_by_key(counts, ["file_name"])
        with store.transaction():
            counts = store.overwrite("document_counts", counts)
            if corpus_totals:
                store.overwrite("corpus_counts", merge_counts(counts))
    return store


def corpus_counts(store: Store) -> DataFrame:
    """Return the current corpus ``(word, cnt)``, excluding words whose count dropped to zero."""
    return store.read("corpus_counts").filter(F.col("cnt") > 0)


def apply_changes(store: Store, changes: DataFrame, tokenizer: Tokenizer) -> None:
    """Apply ``changes`` to the store. Requires an open transaction.

    The latest change per file by ``(changed_at, change_id)`` takes precedence, even across calls.
    Duplicate and stale changes are ignored, so a late-arriving put never restores a deleted file.
    """
    store.require_settings(tokenizer)
    accepted, rejected = validate_rows(changes, F.col("change_kind").isin(PUT, DELETE))
    store.upsert("rejected_changes", rejected.distinct(), ["change_id"])
    newer_changes = materialize(_filter_newer_changes(store, accepted))
    store.upsert(
        "file_versions", newer_changes.select("file_name", "version"), ["file_name"]
    )

    files = newer_changes.select("file_name")
    old_counts = (
        store.rows_for("document_counts", files) if "corpus_counts" in store else None
    )
    lines = tokenizer.as_lines(newer_changes.filter(F.col("change_kind") == PUT))
    new_counts = store.replace(
        "document_counts", count_words(lines, tokenizer, "file_name"), files
    )
    if old_counts is not None:
        deltas = merge_counts(
            new_counts.unionByName(old_counts.withColumn("cnt", -F.col("cnt")))
        )
        store.add_up("corpus_counts", deltas.filter(F.col("cnt") != 0), ["word"])


def _filter_newer_changes(store: Store, changes: DataFrame) -> DataFrame:
    versioned = changes.withColumn("version", F.struct("changed_at", "change_id"))
    latest = top_per_group(versioned, ["file_name"], [F.desc("version")], k=1)
    if "file_versions" in store:
        stored_versions = store.read("file_versions").withColumnRenamed(
            "version", "stored"
        )
        is_newer = F.col("stored").isNull() | (F.col("version") > F.col("stored"))
        latest = latest.join(stored_versions, "file_name", "left").filter(is_newer)
    return latest.select("file_name", "version", "change_kind", "text")


def update_document_counts(
    store: Store, changes: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Apply ``changes`` in one commit and return the current ``(file_name, word, cnt)``."""
    with store.transaction():
        apply_changes(store, changes, tokenizer)
    return store.read("document_counts")


def refresh_corpus_report(
    store: Store,
    changes: DataFrame,
    tokenizer: Tokenizer,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Apply ``changes``, overwrite the report file, and compare the old and new top words."""
    before = corpus_counts(store)
    with store.transaction():
        apply_changes(store, changes, tokenizer)
    after = corpus_counts(store)
    report_file = f"{store.folder}/{CORPUS_REPORT_FILE}"
    write_report(options.report(after), report_file, options.compression, replace=True)
    return compare_top_terms(before, after, options.k)
