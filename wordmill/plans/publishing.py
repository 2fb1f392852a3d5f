"""Incrementally publish one report file per document.

In addition to the counts, the store tracks the document-to-file mapping (``report_files``),
documents with invalid labels (``label_errors``), files an interrupted run may have written
(``pending_reports``) and orphaned files (``withdrawn_reports``). Orphaned files are only recorded:
the library never deletes from user folders, so remove them once they have no more readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.operators.labels import label_error, label_files
from wordmill.plans.reports import DOCUMENT_REPORTS, ReportOptions
from wordmill.sinks.reports import (
    read_texts_by,
    report_file,
    build_report_texts,
    write_texts_by,
)
from wordmill.storage.scratch import materialize, scratch_scope
from wordmill.storage.store import Store


def publish_reports(
    store: Store, options: ReportOptions = ReportOptions()
) -> DataFrame:
    """Sync ``<store>/document_reports`` with the store's document counts.

    Only new and changed reports are written. Returns ``(label, action, file_name)`` for each label
    in this or the previous run. The action is ``added``, ``replaced``, ``kept``, or ``removed``
    (with a null file name). Pending labels are committed before writing, so the next run can
    recover from an interrupted one even if the counts have changed again.
    """
    if (
        store.notes.setdefault("compression", options.compression)
        != options.compression
    ):
        raise ValueError(f"{store.folder} was published with another compression")
    file_col = report_file(F.col("label"), options.compression).alias("report_file")

    with scratch_scope(store.spark) as retain:
        rankings = options.report(store.read("document_counts"), "file_name")
        labelled = label_files(build_report_texts(rankings, "file_name"))
        labelled = materialize(
            labelled.withColumn("digest", F.sha2("report_text", 256))
        )
        reports = labelled.filter("usable")
        manifest = reports.select("label", "file_name", file_col, "digest")
        labels = manifest.select("label")

        actions = retain(
            _diff_reports(_stored(store, "report_files", manifest), manifest)
        )
        changed = actions.filter("action != 'kept'").select("label")
        with store.transaction():
            unfinished = _stored(store, "pending_reports", labels)
            pending = store.overwrite(
                "pending_reports", changed.union(unfinished).distinct()
            )

        to_write = reports.join(pending, "label", "left_semi")
        write_texts_by(
            to_write, "label", f"{store.folder}/{DOCUMENT_REPORTS}", options.compression
        )
        with store.transaction():
            maybe_orphaned = (
                _stored(store, "withdrawn_reports", labels)
                .select("label")
                .union(pending)
            )
            store.overwrite(
                "withdrawn_reports",
                maybe_orphaned.subtract(labels).select("label", file_col),
            )
            errors = labelled.filter("NOT usable").select(
                "file_name", "label", label_error()
            )
            store.overwrite("label_errors", errors)
            store.overwrite("report_files", manifest)
            store.overwrite("pending_reports", labels.limit(0))
        return actions


def with_published_texts(store: Store, actions: DataFrame) -> DataFrame:
    """Add ``report_text`` from each label's file, or null if the label is not published."""
    labels = store.read("report_files").select("label")
    folder = store.folder
    texts = read_texts_by(
        labels, f"{folder}/{DOCUMENT_REPORTS}", store.notes["compression"]
    )
    return actions.join(texts, "label", "left")


def _stored(store: Store, table: str, template_df: DataFrame) -> DataFrame:
    return store.read(table) if table in store else template_df.limit(0)


def _diff_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    action = (
        F.when(F.isnull("earlier"), "added")
        .when(F.isnull("digest"), "removed")
        .when(F.col("earlier") == F.col("digest"), "kept")
        .otherwise("replaced")
    )
    joined = before.selectExpr("label", "digest AS earlier").join(
        after, "label", "full"
    )
    return joined.select("label", action.alias("action"), "file_name")
