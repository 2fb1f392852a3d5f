"""Validate input files and ingest them into tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.formats import base_name, is_hidden
from wordmill.functions.text import BYTE_ORDER_MARK
from wordmill.operators.joins import skew_join
from wordmill.sinks.tables import write_table
from wordmill.sources.listing import list_files
from wordmill.sources.rules import read_rule_lines, build_rule_table
from wordmill.sources.text_files import explode_numbered_lines, read_chunks
from wordmill.storage.scratch import materialize
from wordmill.storage.store import Store


def ingest_rules(
    spark: SparkSession,
    pattern_files: Sequence[str],
    stop_word_files: Sequence[str],
    out: str,
) -> DataFrame:
    """Write deduplicated rules from all files to the table ``out``, flagging invalid regexes."""
    return write_table(
        build_rule_table(read_rule_lines(spark, pattern_files, stop_word_files)), out
    )


def ingest_folder(
    spark: SparkSession, folder: str, out: str, expected_files: DataFrame | None = None
) -> Store:
    """Incrementally load new, non-empty files from ``folder`` into the store ``out``.

    The store contains the ``lines`` (see :func:`read_ingested_lines`), the ``loaded`` paths, and
    the ``unreadable`` paths, which are retried on the next run. A file is unreadable if any part of
    it cannot be read, or if its ``file_path`` is in ``expected_files`` but it is missing or empty.
    """
    store = Store(spark, out)
    with store.transaction():
        pending = list_files(spark, folder).filter("n_bytes > 0")
        if expected_files is not None:
            visible = expected_files.filter(~is_hidden(base_name(F.col("file_path"))))
            pending = pending.join(
                visible.select("file_path").distinct(), "file_path", "full"
            )
        if "loaded" in store:
            pending = materialize(
                pending.join(store.read("loaded"), "file_path", "left_anti")
            )

        chunks = materialize(read_chunks(pending.dropna(subset="path"), lenient=True))
        failed = chunks.filter("n_lines IS NULL").select("file_path")
        missing = pending.filter("path IS NULL").select("file_path")
        unreadable = store.overwrite("unreadable", failed.union(missing).distinct())
        store.append(
            "lines",
            skew_join(
                explode_numbered_lines(chunks), unreadable, "file_path", "left_anti"
            ),
        )
        store.append("loaded", pending.select("file_path").subtract(unreadable))
    return store


def read_ingested_lines(store: Store) -> DataFrame:
    """Return ``(file_path, line_no, file_name, text)`` for all ingested lines."""
    file_name = base_name(F.col("file_path")).alias("file_name")
    return store.read("lines").select("file_path", "line_no", file_name, "text")


def audit_listing(listing: DataFrame) -> DataFrame:
    """Profile each path in a ``(file_path, file_bytes)`` listing to detect issues before a run.

    File contents are inspected map-side; only the audit results are shuffled.
    """
    content = F.col("file_bytes")
    file_name = base_name(F.col("file_path"))
    status = (
        F.when(is_hidden(file_name), "hidden")
        .when(content.isNull(), "unreadable")
        .when(F.length(content) == 0, "empty")
        .when(~F.is_valid_utf8(content.cast("string")), "malformed")
        .otherwise("ok")
    )
    grouped = listing.groupBy(
        "file_path",
        file_name.alias("file_name"),
        status.alias("status"),
        F.length(content).cast("long").alias("n_bytes"),
        F.startswith(content, F.lit(BYTE_ORDER_MARK.encode())).alias("has_bom"),
        _classify_line_endings(F.decode(content, "ISO-8859-1")).alias("line_ends"),
    )
    profiles = materialize(grouped.agg(F.count("*").alias("times_listed")))
    name_flags = profiles.groupBy("file_name").agg(
        (F.count("*") > 1).alias("name_shared")
    )
    return skew_join(profiles, name_flags, "file_name").select(
        "file_path",
        "times_listed",
        "status",
        "n_bytes",
        "has_bom",
        "line_ends",
        "name_shared",
    )


def _classify_line_endings(text: Column) -> Column:
    without_crlf = F.replace(text, F.lit("\r\n"), F.lit(" "))
    endings = F.concat_ws(
        " ",
        F.when(text.contains("\r\n"), "crlf"),
        F.when(without_crlf.contains("\r"), "cr"),
        F.when(without_crlf.contains("\n"), "lf"),
    )
    style = (
        F.when(endings == "", "none")
        .when(endings.contains(" "), "mixed")
        .otherwise(endings)
    )
    return F.when(text.isNotNull(), style)
