"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and has a
known size that can be used to choose a join strategy.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wordmill.storage.files import ManagedFolder, escape_glob, unique_name

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def get_application_folder(spark: SparkSession) -> str:
    """Get or create this application's shared scratch directory, which is deleted on exit."""
    root = get_scratch_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        folder = ManagedFolder(spark, root, "wordmill")
        folder.remove_at_exit()
        _application_folders[cache_key] = folder.qualified()
    return _application_folders[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up with the current scope, or on exit if unscoped."""
    return (
        f"{_scope_folder.get() or get_application_folder(spark)}/{unique_name(prefix)}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created in the block on exit, e.g. after each micro-batch.

    Yields a function like ``materialize`` for results that must outlive the block.
    """
    parent_folder = _scope_folder.get() or get_application_folder(spark)

    def materialize_in_parent(rows: DataFrame) -> DataFrame:
        return _stored(
            rows, f"{parent_folder}/{unique_name('table')}", rows.sparkSession
        )

    with ManagedFolder(spark, parent_folder, "scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield materialize_in_parent
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a scan of it, avoiding recomputation.

    The result is bound to ``read_session``, which defaults to the session of ``rows``.
    """
    spark = read_session or rows.sparkSession
    return _stored(rows, scratch_path(spark, "table"), spark)


def _stored(rows: DataFrame, path: str, read_session: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return read_session.read.schema(rows.schema).parquet(escape_glob(path))


class IterationCheckpoint:
    """Checkpointed state of an iterative job. Storing a new version deletes the previous one."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        folder = ManagedFolder(
            spark, _scope_folder.get() or get_application_folder(spark), "state"
        )
        checkpoint_df = _stored(rows, f"{folder.qualified()}/table", spark)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return checkpoint_df
