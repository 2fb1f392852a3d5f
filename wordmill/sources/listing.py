"""Distributed listing of input files on the executors.

Spark's built-in listing silently skips directories like ``_drafts`` and names that end in
``._COPYING_``, and treats every path as a glob. Here only a file's base name determines whether
it is hidden.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from wordmill.session import get_cpu_bound_partitions
from wordmill.storage.files import SharedPath
from wordmill.storage.scratch import materialize
from wordmill.storage.shipping import ship_package
from wordmill.storage.task_files import resolve

# After this many entries, a task stops and its pending directories are redistributed next round.
ENTRIES_PER_TASK = 20_000
# Directory entries are emitted in batches of at most this size, however large the directory is.
ENTRIES_PER_BATCH = 1_000
HIDDEN_PREFIXES = ("_", ".")

_BRACE_PATTERN = re.compile(r"\{([^{}]*)\}")
_ENTRY_SCHEMA = pa.schema(
    {
        "input_no": pa.int32(),
        "path": pa.string(),
        "file_path": pa.string(),
        "unmatched": pa.list_(pa.string()),
        "n_bytes": pa.int64(),
    }
)


class InputPath(NamedTuple):
    """A literal, fully qualified file or directory path and a glob pattern relative to it.

    Patterns are case-sensitive shell globs with brace expansion; wildcards never match a slash.
    A matched directory includes all of its files recursively, as does the empty pattern.
    """

    root: str
    pattern: str = ""


def resolve_existing_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, or raise ``FileNotFoundError`` if it does not exist."""
    shared_path = SharedPath(spark, path)
    if not shared_path.exists():
        raise FileNotFoundError(f"no such input: {path}")
    return shared_path.qualified()


def parse_input_path(spark: SparkSession, path: str) -> InputPath:
    """Split a path into its longest existing prefix and the remaining glob pattern."""
    root = SharedPath(spark, path).qualified()
    pattern_segments = []
    while not SharedPath(spark, f"{root}/").exists():
        root, _, segment = root.rpartition("/")
        pattern_segments.insert(0, segment)
    return InputPath(root, "/".join(pattern_segments))


def list_inputs(spark: SparkSession, inputs: Sequence[InputPath]) -> DataFrame:
    """List non-hidden files as materialized ``(input_no, path, file_path, n_bytes)`` rows.

    ``path`` is fully qualified, and ``file_path`` is relative to the input's root. A file appears
    once per matching input or brace alternative. A directory that cannot be listed fails the job.
    """
    ship_package(spark)
    root_entries = [
        (
            input_no,
            root,
            "",
            [segment for segment in alternative.split("/") if segment],
            None,
        )
        for input_no, (root, pattern) in enumerate(inputs)
        for alternative in _expand_braces(pattern)
    ]
    dirs_df = spark.createDataFrame(pa.table(_to_record_batch(root_entries))).coalesce(
        1
    )
    files_df = None
    while True:
        entries_df = materialize(
            dirs_df.mapInArrow(_walk, from_arrow_schema(_ENTRY_SCHEMA))
        )
        new_files_df = entries_df.where("n_bytes IS NOT NULL").drop("unmatched")
        files_df = files_df.union(new_files_df) if files_df else new_files_df
        dirs_df = entries_df.where("n_bytes IS NULL")
        if dirs_df.isEmpty():
            return files_df
        dirs_df = dirs_df.repartition(get_cpu_bound_partitions(spark), "path")


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Expand files, directories or globs to ``(path, file_path, n_bytes)``, one row per file.

    Raises ``FileNotFoundError`` if a path neither exists nor matches any file.
    """
    raw_paths = [paths] if isinstance(paths, str) else list(paths)
    inputs = [parse_input_path(spark, path) for path in raw_paths]
    files_df = list_inputs(spark, inputs)
    if len(inputs) == 1 and not inputs[0].pattern:
        return files_df.drop("input_no")
    matched_inputs = {
        input_no for (input_no,) in files_df.select("input_no").distinct().collect()
    }
    for input_no, path in enumerate(raw_paths):
        if inputs[input_no].pattern and input_no not in matched_inputs:
            raise FileNotFoundError(f"no such input: {path}")
    return files_df.drop("input_no").dropDuplicates(["path"])


def _expand_braces(pattern: str) -> list[str]:
    match = _BRACE_PATTERN.search(pattern)
    if not match:
        return [pattern]
    prefix = pattern[: match.start()]
    suffix = pattern[match.end() :]
    alternatives = [prefix + choice + suffix for choice in match[1].split(",")]
    return [
        expanded
        for alternative in alternatives
        for expanded in _expand_braces(alternative)
    ]


def _to_record_batch(entries: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(_ENTRY_SCHEMA.names, e)) for e in entries], _ENTRY_SCHEMA
    )


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield files under the given directories, then any unvisited directories with a null size."""
    pending_dirs = [
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    ]
    n_visited = 0
    while pending_dirs and n_visited < ENTRIES_PER_TASK:
        children = _list_children(*pending_dirs.pop()[:-1])
        n_visited += 1
        while child_batch := list(islice(children, ENTRIES_PER_BATCH)):
            pending_dirs += [child for child in child_batch if child[-1] is None]
            n_visited += len(child_batch)
            yield _to_record_batch(
                [child for child in child_batch if child[-1] is not None]
            )
    yield _to_record_batch(pending_dirs)


def _list_children(
    input_no: int, path: str, file_path: str, pattern_segments: list[str]
) -> Iterator[tuple]:
    filesystem, fs_path = resolve(path)
    if not file_path and (root_info := filesystem.get_file_info(fs_path)).is_file:
        path = path.rpartition("/")[0]
        entries = [] if pattern_segments else [root_info]
    else:
        entries = _iter_folder_entries(filesystem, fs_path)
    for entry in entries:
        name = entry.base_name
        remaining_segments = pattern_segments[1:]
        if pattern_segments and not fnmatchcase(name, pattern_segments[0]):
            continue
        fields = (
            input_no,
            f"{path}/{name}",
            f"{file_path}/{name}".lstrip("/"),
            remaining_segments,
        )
        if entry.type == fs.FileType.Directory:
            yield *fields, None
        elif (
            entry.is_file
            and not remaining_segments
            and not name.startswith(HIDDEN_PREFIXES)
        ):
            yield *fields, entry.size


def _iter_folder_entries(
    filesystem: fs.FileSystem, directory: str
) -> Iterator[fs.FileInfo]:
    """Yield directory entries, lazily on local mounts, since PyArrow only lists all at once."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(directory) as entries:
            yield from (filesystem.get_file_info(entry.path) for entry in entries)
    else:
        yield from filesystem.get_file_info(fs.FileSelector(directory))
