"""Direct file I/O from tasks, for file names and formats that Spark's writers do not support.

Paths must be fully qualified, as returned by ``SharedPath.qualified``, and can be on any file
system that PyArrow supports: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

from urllib.parse import quote

from pyarrow import fs

from wordmill.storage.files import unique_name


def resolve(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified path to its PyArrow file system and the path within it."""
    scheme, _, location = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        quote(f"{'s3' if scheme == 's3a' else scheme}:{location}", "/:@")
    )


def read_file(path: str) -> bytes:
    filesystem, fs_path = resolve(path)
    with filesystem.open_input_file(fs_path) as file:
        return file.read()


def write_file(path: str, content: bytes) -> None:
    """Atomically create or replace a file in an existing directory.

    A failed or retried task therefore leaves neither partial nor duplicate output.
    """
    filesystem, fs_path = resolve(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/{unique_name('.draft')}"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    filesystem.move(temp_path, fs_path)
