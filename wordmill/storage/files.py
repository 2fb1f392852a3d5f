"""Small-file operations on any file system that the cluster is configured for."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Reader and writer options for user-facing files. On a local mount, Hadoop would otherwise add a
# checksum sidecar to each file, which doubles the file count and fails for names with a colon.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class SharedPath:
    """A local, HDFS or object-store path, resolved the way Spark's readers resolve it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = self._java("Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def absolute(self) -> str:
        """Return the absolute path without the scheme and host."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_bytes(self, content: bytes) -> None:
        """Create the file, which must not exist yet."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def move_to(self, target: str, replace: bool = False) -> None:
        """Rename in a single operation. Fails if the target exists, unless ``replace`` is set."""
        if not replace and SharedPath(self._spark, target).exists():
            raise FileExistsError(target)
        rename_enum = self._java("Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        context = self._java("FileContext").getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._path, self._java("Path")(target), options)


class ManagedFolder(SharedPath):
    """A directory created and owned by this run. It is the only path type that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{unique_name(prefix)}")
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> str:
        return self.qualified()

    def __exit__(self, *exc_info) -> None:
        self.remove()


def unique_name(prefix: str) -> str:
    """Generate a file or directory name that is unique across runs and attempts."""
    return f"{prefix}-{uuid.uuid4().hex}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark does not read ``texts[1]`` as ``texts1``."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))
