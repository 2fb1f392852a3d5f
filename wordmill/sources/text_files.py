"""Readers for the text files in a file listing.

Text is decoded as UTF-8 with the BOM stripped and malformed sequences replaced by U+FFFD. Lines
end at LF, CRLF or CR. Tasks read line-aligned chunks, in parallel for large files, and the JVM
decodes and splits them. File extensions are ignored unless decompression is enabled.
"""

from __future__ import annotations

import bz2
import gzip
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wordmill.functions.text import BYTE_ORDER_MARK
from wordmill.operators.joins import skew_join
from wordmill.session import WHOLE_FILE_BYTES, get_cpu_bound_partitions
from wordmill.sources.listing import HIDDEN_PREFIXES, list_files
from wordmill.storage.scratch import materialize
from wordmill.storage.shipping import ship_package
from wordmill.storage.task_files import resolve

PLAIN = "plain"
COMPRESSION_BY_SUFFIX = {".gz": "gzip", ".bz2": "bzip2", ".zip": "zip"}
# Flush buffered chunks at this size, since transferring them to the JVM copies them.
BATCH_BYTES = 1 << 20

_LINE_END = re.compile(rb"\n|\r(?=[^\n])")
_READ_ERRORS = (OSError, EOFError, RuntimeError, zipfile.BadZipFile, zlib.error)
_CHUNK_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "packing": pa.string(),
        "file_name": pa.string(),
        "start": pa.int64(),
        "n_lines": pa.int64(),
        "content": pa.binary(),
    }
)


def read_documents(
    spark: SparkSession, paths: str | Sequence[str], unpack: bool = False
) -> DataFrame:
    """Read the given files, directories or globs as ``(file_name, text)``, one row per line."""
    return explode_lines(read_chunks(list_files(spark, paths), unpack), "file_name")


def read_chunks(
    files_df: DataFrame, unpack: bool = False, lenient: bool = False
) -> DataFrame:
    """Read the files in a batch or streaming listing as line-aligned chunks.

    Returns ``(file_path, packing, file_name, start, n_lines, content)``. Every document has at
    least one chunk, ``start`` orders its chunks, and ``content`` holds their lines joined by LF.
    With ``unpack``, a ``.gz`` or ``.bz2`` file is decompressed and named without that extension,
    and each member of a ``.zip`` becomes a document with the path ``<archive>/<member>``.

    A corrupt or missing file fails the job with an error that includes its path. If ``lenient``
    is set, it produces a chunk with a null ``n_lines`` instead.
    """
    spark = files_df.sparkSession
    ship_package(spark)
    split_bytes = WHOLE_FILE_BYTES.of(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for chunk in _read_split(split, split_bytes, lenient):
                buffer.append(chunk)
                buffer_bytes += len(chunk["content"]) + len(chunk["file_path"])
                if buffer_bytes >= min(split_bytes, BATCH_BYTES):
                    yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)

    codec_exprs = [
        F.when(F.col("path").endswith(suffix), codec)
        for suffix, codec in COMPRESSION_BY_SUFFIX.items()
        if unpack
    ]
    with_codec_df = files_df.withColumn(
        "packing", F.coalesce(*codec_exprs, F.lit(PLAIN))
    )
    last_offset = F.when(
        (F.col("packing") == PLAIN) & (F.col("n_bytes") > 0), F.col("n_bytes") - 1
    )
    offsets = F.sequence(F.lit(0), last_offset.otherwise(0), F.lit(split_bytes))
    splits_df = with_codec_df.select(
        "path", "file_path", "packing", F.explode(offsets).alias("start")
    )
    repartitioned_df = splits_df.repartition(
        get_cpu_bound_partitions(spark), "path", "start"
    )
    return repartitioned_df.mapInArrow(read_partition, from_arrow_schema(_CHUNK_SCHEMA))


def _split_lines() -> Column:
    text = F.make_valid_utf8(F.col("content").cast("string"))
    return F.when(F.col("n_lines") > 0, F.split(text, "\n"))


def explode_lines(chunks_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode chunks into ``(keep_cols..., text)``, one row per line."""
    return chunks_df.select(*keep_cols, F.explode(_split_lines()).alias("text"))


def explode_numbered_lines(chunks_df: DataFrame) -> DataFrame:
    """Explode materialized chunks into ``(file_path, line_no, text)`` with 1-based line numbers."""
    running_total = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("start")
    )
    offsets_df = chunks_df.select(
        "file_path", "start", (running_total - F.col("n_lines")).alias("shift")
    )
    joined_df = skew_join(
        chunks_df,
        materialize(offsets_df.where("shift > 0")),
        ["file_path", "start"],
        "left",
    )
    lines_df = joined_df.select(
        "file_path", "shift", F.posexplode(_split_lines()).alias("index", "text")
    )
    return lines_df.selectExpr(
        "file_path", "coalesce(shift, 0) + index + 1 AS line_no", "text"
    )


def _read_split(split: dict, split_bytes: int, lenient: bool) -> Iterator[dict]:
    try:
        filesystem, fs_path = resolve(split["path"])
        with filesystem.open_input_file(fs_path) as file:
            for file_path, file_name, parts in _iter_documents(
                file, split, split_bytes
            ):
                document_fields = {"file_path": file_path, "file_name": file_name}
                for start, part in enumerate(parts, split["start"]):
                    yield split | document_fields | _build_chunk(part, start)
    except _READ_ERRORS as error:
        if not lenient:
            raise OSError(f"cannot read {split['path']}: {error}") from error
        yield split | {"content": b""}


def _build_chunk(part: bytes, start: int) -> dict:
    text = part if start else part.removeprefix(BYTE_ORDER_MARK.encode())
    content = text.replace(b"\r\n", b"\n").replace(b"\r", b"\n").removesuffix(b"\n")
    return {
        "start": start,
        "n_lines": content.count(b"\n") + bool(text),
        "content": content,
    }


def _iter_documents(
    file: pa.NativeFile, split: dict, split_bytes: int
) -> Iterator[tuple[str, str, Iterator]]:
    """Yield the path, name and line-aligned parts of each document in a split."""
    file_path = split["file_path"]
    codec = split["packing"]
    name = file_path.rpartition("/")[2]
    if codec == PLAIN:
        start = _find_line_start(file, split["start"])
        end = _find_line_start(file, split["start"] + split_bytes)
        yield file_path, name, iter([file.read_at(end - start, start)])
    elif codec == "zip":
        with zipfile.ZipFile(file) as archive:
            for member in archive.infolist():
                name = member.filename.rpartition("/")[2]
                if name and not name.startswith(HIDDEN_PREFIXES):
                    yield f"{file_path}/{member.filename}", name, _iter_line_aligned_parts(
                        archive.open(member), split_bytes
                    )
    else:
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb")
            if codec == "gzip"
            else bz2.BZ2File(file)
        )
        yield file_path, name.rpartition(".")[0], _iter_line_aligned_parts(
            stream, split_bytes
        )


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the start of the first line at or after ``offset``, or the file size if none."""
    while 0 < offset < file.size():
        block = file.read_at(1 << 16, offset - 1)
        if line_end := _LINE_END.search(block):
            return offset - 1 + line_end.end()
        offset += max(len(block) - 1, 1)
    return min(offset, file.size())


def _iter_line_aligned_parts(stream: BinaryIO, part_bytes: int) -> Iterator[bytes]:
    """Split a stream at line boundaries into parts of roughly ``part_bytes`` bytes."""
    remainder = b""
    with stream:
        while block := stream.read(part_bytes):
            # A trailing CR may be the first byte of a CRLF.
            boundary = max(block.rfind(b"\n"), block.rfind(b"\r", 0, -1)) + 1
            if boundary and len(block) == part_bytes:
                yield remainder + block[:boundary]
                remainder = block[boundary:]
            else:
                remainder += block
    yield remainder
