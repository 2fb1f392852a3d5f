"""Writers for ranked reports: UTF-8 text with LF line endings, sorted by rank."""

from __future__ import annotations

import bz2
import gzip
import posixpath
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.session import get_cpu_bound_partitions
from wordmill.storage.files import (
    NO_CHECKSUM_FILES,
    ManagedFolder,
    SharedPath,
    escape_glob,
)
from wordmill.storage.shipping import ship_package
from wordmill.storage.task_files import read_file, write_file

MAX_NAME_BYTES = 255


class Codec(NamedTuple):
    extension: str
    pack: Callable[[bytes], bytes]
    unpack: Callable[[bytes], bytes]


CODECS = {
    None: Codec("", bytes, bytes),
    "gzip": Codec(".gz", partial(gzip.compress, mtime=0), gzip.decompress),
    "bzip2": Codec(".bz2", bz2.compress, bz2.decompress),
    "deflate": Codec(".deflate", zlib.compress, zlib.decompress),
}


def write_report(
    ranking: DataFrame, path: str, compression: str | None = None, replace: bool = False
) -> str:
    """Write the ``report_line`` values of one top-k ranking to a single file at ``path``.

    The file is staged and then renamed, so readers never see a partial report. Returns the final
    path, including the codec's extension if compressed.
    """
    spark = ranking.sparkSession
    lines = ranking.repartition(1).sortWithinPartitions("rank").select("report_line")
    with ManagedFolder(spark, posixpath.dirname(path) or ".", "_writing") as staging:
        writer = lines.write.options(**NO_CHECKSUM_FILES)
        writer.text(f"{staging}/report", compression=compression, lineSep="\n")
        (part_path,) = spark.read.text(escape_glob(f"{staging}/report")).inputFiles()
        part_name = posixpath.basename(part_path)
        target = path + part_name.rpartition(".txt")[2]
        SharedPath(spark, f"{staging}/report/{part_name}").move_to(target, replace)
    return target


def report_file(key: Column, compression: str | None = None) -> Column:
    """Build the report file name: ``<key>.txt`` plus the codec's extension.

    A key that is not a valid file name is replaced with ``<sanitised prefix>-<hash>``.
    """
    extension = F.lit(".txt" + CODECS[compression].extension)
    name = F.concat(key, extension)
    invalid_chars = r"[/\x00]"
    prefix = F.left(F.regexp_replace(key, invalid_chars, "_"), F.lit(40))
    fallback_name = F.concat(prefix, F.lit("-"), F.sha2(key, 256), extension)
    is_valid = (F.octet_length(name) <= MAX_NAME_BYTES) & ~key.rlike(invalid_chars)
    return F.when(is_valid, name).otherwise(fallback_name)


def build_report_texts(rankings: DataFrame, key: str) -> DataFrame:
    """Return ``(key, report_text)`` with the file content for each top-k ranking."""
    lines = F.sort_array(F.collect_list(F.struct("rank", "report_line")))["report_line"]
    text = F.concat(F.array_join(lines, "\n"), F.lit("\n"))
    return (
        _repartition_for_file_io(rankings, key)
        .groupBy(key)
        .agg(text.alias("report_text"))
    )


def _repartition_for_file_io(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` across all cores, since per-file overhead matters more than size."""
    return df.repartition(get_cpu_bound_partitions(df.sparkSession), key)


def write_texts_by(
    texts: DataFrame, key: str, folder: str, compression: str | None = None
) -> None:
    """Create or overwrite the :func:`report_file` for each ``(key, report_text)`` in ``folder``.

    Tasks write each file atomically under a deterministic name, so retries are idempotent.
    """
    target = SharedPath(texts.sparkSession, folder)
    target.make_folder()
    ship_package(texts.sparkSession)
    root = target.qualified()
    compress = CODECS[compression].pack

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for report in batch.to_pylist():
                write_file(
                    f"{root}/{report['name']}", compress(report["report_text"].encode())
                )
            yield batch.select(["name"])

    reports = texts.select(
        report_file(F.col(key), compression).alias("name"), "report_text"
    )
    reports.mapInArrow(write_batches, "name string").write.format("noop").mode(
        "append"
    ).save()


def write_reports_by(
    rankings: DataFrame, key: str, folder: str, compression: str | None = None
) -> None:
    """Write each top-k ranking to its :func:`report_file` in ``folder``, which must not exist."""
    if SharedPath(rankings.sparkSession, folder).exists():
        raise FileExistsError(folder)
    write_texts_by(build_report_texts(rankings, key), key, folder, compression)


def read_texts_by(
    keys: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Read each key's report file as ``(key, report_text)``; ``keys`` must have one column."""
    spark, (key,) = keys.sparkSession, keys.columns
    ship_package(spark)
    root = SharedPath(spark, folder).qualified()
    decompress = CODECS[compression].unpack

    def read_batch(names: pa.Array) -> pa.Array:
        texts = [
            decompress(read_file(f"{root}/{name}")).decode()
            for name in names.to_pylist()
        ]
        return pa.array(texts, pa.string())

    text = F.arrow_udf(read_batch, "string")(report_file(F.col(key), compression))
    return (
        _repartition_for_file_io(keys, key)
        .distinct()
        .select(key, text.alias("report_text"))
    )


def read_reports_by(
    keys: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Read each key's report as ``(key, rank, report_line)``; ``keys`` must have one column."""
    line = F.explode(F.regexp_extract_all("report_text", F.lit(r"([^\n]*)\n")))
    lines = read_texts_by(keys, folder, compression).withColumn("report_line", line)
    rank = F.substring_index("report_line", ":", 1).cast("long")
    return lines.select(*keys.columns, rank.alias("rank"), "report_line")
