"""URL filtering against allow and block lists with up to many millions of rules.

Spark sorts the rules by a 64-bit xxhash into Arrow files. Every executor fetches them once and its
workers memory-map them, so they share one copy and keep nothing on the heap. Keys are found by
binary search on the digests and verified against the stored strings. URLs are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.llm.batches import (
    add_computed_columns,
    serialize_arrow_table,
    find_equal_ranges,
    expand_ranges,
    sanitize_text,
)
from wordmill.storage.files import unique_name
from wordmill.storage.scratch import get_application_folder, materialize
from wordmill.storage.shipping import ship_package
from wordmill.storage.task_files import write_file

ALLOW, BLOCK = "allow", "block"
# One task sorts a segment of about this size. The whole index must fit on every executor's disk.
SEGMENT_BYTES = 128 << 20
MAX_INDEX_BYTES = 16 << 30
# The seed of Spark's ``xxhash64``.
SEED = 42

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Never appears in a host or path. The key ``host#path`` identifies a rule. The key ``host`` maps to
# the lengths of that host's rule paths, which determine the path prefixes to look up.
_KEY_SEPARATOR = "#"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class DigestArray:
    """A memory-mapped file of ``(digest, key, value)`` entries, sorted by digest."""

    def __init__(self, path: str) -> None:
        self._entries = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)

    def find(self, digests: np.ndarray, keys: pa.Array) -> tuple[np.ndarray, list[str]]:
        """Return the indices of the ``keys`` found in the file, and their values."""
        query_idx, entry_idx = expand_ranges(
            *find_equal_ranges(self._entries["digest"].to_numpy(), digests)
        )
        is_match = np.asarray(
            pc.equal(self._entries["key"].take(entry_idx), keys.take(query_idx))
        )
        return (
            query_idx[is_match],
            self._entries["value"].take(entry_idx[is_match]).to_pylist(),
        )


@dataclass(frozen=True)
class RuleIndex:
    """Distributed rule files, hash-partitioned by digest. Valid for the application's lifetime."""

    files: dict[int, str]
    n_segments: int
    longest_host: int

    def _get(self, keys: Sequence[str]) -> dict[str, str]:
        unique_keys = list(set(keys))
        digests = [xxhash.xxh64_intdigest(key.encode(), SEED) for key in unique_keys]
        digests = np.array(digests, np.uint64).view(np.int64)
        found = {}
        key_array = pa.array(unique_keys, pa.string())
        for segment, name in self.files.items():
            indices = np.flatnonzero(digests % self.n_segments == segment)
            hits, values = DigestArray(SparkFiles.get(name)).find(
                digests[indices], key_array.take(indices)
            )
            found.update(
                (unique_keys[i], value) for i, value in zip(indices[hits], values)
            )
        return found

    def _domains(self, host: str) -> list[str]:
        """Return the host and its parent domains, bounded by the longest rule host."""
        labels = host[-self.longest_host - 1 :].split(".")
        return [".".join(labels[i:]) for i in range(len(labels))]

    def best_rules(
        self, url_keys: Sequence[str]
    ) -> list[tuple[str | None, str | None]]:
        """Return the highest-precedence matching rule and its verdict for each ``host#path``."""
        host_paths = [url_key.split(_KEY_SEPARATOR) for url_key in url_keys]
        domains = {
            host: self._domains(host) for host in {host for host, _ in host_paths}
        }
        encoded_lengths = self._get(
            [domain for suffixes in domains.values() for domain in suffixes]
        )
        path_lengths = {
            domain: [int(n) for n in value.split()]
            for domain, value in encoded_lengths.items()
        }
        candidates = [
            [
                domain + _KEY_SEPARATOR + path[:n]
                for domain in domains[host]
                for n in path_lengths.get(domain, ())
            ]
            for host, path in host_paths
        ]
        verdicts = self._get([key for keys in candidates for key in keys])

        def precedence(key: str) -> tuple:
            return len(key), verdicts[key] == BLOCK, key.index(_KEY_SEPARATOR)

        best_keys = (
            max(verdicts.keys() & keys, key=precedence, default=None)
            for keys in candidates
        )
        return [
            (key and key.replace(_KEY_SEPARATOR, ""), verdicts.get(key))
            for key in best_keys
        ]


def build_rule_index(rules: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> RuleIndex:
    """Index ``(host, path, verdict)`` rules and distribute the files to the executors.

    Hosts are ASCII-lowercased. A null path is treated as empty, so it matches every URL of its
    host. Rules without a host or verdict are ignored, and ``block`` takes precedence among
    duplicates. A verdict other than ``allow`` or ``block``, or a ``#`` in a rule, is an error.
    """
    spark = rules.sparkSession
    ship_package(spark)
    normalized = rules.filter("host != '' AND verdict IS NOT NULL").select(
        _lower_ascii(F.col("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    normalized = materialize(normalized)
    is_invalid = ~F.col("verdict").isin(ALLOW, BLOCK) | F.concat(
        "host", "path"
    ).contains(_KEY_SEPARATOR)
    rule_bytes = 2 * F.octet_length("host") + F.octet_length("path") + 48
    n_invalid, index_bytes, max_host_length = normalized.agg(
        F.count_if(is_invalid), F.sum(rule_bytes), F.max(F.length("host"))
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules have a '{_KEY_SEPARATOR}' or an unknown verdict"
        )
    if (index_bytes or 0) > MAX_INDEX_BYTES:
        raise ValueError(
            f"the rules need {index_bytes} bytes, and at most {MAX_INDEX_BYTES} are shipped"
        )

    n_segments = math.ceil((index_bytes or 1) / segment_bytes)
    folder = get_application_folder(spark)
    prefix = unique_name("rules")

    def write_segment(entries: pa.Table) -> pa.Table:
        segment = entries["segment"][0].as_py()
        name = f"{prefix}-{segment}.arrow"
        write_file(
            f"{folder}/{name}",
            serialize_arrow_table(entries.drop("segment").sort_by("digest")),
        )
        return pa.table({"segment": [segment], "name": [name]})

    verdicts = normalized.groupBy(F.concat_ws(_KEY_SEPARATOR, "host", "path")).agg(
        F.max("verdict")
    )
    path_lengths = normalized.groupBy("host").agg(
        F.concat_ws(" ", F.collect_set(F.length("path")))
    )
    entries = (
        verdicts.union(path_lengths)
        .toDF("key", "value")
        .withColumn("digest", F.xxhash64("key"))
    )
    segments = entries.withColumn(
        "segment", F.pmod("digest", F.lit(n_segments))
    ).groupBy("segment")
    files = dict(
        segments.applyInArrow(write_segment, "segment long, name string").collect()
    )
    for name in files.values():
        spark.sparkContext.addFile(f"{folder}/{name}")
    return RuleIndex(files, n_segments, max_host_length or 0)


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and the ``verdict`` for each row's ``url``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#`` and is ASCII-lowercased. The
    path runs from there to a ``?`` or ``#``. Both are empty for a null or a URL without ``://``. A
    rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    rule takes precedence, with ties broken by ``block`` first and then by the longer host. If no
    rule matches, ``rule`` is null and the verdict is ``default``.
    """
    url = sanitize_text("url")
    host = _lower_ascii(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)

    def classify_batch(url_keys: pa.Array) -> list[pa.Array]:
        rules, verdicts = zip(*index.best_rules(url_keys.to_pylist()))
        return [
            pa.array(rules, pa.string()),
            pa.array(verdicts, pa.string()).fill_null(default),
        ]

    parsed = pages.withColumns({"host": host, "path": path})
    url_key = F.concat_ws(_KEY_SEPARATOR, "host", "path")
    return add_computed_columns(
        parsed, url_key, classify_batch, "rule string, verdict string"
    )
