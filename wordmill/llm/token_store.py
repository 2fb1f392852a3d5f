"""Storage for a tokenized corpus as a directory of wavelet-matrix shards.

``shards/`` holds one Zstandard-compressed Arrow file per shard, with its documents' ids and lengths
and the bit-planes of their tokens. ``manifest/`` is a Parquet table of the shards in corpus order.
The manifest is written last and lists only the output of successful tasks, and shard files are
content-addressed, so task failures and retries are safe.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.batches import (
    MAX_CHUNK_BYTES,
    serialize_arrow_table,
    from_bytes_and_offsets,
    iter_chunk_slices,
    sanitize_text,
)
from wordmill.llm.encoding import ID_TYPE, Encoder, BroadcastTokenizer
from wordmill.llm.offsets import running_total
from wordmill.llm.wavelet import BitPlane, WaveletMatrix
from wordmill.session import get_cpu_bound_partitions
from wordmill.storage.files import SharedPath, escape_glob
from wordmill.storage.scratch import materialize
from wordmill.storage.shipping import ship_package
from wordmill.storage.task_files import read_file, write_file

SHARD_TOKENS = 1 << 22


@dataclass(frozen=True)
class Shard:
    """A group of whole documents, where ``doc_ids[i]`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    def write(self, shard_dir: str) -> str:
        """Write the shard to a fully qualified directory and return the file name."""
        fields = {
            "doc_ids": pa.ListArray.from_arrays([0, len(self.doc_ids)], self.doc_ids),
            "lengths": [np.diff(self.bounds)],
            "zeros": [self.tokens.zeros],
            "planes": [[plane.packed for plane in self.tokens.planes]],
        }
        content = serialize_arrow_table(pa.table(fields), compression="zstd")
        file_name = f"{xxhash.xxh128_hexdigest(content)}.wavelet"
        write_file(f"{shard_dir}/{file_name}", content)
        return file_name

    @classmethod
    def read(cls, path: str) -> Shard:
        batch = pa.ipc.open_file(read_file(path)).get_batch(0)
        doc_ids, lengths, zeros, planes = (column.flatten() for column in batch.columns)
        bounds = np.append(0, np.cumsum(lengths.to_numpy()))
        bit_planes = [BitPlane(packed) for packed in planes.to_pylist()]
        return cls(
            doc_ids,
            bounds,
            WaveletMatrix(int(bounds[-1]), bit_planes, zeros.to_pylist()),
        )


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[Shard]:
    doc_ids = pa.array([], pa.int64())
    token_ids = np.empty(0, ID_TYPE)
    bounds = np.zeros(1, np.int64)
    for batch in batches:
        for chunk_slice in iter_chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), MAX_CHUNK_BYTES
        ):
            new_ids, new_bounds = encoder.encode(batch["text"][chunk_slice], end_id)
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"][chunk_slice]])
            token_ids, bounds = np.append(token_ids, new_ids), np.append(
                bounds, len(token_ids) + new_bounds[1:]
            )
            while len(token_ids) >= shard_tokens:
                n = int(np.searchsorted(bounds, shard_tokens))
                yield Shard(
                    doc_ids[:n],
                    bounds[: n + 1],
                    WaveletMatrix.of(token_ids[: bounds[n]]),
                )
                doc_ids = doc_ids[n:]
                token_ids = token_ids[bounds[n] :]
                bounds = bounds[n:] - bounds[n]
    if len(token_ids):
        yield Shard(doc_ids, bounds, WaveletMatrix.of(token_ids))


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer: BroadcastTokenizer,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write a new store in ascending ``doc_id`` order.

    Null or empty text is encoded as just ``end_id``. Null ids sort first, and rows with duplicate
    ids are all stored, ordered by text hash. A shard ends with the document that brings it to
    ``shard_tokens``, so documents are never split. Empty input produces a store with no shards.
    """
    spark = documents.sparkSession
    if shard_tokens < 1:
        raise ValueError("shard_tokens must be positive")
    if SharedPath(spark, f"{path}/manifest").exists():
        raise FileExistsError(f"{path} already holds a token store")
    ship_package(spark)
    shards_path = SharedPath(spark, f"{path}/shards")
    shards_path.make_folder()
    shard_dir = shards_path.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, shard in enumerate(
            _build_shards(batches, tokenizer.encoder(), end_id, shard_tokens)
        ):
            sort_keys = {"task": TaskContext.get().partitionId(), "part": part}
            sizes = {"n_documents": len(shard.doc_ids), "n_tokens": shard.tokens.length}
            yield pa.RecordBatch.from_pylist(
                [{**sort_keys, "file": shard.write(shard_dir), **sizes}]
            )

    shard_metadata = materialize(
        documents.select(
            F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")
        )
        .repartitionByRange(get_cpu_bound_partitions(spark), "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", sanitize_text().alias("text"))
        .mapInArrow(
            write_partition,
            "task long, part long, file string, n_documents long, n_tokens long",
        )
    )
    with_offsets = running_total(
        shard_metadata, F.col("n_tokens"), F.col("task"), ["part"]
    )
    manifest = with_offsets.select(
        "file", F.col("before").alias("start"), "n_tokens", "n_documents"
    )
    manifest.write.parquet(f"{path}/manifest")
    return TokenStore(spark, path)


@dataclass(frozen=True)
class TokenStore:
    """Query interface for an existing store. Positions are zero-based global token offsets."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Return ``(file, start, n_tokens, n_documents)`` for each shard."""
        return self.spark.read.parquet(escape_glob(f"{self.path}/manifest"))

    def documents(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)``, with ids as little-endian 32-bit integers."""

        def decode_shard(shard: Shard, shard_start: int) -> Iterator[list]:
            token_ids = from_bytes_and_offsets(
                shard.tokens.decode().astype(ID_TYPE), shard.bounds * ID_TYPE.itemsize
            )
            yield [
                shard.doc_ids,
                shard_start + shard.bounds[:-1],
                np.diff(shard.bounds),
                token_ids,
            ]

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return self._scan(self.manifest(), decode_shard, schema)

    def token_counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return nonzero ``(doc_id, token, n)`` counts for ``tokens``, using only rank queries."""

        def count_occurrences(shard: Shard, shard_start: int) -> Iterator[list]:
            for token in set(tokens):
                counts = shard.tokens.count(token, shard.bounds)
                doc_indices = np.flatnonzero(counts)
                yield [
                    shard.doc_ids.take(doc_indices),
                    np.full(len(doc_indices), token),
                    counts[doc_indices],
                ]

        return self._scan(
            self.manifest(), count_occurrences, "doc_id long, token long, n long"
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return each occurrence's ``doc_id``, in-document ``offset`` and global ``position``."""

        def find_occurrences(shard: Shard, shard_start: int) -> Iterator[list]:
            positions = shard.tokens.occurrences(token)
            doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
            offsets = positions - shard.bounds[doc_indices]
            yield [shard.doc_ids.take(doc_indices), offsets, shard_start + positions]

        return self._scan(
            self.manifest(), find_occurrences, "doc_id long, offset long, position long"
        )

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return ``(position, token)`` for ``[start, stop)``, reading only overlapping shards."""

        def read_range(shard: Shard, shard_start: int) -> Iterator[list]:
            positions = np.arange(
                max(start - shard_start, 0),
                min(stop - shard_start, shard.tokens.length),
            )
            for chunk in np.array_split(positions, len(positions) // 100_000 + 1):
                yield [shard_start + chunk, shard.tokens.access(chunk)]

        overlaps_range = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > start
        )
        return self._scan(
            self.manifest().filter(overlaps_range),
            read_range,
            "position long, token long",
        )

    def _scan(
        self,
        shards: DataFrame,
        query_shard: Callable[[Shard, int], Iterator[list]],
        schema: str,
    ) -> DataFrame:
        ship_package(self.spark)
        shard_dir = SharedPath(self.spark, f"{self.path}/shards").qualified()
        column_names = [field.split()[0] for field in schema.split(",")]

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                for columns in query_shard(
                    Shard.read(f"{shard_dir}/{entry['file']}"), entry["start"]
                ):
                    yield pa.record_batch(columns, column_names)

        return shards.repartition(get_cpu_bound_partitions(self.spark)).mapInArrow(
            scan_partition, schema
        )
