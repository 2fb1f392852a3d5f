"""Exact token counts using a two-tier map-side lookup.

A few frequent pre-tokens make up most of the text, so their token counts are broadcast in a
compact hash table. Misses fall back to each worker's cache and then to the tokenizer. Pre-tokens
are never shuffled, and the table's contents affect only performance.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.batches import add_computed_columns, iter_text_chunks, sanitize_text
from wordmill.llm.encoding import ID_TYPE, Encoder, BroadcastTokenizer
from wordmill.llm.piece_table import PieceHashTable
from wordmill.storage.scratch import materialize, scratch_scope
from wordmill.storage.shipping import ship_package

TABLE_ENTRIES = 1 << 17
# A summary buffers this multiple of its entry limit before it is pruned.
SUMMARY_INTAKE = 6
# One task merges about this many summaries.
MERGE_FAN_IN = 32
# Longer pre-tokens are too rare to be worth a table entry.
MAX_PIECE_BYTES = 64

_COUNTS = pa.schema({"piece": pa.binary(), "n": pa.int64()})


@dataclass(frozen=True)
class TokenCountTable:
    """Token counts of frequent pre-tokens, with the digest of the vocabulary they apply to."""

    vocabulary: str
    lengths: PieceHashTable


def _encoded_lengths(encoder: Encoder, pre_tokens: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(encoder.encode_pre_tokens(pre_tokens)).to_numpy()
        // ID_TYPE.itemsize
    )


def _summarize_top_counts(
    counts: Iterable[pa.RecordBatch], entries: int
) -> list[pa.RecordBatch]:
    """Sum ``n`` by ``piece`` and return the approximate top ``entries``, using bounded memory."""

    def aggregate_top_k(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(batches, _COUNTS).group_by(
            "piece", use_threads=False
        )
        sums = grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
        return sums.sort_by([("n", "descending")]).slice(0, entries).to_batches()

    buffer: list[pa.RecordBatch] = []
    for batch in counts:
        buffer.append(batch)
        if sum(map(len, buffer)) > SUMMARY_INTAKE * entries:
            buffer = aggregate_top_k(buffer)
    return aggregate_top_k(buffer)


def _count_pre_tokens(encoder: Encoder, texts: pa.Array) -> pa.RecordBatch:
    counts = pa.record_batch(
        encoder.split(texts)[0].value_counts().flatten(), schema=_COUNTS
    )
    return counts.filter(
        pc.less_equal(pc.binary_length(counts["piece"]), MAX_PIECE_BYTES)
    )


def fit_token_count_table(
    documents: DataFrame, tokenizer: BroadcastTokenizer, entries: int = TABLE_ENTRIES
) -> TokenCountTable:
    """Build a lookup table for the ``entries`` most frequent pre-tokens across all documents.

    Each task writes a bounded summary of its partition. Progressively fewer tasks read and merge
    the summaries until one remains (a tree reduction), so the summaries are never shuffled.
    """
    ship_package(documents.sparkSession)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
        )
        yield from _summarize_top_counts(
            (_count_pre_tokens(tokenizer.encoder(), chunk) for chunk in chunks), entries
        )

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _summarize_top_counts(batches, entries)

    def compute_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for top_counts in _summarize_top_counts(batches, entries):
            lengths = _encoded_lengths(tokenizer.encoder(), top_counts["piece"])
            yield pa.record_batch([top_counts["piece"], lengths], schema=_COUNTS)

    with scratch_scope(documents.sparkSession):
        texts = documents.select(sanitize_text().alias("text"))
        counts = materialize(
            texts.mapInArrow(summarize_partition, "piece binary, n long")
        )
        while (n_tasks := math.ceil(counts.count() / entries / MERGE_FAN_IN)) > 1:
            counts = materialize(
                counts.coalesce(n_tasks).mapInArrow(merge_summaries, counts.schema)
            )
        encoded_lengths = (
            counts.coalesce(1).mapInArrow(compute_lengths, counts.schema).toArrow()
        )
    lengths = PieceHashTable(entries)
    lengths.add(
        encoded_lengths["piece"].combine_chunks(), encoded_lengths["n"].to_numpy()
    )
    return TokenCountTable(tokenizer.digest, lengths)


def count_tokens(
    documents: DataFrame,
    tokenizer: BroadcastTokenizer,
    table: TokenCountTable | None = None,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, excluding BOS, EOS and other added tokens.

    Both are 0 for null or empty text. Passing a ``table`` fitted on an earlier corpus skips
    fitting, which saves one of the two scans.
    """
    table = table or fit_token_count_table(documents, tokenizer)
    if table.vocabulary != tokenizer.digest:
        raise ValueError("the length table was fitted with another vocabulary")
    broadcast_table = documents.sparkSession.sparkContext.broadcast(table.lengths)

    def count_batch_tokens(texts: pa.Array) -> list[np.ndarray]:
        encoder = tokenizer.encoder()
        pre_tokens, bounds = encoder.split(texts)
        lengths = broadcast_table.value.get(pre_tokens)
        miss_indices = np.flatnonzero(lengths < 0)
        lengths[miss_indices] = _encoded_lengths(encoder, pre_tokens.take(miss_indices))
        return [np.add.reduceat(lengths, bounds[:-1])]

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    with_byte_counts = documents.withColumn("n_bytes", n_bytes)
    return add_computed_columns(
        with_byte_counts, sanitize_text(), count_batch_tokens, "n_tokens long"
    )
