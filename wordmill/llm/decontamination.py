"""Detect benchmark items in documents using sliding windows of each item's length.

A window that meets the similarity threshold can miss only a small fraction of an item's shingles,
so it must contain some of the rarest ones (prefix filtering: Chaudhuri, Ganti and Kaushik, "A
Primitive Operator for Similarity Joins in Data Cleaning", 2006). The rarest shingles are indexed,
and the windows around each hit are verified against the actual words, so there are no false
negatives. The whole search runs map-side.

If a radius is given, the candidates are instead the windows whose SimHash is within that Hamming
distance of an item's. Item fingerprints are indexed by four 16-bit blocks; a window within the
radius of an item differs from it by at most a quarter of the radius in at least one block (Norouzi,
Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.batches import (
    add_computed_columns,
    find_equal_ranges,
    expand_ranges,
    iter_chunk_slices,
    sanitize_text,
)
from wordmill.llm.hamming import to_bit_matrix, flip_masks
from wordmill.llm.offsets import hash_bucket, running_total
from wordmill.llm.words import WordSpans
from wordmill.session import Setting
from wordmill.storage.scratch import IterationCheckpoint, materialize

# The benchmark is indexed and broadcast in chunks of about this many bytes, one pass per chunk.
BENCHMARK_BYTES = Setting("spark.wordmill.benchmarkBytes", 64 << 20)
# Approximate size of an item's index entries, excluding its text.
ITEM_OVERHEAD_BYTES = 1_024
# Number of windows fingerprinted per batch, sized so that their counters fit in the CPU cache.
WINDOWS_PER_BATCH = 8_192
CANDIDATES_PER_BATCH = 1 << 19
FINGERPRINT_BLOCKS = 4
# Number of leading hash bits used to prefilter shingles before the index lookup.
PREFILTER_BITS = 22

_LEAK_DDL = "struct<item_id long, first_word long, last_word long, similarity double>"
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": "int64",
        "first_word": "int64",
        "last_word": "int64",
        "similarity": "double",
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria: a window matches an item if their similarity is at least ``min_similarity``.

    Similarity is the weighted Jaccard index of their shingles. Each shingle is weighted by its
    count times its length, which down-weights runs of short function words. A sequence shorter than
    ``shingle_words`` forms a single shingle. Setting ``radius`` also requires the two SimHashes to
    be within that Hamming distance, which misses some windows that meet the similarity threshold.
    """

    radius: int | None = None
    shingle_words: int = 5
    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if self.radius is None and self.min_similarity <= 0:
            raise ValueError("without a radius, min_similarity must be above 0")

    def similarity(self, left: Sequence[bytes], right: Sequence[bytes]) -> float:
        left_weights = self._weights(left)
        right_weights = self._weights(right)
        intersection = (left_weights & right_weights).total()
        return intersection / (
            left_weights.total() + right_weights.total() - intersection
        )

    def similarities(
        self, words: Sequence[bytes], item: Sequence[bytes]
    ) -> Iterator[float]:
        """Yield the item's similarity to each window of its length, computed incrementally."""
        width = min(self.shingle_words, len(item))
        missing_weights = self._weights(item)
        shingles = _build_shingles(words, width)
        intersection = 0
        total_weight = missing_weights.total()
        for window_start, incoming in enumerate(shingles, width - len(item)):
            intersection += len(incoming) * (missing_weights[incoming] > 0)
            missing_weights[incoming] -= len(incoming)
            total_weight += len(incoming)
            if window_start >= 0:
                yield intersection / (total_weight - intersection)
                outgoing = shingles[window_start]
                total_weight -= len(outgoing)
                missing_weights[outgoing] += len(outgoing)
                intersection -= len(outgoing) * (missing_weights[outgoing] > 0)

    def _weights(self, words: Sequence[bytes]) -> Counter:
        shingles = _build_shingles(words, min(self.shingle_words, len(words)))
        return Counter(
            {shingle: n * len(shingle) for shingle, n in Counter(shingles).items()}
        )


def _build_shingles(words: Sequence[bytes], width: int) -> list[bytes]:
    return list(map(b" ".join, zip(*(words[shift:] for shift in range(width)))))


def _shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine word hashes into one hash per shingle of ``width`` consecutive words."""
    keys = hashes
    for shift in range(1, width):
        keys = keys[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[shift:]
    return keys


class ShingleIndex:
    """Inverted index of each item's rarest shingles, up to twice the weight a match may miss."""

    def __init__(
        self, items: WordSpans, chosen: np.ndarray, width: int, min_similarity: float
    ) -> None:
        self._width = width
        self._sizes = np.diff(items.bounds)
        keys = _shingle_hashes(items.hashes(), width)
        key_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)[1:]
        byte_offsets = np.append(0, np.cumsum(items.ends - items.starts + 1))
        self._needed = np.zeros(len(self._sizes), np.int64)
        entries = []
        for item_idx in chosen:
            positions = np.arange(
                items.bounds[item_idx], items.bounds[item_idx + 1] - width + 1
            )
            positions = positions[
                np.lexsort((keys[positions], counts[key_ids[positions]]))
            ]
            cum_weights = np.cumsum(
                byte_offsets[positions + width] - byte_offsets[positions] - 1
            )
            # The union weight is at least the item weight, which bounds the weight a match can miss.
            max_missing = math.ceil((1 - min_similarity) * cum_weights[-1])
            entries.append(
                positions[
                    : np.searchsorted(cum_weights, 2 * max_missing, side="right") + 1
                ]
            )
            self._needed[item_idx] = cum_weights[len(entries[-1]) - 1] - max_missing
        positions = np.concatenate(entries)
        positions = positions[np.argsort(keys[positions])]
        self._keys = keys[positions]
        self._owners = (
            np.searchsorted(items.bounds, positions, side="right") - 1
        ).astype(np.int32)
        self._weights = (
            byte_offsets[positions + width] - byte_offsets[positions] - 1
        ).astype(np.int32)
        self._entered = np.zeros(1 << PREFILTER_BITS, bool)
        self._entered[self._keys >> 64 - PREFILTER_BITS] = True

    def stretches(
        self, words: WordSpans, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(item, start, stop)`` spans that cover all matches, each within a single text."""
        for item_idx, positions, weights in self._hits(
            _shingle_hashes(hashes, self._width)
        ):
            size = self._sizes[item_idx]
            text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
            is_boundary = (np.diff(positions) > size - self._width) | (
                np.diff(text_indices) > 0
            )
            first_hits = np.flatnonzero(np.append(True, is_boundary))
            last_hits = np.flatnonzero(np.append(is_boundary, True))
            starts = np.maximum(
                positions[first_hits] + self._width - size,
                words.bounds[text_indices[first_hits]],
            )
            stops = np.minimum(
                positions[last_hits] + size, words.bounds[text_indices[last_hits] + 1]
            )
            is_candidate = (
                np.add.reduceat(weights, first_hits, dtype=np.int64)
                >= self._needed[item_idx]
            )
            for start, stop in zip(
                starts[is_candidate].tolist(), stops[is_candidate].tolist()
            ):
                yield item_idx, start, stop

    def _hits(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(item, sorted positions, weights)`` for items with enough weight in ``keys``."""
        positions = np.flatnonzero(self._entered[keys >> 64 - PREFILTER_BITS])
        positions = positions[np.argsort(keys[positions])]
        unique_keys, starts, counts = np.unique(
            keys[positions], return_index=True, return_counts=True
        )
        key_ids, entries = expand_ranges(*find_equal_ranges(self._keys, unique_keys))
        order = np.lexsort((-self._weights[entries], self._owners[entries]))
        key_ids, entries = key_ids[order], entries[order]
        item_indices, item_starts = np.unique(self._owners[entries], return_index=True)
        weights = self._weights[entries]
        item_stops = np.append(item_starts, len(entries))[1:]
        eligible = (
            np.add.reduceat(weights, item_starts, dtype=np.int64)
            >= self._needed[item_indices]
        )
        for item_idx, start, stop in zip(
            item_indices[eligible].tolist(), item_starts[eligible], item_stops[eligible]
        ):
            item_key_ids, max_weight_indices = np.unique(
                key_ids[start:stop], return_index=True
            )
            key_indices, hits = expand_ranges(
                starts[item_key_ids], counts[item_key_ids]
            )
            order = np.argsort(positions[hits])
            yield item_idx, positions[hits[order]], weights[
                start + max_weight_indices[key_indices[order]]
            ]


def window_fingerprints(
    hashes: np.ndarray, sizes: Sequence[int], n_windows: int
) -> Iterator[np.ndarray]:
    """Yield the SimHashes of the first ``n_windows`` windows for each of the ascending ``sizes``.

    A window's 64 vote counters are bit-sliced across a few 64-bit integers, so a single bitwise
    operation updates all of them. Each size builds on the counters of the previous size.
    """
    bit_planes: list[np.ndarray] = []
    prev_size = 0
    for size in sizes:
        n_windows = min(n_windows, len(hashes) - size + 1)
        if n_windows <= 0:
            return
        bit_planes = [plane[:n_windows] for plane in bit_planes]
        for shift in range(prev_size, size):
            carry = hashes[shift : shift + n_windows]
            for plane in bit_planes:
                overflow = plane & carry
                plane ^= carry
                carry = overflow
            if (shift + 1).bit_length() > len(bit_planes):
                bit_planes.append(carry.copy())
        prev_size = size
        majority_bits = np.zeros(n_windows, np.uint64)
        for bit, plane in enumerate(bit_planes):
            if size // 2 >> bit & 1:
                majority_bits &= plane
            else:
                majority_bits |= plane
        yield majority_bits


class MultiIndex:
    """Index of fingerprints by every block value within a quarter of the radius of their own.

    Each fingerprint has a class ID and only matches queries with the same class ID.
    """

    def __init__(
        self, fingerprints: np.ndarray, classes: np.ndarray, radius: int
    ) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        masks = flip_masks(16, radius // FINGERPRINT_BLOCKS) * FINGERPRINT_BLOCKS
        keys = np.ravel(self._block_keys(fingerprints, classes)[:, None] ^ masks)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = (order // (FINGERPRINT_BLOCKS * len(masks))).astype(np.int32)
        # For each class and value, a bitmask of the blocks in which that value is indexed.
        self._entered = np.zeros((classes.max(initial=0) + 1, 1 << 16), np.uint8)
        np.bitwise_or.at(
            self._entered.ravel(),
            keys // FINGERPRINT_BLOCKS,
            np.uint8(1 << keys % FINGERPRINT_BLOCKS),
        )

    @staticmethod
    def _block_keys(fingerprints: np.ndarray, classes: np.ndarray) -> np.ndarray:
        values = fingerprints.view(np.uint16).reshape(-1, FINGERPRINT_BLOCKS)
        return np.ravel(
            (classes[:, None] << 16 | values) * FINGERPRINT_BLOCKS
            + np.arange(FINGERPRINT_BLOCKS)
        )

    def sieve(self, queries: np.ndarray, class_id: int) -> np.ndarray:
        """Return the indices of the queries for which ``search`` has at least one candidate."""
        block_masks = self._entered[class_id].take(queries.view(np.uint16), mode="wrap")
        return np.flatnonzero(block_masks.view("<u4") & 0x08040201 != 0)

    def search(
        self, queries: np.ndarray, classes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield every ``(query, fingerprint)`` index pair within the radius. Pairs may repeat."""
        keys = self._block_keys(queries, classes)
        hits = np.flatnonzero(
            self._entered.ravel()[keys // FINGERPRINT_BLOCKS]
            >> keys % FINGERPRINT_BLOCKS
            & 1
        )
        starts, counts = find_equal_ranges(self._keys, keys[hits])
        for chunk in iter_chunk_slices(counts, CANDIDATES_PER_BATCH):
            probes, entries = expand_ranges(starts[chunk], counts[chunk])
            query_indices = hits[chunk][probes] // FINGERPRINT_BLOCKS
            candidates = self._owners[entries]
            within_radius = (
                np.bitwise_count(
                    queries[query_indices] ^ self._fingerprints[candidates]
                )
                <= self._radius
            )
            yield from zip(
                query_indices[within_radius].tolist(),
                candidates[within_radius].tolist(),
            )


class FingerprintIndex:
    """Multi-index of item SimHashes, with one class per item length."""

    def __init__(self, items: WordSpans, chosen: np.ndarray, radius: int) -> None:
        hashes = items.hashes()
        sizes = np.diff(items.bounds)[chosen]
        majority_bits = [
            2 * to_bit_matrix(hashes[start : start + size]).sum(axis=0) > size
            for start, size in zip(items.bounds[chosen], sizes.tolist())
        ]
        fingerprints = np.packbits(
            np.array(majority_bits, bool), bitorder="little"
        ).view(np.uint64)
        unique_sizes, classes = np.unique(sizes, return_inverse=True)
        self._items = list(zip(chosen.tolist(), sizes.tolist()))
        self._sizes = unique_sizes.tolist()
        self._index = MultiIndex(fingerprints, classes, radius)

    def stretches(
        self, words: WordSpans, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(item, start, stop)`` for each candidate window contained in a single text."""
        for start, entry in self._candidates(hashes):
            item_idx, size = self._items[entry]
            if (
                start + size
                <= words.bounds[np.searchsorted(words.bounds, start, side="right")]
            ):
                yield item_idx, start, start + size

    def _candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield ``(first word, item)`` for windows within the radius of an item of equal length."""
        for start in range(0, len(hashes), WINDOWS_PER_BATCH):
            prefiltered = []
            fingerprints_by_size = window_fingerprints(
                hashes[start:], self._sizes, WINDOWS_PER_BATCH
            )
            for size_class, fingerprints in enumerate(fingerprints_by_size):
                hits = self._index.sieve(fingerprints, size_class)
                prefiltered.append((hits, fingerprints[hits]))
            if prefiltered:
                positions, queries = map(np.concatenate, zip(*prefiltered))
                classes = np.repeat(
                    np.arange(len(prefiltered)), [len(hits) for hits, _ in prefiltered]
                )
                for query_idx, entry in dict.fromkeys(
                    self._index.search(queries, classes)
                ):
                    yield start + int(positions[query_idx]), entry


class BenchmarkIndex:
    """A chunk of benchmark items and the indexes used to find their candidate matches."""

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        words = WordSpans.of(pc.utf8_lower(items["text"].combine_chunks()))
        sizes = np.diff(words.bounds)
        self._matching = config
        self._ids = items["item_id"].to_pylist()
        self._items = [
            b" ".join(words.spelled(*span)) for span in zip(words.bounds, sizes)
        ]
        self._indexes: list[ShingleIndex | FingerprintIndex] = []
        if config.radius is None:
            widths = np.minimum(sizes, config.shingle_words)
            for width in np.unique(widths[widths > 0]).tolist():
                item_indices = np.flatnonzero(widths == width)
                self._indexes.append(
                    ShingleIndex(words, item_indices, width, config.min_similarity)
                )
        else:
            self._indexes.append(
                FingerprintIndex(words, np.flatnonzero(sizes), config.radius)
            )

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's best matching window per item, breaking ties by earliest position."""
        words = WordSpans.of(pc.utf8_lower(texts))
        hashes = words.hashes()
        best_matches: list[dict] = [{} for _ in range(len(texts))]
        spans = (
            span for index in self._indexes for span in index.stretches(words, hashes)
        )
        for item_idx, start, stop in spans:
            text_idx = int(np.searchsorted(words.bounds, start, side="right")) - 1
            best_similarity = best_matches[text_idx].get(item_idx, [0.0])[-1]
            if best_similarity == 1:
                continue
            item = self._items[item_idx].split(b" ")
            similarities = self._matching.similarities(
                words.spelled(start, stop - start), item
            )
            for offset, similarity in enumerate(
                similarities, start - int(words.bounds[text_idx])
            ):
                if (
                    similarity >= self._matching.min_similarity
                    and similarity > best_similarity
                ):
                    best_similarity = similarity
                    best_matches[text_idx][item_idx] = (
                        self._ids[item_idx],
                        offset,
                        offset + len(item) - 1,
                        best_similarity,
                    )
        return [list(matches.values()) for matches in best_matches]


def _iter_benchmark_chunks(benchmark: DataFrame) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    chunk_bytes = BENCHMARK_BYTES.of(benchmark.sparkSession)
    item_bytes = F.octet_length("text") + ITEM_OVERHEAD_BYTES
    with_offsets = materialize(
        running_total(items, item_bytes, hash_bucket(*items.columns), items.columns)
    )
    max_offset = with_offsets.agg(F.max("before")).first()[0] or 0
    for chunk_idx in range(math.floor(max_offset / chunk_bytes) + 1):
        yield with_offsets.filter(
            F.floor(F.col("before") / chunk_bytes) == chunk_idx
        ).toArrow()


def _add_leaks(documents: DataFrame, index: BenchmarkIndex) -> DataFrame:
    broadcast_index = documents.sparkSession.sparkContext.broadcast(index)

    def search(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(broadcast_index.value.leaks(texts), pa.list_(_LEAK_ARROW_TYPE))
        ]

    with_matches = add_computed_columns(
        documents, sanitize_text("row.text"), search, f"found array<{_LEAK_DDL}>"
    )
    return with_matches.select("row", F.concat("leaks", "found").alias("leaks"))


def _search_benchmark(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    empty_leaks = F.array().cast(f"array<{_LEAK_DDL}>")
    df = documents.select(F.struct("*").alias("row"), empty_leaks.alias("leaks"))
    checkpoint = IterationCheckpoint()
    for chunk_idx, chunk in enumerate(_iter_benchmark_chunks(benchmark)):
        df = _add_leaks(
            checkpoint.store(df) if chunk_idx else df, BenchmarkIndex(chunk, config)
        )
    return df


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``leaks`` array with ``(item_id, first_word, last_word, similarity)`` per matched item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case, punctuation and
    whitespace. The most similar window is reported for each item, with ties broken by earliest
    position. Items are deduplicated, and a null ``item_id`` is reported as null. An item shorter
    than a shingle matches where all its words appear consecutively. Null items and items with no
    words never match, nor do texts with fewer words than the item. Each word costs one lookup per
    shingle width, and only spans that share enough shingles with an item are compared with it.
    """
    with_leaks = _search_benchmark(documents.drop("leaks"), benchmark, config)
    return with_leaks.select("row.*", F.sort_array("leaks").alias("leaks"))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows in which ``find_leaks`` finds a match, leaving the remaining rows unchanged."""
    return (
        _search_benchmark(documents, benchmark, config)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )
