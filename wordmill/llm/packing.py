"""Bin packing of documents into training sequences using dominance reduction and best fit.

Pieces of equal length are interchangeable, so the packing is planned from a length histogram. The
sizes of the histogram and the plan are bounded by the sequence length regardless of corpus size,
while packing remains global. Spark then numbers the pieces of each length and joins them to their
placements in the plan.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.batches import (
    MAX_CHUNK_BYTES,
    from_bytes_and_offsets,
    expand_ranges,
    iter_chunk_slices,
    sanitize_text,
)
from wordmill.llm.encoding import ID_TYPE, BroadcastTokenizer
from wordmill.llm.offsets import hash_bucket, running_total
from wordmill.storage.scratch import materialize
from wordmill.storage.shipping import ship_package

MAX_CAPACITY = 1 << 18


@dataclass(frozen=True)
class SequenceLayout:
    """A layout for ``repeats`` sequences: ``(length, count)`` pieces and ``room`` free tokens."""

    pieces: tuple[tuple[int, int], ...]
    repeats: int
    room: int


class LengthHistogram:
    """Counts of unpacked pieces by length."""

    def __init__(self, counts: Mapping[int, int]) -> None:
        self.counts = +Counter(counts)
        self.lengths = sorted(self.counts)

    def remove(self, length: int, count: int) -> None:
        self.counts[length] -= count
        if not self.counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]

    def longest(self, max_length: int, exclude: list[int]) -> int:
        """Return the largest length up to ``max_length``, ignoring pieces in ``exclude``, or 0."""
        for i in reversed(range(bisect_right(self.lengths, max_length))):
            if self.counts[self.lengths[i]] > exclude.count(self.lengths[i]):
                return self.lengths[i]
        return 0

    def shortest(self, n: int, exclude: int) -> list[int]:
        """Return the ``n`` shortest piece lengths, ignoring one piece of length ``exclude``."""
        sizes = self.lengths[: n + 1]
        candidates = [
            size for size in sizes for _ in range(min(self.counts[size], n + 1))
        ]
        if exclude in candidates:
            candidates.remove(exclude)
        return candidates[:n]


def find_dominant_set(
    histogram: LengthHistogram, length: int, capacity: int
) -> list[int] | None:
    """Return a provably dominant set of at most three pieces that includes ``length``, or None.

    A dominant set forms a sequence in some optimal packing. Set A dominates set B if B can be
    partitioned so that each subset fits within a distinct piece of A (Martello and Toth, "Lower
    bounds and reduction procedures for the bin packing problem", 1990).
    """
    free_space = capacity - length
    second = histogram.longest(free_space, [length])
    third = histogram.longest(free_space - second, [length, second])
    candidate = [size for size in (length, second, third) if size]
    if second in (0, free_space):
        return candidate
    shortest = histogram.shortest(3, length)
    if len(shortest) == 3 and sum(shortest) <= free_space:
        return None
    # Only pairs remain to be checked. A pair is dominated if its total length fits within the
    # second piece or one of its members fits within the third.
    for i in range(
        bisect_right(histogram.lengths, third),
        bisect_right(histogram.lengths, free_space // 2),
    ):
        smaller = histogram.lengths[i]
        larger = histogram.longest(free_space - smaller, [length, smaller])
        is_available = histogram.counts[smaller] > (smaller == length)
        if is_available and larger >= smaller and smaller + larger > second:
            return None
    return candidate


def reduce_by_dominance(
    histogram: LengthHistogram, capacity: int
) -> list[SequenceLayout]:
    """Pack dominant sets, longest piece first, and remove their pieces from the histogram.

    Removing pieces only removes alternatives, so each set is repeated as often as the counts allow.
    """
    layouts = []
    for length in histogram.lengths[::-1]:
        while histogram.counts[length] and (
            dominant_set := find_dominant_set(histogram, length, capacity)
        ):
            piece_counts = Counter(dominant_set)
            repeats = min(
                histogram.counts[size] // copies
                for size, copies in piece_counts.items()
            )
            for size, copies in piece_counts.items():
                histogram.remove(size, repeats * copies)
            layouts.append(
                SequenceLayout(
                    tuple(piece_counts.items()), repeats, capacity - sum(dominant_set)
                )
            )
    return layouts


def best_fit_decreasing(
    histogram: LengthHistogram, capacity: int
) -> list[SequenceLayout]:
    """Assign each piece, longest first, to the fullest sequence with enough free space."""

    def get_free_space(layout: SequenceLayout) -> int:
        return layout.room

    layouts: list[SequenceLayout] = []
    for length in reversed(histogram.lengths):
        remaining = histogram.counts[length]
        while remaining:
            index = bisect_left(layouts, length, key=get_free_space)
            target = (
                layouts.pop(index)
                if index < len(layouts)
                else SequenceLayout((), remaining, capacity)
            )
            copies = min(target.room // length, remaining)
            n_filled = min(target.repeats, remaining // copies)
            updated = SequenceLayout(
                (*target.pieces, (length, copies)),
                n_filled,
                target.room - copies * length,
            )
            insort(layouts, updated, key=get_free_space)
            if target.pieces and target.repeats > n_filled:
                insort(
                    layouts,
                    replace(target, repeats=target.repeats - n_filled),
                    key=get_free_space,
                )
            remaining -= n_filled * copies
    return layouts


def _build_placement_table(
    dominant_layouts: list[SequenceLayout], best_fit_layouts: list[SequenceLayout]
) -> pa.Table:
    """Build a table mapping ranges of piece indices for each length to sequences and offsets."""
    placements = []
    assigned = Counter()
    n_sequences = 0
    for i, layout in enumerate([*dominant_layouts, *best_fit_layouts]):
        offset, is_dominant = 0, i < len(dominant_layouts)
        for length, copies in layout.pieces:
            first, assigned[length] = (
                assigned[length],
                assigned[length] + copies * layout.repeats,
            )
            placements.append(
                (
                    length,
                    first,
                    assigned[length],
                    copies,
                    n_sequences,
                    offset,
                    is_dominant,
                )
            )
            offset += copies * length
        n_sequences += layout.repeats
    names = [
        "length",
        "first",
        "stop",
        "copies",
        "first_sequence",
        "first_offset",
        "dominant",
    ]
    return pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(names)).T), names
    )


def split_into_pieces(
    documents: DataFrame, tokenizer: BroadcastTokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into ``(doc_id, piece, start, length, ids)``.

    Every piece except a document's last has ``capacity`` tokens, and ``start`` is its token offset
    in the document. ``ids`` are little-endian 32-bit integers. A null or empty text yields one
    piece containing only ``end_id``.
    """
    ship_package(documents.sparkSession)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(
                pc.binary_length(batch["text"]).to_numpy(), MAX_CHUNK_BYTES
            ):
                ids, doc_offsets = tokenizer.encoder().encode(
                    batch["text"][chunk], end_id
                )
                n_pieces = -(-np.diff(doc_offsets) // capacity)
                doc_indices, piece_indices = expand_ranges(
                    np.zeros_like(n_pieces), n_pieces
                )
                piece_offsets = np.append(
                    doc_offsets[doc_indices] + piece_indices * capacity, len(ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": np.diff(piece_offsets),
                        "ids": from_bytes_and_offsets(
                            ids, piece_offsets * ID_TYPE.itemsize
                        ),
                    }
                )

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Both start at 0 and leave no gaps. ``dominant`` marks sequences packed by dominance reduction.
    Pieces of equal length are placed in a deterministic pseudo-random order, and duplicate rows are
    placed separately. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"the capacity must be 1 to {MAX_CAPACITY}")
    input_df = pieces.drop("sequence_id", "offset", "dominant")
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("long"))
    rows = materialize(
        input_df.select(length.alias("length"), F.struct("*").alias("row"))
    )
    counts = dict(rows.groupBy("length").count().collect())
    if None in counts:
        raise ValueError(f"every piece needs a length of 1 to {capacity}")

    histogram = LengthHistogram(counts)
    dominant_layouts = reduce_by_dominance(histogram, capacity)
    best_fit_layouts = best_fit_decreasing(histogram, capacity)
    placements = pieces.sparkSession.createDataFrame(
        _build_placement_table(dominant_layouts, best_fit_layouts)
    )

    key_cols = ["row.doc_id", "row.piece"]
    # Split the n pieces of the most common length into about sqrt(n) blocks of sqrt(n) pieces.
    block = hash_bucket(*key_cols, blocks=math.isqrt(max(counts.values(), default=1)))
    numbered = running_total(rows, F.lit(1), block, key_cols, ["length"])
    assigned = numbered.join(F.broadcast(placements), "length").filter(
        "first <= before AND before < stop"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (before - first) DIV copies AS sequence_id",
        "first_offset + (before - first) % copies * length AS offset",
        "dominant = 1 AS dominant",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, doc_ids, lengths, ids)`` rows.

    The input must include ``ids``. The lengths mark the document boundaries that attention must
    not cross.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", "parts.doc_id", "parts.length", ids)
        .toDF("sequence_id", "doc_ids", "lengths", "ids")
    )
