"""Test sequence packing against exhaustive search, naive best fit and the reference tokenizer."""

from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_ROWS, sort_rows
from wordmill.llm import packing
from wordmill.llm.encoding import BroadcastTokenizer, tokenizer_path
from wordmill.storage.scratch import materialize

CAPACITY = 20
VOCABULARY = "word_bpe_49k.json"


@cache
def fewest_sequences(lengths: tuple[int, ...], free_space: tuple[int, ...] = ()) -> int:
    if not lengths:
        return len(free_space)
    next_states = [(*free_space, CAPACITY - lengths[0])]
    next_states += [
        (*free_space[:i], free - lengths[0], *free_space[i + 1 :])
        for i, free in enumerate(free_space)
    ]
    return min(
        fewest_sequences(lengths[1:], tuple(sorted(state)))
        for state in next_states
        if min(state) >= 0
    )


def get_piece_lengths(layouts):
    return [
        length
        for layout in layouts
        for length, count in layout.pieces
        for _ in range(count * layout.repeats)
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(1, 14) | st.integers(4, 8) | st.just(CAPACITY), max_size=9))
def test_dominance_reduction_preserves_optimal_sequence_count(lengths):
    histogram = packing.LengthHistogram(Counter(lengths))
    fixed_layouts = packing.reduce_by_dominance(histogram, CAPACITY)
    remaining_lengths = tuple(histogram.counts.elements())
    assert sorted([*get_piece_lengths(fixed_layouts), *remaining_lengths]) == sorted(
        lengths
    )
    assert all(layout.room >= 0 for layout in fixed_layouts)
    n_fixed = sum(layout.repeats for layout in fixed_layouts)
    assert n_fixed + fewest_sequences(remaining_lengths) == fewest_sequences(
        tuple(lengths)
    )


def test_dominance_reduction_packs_singles_pairs_and_triples_in_bulk():
    histogram = packing.LengthHistogram(
        {99: 2, 70: 10**12, 30: 10**12, 45: 1, 28: 1, 24: 1}
    )
    fixed_layouts = packing.reduce_by_dominance(histogram, 100)
    assert [(dict(layout.pieces), layout.repeats) for layout in fixed_layouts] == [
        ({99: 1}, 2),
        ({70: 1, 30: 1}, 10**12),
        ({45: 1, 28: 1, 24: 1}, 1),
    ]


@given(st.lists(st.integers(1, CAPACITY), max_size=60))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((free for free in free_space if free >= length), default=None)
        if best_fit:
            free_space.remove(best_fit)
        free_space.append((best_fit or CAPACITY) - length)
    layouts = packing.best_fit_decreasing(
        packing.LengthHistogram(Counter(lengths)), CAPACITY
    )
    assert sorted(
        layout.room for layout in layouts for _ in range(layout.repeats)
    ) == sorted(free_space)
    assert sorted(get_piece_lengths(layouts)) == sorted(lengths)


def test_edge_case_rows_round_trip_through_packing(spark, odd_documents):
    tokenizer = BroadcastTokenizer.load(spark, tokenizer_path(VOCABULARY))
    pieces_df = packing.split_into_pieces(odd_documents, tokenizer, 256, end_id=1)
    clashing_df = pieces_df.withColumns(
        {name: F.lit("extra") for name in ("row", "offset", "first")}
    )
    packed_df = materialize(packing.pack_pieces(clashing_df, 256))
    sequence_rows = packing.assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequence_rows
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 256
    assert len(sequences) <= sum(map(len, sequences.values())) // 256 + 2

    reference_tokenizer = Tokenizer.from_file(tokenizer_path(VOCABULARY))
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, i // 256, i, ids[i : i + 256]) for i in range(0, len(ids), 256)
        ]
    assert sort_rows(expected) == sort_rows(
        (
            *row[:3],
            sequences[row.sequence_id][row.offset : row.offset + row.length].tolist(),
        )
        for row in packed_df.collect()
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark, no_documents):
    tokenizer = BroadcastTokenizer.load(spark, tokenizer_path(VOCABULARY))
    assert (
        packing.pack_pieces(
            packing.split_into_pieces(no_documents, tokenizer, 8, 1), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="length"):
        packing.pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)
