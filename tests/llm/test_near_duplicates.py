"""Test SimHash clustering against a brute-force all-pairs comparison."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.compare import rows
from tests.conftest import settings
from tests.llm.samples import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from wordmill.llm import hamming
from wordmill.llm.graphs import connected_components
from wordmill.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_clusters,
    simhash,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + 4] for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in component_by_node.values()}


def find_near_pairs(values, radius):
    return [
        (a, b)
        for a, b in product(values, values)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.fixture(scope="module")
def crowded_fingerprints():
    """Generate random values, a chain, a dense cluster and a group sharing 24 scattered bits."""
    rng = random.Random(1)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [rng.getrandbits(64) for _ in range(200)]
    for _ in range(150):
        values.append(flip_random_bits(values[-1], rng.randint(3, 6)))
    values += [flip_random_bits(values[0], rng.randint(1, 5)) for _ in range(300)]
    shared_bits = flip_random_bits(0, 24)
    values += [rng.getrandbits(64) | shared_bits for _ in range(300)]
    return np.unique(np.array(values, np.uint64).view(np.int64))


@pytest.mark.parametrize("number", range(len(EDGE_CASE_ROWS)))
def test_simhash_matches_reference(number):
    text = EDGE_CASE_ROWS[number][1]
    assert simhash((text or "").encode()) == reference_simhash(text)


def test_allocates_lowest_cost_valid_thresholds():
    costs = list(np.random.default_rng(0).random((3, 50, 6)).cumsum(axis=2))
    thresholds = hamming.allocate_thresholds(costs)
    valid_allocations = [
        alloc for alloc in product(range(-1, 5), repeat=3) if sum(alloc) == 4 - 3 + 1
    ]
    for row in range(50):
        expected = min(
            valid_allocations,
            key=lambda alloc: sum(c[row, t + 1] for c, t in zip(costs, alloc)),
        )
        assert tuple(thresholds[:, row]) == expected


def test_correlated_bits_share_a_partition_skipped_by_skewed_fingerprints(spark):
    values = np.random.default_rng(0).integers(0, 2**64, 12_000, np.uint64)
    every_fourth_bit = np.uint64(0x1111_1111_1111_1111)
    values[:6_000] |= every_fourth_bit
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": values.view(np.int64)})
    )
    plan = hamming.plan_probes(fingerprints_df, radius=4)
    assert sorted(plan.partitions[0]) == list(range(0, 64, 4))
    thresholds = plan.thresholds(hamming.to_bit_matrix(values))
    assert (thresholds[0, :6_000] == -1).all() and np.mean(
        thresholds[0, 6_000:] >= 0
    ) > 0.99


def test_larger_corpora_get_wider_partitions():
    assert [hamming.choose_partition_count(10**power, 4) for power in (5, 8, 11)] == [
        4,
        3,
        2,
    ]


@pytest.mark.parametrize(("radius", "parts"), [(4, 4), (4, 3), (4, 2), (1, 4), (6, 4)])
def test_spanning_edges_yield_same_components_as_all_pairs(
    spark, crowded_fingerprints, radius, parts
):
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": crowded_fingerprints})
    )
    tile_size = "128" if (radius, parts) == (4, 4) else "16384"
    with settings(spark, {hamming.TILE_FINGERPRINTS.key: tile_size}):
        edges = rows(hamming.find_spanning_edges(fingerprints_df, radius, parts))
    values = crowded_fingerprints.tolist()
    assert reference_components(values, edges) == reference_components(
        values, find_near_pairs(values, radius)
    )


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 200)]
        + [(300, 301)] * 2
    )
    edges_df = spark.createDataFrame([*edges, (400, 400), (None, 5)], "a long, b long")
    labels = rows(connected_components(edges_df))
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes) and len({label for _, label in labels}) == 3
    assert reference_components(nodes, labels) == reference_components(nodes, edges)


@pytest.fixture(scope="module")
def with_near_copies():
    original = generate_text(9, 2_000)
    return [
        *EDGE_CASE_ROWS,
        *((30 + n, f"{original} tail{n}") for n in range(5)),
        (40, original.upper()),
    ]


def test_duplicate_clusters_match_all_pairs_reference(spark, with_near_copies):
    doc_fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in with_near_copies
    ]
    values = {value for _, value in doc_fingerprints}
    expected_labels = {
        value: min(
            (i for i, other in doc_fingerprints if other in cluster and i is not None),
            default=None,
        )
        for cluster in reference_components(values, find_near_pairs(values, 4))
        for value in cluster
    }
    actual = rows(find_duplicate_clusters(documents(spark, with_near_copies)))
    assert sort_rows(
        (i, value % 2**64, label) for i, value, label, _ in actual
    ) == sort_rows(
        (doc_id, value, expected_labels[value]) for doc_id, value in doc_fingerprints
    )
    assert {label for i, _, label, _ in actual if i in range(30, 35)} == {30}


def test_keeps_exactly_one_row_per_cluster(spark, with_near_copies):
    input_df = documents(spark, with_near_copies)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected_ids = [0, 3, 4, 5, 6, 7, 8, 9, 20, 21, 21, 30, 40, None]
    assert rows(deduplicated_df.select("doc_id", "fingerprint")) == [
        (i, "extra") for i in expected_ids
    ]


def test_deduplication_handles_empty_input(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []
