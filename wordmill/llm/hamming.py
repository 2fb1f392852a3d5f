"""Exact Hamming self-join of 64-bit fingerprints using the generalised pigeonhole principle.

Split the bits into ``m`` partitions and assign each a threshold of at least -1, such that the
thresholds sum to ``radius - m + 1``. Two fingerprints within the radius are then within the
threshold of at least one partition. Any such allocation is valid, so each fingerprint uses the one
with the lowest estimated cost, which avoids partitions where its value is a hot key (Qin et al.,
"GPH: Similarity Search in Hamming Space", 2018). Estimates affect performance, never correctness.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.batches import find_equal_ranges, expand_ranges, iter_chunk_slices
from wordmill.operators.joins import skew_join
from wordmill.session import Setting, get_cpu_bound_partitions
from wordmill.storage.scratch import materialize
from wordmill.storage.shipping import ship_package

FINGERPRINT_BITS = 64
# Approximate limit on indexed fingerprints per verification task. Probes have the same limit.
TILE_FINGERPRINTS = Setting("spark.wordmill.tileFingerprints", 16_384)
# Block width for the exact value histograms. Also the minimum partition width.
BLOCK_BITS = 16
# Shuffling one probe takes about as long as verifying this many candidates.
PROBE_COST = 100
# Batch size for generating probes and verifying candidates.
ROWS_PER_BATCH = 1 << 19


@cache
def flip_masks(width: int, max_flips: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``max_flips`` bits set."""
    bit_combinations = (
        bits for n in range(max_flips + 1) for bits in combinations(range(width), n)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int64
    )


def _hamming_ball_size(width: int, max_flips: int) -> int:
    return sum(math.comb(width, n) for n in range(max_flips + 1))


def to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _values(bits: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
    return bits[:, bit_positions] @ (1 << np.arange(len(bit_positions)))


def _blocks(partition: np.ndarray) -> list[np.ndarray]:
    return np.array_split(partition, math.ceil(len(partition) / BLOCK_BITS))


def choose_partition_count(n_fingerprints: int, radius: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer, wider partitions need more probes but produce fewer false positives in a large corpus.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = FINGERPRINT_BITS // n_partitions
        n_probes = sum(
            _hamming_ball_size(width, (radius + 1 + p) // n_partitions - 1)
            for p in range(n_partitions)
        )
        return n_partitions * PROBE_COST + n_probes * (
            PROBE_COST + n_fingerprints / 2**width
        )

    return min(range(2, FINGERPRINT_BITS // BLOCK_BITS + 1), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, n_partitions: int
) -> list[np.ndarray]:
    """Greedily partition the bits so that correlated bits share a partition.

    ``cooccurrence[i, j]`` is the fraction of fingerprints with both bits set. This grouping
    concentrates skew in a few partitions, which threshold allocation can then avoid.
    """
    frequencies = np.diag(cooccurrence)
    variances = np.maximum(frequencies * (1 - frequencies), 1e-12)
    affinity = (cooccurrence - np.outer(frequencies, frequencies)) ** 2 / np.outer(
        variances, variances
    )
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for remaining in range(n_partitions, 0, -1):
        members: list[int] = []
        for _ in range(len(unassigned) // remaining):
            scores = affinity[np.ix_(unassigned, members or unassigned)].sum(axis=1)
            members.append(unassigned.pop(int(scores.argmax())))
        partitions.append(np.array(members))
    return partitions


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Find each fingerprint's cheapest valid thresholds by dynamic programming over partitions.

    ``costs[p][f, t + 1]`` is the cost of threshold ``t``, from -1 to the radius, in partition ``p``
    for fingerprint ``f``. The result has one row per partition.
    """
    n_rows, n_choices = costs[0].shape
    min_costs, choices = costs[0], [
        np.broadcast_to(np.arange(n_choices), costs[0].shape)
    ]
    for cost in costs[1:]:
        costs_by_budget = [
            cost[:, : budget + 1] + min_costs[:, budget::-1]
            for budget in range(n_choices)
        ]
        choices.append(
            np.stack([totals.argmin(axis=1) for totals in costs_by_budget], axis=1)
        )
        min_costs = np.stack([totals.min(axis=1) for totals in costs_by_budget], axis=1)
    remaining_budget = np.full(n_rows, n_choices - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(n_rows), remaining_budget])
        remaining_budget = remaining_budget - allocations[-1]
    return np.array(allocations[::-1]) - 1


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and statistics for estimating candidate counts. Has a fixed size of a few MB.

    ``shares[p][b][v, d]`` is the fraction of fingerprints whose block ``b`` of partition ``p`` is
    at Hamming distance ``d`` from the value ``v``. Blocks are assumed to be independent.
    """

    radius: int
    n_fingerprints: int
    partitions: list[np.ndarray]
    shares: list[list[np.ndarray]]

    def thresholds(self, bits: np.ndarray) -> np.ndarray:
        return allocate_thresholds(
            [self._costs(bits, p) for p in range(len(self.partitions))]
        )

    def _costs(self, bits: np.ndarray, partition_idx: int) -> np.ndarray:
        distances = range(self.radius + 1)
        blocks = zip(
            _blocks(self.partitions[partition_idx]), self.shares[partition_idx]
        )
        joint, *marginals = (
            frequencies[_values(bits, block)] for block, frequencies in blocks
        )
        for marginal in marginals:
            joint = np.stack(
                [np.vecdot(joint[:, : d + 1], marginal[:, d::-1]) for d in distances], 1
            )
        probe_counts = np.array(
            [
                _hamming_ball_size(len(self.partitions[partition_idx]), d)
                for d in distances
            ],
            float,
        )
        costs = PROBE_COST * probe_counts + self.n_fingerprints * joint.cumsum(axis=1)
        return np.pad(costs, [(0, 0), (1, 0)])

    def rows(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield ``(slot, fingerprint, is_probe)``: one index entry per partition, plus all probes."""
        bits = to_bit_matrix(fingerprints)
        for partition_idx, thresholds in enumerate(self.thresholds(bits)):
            slots = _values(bits, self.partitions[partition_idx]) | (
                partition_idx << 32
            )
            yield _build_slot_batch(slots, fingerprints, False)
            for threshold in np.unique(thresholds[thresholds >= 0]):
                masks = flip_masks(len(self.partitions[partition_idx]), int(threshold))
                indices = np.flatnonzero(thresholds == threshold)
                for chunk in np.array_split(
                    indices, math.ceil(len(indices) * len(masks) / ROWS_PER_BATCH)
                ):
                    probes = np.ravel(slots[chunk, None] ^ masks)
                    yield _build_slot_batch(
                        probes, fingerprints[chunk].repeat(len(masks)), True
                    )


def _build_slot_batch(
    slots: np.ndarray, fingerprints: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    columns = [slots, fingerprints, np.full(len(slots), is_probe)]
    return pa.record_batch(columns, ["slot", "fingerprint", "is_probe"])


def plan_probes(
    fingerprints: DataFrame, radius: int, n_partitions: int | None = None
) -> ProbePlan:
    """Choose bit partitions and compute block histograms from all materialized fingerprints."""
    if not 0 <= radius < FINGERPRINT_BITS or (
        n_partitions is not None
        and not 2 <= n_partitions <= FINGERPRINT_BITS // BLOCK_BITS
    ):
        raise ValueError(
            "the radius must be 0 to 63, and the number of partitions 2 to 4"
        )
    ship_package(fingerprints.sparkSession)

    def count_cooccurrences(bits: np.ndarray) -> np.ndarray:
        return (bits.T.astype(float) @ bits).astype(np.int64)

    count = max(fingerprints.count(), 1)
    cooccurrence = (
        _aggregate_counts(
            fingerprints, count_cooccurrences, (FINGERPRINT_BITS, FINGERPRINT_BITS)
        )
        / count
    )
    partitions = group_correlated_bits(
        cooccurrence, n_partitions or choose_partition_count(count, radius)
    )
    blocks = [block for partition in partitions for block in _blocks(partition)]

    def compute_histograms(bits: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.bincount(_values(bits, b), minlength=1 << BLOCK_BITS) for b in blocks]
        )

    histograms = iter(
        _aggregate_counts(
            fingerprints, compute_histograms, (len(blocks), 1 << BLOCK_BITS)
        )
        / count
    )
    frequencies = [
        [
            _shares_by_distance(next(histograms), len(block), radius)
            for block in _blocks(partition)
        ]
        for partition in partitions
    ]
    return ProbePlan(radius, count, partitions, frequencies)


def _aggregate_counts(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            count_fn(to_bit_matrix(batch["fingerprint"].to_numpy()))
            for batch in batches
        )
        sums = sum(batch_counts, np.zeros(shape, np.int64)).ravel()
        yield pa.record_batch([np.flatnonzero(sums), sums[sums > 0]], ["cell", "n"])

    partial_sums = fingerprints.select("fingerprint").mapInArrow(
        compute_partial_sums, "cell long, n long"
    )
    cell_counts = partial_sums.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(shape)
    total.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    return total


def _shares_by_distance(histogram: np.ndarray, width: int, radius: int) -> np.ndarray:
    values = np.arange(1 << width)
    frequencies = np.zeros((len(values), radius + 1), np.float32)
    frequencies[:, 0] = histogram[values]
    for bit in range(width):
        frequencies[:, 1:] += frequencies[values ^ (1 << bit), :-1]
    return frequencies


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, n_partitions: int | None = None
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connectivity as all pairs within ``radius``.

    ``fingerprints`` must be a materialized DataFrame of distinct ``fingerprint`` values. Slots are
    hashed to cells, and skewed cells are salted into a grid of tiles. Each tile verifies all its
    candidates but emits only a spanning forest, so a large cluster of near-duplicates never expands
    to all of its pairs.
    """
    spark = fingerprints.sparkSession
    plan = plan_probes(fingerprints, radius, n_partitions)
    broadcast_plan = spark.sparkContext.broadcast(plan)

    def generate_slot_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from broadcast_plan.value.rows(batch["fingerprint"].to_numpy())

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _spanning_forest(tile, radius)

    tile_size = TILE_FINGERPRINTS.of(spark)
    estimated_probes = _hamming_ball_size(
        len(plan.partitions[0]), radius // len(plan.partitions)
    )
    n_cells = max(
        get_cpu_bound_partitions(spark),
        4 * plan.n_fingerprints * estimated_probes // tile_size,
    )
    slot_rows = (
        fingerprints.select("fingerprint")
        .repartition(get_cpu_bound_partitions(spark), "fingerprint")
        .mapInArrow(generate_slot_rows, "slot long, fingerprint long, is_probe boolean")
        .withColumn("cell", F.pmod(F.xxhash64("slot"), F.lit(n_cells)))
    )
    tiles = _assign_tiles(slot_rows, tile_size).repartition(
        get_cpu_bound_partitions(spark), "cell", "tile"
    )
    return (
        tiles.groupBy("cell", "tile")
        .applyInArrow(verify_tile, "node long, other long")
        .distinct()
    )


def _assign_tiles(slot_rows: DataFrame, tile_size: int) -> DataFrame:
    """Add ``tile``, replicating rows of skewed cells so each probe-entry pair shares one tile."""
    grids = slot_rows.groupBy("cell").agg(
        (F.floor(F.count_if("is_probe") / tile_size) + 1).alias("height"),
        (F.floor(F.count_if(~F.col("is_probe")) / tile_size) + 1).alias("width"),
    )
    skewed_cells = materialize(grids.filter(F.col("height") * F.col("width") > 1))
    with_grids = skew_join(slot_rows, skewed_cells, "cell", "left").fillna(
        1, ["height", "width"]
    )
    height = F.col("height")
    width = F.col("width")
    salt = F.xxhash64("fingerprint")
    row_start = F.pmod(salt, height) * width
    row_tiles = F.sequence(row_start, row_start + width - 1)
    column_tiles = F.sequence(F.pmod(salt, width), height * width - 1, width)
    tile = F.explode(F.when(F.col("is_probe"), row_tiles).otherwise(column_tiles))
    return with_grids.select(*slot_rows.columns, tile.alias("tile"))


def _spanning_forest(tile: pa.Table, radius: int) -> pa.Table:
    slots = tile["slot"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    fingerprints, nodes = np.unique(tile["fingerprint"].to_numpy(), return_inverse=True)
    slot_order = np.argsort(slots[~is_probe])
    probes = nodes[is_probe]
    entries = nodes[~is_probe][slot_order]
    starts, counts = find_equal_ranges(slots[~is_probe][slot_order], slots[is_probe])
    roots = np.arange(len(fingerprints))
    unsigned = fingerprints.view(np.uint64)
    for chunk in iter_chunk_slices(counts, ROWS_PER_BATCH):
        probe_indices, entry_indices = expand_ranges(starts[chunk], counts[chunk])
        left = probes[chunk][probe_indices]
        right = entries[entry_indices]
        within_radius = np.bitwise_count(unsigned[left] ^ unsigned[right]) <= radius
        _union_trees(roots, left[within_radius], right[within_radius])
    has_parent = roots != np.arange(len(fingerprints))
    return pa.table(
        {"node": fingerprints[has_parent], "other": fingerprints[roots[has_parent]]}
    )


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the given pairs in place, compressing paths so every node points directly to its root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
