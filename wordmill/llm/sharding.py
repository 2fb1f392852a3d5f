"""Size-balanced sharding that co-locates linked documents using balanced label propagation.

Linked documents start in random shards and move to the shard that holds most of their neighbors,
subject to its capacity (based on Ugander and Backstrom, "Balanced Label Propagation for
Partitioning Massive Graphs", 2013). Unlinked documents are then assigned to balance the shards.
Rows are processed with built-in functions only; capacity limits are enforced on the driver using
a bounded number of aggregates.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wordmill.llm.graphs import symmetrize_edges
from wordmill.llm.offsets import hash_bucket, running_total
from wordmill.operators.joins import broadcast_if_small, skew_join, estimate_size_bytes
from wordmill.storage.scratch import IterationCheckpoint, materialize, scratch_scope

# Storage size of a row, excluding its text.
ROW_OVERHEAD_BYTES = 16
# Moves are approved in batches: about this many in total, but at least one per shard pair.
MOVE_BUCKETS = 1 << 15
MAX_SHARDS = 1_024
# Documents above this fraction of a shard are assigned first, along with the linked ones, so that
# small documents can even out the load.
LARGE_DOCUMENT_FRACTION = 0.1
# Stop once the last two rounds account for at most this fraction of the total edge-cut reduction.
CONVERGENCE_THRESHOLD = 0.005
# Bytes of materialized edges per task in each round, which avoids writing small files.
BYTES_PER_TASK = 4 << 20


def compute_document_stats(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, size, text_crc32, digest)``. Null text has 0 bytes and a null digest."""
    text_bytes = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return documents.select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )


def build_edges_by_key(documents: DataFrame, key: str) -> DataFrame:
    """Build an edge from each materialized row to the smallest ``doc_id`` with the same ``key``.

    Each group forms a star graph rather than a clique. Null keys produce no edges.
    """
    groups = documents.filter(F.col(key).isNotNull()).groupBy(key)
    key_stats = groups.agg(F.min("doc_id").alias("_first"), F.count("*").alias("_rows"))
    duplicate_keys = materialize(key_stats.filter("_rows > 1").select(key, "_first"))
    return skew_join(documents.select("doc_id", key), duplicate_keys, key).select(
        "doc_id", "_first"
    )


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    n_shards: int,
    slack: float = 0.01,
    max_rounds: int = 30,
) -> DataFrame:
    """Add ``shard`` and a contiguous, zero-based ``slot`` to materialized ``(doc_id, size)`` rows.

    ``links`` has two id columns; self-loops, duplicates, and null or unknown ids are ignored. No
    shard exceeds ``1 + slack`` times the mean size plus one document, so larger connected
    components are split. Every move reduces the edge cut, and iteration stops on convergence or
    after ``max_rounds``. Ties are broken by deterministic hashes. Linked rows that share an id
    move as one document, and a null size counts as 0.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be 1 to {MAX_SHARDS}")
    rows = documents.drop("shard", "slot").select(
        F.col("doc_id").alias("node"),
        F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"),
        F.struct("*").alias("row"),
    )
    total_size = _total_size(rows)
    with scratch_scope(documents.sparkSession) as persist_result:
        edges = materialize(symmetrize_edges(links))
        large_rows = rows.filter(
            F.col("size") > LARGE_DOCUMENT_FRACTION * total_size / n_shards
        )
        node_ids = edges.select("node").union(large_rows.select("node")).distinct()
        nodes = (
            rows.groupBy("node").agg(F.sum("size").alias("size")).join(node_ids, "node")
        )
        nodes = materialize(nodes)
        initial_assignment = _balance_shards(nodes, _total_size(nodes), [0] * n_shards)
        assignment, loads = _propagate_labels(
            initial_assignment,
            edges,
            n_shards,
            total_size * (1 + slack) / n_shards,
            max_rounds,
        )
        joined = materialize(
            skew_join(rows, assignment.select("node", "shard"), "node", "left")
        )
        remaining_rows = _balance_shards(
            joined.filter("shard IS NULL").drop("shard"), total_size - sum(loads), loads
        )
        sharded = persist_result(
            joined.filter("shard IS NOT NULL").unionByName(remaining_rows)
        )
    sort_key = F.xxhash64("shard", "node", "size")
    with_slots = running_total(
        sharded, F.lit(1), hash_bucket(sort_key), [sort_key], ["shard"]
    )
    return with_slots.select("row.*", "shard", F.col("before").alias("slot"))


def write_shards(documents: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the documents to ``path/shard=<n>/`` partitions, with each file sorted by ``slot``.

    Rows that share an id, including null, are all written to that id's lowest ``(shard, slot)``.
    """
    join_key = F.struct("doc_id").alias("key")
    locations = assignment.groupBy(join_key).agg(
        F.min(F.struct("shard", "slot")).alias("place")
    )
    rows = documents.drop("shard", "slot").select(join_key, F.struct("*").alias("row"))
    sharded = skew_join(rows, materialize(locations), "key").select("row.*", "place.*")
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _total_size(rows: DataFrame) -> int:
    return rows.agg(F.sum("size")).first()[0] or 0


def _balance_shards(
    rows: DataFrame, total_size: int, loads: Sequence[int]
) -> DataFrame:
    """Add ``shard`` by water-filling: assign rows in random order to the least-loaded shards."""
    target_load = min(
        (total_size + load_sum) / n
        for n, load_sum in enumerate(accumulate(sorted(loads)), start=1)
    )
    boundaries = _literal_array(
        list(accumulate(max(0.0, target_load - load) for load in loads))[:-1], "double"
    )
    with_offsets = running_total(
        rows, F.col("size"), hash_bucket("node", "size"), ["node", "size"]
    )
    midpoint = F.col("before") + F.col("size") / 2
    search_steps = F.lit(
        [1 << power for power in reversed(range(len(loads).bit_length()))]
    )
    shard_index = F.aggregate(
        search_steps,
        F.lit(0),
        lambda index, step: F.when(
            F.get(boundaries, index + step - 1) <= midpoint, index + step
        ).otherwise(index),
    )
    return with_offsets.withColumn("shard", shard_index).drop("before")


def _literal_array(values: list, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _propagate_labels(
    initial_assignment: DataFrame,
    edges: DataFrame,
    n_shards: int,
    capacity: float,
    max_rounds: int,
) -> tuple[DataFrame, list[int]]:
    """Return the final ``(node, size, shard)`` of the linked nodes and their load per shard."""
    assignment_checkpoint = IterationCheckpoint()
    moves_checkpoint = IterationCheckpoint()
    n_tasks = _estimate_task_count(edges)
    assignment = assignment_checkpoint.store(initial_assignment.coalesce(n_tasks))
    shard_sizes = dict(assignment.groupBy("shard").sum("size").coalesce(1).collect())
    loads = [shard_sizes.get(shard, 0) for shard in range(n_shards)]
    batches_per_pair = max(1, MOVE_BUCKETS // n_shards**2)
    round_gains = []
    for round_no in range(max_rounds):
        shard_pair = F.col("shard") * n_shards + F.col("target")
        batch_id = shard_pair * batches_per_pair + F.pmod(
            F.xxhash64(F.lit(round_no), "node"), batches_per_pair
        )
        moves = moves_checkpoint.store(
            _find_non_conflicting_moves(assignment, edges, round_no).withColumn(
                "lot", batch_id
            )
        )
        agg_exprs = [F.sum("size").alias("size"), F.sum("gain").alias("gain")]
        batches = (
            moves.groupBy("lot", "shard", "target")
            .agg(*agg_exprs)
            .coalesce(n_tasks)
            .collect()
        )
        approved_batches, loads = approve_move_batches(batches, loads, capacity)
        if approved_batches:
            assignment = assignment_checkpoint.store(
                _apply_moves(assignment, moves, approved_batches)
            )
        round_gains.append(sum(batch.gain for batch in approved_batches))
        if not batches or (
            round_no
            and sum(round_gains[-2:]) <= CONVERGENCE_THRESHOLD * sum(round_gains)
        ):
            break
    return assignment, loads


def _estimate_task_count(edges: DataFrame) -> int:
    return estimate_size_bytes(edges) // BYTES_PER_TASK + 1


def _apply_moves(
    assignment: DataFrame, moves: DataFrame, approved_batches: Sequence[Row]
) -> DataFrame:
    batch_id = F.explode(
        _literal_array([batch.lot for batch in approved_batches], "long")
    ).alias("lot")
    approved_ids = assignment.sparkSession.range(0, 1, numPartitions=1).select(batch_id)
    approved_moves = moves.join(F.broadcast(approved_ids), "lot", "left_semi")
    with_targets = skew_join(
        assignment, approved_moves.select("node", "target"), "node", "left"
    )
    return with_targets.select(
        "node", "size", F.coalesce("target", "shard").alias("shard")
    )


def _find_non_conflicting_moves(
    assignment: DataFrame, edges: DataFrame, round_no: int
) -> DataFrame:
    """Return ``(node, size, shard, target, gain)`` for nodes with more neighbors in another shard.

    Only one of two adjacent nodes may move, or they could swap shards indefinitely. Even rounds
    favor the lower-degree node; odd rounds favor the other, in case the first one's target is full.
    """
    neighbors = skew_join(
        edges, assignment.select("node", "shard").toDF("other", "target"), "other"
    )
    neighbor_counts = neighbors.groupBy("node", "target").agg(
        F.count("*").alias("votes")
    )
    votes = neighbor_counts.coalesce(_estimate_task_count(edges))
    tie_break = F.pmod(
        F.col("target") + F.pmod(F.xxhash64("node"), MAX_SHARDS), MAX_SHARDS
    )
    current_shard_votes = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("votes")).otherwise(0)
    )
    best_targets = (
        votes.join(broadcast_if_small(assignment), "node")
        .groupBy("node", "size", "shard")
        .agg(
            F.max_by("target", F.col("votes") * MAX_SHARDS + tie_break).alias("target"),
            (F.max("votes") - current_shard_votes).alias("gain"),
            F.struct(
                F.sum("votes").alias("links"), F.xxhash64("node").alias("tie")
            ).alias("rank"),
        )
    )
    candidate_moves = materialize(
        best_targets.filter("gain > 0").coalesce(_estimate_task_count(edges))
    )
    ranks = candidate_moves.select("node", "rank")
    ranked_edges = skew_join(edges, ranks, "node", reread=True)
    conflicts = skew_join(ranked_edges, ranks.toDF("other", "rival"), "other")
    deferred_nodes = conflicts.filter(
        "rank < rival" if round_no % 2 else "rank > rival"
    ).select("node")
    return (
        candidate_moves.drop("rank")
        .join(deferred_nodes.distinct(), "node", "left_anti")
        .coalesce(_estimate_task_count(edges))
    )


def approve_move_batches(
    batches: Sequence[Row], loads: Sequence[int], capacity: float
) -> tuple[list[Row], list[int]]:
    """Return the move batches that fit within capacity and the resulting shard loads.

    All batches start out approved so that full shards can swap documents. Any shard that grows past
    capacity then rejects incoming batches, lowest gain per byte first, until all shards fit.
    """
    new_loads = list(loads)
    incoming = defaultdict(list)
    for batch in sorted(
        batches, key=lambda batch: (batch.size / batch.gain, batch.lot)
    ):
        incoming[batch.target].append(batch)
        new_loads[batch.shard] -= batch.size
        new_loads[batch.target] += batch.size
    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        while new_loads[shard] > max(capacity, loads[shard]):
            rejected = incoming[shard].pop()
            new_loads[shard] -= rejected.size
            new_loads[rejected.shard] += rejected.size
            pending_shards.append(rejected.shard)
    return [batch for approved in incoming.values() for batch in approved], new_loads
