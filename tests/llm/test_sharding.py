"""Test the load balance and edge cut of shard assignments."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.samples import EDGE_CASE_ROWS, sort_rows
from wordmill.llm import sharding
from wordmill.storage.scratch import materialize


def assert_balanced_and_contiguous(assignments, n_shards, slack):
    loads, slots = Counter(), defaultdict(list)
    for row in assignments:
        loads[row.shard] += row.size or 0
        slots[row.shard].append(row.slot)
    max_doc_size = max(row.size or 0 for row in assignments)
    assert set(loads) <= set(range(n_shards))
    assert max(loads.values()) <= loads.total() / n_shards * (1 + slack) + max_doc_size
    assert all(
        sorted(slot_ids) == list(range(len(slot_ids))) for slot_ids in slots.values()
    )


def test_groups_are_split_only_when_shard_is_full(spark):
    rng = random.Random(0)
    keys = [0] * 300 + [1 + n // 3 for n in range(150)] + [None] * 450
    data = [(n, rng.randint(5, 15), key) for n, key in enumerate(keys)]
    df = materialize(spark.createDataFrame(data, "doc_id long, size long, key long"))
    assignments = sharding.assign_shards(
        df, sharding.build_edges_by_key(df, "key"), 6
    ).collect()
    assert_balanced_and_contiguous(assignments, 6, 0.01)
    ((full_shard, n_hot_key_docs),) = Counter(
        row.shard for row in assignments if row.key == 0
    ).most_common(1)
    assert n_hot_key_docs > 100
    for key in range(1, 51):
        group_shards = {row.shard for row in assignments if row.key == key}
        assert len(group_shards) == 1 or full_shard in group_shards


def test_full_shards_swap_documents_to_reduce_edge_cut(spark):
    rng = random.Random(1)
    edges = [(n, n % 4 + 4 * rng.randrange(50)) for n in range(200) for _ in range(2)]
    docs_df = spark.range(200).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("size")
    )
    edges_df = spark.createDataFrame(edges, "a long, b long")
    assignments = sharding.assign_shards(
        docs_df, edges_df, 4, slack=0.04, max_rounds=4
    ).collect()
    assert_balanced_and_contiguous(assignments, 4, 0.04)
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    # A random assignment would cut three quarters of the edges.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.5 * len(edges)


def test_move_approval_allows_cycles_and_rejects_lowest_gain():
    moves = [(0, 1, 5, 9), (1, 2, 5, 9), (2, 0, 5, 9), (0, 1, 5, 1)]
    batches = [
        Row(lot=n, shard=a, target=b, size=s, gain=g)
        for n, (a, b, s, g) in enumerate(moves)
    ]
    approved, loads = sharding.approve_move_batches(batches, [10, 10, 10], capacity=10)
    assert sorted(batch.lot for batch in approved) == [0, 1, 2] and loads == [
        10,
        10,
        10,
    ]


def test_shards_edge_case_rows_end_to_end(spark, odd_documents, tmp_path):
    stats_df = materialize(sharding.compute_document_stats(odd_documents))
    conflicting_df = stats_df.withColumns(
        {name: F.lit("extra") for name in ("shard", "row", "node")}
    )
    edges_df = spark.createDataFrame(
        [(3, 4), (3, 3), (None, 4), (4, 999)], "a long, b long"
    )
    assignments_df = materialize(sharding.assign_shards(conflicting_df, edges_df, 3))
    assignments = assignments_df.collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    assert sort_rows(
        (row.doc_id, row.size, row.text_crc32, row.node) for row in assignments
    ) == sort_rows(
        (doc_id, len(data) + 16, zlib.crc32(data), "extra") for doc_id, data in encoded
    )
    assert_balanced_and_contiguous(assignments, 3, 0.01)
    assert len({row.shard for row in assignments if row.doc_id in (3, 4)}) == 1

    sharding.write_shards(odd_documents, assignments_df, str(tmp_path / "out"))
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert rows(written_df.select("doc_id", "text")) == sort_rows(EDGE_CASE_ROWS)
    columns = ["doc_id", "shard", "slot"]
    assert set(rows(written_df.select(columns))) <= set(
        rows(assignments_df.select(columns))
    )


def test_handles_empty_input_and_rejects_zero_shards(no_documents):
    stats_df = materialize(sharding.compute_document_stats(no_documents))
    edges_df = sharding.build_edges_by_key(stats_df, "digest")
    assert sharding.assign_shards(stats_df, edges_df, 40).collect() == []
    with pytest.raises(ValueError):
        sharding.assign_shards(stats_df, edges_df, 0)
