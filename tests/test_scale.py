"""Tests for behaviour at scale: skew handling, efficient query plans and prunable output."""

import re
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.conftest import settings
from wordmill import Library, ReportOptions, Tokenizer
from wordmill.analysis import search
from wordmill.operators import joins, ranking, similarity
from wordmill.operators.counts import count_words
from wordmill.operators.line_order import number_words
from wordmill.plans.incremental import open_count_store
from wordmill.queries import vocabulary
from wordmill.session import CLUSTER_BYTES
from wordmill.storage.scratch import materialize

NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, tight_limits, how):
    facts = spark.range(600).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup = spark.range(90).selectExpr("nullif(id DIV 2, 5) AS key", "id AS value")
    assert rows(joins.skew_join(facts, lookup, "key", how)) == rows(
        facts.join(lookup, "key", how)
    )


def test_skew_join_spreads_hot_key_across_partitions(spark, tight_limits):
    facts = spark.range(4_000).selectExpr("id", "if(id % 10 = 0, id, 0) AS key")
    lookup = spark.range(4_000).selectExpr("id AS key")
    with settings(spark, NO_COALESCE_CONF):
        assert largest_task_share(facts.join(lookup, "key")) > 0.9
        assert largest_task_share(joins.skew_join(facts, lookup, "key")) < 0.25


def test_skew_join_spreads_hot_key_with_identical_rows(spark, tight_limits):
    facts = spark.range(0, 4_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key"
    )
    lookup = spark.range(1, 4_000).selectExpr("id AS key")
    with settings(spark, NO_COALESCE_CONF):
        assert (
            largest_task_share(joins.skew_join(facts, lookup, "key", "left_anti"))
            < 0.25
        )


def test_number_words_spreads_large_file_across_partitions(
    spark, corpus, odd_library, tight_limits
):
    lines = corpus({"edition": ["king and queen"] * 800})
    with settings(spark, NO_COALESCE_CONF):
        words = number_words(lines, Library(spark, odd_library).tokenizer())
        assert largest_task_share(words) < 0.25
        positions = rows(words.select("word_no", "line_no"))
    assert positions == [(n + 1, n // 2 + 1) for n in range(1_600)]


def test_top_k_is_unchanged_above_window_group_limit_threshold(spark):
    counts = spark.range(300).selectExpr(
        "nullif(id % 3, 0) key", "string(id) word", "id % 7 cnt"
    )
    expected = rows(ranking.top_terms_by(counts, "key", k=40))
    with settings(
        spark,
        {**NO_COALESCE_CONF, "spark.sql.optimizer.windowGroupLimitThreshold": "10"},
    ):
        assert rows(ranking.top_terms_by(counts, "key", k=40)) == expected


def test_tiled_similarity_with_long_vectors_finds_exact_neighbours(spark, tight_limits):
    rng = np.random.default_rng(5)
    density = np.where(np.arange(30) % 10 == 0, 0.9, 0.1)[:, None]
    matrix = rng.random((30, 100)) * (rng.random((30, 100)) < density)
    records = [
        ("g", f"{i:02}", j, float(w)) for (i, j), w in np.ndenumerate(matrix) if w
    ]
    entries = spark.createDataFrame(
        records, "group string, item string, feature long, weight double"
    )
    matches = similarity.find_most_similar(materialize(entries), 3).select(
        "item", "rank", "match"
    )

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbours = np.argsort(np.eye(30) - unit_vectors @ unit_vectors.T, axis=1)[:, :3]
    assert rows(matches) == [
        (f"{i:02}", n + 1, f"{j:02}") for (i, n), j in np.ndenumerate(neighbours)
    ]


def test_corpus_report_reads_one_column_and_shuffles_once(
    spark, sample_library, plan_of
):
    library = Library(spark, sample_library)
    counts = count_words(library.table("corpus_lines"), library.report_tokenizer())
    plan = plan_of(ReportOptions().report(counts))
    assert "ReadSchema: struct<text:string>" in plan and "TakeOrderedAndProject" in plan
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    assert plan.count("regexp_replace") <= 2 and "Python" not in plan


def test_document_top_k_applies_partial_limit_before_shuffle(
    spark, sample_library, plan_of
):
    counts = Library(spark, sample_library).word_counts("file_name")
    plan = plan_of(ranking.top_terms_by(counts, "file_name"))
    assert re.search(
        r"Exchange hashpartitioning\(file_name.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_small_change_set_uses_predicate_pushdown(spark, corpus, tmp_path, plan_of):
    lines = corpus({"one": ["king"], "two": ["queen"]})
    with settings(spark, {CLUSTER_BYTES.key: "0"}):
        store = open_count_store(lines, str(tmp_path), Tokenizer())
        old_counts = store.rows_for(
            "document_counts", lines.filter("text = 'king'").select("file_name")
        )
    assert "EqualTo(file_name,one)" in plan_of(old_counts) and rows(old_counts) == [
        ("one", "king", 1)
    ]


def test_dictionary_files_are_in_rank_order(spark, odd_library):
    with settings(spark, NO_COALESCE_CONF):
        files = sorted(vocabulary.frequency_dictionary(spark, odd_library).inputFiles())
    ranks = pq.read_table([urlparse(file).path for file in files])["rank"].to_pylist()
    assert len(files) > 1 and ranks == list(range(1, len(ranks) + 1))


def test_index_lookup_reads_one_shard(spark, odd_library, tmp_path, plan_of):
    library = Library(spark, odd_library)
    path = str(tmp_path / "index")
    index = search.write_index(library.lines(), path, library.tokenizer())
    matches = search.search_index(spark, path, "king")
    assert rows(matches) == rows(index.filter("word = 'king'")) != []
    plan = plan_of(matches)
    assert re.search(r"PartitionFilters: \[.*shard#\d+L = \d+", plan)
    assert "EqualTo(word,king)" in plan
