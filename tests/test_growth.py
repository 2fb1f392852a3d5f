"""Tests that tasks stay small and unnecessary shuffles are avoided as the input grows."""

import re
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, rows
from tests.conftest import settings
from wordmill import Library, Tokenizer
from wordmill.analysis import documents, keywords, search
from wordmill.models import catalogue_models, document_space
from wordmill.operators import similarity
from wordmill.queries import contexts
from wordmill.queries.documents import RELATED_FILES_ON_SHELF_SQL, TFIDF_KEYWORDS_SQL
from wordmill.sources import listing
from wordmill.storage import scratch
from wordmill.storage.scratch import materialize


@pytest.fixture
def small_tasks(spark):
    """Build settings under which a materialized DataFrame needs about four tasks per core."""

    def limit_task_bytes(df):
        size_df = (
            spark.read.format("binaryFile").load(df.inputFiles()).agg(F.sum("length"))
        )
        task_bytes = size_df.first()[0] // (4 * spark.sparkContext.defaultParallelism)
        return settings(spark, {"spark.wordmill.taskBytes": str(max(task_bytes, 1))})

    return limit_task_bytes


def test_long_vector_similarity_does_not_recompute_weights(spark, odd_library):
    library = Library(spark, odd_library)
    counts = library.document_counts()
    with settings(spark, {"spark.wordmill.vectorEntries": "20"}):
        similar_files = documents.find_similar_files(counts, library.catalogue())
    assert not set(similar_files.inputFiles()) & set(counts.inputFiles())
    assert_matches_sql(similar_files, odd_library, RELATED_FILES_ON_SHELF_SQL)


@pytest.fixture
def moved_bytes(spark, monkeypatch):
    """Record the size of each new shuffle and scratch file after every materialization."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            str(path)
            for root in local_dirs
            for path in Path(root).glob("*/shuffle*.data")
        }

    def store_and_record_sizes(*args):
        df = original_store(*args)
        scratch_files = {urlparse(file).path for file in df.inputFiles()}
        for path in (list_shuffle_files() | scratch_files) - file_sizes.keys():
            file_sizes[path] = spark._jvm.java.io.File(path).length()
        return df

    file_sizes = dict.fromkeys(list_shuffle_files(), 0)
    original_store = scratch._stored
    monkeypatch.setattr(scratch, "_stored", store_and_record_sizes)
    return file_sizes


@pytest.fixture
def stored_parts(spark, monkeypatch):
    """Record partitions per core for each DataFrame a module materializes, keyed by columns."""
    partitions_per_core = {}

    def record_and_materialize(df):
        num_partitions = df.rdd.getNumPartitions()
        partitions_per_core[tuple(df.columns)] = (
            num_partitions / spark.sparkContext.defaultParallelism
        )
        return materialize(df)

    def patch_materialize(module):
        monkeypatch.setattr(module, "materialize", record_and_materialize)
        return partitions_per_core

    return patch_materialize


def test_index_partitions_scale_with_input_size(
    spark, odd_library, small_tasks, stored_parts
):
    partitions_per_core = stored_parts(search)
    with small_tasks(Library(spark, odd_library).lines()):
        index = contexts.inverted_index(spark, odd_library)
    assert partitions_per_core["word", "file_name", "cnt", "line_nos"] >= 4
    assert_matches_sql(index, odd_library, contexts.INVERTED_INDEX_SQL)


def test_large_index_lookup_finds_watch_term_lines(
    spark, odd_library, small_tasks, stored_parts
):
    partitions_per_core = stored_parts(search)
    with small_tasks(Library(spark, odd_library).lines()):
        with settings(spark, {"spark.wordmill.broadcastBytes": "0"}):
            matches = contexts.index_lookup(spark, odd_library)
    assert partitions_per_core["word", "file_name", "cnt", "line_nos"] >= 4
    assert_matches_sql(matches, odd_library, contexts.INDEX_LOOKUP_SQL)


def test_large_vocabulary_postings_are_shuffled_once(
    spark, corpus, tmp_path, monkeypatch, capsys
):
    words = ["".join(letters) for letters in product("abcdefgh", repeat=4)]
    texts = {
        f"file-{n:02}": [" ".join(words[n % 16 :: 16]), "king king"] for n in range(32)
    }
    lines = materialize(corpus(texts))
    write_table = search.write_table

    def explain_and_write(index, path, **options):
        index.explain()
        return write_table(index, path, **options)

    monkeypatch.setattr(search, "write_table", explain_and_write)
    conf = {
        "spark.wordmill.broadcastBytes": "4096",
        "spark.wordmill.rowsPerKey": "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        index = search.write_index(lines, str(tmp_path / "index"), Tokenizer.standard())
    assert len(re.findall(r"Exchange \w+partitioning", capsys.readouterr().out)) == 1
    rare_postings = [
        (word, name, 1, [1], 2)
        for name, (line, _) in texts.items()
        for word in line.split()
    ]
    assert rows(index) == sorted(
        rare_postings + [("king", name, 2, [2], 32) for name in texts]
    )
    for file in (tmp_path / "index").glob("*/*.parquet"):
        postings = pq.read_table(file, columns=["word", "file_name"])
        assert postings == postings.sort_by(
            [("word", "ascending"), ("file_name", "ascending")]
        )


def test_count_and_ranking_partitions_scale_with_input_size(
    spark, odd_library, small_tasks
):
    library = Library(spark, odd_library)
    num_cores = spark.sparkContext.defaultParallelism
    with small_tasks(library.lines()):
        counts = library.document_counts()
    assert len(counts.inputFiles()) > len(library.document_counts().inputFiles())
    with small_tasks(counts):
        top_keywords = keywords.tfidf_keywords(counts)
    assert top_keywords.rdd.getNumPartitions() >= 4 * num_cores
    assert_matches_sql(top_keywords, odd_library, TFIDF_KEYWORDS_SQL)


def test_common_features_of_large_profiles_use_broadcast_join(spark, capsys):
    exprs = [
        "'all' AS group",
        "id DIV 2 AS item",
        "id % 2 * id AS feature",
        "0.5D AS weight",
    ]
    entries = materialize(spark.range(1_000).selectExpr(exprs))
    conf = {
        "spark.wordmill.broadcastBytes": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        products = similarity.inner_products(entries, entries.filter("item = 0"))
        products.explain()
        actual = rows(products.select("item", "cosine"))
    assert re.search("BroadcastHashJoin.*feature.*Inner", capsys.readouterr().out)
    assert actual == [(item, 0.25 if item else 0.5) for item in range(500)]


def test_feature_hashing_partitions_scale_with_matrix_size(
    spark, small_tasks, stored_parts
):
    exprs = ["id DIV 4 AS row", "1 + id % 8 AS column", "0.5D AS weight"]
    matrix = materialize(spark.range(800).selectExpr(exprs))
    partitions_per_core = stored_parts(document_space)
    with small_tasks(matrix):
        clusters = rows(document_space.cluster_files(matrix, k=2))
    assert partitions_per_core["row", "features", "digest"] >= 4
    assert (
        len(clusters) == 200
        and len({(row % 2, cluster) for row, cluster, _ in clusters}) == 2
    )
    assert all(distance == pytest.approx(0) for _, _, distance in clusters)


def test_author_profile_partitions_scale_with_input_size(
    spark, odd_library, small_tasks, stored_parts
):
    library = Library(spark, odd_library)
    counts = library.document_counts()
    catalogue = library.catalogue()
    expected = rows(catalogue_models.attribute_authors(counts, catalogue))
    partitions_per_core = stored_parts(catalogue_models)
    with small_tasks(counts):
        assert rows(catalogue_models.attribute_authors(counts, catalogue)) == expected
    assert partitions_per_core["group", "item", "feature", "weight"] >= 4


def test_flat_directory_is_listed_in_bounded_batches(tmp_path):
    names = [f"{i:04}.txt" for i in range(2_500)]
    for name in names:
        (tmp_path / name).touch()
    (tmp_path / "broken-link").symlink_to(tmp_path / "missing")
    batches = list(
        listing._walk(
            [listing._to_record_batch([(0, f"file:{tmp_path}", "", [], None)])]
        )
    )
    assert max(map(len, batches)) <= 1_000
    assert sorted(pa.Table.from_batches(batches)["file_path"].to_pylist()) == names
