"""Test the corpus queries on the sample tables using reference SQL and row-level checks."""

from collections import Counter

import pytest

from tests.batches import run_concurrently, selected_names
from tests.compare import assert_matches_sql, fetch_rows
from wordmill.llm import queries
from wordmill.storage.scratch import materialize

# For each query with reference SQL, the output columns that the SQL omits.
COLUMNS_NOT_IN_SQL = {
    "license_scan": ["labels", "score"],
    "quality_verdicts": ["kept", "n_removed_lines", "failed_rules", "lost_share"],
    "url_verdicts": [],
}
PER_DOCUMENT_QUERIES = [
    "near_duplicate_classes",
    "benchmark_leaks",
    "quality_grades",
    "document_token_counts",
    "stored_token_ids",
]


@pytest.fixture(scope="module")
def results(request, spark, sample_library):
    def run_query(name):
        return materialize(getattr(queries, name)(spark, sample_library))

    return run_concurrently(run_query, selected_names(request))


@pytest.mark.parametrize("name", COLUMNS_NOT_IN_SQL)
def test_matches_reference_sql(results, sample_library, name):
    actual_df = results[name].result().drop(*COLUMNS_NOT_IN_SQL[name])
    assert_matches_sql(
        actual_df, sample_library, getattr(queries, f"{name.upper()}_SQL")
    )


@pytest.mark.parametrize("name", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_document(results, sample_library, name):
    ids_df = results[name].result().select("doc_id")
    assert_matches_sql(ids_df, sample_library, "SELECT doc_id FROM documents")


@pytest.mark.parametrize("name", ["benchmark_leaks"])
def test_flags_documents_containing_benchmark_text(results, sample_library, name):
    sql = """SELECT DISTINCT doc_id FROM documents JOIN benchmark
             ON contains(lower(documents.text), lower(benchmark.text))"""
    flagged_df = results[name].result().where("contaminated").select("doc_id")
    assert_matches_sql(flagged_df, sample_library, sql)


@pytest.mark.parametrize("name", ["balanced_shards"])
def test_shards_are_balanced_and_colocate_duplicates(results, sample_library, name):
    assignments = results[name].result().collect()
    loads = Counter()
    for row in assignments:
        loads[row.shard] += row.size
    assert [loads[shard] for shard in range(40)] == pytest.approx(
        [loads.total() / 40] * 40, 0.1
    )
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    text_groups = fetch_rows(
        sample_library, "SELECT list(doc_id) FROM documents GROUP BY text"
    )
    assert (
        sum(len({shard_by_doc[doc_id] for doc_id in ids}) > 1 for (ids,) in text_groups)
        <= 1
    )


@pytest.mark.parametrize("name", ["packed_sequences"])
def test_packing_is_within_one_percent_of_lower_bound(results, name):
    chunks = results[name].result().toPandas()
    assert chunks.groupby("sequence_id").length.sum().max() <= 4_096
    assert chunks.sequence_id.nunique() <= 1.01 * chunks.length.sum() / 4_096
