"""Test the wavelet matrix against NumPy arrays, and the token store against the tokenizer."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.compare import rows
from tests.llm.samples import EDGE_CASE_ROWS, sort_rows
from wordmill.llm.encoding import BroadcastTokenizer, tokenizer_path
from wordmill.llm.token_store import Shard, write_token_store
from wordmill.llm.wavelet import WaveletMatrix

VOCABULARY = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return BroadcastTokenizer.load(spark, tokenizer_path(VOCABULARY))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("token store")


@pytest.fixture(scope="module")
def store(odd_documents, tokenizer, folder):
    return write_token_store(
        odd_documents, str(folder), tokenizer, end_id=0, shard_tokens=600
    )


@pytest.fixture(scope="module")
def stored(store):
    """Return ``(doc_id, start, ids)`` for each document, ordered by start offset."""
    doc_rows = store.documents().orderBy("start").collect()
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in doc_rows
    ]


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 5_000])
@pytest.mark.parametrize("n_ids", [1, 3, 256, 50_257, 200_000])
def test_access_rank_and_select_match_linear_scan(length, n_ids):
    ids = (np.random.default_rng(length).random(length) ** 4 * n_ids).astype(np.uint32)
    matrix = WaveletMatrix.of(ids)
    bounds = np.array([0, length // 3, length])
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(length)), ids)
    for token in [0, 1, -1, n_ids, 10**7, *ids[:3].tolist()]:
        positions = np.flatnonzero(ids == token)
        assert np.array_equal(matrix.occurrences(token), positions)
        assert np.array_equal(
            matrix.count(token, bounds), np.diff(np.searchsorted(positions, bounds))
        )


def test_edge_case_rows_round_trip_in_doc_id_order(stored):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(VOCABULARY))
    assert sort_rows((doc_id, ids) for doc_id, _, ids in stored) == sort_rows(
        (
            doc_id,
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
        )
        for doc_id, text in EDGE_CASE_ROWS
    )
    doc_ids, starts, ids = zip(*stored)
    assert doc_ids == (None, None, *sorted(doc_ids[2:]))
    assert list(starts) == np.cumsum([0, *map(len, ids[:-1])]).tolist()


def test_count_occurrence_and_range_queries_match_stored_tokens(store, stored):
    period_id = 13
    assert rows(store.token_counts([0, period_id])) == sort_rows(
        (i, token, ids.count(token))
        for i, _, ids in stored
        for token in {0, period_id} & set(ids)
    )
    tokens = [
        (i, n, start + n, token)
        for i, start, ids in stored
        for n, token in enumerate(ids)
    ]
    expected_occurrences = [token[:3] for token in tokens if token[3] == period_id]
    assert rows(store.occurrences(period_id)) == sort_rows(expected_occurrences)
    assert rows(store.tokens_between(300, 4_000)) == [
        token[2:] for token in tokens[300:4_000]
    ]


def test_shard_write_is_idempotent_and_compact(store, folder):
    largest = store.manifest().orderBy("n_tokens").tail(1)[0]
    shards_uri = f"file:{folder}/shards"
    assert Shard.read(f"{shards_uri}/{largest.file}").write(shards_uri) == largest.file
    assert len(list((folder / "shards").iterdir())) == store.manifest().count()
    assert (folder / "shards" / largest.file).stat().st_size < 1.5 * largest.n_tokens


def test_empty_store_is_readable_and_cannot_be_overwritten(
    no_documents, tokenizer, tmp_path
):
    assert (
        write_token_store(no_documents, str(tmp_path), tokenizer, 0)
        .documents()
        .collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_store(no_documents, str(tmp_path), tokenizer, 0)
