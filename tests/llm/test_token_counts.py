"""Test cached encoding and two-tier token counting against library tokenizers run on full texts."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.compare import rows
from tests.llm.samples import EDGE_CASE_ROWS, sort_rows, generate_text
from wordmill.llm import encoding, token_counts
from wordmill.llm.encoding import Encoder, BroadcastTokenizer, tokenizer_path
from wordmill.llm.piece_table import PieceHashTable
from wordmill.llm.token_counts import (
    TokenCountTable,
    count_tokens,
    fit_token_count_table,
)

VOCABULARIES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *" \n\r\t.,-=!'a1éİΣ▁漢😀\u0301\u0338\u00a0\u0085\u2003\u3000\x00\x1c",
    *["  ", "'s", " word", " İ", "<|endoftext|>", "<unk>"],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)


@cache
def library_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def cached_encoder(name):
    return Encoder(Path(tokenizer_path(name)).read_bytes(), name.endswith(".json"))


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_pre_token_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = cached_encoder(name).encode(pa.array(texts), end_id=7)
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [[*library_encoder(name)(text), 7] for text in texts]


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(encoding, "CACHE_ENTRIES", 50)
    encoder = cached_encoder.__wrapped__(VOCABULARIES[1])
    for seed in [1, 2, 1, 3, 4, 1]:
        ids, _ = encoder.encode(pa.array([generate_text(seed)]), end_id=0)
        assert ids[:-1].tolist() == library_encoder(VOCABULARIES[1])(
            generate_text(seed)
        )


def test_encodes_full_text_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")]))
    ids, _ = Encoder(tokenizer.to_str().encode(), is_json=True).encode(
        pa.array(["a a"]), end_id=9
    )
    assert ids.tolist() == [2, 0, 9]


@given(st.sets(st.binary(max_size=20)), st.lists(st.binary(max_size=20)))
def test_piece_hash_table_matches_dict_lookup(keys, other_keys):
    lengths = {key: i for i, key in enumerate(keys)}
    table = PieceHashTable(len(keys))
    table.add(pa.array(list(lengths), pa.binary()), np.arange(len(lengths)))
    probes = [*keys, *other_keys, *(key + b"\0" for key in keys)]
    assert table.get(pa.array(probes, pa.binary())).tolist() == [
        lengths.get(k, -1) for k in probes
    ]


@pytest.mark.parametrize("name", VOCABULARIES[:2])
def test_edge_case_token_counts_are_exact_in_both_tiers(
    spark, odd_documents, name, capsys
):
    tokenizer = BroadcastTokenizer.load(spark, tokenizer_path(name))
    table = fit_token_count_table(odd_documents, tokenizer, entries=100)
    assert table.lengths.size == 100 and table.lengths.get(pa.array([b" la"]))[0] == 1
    counts_df = count_tokens(odd_documents, tokenizer, table).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    assert rows(counts_df) == sort_rows(
        (doc_id, len((text or "").encode()), len(library_encoder(name)(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    )
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_merged_partition_summaries_keep_most_frequent_entries(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "MERGE_FAN_IN", 2)
    docs_df = spark.range(0, 40, numPartitions=8).selectExpr(
        "concat(id, ' of the the') AS text"
    )
    tokenizer = BroadcastTokenizer.load(spark, tokenizer_path(VOCABULARIES[0]))
    table = fit_token_count_table(docs_df, tokenizer, entries=2).lengths
    assert table.get(pa.array([b" the", b" of", b" to"])).tolist() == [1, 1, -1]


def test_handles_empty_input_and_rejects_vocabulary_mismatch(spark, no_documents):
    tokenizer = BroadcastTokenizer.load(spark, tokenizer_path(VOCABULARIES[0]))
    assert count_tokens(no_documents, tokenizer).collect() == []
    with pytest.raises(ValueError, match="another vocabulary"):
        count_tokens(
            no_documents, tokenizer, TokenCountTable("other", PieceHashTable(1))
        )
