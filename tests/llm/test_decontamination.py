"""Test window fingerprints and their index against brute force, and detection of injected leaks."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import rows
from tests.conftest import settings
from tests.llm.samples import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from wordmill.llm import decontamination
from wordmill.llm.decontamination import (
    MatchConfig,
    MultiIndex,
    drop_contaminated,
    find_leaks,
)
from wordmill.llm.hamming import to_bit_matrix
from wordmill.llm.words import WordSpans

BENCHMARK_ITEMS = [
    (0, generate_text(100, 14)),
    (1, generate_text(101, 37)),
    (2, generate_text(102, 300)),
    (None, generate_text(103, 20)),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    edge_case_items = [BENCHMARK_ITEMS[0], (7, None), (8, ""), (9, "Two words")]
    return documents(spark, BENCHMARK_ITEMS + edge_case_items).withColumnRenamed(
        "doc_id", "item_id"
    )


def find_leaks_with_index(texts, items, config=MatchConfig()):
    table = pa.table({"item_id": range(len(items)), "text": items})
    index = decontamination.BenchmarkIndex(table, config)
    return [sorted(leaks) for leaks in index.leaks(pa.array(texts))]


def find_leaks_brute_force(text, items, config):
    words, leaks = text.encode().split(), []
    for item_id, item in enumerate(item.encode().split() for item in items):
        windows = (words[i : i + len(item)] for i in range(len(words) - len(item) + 1))
        scores = [config.similarity(window, item) for window in windows]
        if (best_score := max(scores, default=0)) >= config.min_similarity:
            start = scores.index(best_score)
            leaks.append((item_id, start, start + len(item) - 1, best_score))
    return leaks


def test_splits_words_at_punctuation_and_text_boundaries():
    words = WordSpans.of(
        pa.array(["skip", "“One”—né,2x", "", "«end", "start\u00a0漢。字"])[1:]
    )
    assert b" ".join(words.spelled(0, 9)).decode() == "One né 2x end start 漢 字"
    assert words.bounds.tolist() == [0, 3, 3, 4, 7]


def test_window_fingerprint_is_bitwise_majority_of_word_hashes():
    hashes = np.random.default_rng(0).integers(0, 2**64, 320, np.uint64)
    sizes = [1, 2, 7, 64, 300]
    fingerprints = list(decontamination.window_fingerprints(hashes, [*sizes, 321], 40))
    assert [len(windows) for windows in fingerprints] == [40, 40, 40, 40, 21]
    for size, windows in zip(sizes, fingerprints):
        bit_counts = [
            to_bit_matrix(hashes[i : i + size]).sum(axis=0) for i in range(len(windows))
        ]
        assert np.array_equal(to_bit_matrix(windows), 2 * np.array(bit_counts) > size)


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 50, np.uint64)
    bit_flips = rng.random((2_000, 64)) < rng.random((2_000, 1)) / 5
    queries = np.tile(fingerprints, 40) ^ np.packbits(bit_flips).view(np.uint64)
    classes = np.arange(50) % 2
    expected = np.argwhere(
        (np.bitwise_count(queries[:, None] ^ fingerprints) <= radius) & (classes == 1)
    )
    index = MultiIndex(fingerprints, classes, radius)
    assert set(index.search(queries, np.ones(2_000, int))) == set(
        map(tuple, expected.tolist())
    )
    assert set(index.sieve(queries, 1)) >= set(expected[:, 0])


@pytest.mark.parametrize("part_bytes", ["1000000", "4000"])
def test_finds_injected_items_without_false_positives(spark, benchmark, part_bytes):
    short_item, medium_item, long_item, null_id_item = (
        text for _, text in BENCHMARK_ITEMS
    )
    edited_words = long_item.split()
    edited_words[150] = "changed"
    texts = [
        f"{generate_text(1, 8_190)} {medium_item} {generate_text(2)} {medium_item}",
        short_item.upper().replace(" ", " -- "),
        f"{' '.join(edited_words)} {short_item}",
        null_id_item,
        " ".join(reversed(medium_item.split())),
        " ".join(medium_item.split()[:20]),
        " ".join(medium_item.split()[20:]),
    ]
    with settings(spark, {decontamination.BENCHMARK_BYTES.key: part_bytes}):
        leaks_df = find_leaks(documents(spark, enumerate(texts)), benchmark)
    actual = rows(leaks_df.select("doc_id", "leaks"))
    assert [[tuple(leak) for leak in leaks] for _, leaks in actual] == [
        [(1, 8_190, 8_226, 1.0)],
        [(0, 0, 13, 1.0)],
        [(0, 300, 313, 1.0), (2, 0, 299, pytest.approx(0.967, abs=0.01))],
        [(None, 0, 19, 1.0)],
        [],
        [],
        [],
    ]


@pytest.mark.parametrize("n_distinct", [3, 500])
@pytest.mark.parametrize("min_similarity", [0.4, 0.8, 1.0])
def test_index_matches_brute_force_on_truncated_and_edited_quotes(
    min_similarity, n_distinct
):
    # The items and their edited quotes are synthetic test data.
    rng = random.Random(0)
    vocabulary = [f"{'w' * (n % 7)}{n}" for n in range(n_distinct)]
    items = [
        " ".join(rng.choices(vocabulary, k=n)) for n in (5, 15, 30, 45, 60, 90, 1, 2, 4)
    ]
    texts = []
    for words in map(str.split, items):
        for n in range(6):
            pos = rng.randrange(len(words))
            random_words = rng.choices(vocabulary, k=n)
            head, tail = words[:pos], words[pos:]
            edited_quotes = [
                head + random_words + tail[n:],
                head + random_words + tail,
                head + tail[n:],
            ]
            for quote in (words[n:], words[: len(words) - n], *edited_quotes):
                prefix, suffix = (
                    rng.choices(vocabulary, k=rng.randrange(8)) for _ in range(2)
                )
                texts.append(" ".join(prefix + quote + suffix))
    config = MatchConfig(min_similarity=min_similarity)
    expected = [find_leaks_brute_force(text, items, config) for text in texts]
    assert find_leaks_with_index(texts, items, config) == expected


def test_radius_applies_only_when_set():
    item = generate_text(104, 50)
    texts = [item, f"{' '.join(item.split()[:-4])} {generate_text(1, 4)}"]
    assert [len(leaks) for leaks in find_leaks_with_index(texts, [item])] == [1, 1]
    assert find_leaks_with_index(texts, [item], MatchConfig(radius=0)) == [
        [(0, 0, 49, 1.0)],
        [],
    ]
    with pytest.raises(ValueError, match="min_similarity"):
        MatchConfig(min_similarity=0)


@pytest.mark.parametrize("radius", [None, 7])
def test_items_shorter_than_a_shingle_require_full_match(radius):
    # These questions are synthetic test data.
    items = [
        "Zorvu",
        "Who wrote Kilo Mune?",
        "小船有三只，大船有五只。一共有几只。",
        "",
        "?!",
    ]
    texts = [
        "Say: WHO wrote kilo-mune? Zorvu.",
        f"题目。{items[2]}八只。",
        "Who wrote Mune Kilo?",
    ]
    texts += ["Who wrote", "Kilo Mune?", "Zorvus", "", "?!"]
    leaks = find_leaks_with_index(texts, items, MatchConfig(radius))
    assert leaks == [[(0, 5, 5, 1.0), (1, 1, 4, 1.0)], [(2, 1, 2, 1.0)], *[[]] * 6]


def test_similarity_weights_shingles_by_count_and_length():
    similarity = MatchConfig(shingle_words=1).similarity
    assert similarity([b"long", b"a", b"a"], [b"long", b"a", b"b"]) == 5 / 7


def test_drops_only_contaminated_rows(spark, benchmark):
    input_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (21, BENCHMARK_ITEMS[0][1]), (None, BENCHMARK_ITEMS[1][1])],
    )
    clean_df = drop_contaminated(input_df, benchmark)
    assert clean_df.columns == input_df.columns
    expected = [
        (doc_id, text) for doc_id, text in EDGE_CASE_ROWS if text != "Two words"
    ]
    assert rows(clean_df.select("doc_id", "text")) == sort_rows(expected)


def test_handles_empty_corpus_or_benchmark(odd_documents, no_documents, benchmark):
    assert find_leaks(no_documents, benchmark).collect() == []
    assert drop_contaminated(odd_documents, benchmark.limit(0)).count() == len(
        EDGE_CASE_ROWS
    )
