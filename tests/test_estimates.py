"""Test that each approximate query matches the exact result within its error bound."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import fetch_rows, rows
from wordmill import Library
from wordmill.analysis import sketches
from wordmill.queries import estimates, sql


@pytest.fixture(params=["sample_library", "odd_library"])
def folder(request):
    return request.getfixturevalue(request.param)


def exact_counts(folder):
    return Counter(dict(fetch_rows(folder, f"FROM {sql.counts()}")))


def group_words_by(folder, key, lines):
    groups = defaultdict(list)
    for group, word in fetch_rows(
        folder, f"SELECT {key}, word FROM {sql.words(lines)}"
    ):
        groups[group].append(word)
    return groups


def assert_ranking_sorted(ranking):
    assert [rank for rank, _, _ in ranking] == list(range(1, len(ranking) + 1))
    assert ranking == sorted(ranking, key=lambda row: (-row[2], row[1]))


def assert_top_words_within(ranking, exact, k, max_error):
    assert_ranking_sorted(ranking)
    approx = {word: estimate for _, word, estimate in ranking}
    assert len(approx) == min(k, len(exact))
    assert all(
        max(1, exact[word] - max_error) <= approx[word] <= exact[word]
        for word in approx
    )
    max_omitted = max(
        (count for word, count in exact.items() if word not in approx), default=0
    )
    assert max_omitted <= min(exact[word] for word in approx) + 2 * max_error


def test_top_words(spark, folder):
    exact = exact_counts(folder)
    ranking = rows(estimates.approx_top_words(spark, folder))
    assert_top_words_within(ranking, exact, 100, exact.total() / 10_000)


@pytest.mark.parametrize(
    "word", ["id", "if(id % 3 = 0, id % 7, id)", "if(id > 45000, 0, id)"]
)
def test_top_words_when_vocabulary_exceeds_sketch_capacity(spark, word):
    words = spark.range(0, 50_000, 1, 2).selectExpr(f"string({word}) AS word")
    exact = Counter(words.toArrow()["word"].to_pylist())
    ranking = rows(sketches.approx_top_words(words, k=10, counters=100))
    assert_top_words_within(ranking, exact, 10, 50_000 / 100)


def test_vocabulary_sizes(spark, folder):
    by_shelf = group_words_by(
        folder, "coalesce(shelf, 'unshelved')", sql.CATALOGUED_LINES
    )
    exact = {("shelf", shelf): words for shelf, words in by_shelf.items()}
    exact["corpus", ""] = list(exact_counts(folder).elements())
    result = rows(estimates.approx_vocabulary_size(spark, folder))
    assert [row[:2] for row in result] == sorted(exact)
    for scope, shelf, n_words, estimate in result:
        assert n_words == len(exact[scope, shelf])
        assert estimate == pytest.approx(len(set(exact[scope, shelf])), rel=0.05, abs=3)


def test_vocabulary_overlap(spark, folder):
    by_decade = group_words_by(folder, "decade", sql.DATED_LINES)
    vocabularies = {decade: set(words) for decade, words in by_decade.items()}
    result = rows(estimates.approx_vocabulary_overlap(spark, folder))
    assert [row[:2] for row in result] == list(combinations(sorted(vocabularies), 2))
    for a, b, union, intersection in result:
        margin = max(3, 0.05 * len(vocabularies[a] | vocabularies[b]))
        assert union == pytest.approx(
            len(vocabularies[a] | vocabularies[b]), abs=margin
        )
        assert intersection == pytest.approx(
            len(vocabularies[a] & vocabularies[b]), abs=margin
        )
        assert 0 <= intersection <= union


def test_watch_term_counts(spark, folder):
    exact = exact_counts(folder)
    result = rows(estimates.approx_watch_term_counts(spark, folder))
    terms = fetch_rows(
        folder, "SELECT DISTINCT lower(term) FROM watch_terms WHERE term IS NOT NULL"
    )
    assert [row[:1] for row in result] == sorted(terms)
    assert {n_words for _, _, n_words in result} == {exact.total()}
    errors = [estimate - exact[term] for term, estimate, _ in result]
    assert min(errors) >= 0
    assert sum(error <= exact.total() / 10_000 for error in errors) >= 0.99 * len(
        errors
    )


def test_file_length_quantiles(spark, folder):
    by_file = group_words_by(folder, "file_name", "corpus_lines")
    names = fetch_rows(folder, "SELECT DISTINCT file_name FROM corpus_lines")
    files = [by_file[name] for (name,) in names]
    exact = {
        "words": list(map(len, files)),
        "distinct_words": [len(set(words)) for words in files],
    }
    result = rows(estimates.approx_file_length_quantiles(spark, folder))
    assert [row[:2] for row in result] == [
        (m, p) for m in sorted(exact) for p in sketches.PERCENTS
    ]
    for metric, percent, estimate, n_files in result:
        assert n_files == len(files) and estimate in exact[metric]
        assert (
            sum(value < estimate for value in exact[metric])
            <= (percent + 0.5) / 100 * n_files
        )
        assert (
            sum(value <= estimate for value in exact[metric])
            >= (percent - 0.5) / 100 * n_files
        )


def test_sampled_report(spark, folder):
    exact = exact_counts(folder)
    per_line = sql.counts("file_name", "line_no")
    sum_squares = fetch_rows(
        folder, f"SELECT word, sum(cnt * cnt) FROM {per_line} GROUP BY ALL"
    )
    margin = {word: 30 + 18 * math.sqrt(total) for word, total in sum_squares}
    ranking = rows(estimates.sampled_corpus_report(spark, folder))
    assert_ranking_sorted(ranking)
    approx = {word: estimate for _, word, estimate in ranking}
    assert all(
        abs(estimate - exact[word]) <= margin[word] for word, estimate in approx.items()
    )
    assert all(
        exact[word] - ranking[-1][2] <= margin[word] for word in exact.keys() - approx
    )

    library = Library(spark, folder)
    repartitioned_df = library.lines().repartition(3, F.hash("text"))
    assert (
        rows(sketches.sampled_top_words(repartitioned_df, library.tokenizer()))
        == ranking
    )
