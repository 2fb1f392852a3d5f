"""Test analysis semantics with hand-computed cases, independently of the reference SQL."""

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.libraries import make_dataframe
from wordmill import Tokenizer
from wordmill.analysis import cleaning, documents, groups, networks, search, spelling

TOKENIZER = Tokenizer.standard(["the"])


def test_blanks_longest_phrase_at_word_boundaries(corpus):
    lines = corpus({"file": ["Of the old oak, of the olden 42", None]})
    cleaned_df = cleaning.blank_phrases(lines, ["of the", "of the old"], "line_no")
    assert rows(cleaned_df) == [(1, "  oak    olden  ", 2), (2, None, 0)]


def test_scrub_patterns_apply_per_line(spark):
    docs_df = spark.createDataFrame(
        [(1, "xa [open\r\nclosed] xb\rxc\n")], "id int, text string"
    )
    cleaned_df = cleaning.scrub_documents(docs_df, ["^x", r"\[[^\]]*\]"], "id")
    assert rows(cleaned_df) == [(1, " a [open\nclosed] xb\n c\n", 2)]


def test_speeches_and_sections_span_block_boundaries(corpus, tight_limits):
    play = [
        "prologue",
        "KING\tcrown",
        None,
        "",
        "\t[aside]",
        "crown",
        "== TWO ==",
        "unspoken",
    ]
    lines = corpus({"play": [*play, "FOOL\tjest", "KING\tsword"]})
    assert rows(groups.speaker_top_words(lines, TOKENIZER).drop("file_name")) == [
        ("FOOL", 1, "jest", 1),
        ("KING", 1, "crown", 2),
        ("KING", 2, "sword", 1),
    ]
    assert rows(groups.section_top_words(lines, TOKENIZER, k=1).drop("file_name")) == [
        (0, 1, None, "crown", 2),
        (1, 1, "== TWO ==", "fool", 1),
    ]


def test_moving_ttr_is_mean_over_sliding_windows(corpus, tight_limits):
    words = random.Random(2).choices(["king", "queen", "fool", "crown", "sword"], k=61)
    lines = corpus(
        {"file": [" ".join(words[start : start + 3]) for start in range(0, 61, 3)]}
    )
    (result,) = documents.lexical_richness(lines, TOKENIZER, run_length=6).collect()
    ratios = [len(set(words[start : start + 6])) / 6 for start in range(56)]
    assert result.moving_ttr == pytest.approx(sum(ratios) / 56)


def test_star_graph_hub_pagerank_matches_closed_form(corpus, tight_limits):
    lines = corpus({"file": [f"hub the {'x' * length}" for length in range(3, 53)]})
    hub_score = 1 / 51
    for _ in range(3):
        hub_score = 0.15 / 51 + 0.85 * (1 - hub_score)
    result = rows(networks.word_graph_rank(lines, TOKENIZER, iterations=3))
    assert result[0] == ("hub", 50, pytest.approx(hub_score))
    assert sum(score for _, _, score in result) == pytest.approx(1)


def test_spelling_variants_resolve_transitively_to_root(spark):
    chain = [
        ("aaaaaa", 40),
        ("aaaaab", 16),
        ("aaaabb", 8),
        ("aaaabbc", 4),
        ("aaabbc", 2),
    ]
    counts = spark.createDataFrame(
        [*chain, ("aaabbd", 1), ("baaaaa", 21)], "word string, cnt long"
    )
    result = spelling.spelling_variant_groups(counts).select(
        "n_steps", "head", "group_cnt"
    )
    assert rows(result) == [(n_steps, "aaaaaa", 71) for n_steps in range(1, 6)]


def test_finds_all_single_edit_variants_of_long_words(spark):
    rng = random.Random(4)
    roots = [
        "".join(rng.choices("abé𐐨", k=length)) for length in (63, 64, 65, 128, 131)
    ]
    variants = {
        root[:pos] + inserted + root[pos + n_removed :]
        for root in roots
        for pos in range(len(root) + 1)
        for inserted, n_removed in [("z", 0), ("z", 1), ("", 1), ("zz", 1), ("", 2)]
    }
    data = [(word, 2 if word in roots else 1) for word in variants]
    counts = spark.createDataFrame(data, "word string, cnt long")
    matching_roots = F.filter(
        F.lit(roots), lambda root: F.levenshtein(root, "word") == 1
    )
    expected = counts.select("word", F.explode(matching_roots))
    assert rows(
        spelling.spelling_variant_groups(counts).select("word", "parent")
    ) == rows(expected)
