"""Test the tokenizer against known cases and a character-by-character reference implementation."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wordmill import Tokenizer
from wordmill.analysis.rule_effects import count_pattern_matches
from wordmill.functions.patterns import PUNCTUATION, WHITESPACE, get_matched_characters
from wordmill.sources.rules import RULE_LINES_SCHEMA

STOP_WORDS = ("the", "and", "it", "is")
PUNCTUATION_AND_DIGIT_PATTERNS = (*(f"\\{mark}" for mark in PUNCTUATION), "[0-9]+")
CASES = {
    "The KING's men, and the king!": ["king", "men", "king"],
    "well-met\tby moon_light": ["well", "met", "moon", "light"],
    "act3scene 42 1st": ["act", "scene"],
    "'Tis o'er": ["tis"],
    "other theme": ["other", "theme"],
    "the1 _and_": [],
    "Éclair über theé": ["éclair", "über", "theé"],
    "king’s — «rex»": ["king’s", "«rex»"],
    "𐐪the the𐐪 𐐪𐐪 𐐀𐐁𐐂": ["𐐪the", "the𐐪", "𐐨𐐩𐐪"],
    "one\x0btwo\x0cthree\u00a0four": ["one\x0btwo", "three\u00a0four"],
    "": [],
    None: [],
}


def tokenize_texts(corpus, tokenizer, texts):
    arrays = tokenizer.word_arrays(corpus({"file": list(texts)}), "line_no")
    return [row.words for row in sorted(arrays.collect())]


def reference_tokenize(tokenizer, text):
    def is_word_char(character):
        return character.isalpha() or character.isdecimal() or character == "_"

    text = text if tokenizer.case_sensitive else text.lower()
    for pattern in tokenizer.patterns:
        text = re.sub(pattern, " ", text, flags=re.ASCII)
    boundary_stop_words = (
        tokenizer.stop_words if tokenizer.stop_mode == "boundary" else ()
    )
    cleaned, pos = "", 0
    while pos < len(text):
        match_lengths = [
            len(stop_word)
            for stop_word in boundary_stop_words
            if text.startswith(stop_word, pos)
            and not is_word_char(text[:pos][-1:])
            and not is_word_char(text[pos + len(stop_word) :][:1])
        ]
        cleaned += " " if match_lengths else text[pos]
        pos += max(match_lengths, default=1)
    tokens = re.split(f"[{re.escape(tokenizer.separators)}]", cleaned)
    excluded = tokenizer.stop_words if tokenizer.stop_mode == "token" else ()
    return [
        word
        for word in tokens
        if len(word) >= tokenizer.min_length and word not in excluded
    ]


@pytest.mark.parametrize(
    "tokenizer",
    [
        Tokenizer.standard(STOP_WORDS),
        Tokenizer(PUNCTUATION_AND_DIGIT_PATTERNS, STOP_WORDS),
    ],
)
def test_cleans_splits_and_filters(corpus, tokenizer):
    assert tokenize_texts(corpus, tokenizer, CASES) == list(CASES.values())
    exploded = tokenizer.words(corpus({"file": list(CASES)})).collect()
    assert sorted(row.word for row in exploded) == sorted(sum(CASES.values(), []))


def test_only_boundary_mode_removes_stop_words_within_tokens(corpus):
    assert tokenize_texts(corpus, Tokenizer.standard(STOP_WORDS), ["it’s"]) == [
        ["it’s"]
    ]
    assert tokenize_texts(
        corpus, Tokenizer(PUNCTUATION_AND_DIGIT_PATTERNS, STOP_WORDS), ["it’s"]
    ) == [[]]


def test_rules_are_never_lower_cased(corpus):
    case_sensitive = Tokenizer(stop_words=("the", "King"), case_sensitive=True)
    assert tokenize_texts(corpus, case_sensitive, ["The the King king"]) == [
        ["The", "king"]
    ]
    assert tokenize_texts(corpus, Tokenizer(stop_words=("King",)), ["King"]) == [
        ["king"]
    ]


def test_patterns_apply_in_order(corpus):
    assert tokenize_texts(corpus, Tokenizer(("bc", "ab"), min_length=1), ["abc"]) == [
        ["a"]
    ]
    assert tokenize_texts(corpus, Tokenizer(("ab", "bc"), min_length=1), ["abc"]) == [
        ["c"]
    ]


def test_handles_large_pattern_and_stop_word_lists(corpus):
    patterns = tuple(f"x{i}y" for i in range(350))
    stop_words = (*(f"w{i}" for i in range(5_000)), "z" * 3_000)
    text = f"ax349yb w4999 w5000 «w17» «{'z' * 3_000}»"
    assert tokenize_texts(corpus, Tokenizer(patterns, stop_words), [text]) == [
        ["w5000"]
    ]


def test_long_pattern_chain_preserves_order(spark, corpus):
    # Each rule matches only after the previous rule has been applied.
    patterns = tuple(f" {i}," for i in range(90))
    text = "start " + "".join(f"{i}," for i in range(90)) + "end"
    assert tokenize_texts(corpus, Tokenizer(patterns), [text, None]) == [
        ["start", "end"],
        [],
    ]

    rules = [("pattern", 1, "chain", i, rule) for i, rule in enumerate(patterns)]
    counts = count_pattern_matches(
        corpus({"file": [text]}), spark.createDataFrame(rules, RULE_LINES_SCHEMA)
    )
    assert [row.n_matches for row in counts.collect()] == [1] * 90


TEXT_FRAGMENTS = [
    "a",
    "b",
    "ab",
    "A",
    " ",
    "  ",
    "\t",
    "-",
    "_",
    "1",
    "２",
    "’",
    "é",
    "𐐪",
    "(",
    ".",
    "\\",
]
PATTERNS = [
    "-",
    r"\.",
    "[_(]",
    r"\d+",
    "[0-9][0-9]*",
    r"[\\-]",
    "ab",
    "^a",
    "a b",
    "  ",
    "[^a]b",
]


@settings(
    max_examples=60,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    tokenizer=st.builds(
        Tokenizer,
        patterns=st.lists(st.sampled_from(PATTERNS), max_size=4).map(tuple),
        stop_words=st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1, max_size=3).map(
                "".join
            ),
            max_size=5,
        ).map(tuple),
        stop_mode=st.sampled_from(["boundary", "boundary", "token"]),
        case_sensitive=st.booleans(),
        min_length=st.integers(1, 3),
        separators=st.sampled_from([WHITESPACE, WHITESPACE + "-", WHITESPACE + "_1"]),
    ),
    rng=st.randoms(use_true_random=True),
)
def test_optimized_tokenizer_matches_reference(corpus, tokenizer, rng):
    fragments = [*TEXT_FRAGMENTS, *tokenizer.stop_words * 2]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(300)]
    assert tokenize_texts(corpus, tokenizer, texts) == [
        reference_tokenize(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize(
    ("pattern", "characters"),
    [
        ("-", "-"),
        (r"\\", "\\"),
        ("[!?]", "!?"),
        (r"[\[\]]", "[]"),
        ("[1-3][1-3]*", "123"),
    ],
)
def test_detects_single_character_patterns(pattern, characters):
    assert get_matched_characters(pattern) == characters


@pytest.mark.parametrize(
    "pattern",
    [
        ".",
        "a*",
        "ab",
        "ab*",
        "[^a]",
        r"\s",
        r"\b",
        "[a-z&&b]",
        "[a[b]]",
        "é",
        "a|b",
        "^",
    ],
)
def test_other_patterns_fall_back_to_regex(pattern):
    assert get_matched_characters(pattern) is None


@pytest.mark.parametrize(
    "bad",
    [
        {"patterns": ("",)},
        {"stop_mode": "fuzzy"},
        {"min_length": 0},
        {"separators": ","},
    ],
)
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError):
        Tokenizer(**bad)
