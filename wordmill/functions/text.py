"""Expressions that decode, clean and split text. Cleaning rules replace each match with a space."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordmill.functions import patterns

BYTE_ORDER_MARK = "\ufeff"
PUNCTUATION_MARK = patterns.any_of(patterns.PUNCTUATION)
DIGIT_RUN = patterns.any_of(patterns.DIGITS) + "+"

# Longer chains of rules are applied in groups, as deeply nested plans overflow the JVM's stack.
MAX_NESTED_RULES = 40


def decode_file(content: Column) -> Column:
    """Decode file bytes as UTF-8 and strip a leading BOM; malformed sequences become U+FFFD."""
    text = F.make_valid_utf8(content.cast("string"))
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def split_lines(text: Column) -> Column:
    """Split on LF, CRLF or CR, keeping empty lines."""
    return F.split(text, patterns.LINE_END)


def fold_case(text: Column, case_sensitive: bool = False) -> Column:
    """Lowercase the text unless ``case_sensitive`` is set."""
    return text if case_sensitive else F.lower(text)


def scrub_patterns(text: Column, regexes: Sequence[str]) -> Column:
    """Replace each match with a space, applying each regex to the output of the previous one."""
    if len(regexes) <= MAX_NESTED_RULES:
        return reduce(
            lambda line, regex: F.regexp_replace(line, regex, " "), regexes, text
        )

    starts = list(range(0, len(regexes), MAX_NESTED_RULES))

    def scrub_group(line: Column, offset: Column) -> Column:
        exprs = [
            scrub_patterns(line, regexes[start:][:MAX_NESTED_RULES]) for start in starts
        ]
        return F.coalesce(
            *[F.when(offset == start, expr) for start, expr in zip(starts, exprs)]
        )

    return F.aggregate(F.lit(starts), text, scrub_group)


def count_matches(text: Column, regex: str) -> Column:
    """Count regex matches. For simple character rules, a byte search skips most lines."""
    match_count = F.regexp_count(text, F.lit(regex))
    characters = patterns.get_matched_characters(regex)
    if not characters:
        return match_count
    return F.when(reduce(or_, map(text.contains, characters)), match_count).otherwise(0)


def strip_punctuation(text: Column) -> Column:
    """Replace each ASCII punctuation mark with a space, keeping typographic quotes and dashes."""
    return scrub_patterns(text, [PUNCTUATION_MARK])


def strip_digits(text: Column) -> Column:
    """Replace each run of ASCII digits with a space."""
    return scrub_patterns(text, [DIGIT_RUN])


def scrub_stop_words(text: Column, stop_words: Collection[str]) -> Column:
    """Replace each stop word or phrase with a space, using leftmost-longest matching."""
    return scrub_patterns(
        text, [patterns.whole_word_pattern(stop_words)] if stop_words else []
    )


def count_stop_words(text: Column, stop_words: Collection[str]) -> Column:
    """Count the replacements that :func:`scrub_stop_words` would make."""
    return (
        F.regexp_count(text, F.lit(patterns.whole_word_pattern(stop_words)))
        if stop_words
        else F.lit(0)
    )


def split_tokens(
    text: Column, separators: str = patterns.WHITESPACE, min_length: int = 1
) -> Column:
    """Split on ``separators``, keeping tokens of at least ``min_length`` code points."""
    token_pattern = f"{patterns.none_of(separators)}{{{min_length},}}"
    return F.regexp_extract_all(text, F.lit(token_pattern), 0)


def is_one_of(value: Column, choices: Collection[str]) -> Column:
    """Like ``isin``, but without building a Python column for each of hundreds of literals."""
    return Column(value._jc.isInCollection(list(choices))) if choices else F.lit(False)


def with_next_tokens(
    tokens: Column, count: int, continuation: Column | None = None
) -> Column:
    """Build a ``(token, next_1, ..., next_<count>)`` struct per token, null-padded at the end.

    ``continuation`` holds the tokens that follow the array, such as those of the next lines.
    """
    extended = tokens if continuation is None else F.concat(tokens, continuation)
    shifted = [
        F.slice(extended, offset + 1, F.size(tokens)).alias(f"next_{offset}")
        for offset in range(1, count + 1)
    ]
    return F.arrays_zip(tokens.alias("token"), *shifted)
