"""What counts as a word."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.functions.patterns import (
    DIGITS,
    PUNCTUATION,
    WHITESPACE,
    any_of,
    get_matched_characters,
    is_plain_word,
    plain_words_pattern,
)
from wordmill.functions.text import (
    fold_case,
    is_one_of,
    scrub_patterns,
    scrub_stop_words,
    split_lines,
    split_tokens,
)


@dataclass(frozen=True)
class Tokenizer:
    """Turns the ``text`` column of a DataFrame into words, with built-in expressions only.

    The steps are: fold case, blank ``patterns`` in order, remove ``stop_words``, split at
    ``separators``, and keep pieces of ``min_length`` code points or more. Rules are used as given
    and are never lower-cased.

    ``stop_mode="boundary"`` blanks an entry wherever no letter, digit or underscore touches it, so
    it handles phrases and finds ``it`` in ``it’s``. ``stop_mode="token"`` drops whole pieces.
    """

    patterns: tuple[str, ...] = ()
    stop_words: tuple[str, ...] = ()
    stop_mode: Literal["boundary", "token"] = "boundary"
    case_sensitive: bool = False
    min_length: int = 3
    separators: str = WHITESPACE

    def __post_init__(self) -> None:
        if self.stop_mode not in ("boundary", "token"):
            raise ValueError(f"unknown stop mode: {self.stop_mode!r}")
        if self.min_length < 1:
            raise ValueError("min_length must be at least 1")
        if not set(WHITESPACE) <= set(self.separators):
            raise ValueError("separators must include space, tab, LF, CR and form feed")
        if not all((*self.patterns, *self.stop_words)):
            raise ValueError("an empty rule would match everywhere")

    @classmethod
    def standard(cls, stop_words: Iterable[str] = (), **settings) -> Tokenizer:
        """Split at white space, ASCII punctuation and digits, and drop whole-token stop words."""
        separators = WHITESPACE + PUNCTUATION + DIGITS
        return cls((), tuple(stop_words), "token", separators=separators, **settings)

    def unfiltered(self) -> Tokenizer:
        """The same splitting, but keeping stop words and short pieces."""
        return replace(self, stop_words=(), min_length=1)

    def is_stop_word(self, token: Column) -> Column:
        """Whether a token equals a stop entry."""
        return is_one_of(token, self.stop_words)

    def is_word(self, token: Column) -> Column:
        """Whether a token is long enough and equals no stop entry."""
        return (F.length(token) >= self.min_length) & ~self.is_stop_word(token)

    def as_lines(self, texts: DataFrame) -> DataFrame:
        """Cut multi-line texts into lines if there are regexes, whose anchors refer to a line."""
        if not self.patterns:
            return texts
        return texts.withColumn("text", F.explode(split_lines(F.col("text"))))

    def words(self, lines: DataFrame, *keep: str) -> DataFrame:
        """One row ``(keep..., word)`` for each occurrence of a word."""
        cleaned, pieces, stop_tokens = self._prepare(lines, keep)
        exploded = cleaned.select(*keep, F.explode(pieces).alias("word"))
        return exploded.filter(~is_one_of(F.col("word"), stop_tokens))

    def word_arrays(self, lines: DataFrame, *keep: str) -> DataFrame:
        """One row ``(keep..., words)`` for each line; the array is in text order and never null."""
        cleaned, pieces, stop_tokens = self._prepare(lines, keep)
        if stop_tokens:
            pieces = F.filter(pieces, lambda piece: ~is_one_of(piece, stop_tokens))
        return cleaned.select(*keep, F.coalesce(pieces, F.array()).alias("words"))

    def _prepare(
        self, lines: DataFrame, keep: tuple[str, ...]
    ) -> tuple[DataFrame, Column, tuple[str, ...]]:
        """The lines after the regex rules, their pieces, and the pieces still to be dropped."""
        text, stop_tokens = F.col("text"), self.stop_words
        at_boundaries = self.stop_mode == "boundary" and bool(self.stop_words)
        if at_boundaries and self._stop_words_need_whole_lines():
            regexes, blanked = self.patterns, ""
            text = scrub_stop_words(text, self.stop_words)
            stop_tokens = ()
        else:
            regexes, blanked = self._split_off_character_rules()
            if at_boundaries:
                # Where every piece is a plain word, a set lookup does what the regex would.
                is_plain = text.rlike(plain_words_pattern(self.separators + blanked))
                unmarked = scrub_patterns(text, [any_of(blanked)] if blanked else [])
                text = F.when(is_plain, text).otherwise(
                    scrub_stop_words(unmarked, self.stop_words)
                )
                stop_tokens = tuple(filter(is_plain_word, self.stop_words))

        cleaned = scrub_patterns(fold_case(F.col("text"), self.case_sensitive), regexes)
        pieces = split_tokens(text, self.separators + blanked, self.min_length)
        return lines.select(*keep, cleaned.alias("text")), pieces, stop_tokens

    def _stop_words_need_whole_lines(self) -> bool:
        """Whether an entry spans several pieces, or a separator such as a digit is no boundary."""
        in_entries = set("".join(self.stop_words))
        return any(
            mark in in_entries or is_plain_word(mark) for mark in self.separators
        )

    def _split_off_character_rules(self) -> tuple[tuple[str, ...], str]:
        """Turn the final rules that only blank certain characters into separators.

        A punctuation file has dozens of such rules, and each would cost a pass over the text.
        """
        regexes, blanked = list(self.patterns), ""
        while (
            regexes and (characters := get_matched_characters(regexes[-1])) is not None
        ):
            blanked += characters
            regexes.pop()
        return tuple(regexes), blanked
