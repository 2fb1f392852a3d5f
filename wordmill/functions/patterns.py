"""Builders for the Java regular expressions that Spark evaluates."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable
from itertools import groupby

# The five characters that always separate words. Java's \s would add the vertical tab.
WHITESPACE = " \t\n\r\f"
PUNCTUATION = string.punctuation
DIGITS = string.digits
LINE_END = r"\r\n|\r|\n"

# Letters, digits and the underscore. U+10400 is already a letter, but Java's lookbehind only works
# on whole code points if the pattern itself contains a character above U+FFFF.
WORD_CHARACTERS = r"\p{L}\p{Nd}_" + "\U00010400"

_ESCAPES = str.maketrans(
    {char: f"\\{char}" for char in PUNCTUATION}
    | {chr(code): f"\\x{code:02x}" for code in range(ord(" "))}
)

# Recognises rules that match one ASCII character from a set, or a run of them, using syntax that
# Java and Python interpret identically: `-`, `\.`, `\d+`, `[!?]`, `[0-9][0-9]*`.
_CHARACTER_RULE = re.compile(
    r"""(?P<one>
            \\[^A-Za-z0-9] | \\[dt]
          | [^\\\[\](){}.*+?^$|]
          | \[ (?!\^) (?: (?!&&|--|~~|\|\|) (?: \\[^A-Za-z0-9] | [^\\\[\]] ) )+ \]
        )
        (?: \+ | (?P=one)\* )?""",
    re.VERBOSE,
)


def escape_literal(text: str) -> str:
    """Escape ``text`` so that it matches literally, inside or outside a character class."""
    return text.translate(_ESCAPES)


def any_of(characters: str) -> str:
    """Build a character class that matches any of ``characters``.

    Java tests listed characters with a bit set, several times faster than ranges or named classes.
    """
    return f"[{escape_literal(characters)}]"


def none_of(characters: str) -> str:
    """Build a negated character class that excludes ``characters``."""
    return f"[^{escape_literal(characters)}]"


def whole_word_pattern(literals: Iterable[str]) -> str:
    """Build a regex matching the longest literal not adjacent to a letter, digit or underscore."""
    return f"(?<![{WORD_CHARACTERS}]){_build_trie_pattern(sorted(set(literals)))}(?![{WORD_CHARACTERS}])"


def _build_trie_pattern(literals: list[str]) -> str:
    """Factor sorted literals into a trie regex, so matching cost barely grows with their number."""
    prefix = os.path.commonprefix(literals)
    if len(literals) == 1:
        return escape_literal(prefix)
    suffixes = [literal[len(prefix) :] for literal in literals]
    groups = groupby(filter(None, suffixes), key=lambda suffix: suffix[0])
    branches = "|".join(_build_trie_pattern(list(group)) for _, group in groups)
    return f"{escape_literal(prefix)}(?:{branches}){'?' if '' in suffixes else ''}"


def plain_words_pattern(separators: str) -> str:
    """Build a regex matching text with only letters, digits, underscores and ``separators``."""
    ascii_class = any_of(separators + string.ascii_letters)
    return (
        rf"\A(?>{ascii_class}*)(?>[{escape_literal(separators)}{WORD_CHARACTERS}]*)\z"
    )


def get_matched_characters(pattern: str) -> str | None:
    """Return the characters matched by a simple ASCII character rule, or None for other rules."""
    match = _CHARACTER_RULE.fullmatch(pattern) if pattern.isascii() else None
    if match is None:
        return None
    return "".join(re.findall(match["one"], "".join(map(chr, range(128)))))


def is_plain_word(text: str) -> bool:
    """Check whether ``text`` contains only letters, digits and underscores."""
    return all(c.isalpha() or c.isdecimal() or c == "_" for c in text)
