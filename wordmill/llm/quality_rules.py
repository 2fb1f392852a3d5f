"""Rule-based quality filtering: remove non-prose lines, then filter on the fraction removed.

All rules are row-level built-in expressions, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]"""
MENU_SEPARATOR_PATTERN = r" [|>»·•/] "
WINDOW_WORDS = 3

# Lines that consist of one of these labels are links or buttons.
NAVIGATION_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "skip to content",
)
# Short lines that contain one of these phrases are site boilerplate rather than content.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
    "we use cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level thresholds. A value exactly at a threshold passes."""

    max_symbol_share: float = 0.1
    min_menu_separators: int = 2
    max_menu_entry_chars: int = 30
    max_boilerplate_chars: int = 200
    navigation_labels: Sequence[str] = NAVIGATION_LABELS
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50

    def line_failure(self, line: Column) -> Column:
        """Return the name of the first rule the line fails, or null. Blank lines pass.

        ``navigation``: a menu of short entries, or a link label. ``boilerplate``: a short line
        with a boilerplate phrase. ``symbols``: too many of ``#*$%&|<>``. ``capitals``: all
        uppercase. ``punctuation``: no sentence-ending punctuation in the line's second half.
        """
        n_chars = F.length(line)
        n_separators = F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN))
        is_menu = (n_separators >= self.min_menu_separators) & (
            n_chars / (n_separators + 1) < self.max_menu_entry_chars
        )
        is_short = n_chars <= self.max_boilerplate_chars
        is_nav_label = line.rlike(
            rf"(?iU)^\W*+{_build_phrase_pattern(self.navigation_labels)}\W*+$"
        )
        has_boilerplate = line.rlike(
            rf"(?iu){_build_phrase_pattern(self.boilerplate_phrases)}"
        )
        second_half = F.substr(line, F.shiftright(n_chars, 1))
        return (
            F.when(~line.rlike(WORD_PATTERN), F.lit(None).cast("string"))
            .when(is_menu | (is_short & is_nav_label), "navigation")
            .when(is_short & has_boilerplate, "boilerplate")
            .when(
                F.regexp_count(line, F.lit(SYMBOL_PATTERN)) / n_chars
                > self.max_symbol_share,
                "symbols",
            )
            .when(~line.rlike(r"[\p{Ll}\p{Lo}]") & line.rlike(r"\p{Lu}{4}"), "capitals")
            .when(
                ~line.endswith(".") & ~second_half.rlike(SENTENCE_END_PATTERN),
                "punctuation",
            )
        )


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    quoted = (r"\Q" + phrase.replace(r"\E", r"\E\\E\Q") + r"\E" for phrase in phrases)
    return f"(?:{'|'.join(quoted)})" if phrases else "(?!)"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced in a loop."""
    return F.transform(F.array(value), func)[0]


def _find_duplicates_by_key(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate ``key``. Sorting the entries must order them by key."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, index - 1)),
                key(F.get(sorted_entries, index + 1)),
            )

        return F.filter(sorted_entries, is_duplicate)

    return _evaluate_once(F.sort_array(entries), filter_duplicates)


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Each n-gram is packed into a long, with its hash in the high bits and its start index in the
    low bits. Sorting these leaves only a few candidates to compare by text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, WINDOW_WORDS)),
        ]

    def pack_ngram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)

    packed_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), pack_ngram
    )
    candidates = _find_duplicates_by_key(
        packed_ngrams, lambda entry: F.shiftright(entry, 32)
    )
    duplicates = _find_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda entry: entry["window"]
    )
    count = _evaluate_once(F.sort_array(duplicates["start"]), count_covered_words)
    return F.when(F.size(words) > WINDOW_WORDS, count).otherwise(0)


def _compute_metrics(text: Column, words: Column, lines: Column) -> dict[str, Column]:
    non_blank_lines = F.filter(lines["line"], lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": _evaluate_once(
            non_blank_lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _repeated_words(words),
        "n_removed_lines": F.size(F.filter(lines["failure"], F.isnotnull)),
    }
    valid_lines = F.filter(lines, lambda line: line["failure"].isNull())["line"]
    return {name: count.cast("long") for name, count in counts.items()} | {
        "failed_rules": F.concat_ws(
            ",", F.sort_array(F.array_distinct(lines["failure"]))
        ),
        "clean_text": F.concat_ws("\n", valid_lines),
    }


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the cleaned text, metrics of the original text, and pass/fail flags to every row.

    ``clean_text`` omits the ``n_removed_lines`` that fail a line rule; ``failed_rules`` lists those
    rules, and ``lost_share`` is the fraction of characters removed. ``n_words``, ``word_chars`` and
    ``n_symbols`` are computed on the original text, as are ``n_dup_lines`` (non-blank lines that
    duplicate an earlier one) and ``n_repeat_words`` (words covered by repeated trigrams).

    ``base_failed`` flags texts that are too short (including null and empty) or too repetitive.
    ``kept`` is true for any other text whose ``lost_share`` is at most ``rules.max_lost_share``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(
            line.alias("line"), rules.line_failure(line).alias("failure")
        ),
    )

    def build_metrics(words: Column, lines: Column) -> Column:
        metric_cols = _compute_metrics(text, words, lines)
        return F.struct(*(value.alias(name) for name, value in metric_cols.items()))

    metrics = _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            all_lines, lambda lines: build_metrics(words, lines)
        ),
    )
    removed_fraction = F.try_divide(
        F.length(text) - F.length("clean_text"), F.length(text)
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    # Emit the metrics through a generator (inline) so they are not recomputed on each reference.
    return (
        documents.drop(*_compute_metrics(text, all_words, all_lines))
        .select("*", F.inline(F.array(metrics)))
        .withColumn("lost_share", F.coalesce(removed_fraction, F.lit(0.0)))
        .withColumn(
            "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
        )
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("lost_share") <= rules.max_lost_share),
        )
    )


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return rows that pass ``apply_quality_rules``, with ``text`` cleaned and no extra columns."""
    evaluated = apply_quality_rules(
        documents.select("text", F.struct("*").alias("row")), rules
    )
    cleaned_row = F.col("row").withField("text", F.col("clean_text"))
    return evaluated.filter("kept").select(cleaned_row.alias("row")).select("row.*")
