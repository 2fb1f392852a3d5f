"""Top words by catalogue group, section and speaker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.functions.periods import floor_to
from wordmill.operators.counts import count_words, term_counts
from wordmill.operators.joins import skew_join
from wordmill.operators.line_order import last_before, scan_lines, sum_before
from wordmill.operators.ranking import REPORT_LENGTH, top_terms_by
from wordmill.tokenizer import Tokenizer

# Line prefixes that identify a heading, a stage direction or the first line of a speech.
HEADING_PREFIX = "== "
STAGE_DIRECTION_PREFIX = "\t["
SPEAKER_TAG = r"\A([A-Z]{2,})\t"


def catalogue_top_words(
    lines: DataFrame, catalogue: DataFrame, tokenizer: Tokenizer, k: int = REPORT_LENGTH
) -> DataFrame:
    """Return the top words per author, genre and century; unknown values form a null group."""
    century = floor_to(F.col("year_written").cast("long"), 100).cast("string")
    attributes = catalogue.select(
        "file_name", "author", "genre", century.alias("century")
    )
    dimensions = ["author", "genre", "century"]
    words = tokenizer.words(
        skew_join(lines, attributes, "file_name", "left"), *dimensions
    )
    group_keys = ["dimension", "group_name"]
    counts = term_counts(words.unpivot("word", dimensions, *group_keys), *group_keys)
    return top_terms_by(counts, *group_keys, k=k)


def _is_heading() -> Column:
    return F.col("text").startswith(HEADING_PREFIX)


def _with_section_no(lines: DataFrame) -> DataFrame:
    heading_flag = _is_heading().cast("int")
    counted = scan_lines(lines, earlier_headings=sum_before(heading_flag))
    return counted.withColumn("section_no", F.col("earlier_headings") + heading_flag)


def section_top_words(
    lines: DataFrame, tokenizer: Tokenizer, k: int = REPORT_LENGTH
) -> DataFrame:
    """Return the top words per file section; section 0 is the text before the first heading."""
    section_keys = ["file_name", "section_no"]
    body = _with_section_no(lines).filter(~_is_heading())
    ranked = top_terms_by(
        count_words(body, tokenizer, *section_keys), *section_keys, k=k
    )
    headings = _with_section_no(lines.filter(_is_heading()))
    return ranked.join(headings, section_keys, "left").select(
        *section_keys, "rank", F.col("text").alias("heading"), "word", "cnt"
    )


def speaker_top_words(
    lines: DataFrame, tokenizer: Tokenizer, k: int = REPORT_LENGTH
) -> DataFrame:
    """Return the top words per file and speaker.

    A speech runs from a speaker tag to the next tag or heading. Stage directions are excluded.
    """
    # Headings have an empty tag, which resets the current speaker.
    new_speaker = F.when((F.col("tag") != "") | _is_heading(), F.col("tag"))
    attributed = scan_lines(
        lines,
        lambda df: df.withColumn("tag", F.regexp_extract("text", SPEAKER_TAG, 1)),
        previous_speaker=last_before(new_speaker),
    )
    speeches = attributed.filter(
        ~F.col("text").startswith(STAGE_DIRECTION_PREFIX)
    ).select(
        "file_name",
        F.coalesce(new_speaker, "previous_speaker").alias("speaker"),
        F.substr("text", F.length("tag") + 1).alias("text"),
    )
    counts = count_words(
        speeches.filter(speeches.speaker != ""), tokenizer, "file_name", "speaker"
    )
    return top_terms_by(counts, "file_name", "speaker", k=k)
