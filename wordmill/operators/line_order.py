"""Window computations over a file's lines that avoid processing the whole file in one task.

One collected edition can hold a third of the corpus, so no window here spans a file's lines. Each
file is split into blocks of consecutive line numbers. A window within each block computes a partial
result. For the few multi-block files, a second window over one summary row per block computes the
contribution of the other blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wordmill.functions.periods import floor_to
from wordmill.operators.joins import skew_join
from wordmill.operators.tasks import repartition_by_keys
from wordmill.session import BLOCK_LINES
from wordmill.storage.scratch import materialize
from wordmill.tokenizer import Tokenizer


@dataclass(frozen=True)
class Scan:
    """An associative aggregation over the ordered lines of a file."""

    value: Column
    # Applies the aggregation over an ordered window of either lines or block summaries.
    over: Callable[[Column, WindowSpec], Column]
    # An aggregate that reduces a whole block to a single value.
    summary: Column
    # Combines the result from the other blocks with the result from the line's own block.
    merge: Callable[[Column, Column], Column]


def line_block(lines: DataFrame) -> Column:
    """Return each line's block id. :func:`scan_lines` keeps each block in a single partition."""
    return floor_to(F.col("line_no"), BLOCK_LINES.of(lines.sparkSession))


def scan_lines(
    lines: DataFrame,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan to materialized ``lines``, unique on ``(file_name, line_no)``.

    ``prepare`` is a row-wise transform that derives the scans' input columns. It runs after the
    shuffle, because raw text is smaller than its tokens.
    """
    block = line_block(lines)

    def prepare_blocks(df: DataFrame) -> DataFrame:
        return prepare(repartition_by_keys(df, "file_name", block)).withColumn(
            "_block", block
        )

    file_flags = lines.groupBy("file_name").agg(
        (F.min(block) < F.max(block)).alias("is_long")
    )
    multi_block_files = materialize(file_flags.filter("is_long").select("file_name"))
    summaries = (
        prepare_blocks(skew_join(lines, multi_block_files, "file_name", "left_semi"))
        .groupBy("file_name", "_block")
        .agg(*[scan.summary.alias(name) for name, scan in scans.items()])
    )
    file_window = Window.partitionBy("file_name").orderBy("_block")
    carry_cols = [
        scan.over(F.col(name), file_window).alias(name) for name, scan in scans.items()
    ]
    carries = summaries.select(
        "file_name", "_block", F.struct(*carry_cols).alias("_carried")
    )

    block_window = Window.partitionBy("file_name", "_block").orderBy("line_no")
    local_results = prepare_blocks(lines).withColumns(
        {name: scan.over(scan.value, block_window) for name, scan in scans.items()}
    )
    merged_cols = {
        name: F.coalesce(scan.merge(F.col("_carried")[name], F.col(name)), name)
        for name, scan in scans.items()
    }
    # The window has already partitioned and sorted the lines by the join key.
    joined = local_results.join(carries.hint("merge"), ["file_name", "_block"], "left")
    return joined.withColumns(merged_cols).drop("_block", "_carried")


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> Scan:
    """Build a scan that sums ``value`` over the file's preceding lines."""
    return Scan(
        value,
        over=lambda values, window: F.coalesce(
            F.sum(values).over(_preceding_rows(window)), F.lit(0)
        ),
        summary=F.sum(value),
        merge=lambda carry, local: carry + local,
    )


def sum_over_file(value: Column) -> Scan:
    """Build a scan that sums ``value`` over all lines of the file."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return Scan(
        value,
        over=lambda values, window: F.sum(values).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summary=F.sum(value),
        merge=lambda file_total, block_total: file_total,
    )


def last_before(value: Column) -> Scan:
    """Build a scan for the last non-null ``value`` in the file's preceding lines."""
    return Scan(
        value,
        over=lambda values, window: F.last(values, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summary=F.max_by(value, F.when(value.isNotNull(), F.col("line_no"))),
        merge=lambda carry, local: F.coalesce(local, carry),
    )


def tokens_before(tokens: Column, count: int) -> Scan:
    """Build a scan for up to ``count`` tokens just before a line. Every line must have a token."""

    def tail(array: Column) -> Column:
        return F.reverse(F.slice(F.reverse(array), 1, count))

    return Scan(
        tail(tokens),
        over=lambda values, window: tail(
            _concat_over_window(values, window.rowsBetween(-count, -1))
        ),
        summary=tail(_concat_in_line_order(tail(tokens))),
        merge=lambda carry, local: tail(F.concat(carry, local)),
    )


def tokens_after(tokens: Column, count: int) -> Scan:
    """Build a scan for up to ``count`` tokens just after a line. Every line must have a token."""

    def head(array: Column) -> Column:
        return F.slice(array, 1, count)

    return Scan(
        head(tokens),
        over=lambda values, window: head(
            _concat_over_window(values, window.rowsBetween(1, count))
        ),
        summary=head(_concat_in_line_order(head(tokens))),
        merge=lambda carry, local: head(F.concat(local, carry)),
    )


def _concat_over_window(arrays: Column, frame: WindowSpec) -> Column:
    return F.flatten(F.collect_list(arrays).over(frame))


def _concat_in_line_order(arrays: Column) -> Column:
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("line_no", arrays.alias("tokens")))
    )
    return F.flatten(sorted_lines["tokens"])


def make_word_transform(tokenizer: Tokenizer) -> Callable[[DataFrame], DataFrame]:
    """Return a ``prepare`` transform that tokenises each line into a ``words`` array."""
    return lambda lines: tokenizer.word_arrays(lines, "file_name", "line_no")


def make_token_transform(tokenizer: Tokenizer) -> Callable[[DataFrame], DataFrame]:
    """Like :func:`make_word_transform`, but keep all tokens and drop lines that have none."""
    # A filter would be pushed below the projection and tokenise each line twice.
    non_empty_words = F.explode(F.when(F.size("words") > 0, F.array("words")))
    return lambda lines: make_word_transform(tokenizer.unfiltered())(lines).withColumn(
        "words", non_empty_words
    )


def number_words(lines: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``(file_name, word_no, line_no, word)``, numbering words in order from 1 per file."""
    with_offsets = scan_lines(
        lines, make_word_transform(tokenizer), words_before=sum_before(F.size("words"))
    )
    words = with_offsets.select("*", F.posexplode_outer("words").alias("place", "word"))
    word_no = F.col("words_before") + F.col("place") + 1
    return words.filter(F.col("word").isNotNull()).select(
        "file_name", word_no.alias("word_no"), "line_no", "word"
    )
