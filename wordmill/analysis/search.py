"""Text search: a persisted inverted index, ranked retrieval and a concordance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.functions.periods import floor_to
from wordmill.functions.text import is_one_of
from wordmill.operators.counts import count_listed_words, aggregate_word_totals
from wordmill.operators.joins import skew_join, scalar_aggregate
from wordmill.operators.line_order import (
    scan_lines,
    sum_before,
    make_token_transform,
    tokens_after,
    tokens_before,
)
from wordmill.operators.ranking import descending_score_order, top_per_group
from wordmill.operators.tasks import repartition_by_range, transform_per_group
from wordmill.session import BLOCK_LINES, MAX_ROWS_PER_KEY
from wordmill.sinks.tables import write_table
from wordmill.storage.files import escape_glob
from wordmill.storage.scratch import materialize
from wordmill.tokenizer import Tokenizer

INDEX_SHARDS = 16
INDEX_SCHEMA = (
    "word string, file_name string, cnt long, line_nos array<long>, n_files long"
)
# Maximum number of words to push down as a scan filter, which skips most row groups.
MAX_PUSHED_WORDS = 1_000

# Standard BM25 parameters: term frequency saturation and length normalization strength.
BM25_K1 = 1.2
BM25_B = 0.75


def _shard_id(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(INDEX_SHARDS))


def write_index(lines: DataFrame, path: str, tokenizer: Tokenizer) -> DataFrame:
    """Write and return an inverted index of line numbers per word and file.

    The index is partitioned by shard and sorted by word, so a lookup prunes the other shards and
    nearly all row groups. Range partitioning also spreads a common word's rows over many files.
    """
    block = floor_to(F.col("line_no"), BLOCK_LINES.of(lines.sparkSession)).alias(
        "block"
    )
    sorted_blocks = F.sort_array(F.collect_list(F.struct("block", "line_nos")))[
        "line_nos"
    ]

    def build_postings(df: DataFrame) -> DataFrame:
        # Collect sets per block first, so a long file's line numbers are merged as compact arrays.
        line_nos = F.sort_array(F.collect_set("line_no"))
        return (
            tokenizer.words(df, "file_name", "line_no")
            .groupBy("word", "file_name", block)
            .agg(F.count("*").alias("cnt"), line_nos.alias("line_nos"))
            .groupBy("word", "file_name")
            .agg(F.sum("cnt").alias("cnt"), F.flatten(sorted_blocks).alias("line_nos"))
        )

    postings = materialize(
        transform_per_group(lines, "file_name", build_postings, F.octet_length("text"))
    )
    return write_table(_sort_postings(postings), path, partition_by=["shard"]).drop(
        "shard"
    )


def _sort_postings(postings: DataFrame) -> DataFrame:
    """Sort materialized postings and add ``n_files`` and ``shard`` in a single shuffle.

    A word's rows are colocated in one range partition and counted there. The few hot keys with too
    many rows use precomputed counts instead, so they can be split across partitions by file name.
    """
    is_hot_key = F.col("n_files") > MAX_ROWS_PER_KEY.of(postings.sparkSession)
    hot_keys = materialize(
        aggregate_word_totals(postings).select("word", "n_files").filter(is_hot_key)
    )
    split_key = F.when(F.col("n_files").isNotNull(), F.col("file_name"))
    sharded = skew_join(postings, hot_keys, "word", "left").withColumns(
        {"shard": _shard_id(F.col("word")), "piece": split_key}
    )
    partition_keys = ["shard", "word", "piece"]
    by_file = Window.partitionBy(*partition_keys).orderBy("file_name")
    unbounded_window = by_file.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_files = F.coalesce("n_files", F.count("*").over(unbounded_window))
    counted = repartition_by_range(sharded, *partition_keys).withColumn(
        "n_files", n_files
    )
    return counted.sortWithinPartitions(*partition_keys, "file_name").drop("piece")


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{INDEX_SCHEMA}, shard long").parquet(escape_glob(path))


def search_index(spark: SparkSession, path: str, word: str) -> DataFrame:
    """Return the postings for ``word`` from an index written by :func:`write_index`."""
    index = _read_index(spark, path)
    return index.filter(
        (index.shard == _shard_id(F.lit(word))) & (index.word == word)
    ).drop("shard")


def find_watched_lines(watch_terms: DataFrame, path: str) -> DataFrame:
    """Look up all watched words in the index.

    Returns ``(word, file_name, line_no, file_cnt, n_files)``.
    """
    words = materialize(normalize_watch_terms(watch_terms).select("word").distinct())
    index = _read_index(words.sparkSession, path)
    word_rows = words.take(MAX_PUSHED_WORDS + 1)
    if len(word_rows) <= MAX_PUSHED_WORDS:
        postings = index.filter(
            is_one_of(F.col("word"), [word for (word,) in word_rows])
        )
    else:
        postings = skew_join(index, words, "word", "left_semi")
    return postings.selectExpr(
        "word",
        "file_name",
        "explode(line_nos) AS line_no",
        "cnt AS file_cnt",
        "n_files",
    )


def normalize_watch_terms(watch_terms: DataFrame) -> DataFrame:
    """Return distinct ``(list_id, word)`` rows, with terms lowercased but not trimmed or split."""
    return (
        watch_terms.select("list_id", F.lower("term").alias("word")).dropna().distinct()
    )


def rank_files(
    lines: DataFrame, watch_terms: DataFrame, tokenizer: Tokenizer, k: int = 10
) -> DataFrame:
    """Return the top ``k`` files for each watch list by BM25 score."""
    query_terms = normalize_watch_terms(watch_terms)
    counts = materialize(count_listed_words(lines, tokenizer, query_terms))
    lengths = materialize(counts.groupBy("file_name").agg(F.sum("cnt").alias("length")))
    hits = counts.dropna(subset="word")

    doc_freq = F.col("n_files")
    idf = F.log(
        1
        + (scalar_aggregate(lengths, F.count("*")) - doc_freq + 0.5) / (doc_freq + 0.5)
    )
    terms = materialize(
        aggregate_word_totals(hits)
        .select("word", idf.alias("idf"))
        .join(query_terms, "word")
    )
    relative_length = F.col("length") / scalar_aggregate(lengths, F.avg("length"))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    term_score = (
        F.col("idf") * (BM25_K1 + 1) * F.col("cnt") / (F.col("cnt") + length_norm)
    )
    scores = (
        skew_join(hits, terms, "word")
        .join(lengths, "file_name")
        .groupBy("list_id", "file_name")
        .agg(F.count("*").alias("n_terms"), F.sum(term_score).alias("score"))
    )
    top_files = top_per_group(
        scores, ["list_id"], descending_score_order("score", "file_name"), k
    )
    return top_files.select("list_id", "rank", "file_name", "n_terms", "score")


def concordance(
    lines: DataFrame, watch_terms: DataFrame, tokenizer: Tokenizer, context: int = 5
) -> DataFrame:
    """Find every occurrence of a watched word or phrase, with ``context`` tokens on either side.

    Matches and their context can span line breaks, and stop words are not removed.
    """
    raw_terms = watch_terms.select(F.col("term").alias("text"))
    terms = (
        tokenizer.unfiltered()
        .word_arrays(raw_terms)
        .toDF("wanted")
        .filter("size(wanted) > 0")
    )
    terms = materialize(terms.distinct().withColumn("token", F.col("wanted")[0]))
    max_term_length = terms.agg(F.max(F.size("wanted"))).first()[0] or 1

    tokens = F.col("words")
    with_context = scan_lines(
        lines,
        make_token_transform(tokenizer),
        offset=sum_before(F.size(tokens)),
        before=tokens_before(tokens, context),
        after=tokens_after(tokens, max_term_length - 1 + context),
    ).withColumn("passage", F.concat("before", tokens, "after"))

    start = F.size("before") + F.col("index") + 1
    n_left = F.least(start - 1, F.lit(context))
    candidates = with_context.select(
        "*", F.posexplode(tokens).alias("index", "token")
    ).select(
        "token",
        "file_name",
        (F.col("offset") + F.col("index") + 1).alias("token_no"),
        "line_no",
        F.slice("passage", start - n_left, n_left).alias("left"),
        F.slice("passage", start, F.lit(max_term_length + context)).alias("onward"),
    )
    length = F.size("wanted")
    matches = skew_join(candidates, terms, "token").filter(
        F.slice("onward", 1, length) == F.col("wanted")
    )
    return matches.select(
        F.array_join("wanted", " ").alias("term"),
        "file_name",
        "token_no",
        "line_no",
        F.array_join("left", " ").alias("left_context"),
        F.array_join(F.slice("onward", length + 1, F.lit(context)), " ").alias(
            "right_context"
        ),
    )
