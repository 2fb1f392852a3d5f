"""Document-level statistics and similarity metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.analysis.keywords import tfidf_weights
from wordmill.operators.counts import merge_counts, aggregate_word_totals
from wordmill.operators.joins import skew_join, scalar_aggregate
from wordmill.operators.line_order import (
    scan_lines,
    sum_before,
    sum_over_file,
    make_word_transform,
)
from wordmill.operators.ranking import (
    REPORT_LENGTH,
    frequency_order,
    rank_globally,
    top_terms,
    top_terms_by,
)
from wordmill.operators.similarity import find_most_similar
from wordmill.session import BLOCK_LINES
from wordmill.storage.scratch import materialize
from wordmill.tokenizer import Tokenizer


def top_words_overlap(document_counts: DataFrame, k: int = REPORT_LENGTH) -> DataFrame:
    """Compare each document's top ``k`` words with those of the corpus."""
    corpus_top = materialize(top_terms(merge_counts(document_counts), k))
    shared_flags = F.broadcast(corpus_top.select("word", F.lit(True).alias("shared")))
    covered_share = F.sum(F.when(F.col("shared"), F.col("cnt")).otherwise(0)) / F.sum(
        "cnt"
    )
    coverage = (
        document_counts.join(shared_flags, "word", "left")
        .groupBy("file_name")
        .agg(covered_share.alias("covered_share"))
    )
    unshared_rank = F.when(F.col("shared").isNull(), F.col("rank"))
    overlap = (
        top_terms_by(document_counts, "file_name", k=k)
        .join(shared_flags, "word", "left")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_top"),
            F.count("shared").alias("n_shared"),
            F.min_by("word", unshared_rank).alias("first_own_word"),
        )
    )
    union_size = (
        F.col("n_top") + scalar_aggregate(corpus_top, F.count("*")) - F.col("n_shared")
    )
    jaccard = (F.col("n_shared") / union_size).alias("jaccard")
    return overlap.join(coverage, "file_name").select(
        "file_name", "n_top", "n_shared", jaccard, "covered_share", "first_own_word"
    )


def lexical_richness(
    lines: DataFrame, tokenizer: Tokenizer, run_length: int = 100
) -> DataFrame:
    """Compute each file's vocabulary size, entropy, Yule's K and moving-average type-token ratio.

    The ratio is the mean share of distinct words over all sliding windows of ``run_length`` words.
    """
    occurrences = _count_first_occurrence_windows(lines, tokenizer, run_length)
    word_counts = occurrences.groupBy("file_name", "n_words", "word").agg(
        F.count("*").cast("double").alias("cnt"), F.sum("runs").alias("runs")
    )
    cnt = F.col("cnt")
    n_words = F.col("n_words").cast("double")
    n_windows = n_words - run_length + 1
    return word_counts.groupBy("file_name", "n_words").agg(
        F.count("*").alias("n_distinct"),
        F.count_if(cnt == 1).alias("n_once"),
        F.sum(cnt / n_words * F.log2(n_words / cnt)).alias("entropy_bits"),
        (10_000 * F.sum(cnt * (cnt - 1)) / (n_words * n_words)).alias("yule_k"),
        F.when(n_windows > 0, F.sum("runs") / n_windows / run_length).alias(
            "moving_ttr"
        ),
    )


def _count_first_occurrence_windows(
    lines: DataFrame, tokenizer: Tokenizer, run_length: int
) -> DataFrame:
    """Count the sliding windows in which each token is the first occurrence of its word.

    The sum equals the total of the per-window distinct counts, without building any window. Each
    count depends only on the word's previous position within one window length, so files can be
    split into overlapping chunks.
    """
    size = F.size("words")
    with_offsets = scan_lines(
        lines,
        make_word_transform(tokenizer),
        offset=sum_before(size),
        n_words=sum_over_file(size),
    )
    words = with_offsets.select(
        "*", F.posexplode_outer("words").alias("index", "word")
    ).select(
        "file_name",
        "n_words",
        "word",
        (F.col("offset") + F.col("index")).alias("place"),
    )

    pos, overlap = F.col("place"), run_length - 1
    chunk_size = max(BLOCK_LINES.of(lines.sparkSession), run_length)
    primary_chunk = F.floor(pos / chunk_size)
    last_chunk = F.floor((pos + overlap) / chunk_size)
    chunk_ids = F.explode(F.sequence(primary_chunk, last_chunk))
    replicated = words.dropna(subset="word").withColumn("stretch", chunk_ids)
    prev_pos = F.lag(pos).over(
        Window.partitionBy("word", "file_name", "stretch").orderBy(pos)
    )
    first_start = F.greatest(prev_pos + 1, pos - overlap, F.lit(0))
    last_start = F.least(pos, F.col("n_words") - run_length)
    n_windows = F.greatest(last_start - first_start + 1, F.lit(0))
    return replicated.withColumn("runs", n_windows).filter(
        F.col("stretch") == primary_chunk
    )


def build_vocabulary(document_counts: DataFrame, min_files: int = 2) -> DataFrame:
    """Return ``(term_id, word, cnt, n_files)`` for words in at least ``min_files`` files.

    Term IDs are assigned in descending order of frequency.
    """
    totals = aggregate_word_totals(document_counts).filter(
        F.col("n_files") >= min_files
    )
    ranked = rank_globally(totals, frequency_order())
    return ranked.select((F.col("rank") - 1).alias("term_id"), "word", "cnt", "n_files")


def build_term_matrix(
    files: DataFrame, document_counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return one sparse row ``(file_name, term_ids, counts, n_outside)`` per file in ``files``."""
    entries = skew_join(
        document_counts, vocabulary.select("word", "term_id"), "word", "left"
    )
    in_vocab = F.col("term_id").isNotNull()
    padded = entries.unionByName(
        files.select("file_name").distinct(), allowMissingColumns=True
    )
    rows = padded.groupBy("file_name").agg(
        F.sort_array(
            F.collect_list(F.when(in_vocab, F.struct("term_id", "cnt")))
        ).alias("cells"),
        F.coalesce(F.sum(F.when(~in_vocab, F.col("cnt"))), F.lit(0)).alias("n_outside"),
    )
    return rows.select(
        "file_name",
        F.col("cells.term_id").alias("term_ids"),
        F.col("cells.cnt").alias("counts"),
        "n_outside",
    )


def find_similar_files(
    document_counts: DataFrame, catalogue: DataFrame, k: int = 3
) -> DataFrame:
    """Find each file's top ``k`` matches on the same shelf by TF-IDF cosine similarity."""
    weights = tfidf_weights(document_counts, reread=True)
    vectors = weights.selectExpr("file_name AS item", "word AS feature", "weight")
    shelves = catalogue.selectExpr("file_name AS item", "shelf AS group").dropna()
    # Materialize the weights to avoid rebroadcasting the vocabulary on every read.
    matches = find_most_similar(materialize(skew_join(vectors, shelves, "item")), k)
    return matches.selectExpr(
        "item AS file_name", "rank", "match AS other_file", "cosine"
    )
