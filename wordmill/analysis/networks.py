"""Word co-occurrence graph analysis: centrality and watch list expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.analysis.phrases import both_ways, meetings
from wordmill.analysis.search import normalize_watch_terms
from wordmill.operators.counts import count_words
from wordmill.operators.joins import skew_join
from wordmill.operators.ranking import top_per_group
from wordmill.session import MAX_ROWS_PER_KEY, get_cpu_bound_partitions
from wordmill.storage.scratch import materialize
from wordmill.tokenizer import Tokenizer

# Checkpoint scores at this interval to limit plan size and recomputation after a failure.
ITERATIONS_PER_CHECKPOINT = 5


def word_graph_rank(
    lines: DataFrame, tokenizer: Tokenizer, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run weighted PageRank on the word adjacency graph and return ``(word, n_links, score)``.

    Edges keep their partitioning across iterations, so only scores are shuffled. The edges of a
    high-degree node are salted, and its score is replicated to each salt bucket.
    """
    pairs = both_ways(materialize(meetings(lines, tokenizer, span=1)))
    degrees = pairs.groupBy("word").agg(
        F.count("*").alias("n_links"), F.sum("cnt").alias("strength")
    )
    nodes = materialize(degrees.withColumn("id", F.monotonically_increasing_id()))
    targets = nodes.selectExpr("word AS partner", "id AS target")
    edges = skew_join(
        skew_join(pairs, nodes, "word", reread=True), targets, "partner"
    ).selectExpr("id", "n_links", "target", "cnt / strength AS share")
    scores = _page_rank(nodes, edges, iterations, damping)
    return nodes.join(scores.drop("n_links"), "id").select("word", "n_links", "score")


def _page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return ``(id, n_links, score)`` for an undirected graph with no isolated nodes."""
    spark = nodes.sparkSession
    n_nodes, max_degree = nodes.agg(F.count("*"), F.max("n_links")).first()
    scores = nodes.select("id", "n_links", F.lit(1 / max(n_nodes, 1)).alias("score"))
    if not n_nodes:
        return scores

    n_salts = F.ceil(F.col("n_links") / MAX_ROWS_PER_KEY.of(spark))
    join_keys = ["id", "part"] if max_degree > MAX_ROWS_PER_KEY.of(spark) else ["id"]
    salted = edges.withColumn("part", F.pmod(F.xxhash64("target"), n_salts))
    weights = (
        salted.select(*join_keys, "target", "share")
        .repartition(get_cpu_bound_partitions(spark), *join_keys)
        .persist()
    )
    score = (1 - damping) / n_nodes + damping * F.sum(F.col("score") * F.col("share"))
    try:
        # Populate the cache first; Spark only uses a cached table's partitioning after that.
        weights.count()
        for iteration in range(1, iterations + 1):
            if "part" in join_keys:
                scores = scores.withColumn(
                    "part", F.explode(F.sequence(F.lit(0), n_salts - 1))
                )
            contribs = weights.join(
                scores.select(*join_keys, "score").hint("shuffle_hash"), join_keys
            )
            scores = contribs.groupBy(F.col("target").alias("id")).agg(
                F.count("*").alias("n_links"), score.alias("score")
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        weights.unpersist()
    return scores


def top_cooccurring_words(
    pairs: DataFrame, counts: DataFrame, n_neighbors: int, min_cooccurrences: int
) -> DataFrame:
    """Return ``(word, partner)`` for each word's most strongly associated neighbors.

    Association is the co-occurrence count divided by the sum of the two word counts.
    """
    edges = both_ways(materialize(pairs.filter(pairs.cnt >= min_cooccurrences)))
    edges = skew_join(edges, counts.toDF("word", "word_cnt"), "word", reread=True)
    edges = skew_join(edges, counts.toDF("partner", "partner_cnt"), "partner")
    scored = edges.withColumn(
        "bond", F.col("cnt") / (F.col("word_cnt") + F.col("partner_cnt"))
    )
    top_edges = top_per_group(
        scored, ["word"], [F.desc("bond"), F.asc("partner")], n_neighbors
    )
    return top_edges.select("word", "partner")


def expand_watch_lists(
    lines: DataFrame,
    watch_terms: DataFrame,
    tokenizer: Tokenizer,
    max_hops: int = 4,
    n_neighbors: int = 3,
    min_cooccurrences: int = 2,
) -> DataFrame:
    """Expand each watch list by breadth-first search over the strongest co-occurrence edges.

    Returns ``(list_id, word, hops)``.
    """
    counts = materialize(count_words(lines, tokenizer))
    pairs = meetings(lines, tokenizer, span=1)
    edges = materialize(
        top_cooccurring_words(pairs, counts, n_neighbors, min_cooccurrences)
    )
    seeds = skew_join(counts, normalize_watch_terms(watch_terms), "word")
    visited = materialize(seeds.select("list_id", "word", F.lit(0).alias("hops")))
    for hops in range(1, max_hops + 1):
        frontier_edges = skew_join(
            edges, visited.filter(visited.hops == hops - 1), "word"
        )
        visited = materialize(
            visited.union(frontier_edges.select("list_id", "partner", F.lit(hops)))
            .groupBy("list_id", "word")
            .agg(F.min("hops").alias("hops"))
        )
    return visited
