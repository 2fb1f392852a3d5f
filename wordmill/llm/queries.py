"""Queries that run each operator on a full corpus, as ``(spark, corpus_dir) -> DataFrame``.

Where present, ``<NAME>_SQL`` is the DuckDB equivalent for the columns that SQL can compute.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm import corpus, licenses, sharding
from wordmill.llm.corpus import read_corpus, read_table
from wordmill.llm.decontamination import find_leaks
from wordmill.llm.encoding import BroadcastTokenizer, tokenizer_path
from wordmill.llm.near_duplicates import find_duplicate_clusters
from wordmill.llm.quality_classifier import grade_documents
from wordmill.llm.quality_rules import apply_quality_rules
from wordmill.llm.token_counts import count_tokens
from wordmill.llm.token_store import write_token_store
from wordmill.llm.url_filter import ALLOW, BLOCK, build_rule_index, classify_urls
from wordmill.storage.scratch import materialize, scratch_path

SHARDS = 40
# License phrases whose match positions are reported separately from the other templates.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
URL_RULES = (
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
)


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    clusters = find_duplicate_clusters(read_corpus(spark, corpus_dir))
    return clusters.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def balanced_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to 40 shards of near-equal byte size, co-locating exact duplicates.

    ``grown_shard`` is null because adding a shard requires a full reshard.
    """
    doc_stats = materialize(
        sharding.compute_document_stats(read_corpus(spark, corpus_dir))
    )
    edges = sharding.build_edges_by_key(doc_stats, "digest")
    return sharding.assign_shards(doc_stats.drop("digest"), edges, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's licenses and the count and start positions of base phrase matches."""
    phrases = [" ".join(template.words()) for template in licenses.LICENSE_TEMPLATES]
    base_template_ids = [phrases.index(phrase) for phrase in BASE_PHRASES]
    base_spans = F.filter(
        "spans", lambda span: span["template"].isin(base_template_ids)
    )
    return licenses.scan_licenses(read_corpus(spark, corpus_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["first_word"]).alias("first_word"),
        F.array_max(base_spans["first_word"]).alias("last_word"),
        F.concat_ws(",", F.sort_array(F.array_distinct(base_spans["label"]))).alias(
            "base_labels"
        ),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )


LICENSE_SCAN_SQL = r"""
WITH worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
onward AS (
  SELECT doc_id, place, string_agg(word || ' ', '') OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS ahead
  FROM numbered),
places AS (
  SELECT doc_id, place, label FROM onward JOIN (
    VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'),
           ('cc by nc ', 'cc-by-nc')) phrases(phrase, label) ON starts_with(ahead, phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the plan for packing documents, or chunks of long ones, into 4,096-token sequences."""
    return corpus.build_packing_plan(read_corpus(spark, corpus_dir))


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removal statistics, and whether it is kept."""
    return apply_quality_rules(read_corpus(spark, corpus_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "failed_rules",
        "lost_share",
    )


QUALITY_VERDICTS_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
split AS (
  SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
         [line FOR line IN string_split(text, chr(10))
          IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM texts),
numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
  SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
  FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
twice AS (
  SELECT doc_id, place FROM windows WHERE triple IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
repeats AS (
  SELECT doc_id, count(DISTINCT covered) AS n
  FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM twice) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(n, 0) > 50 * len(words) AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items, and max similarity."""
    with_leaks = find_leaks(
        read_corpus(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )
    return with_leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        F.concat_ws(",", F.col("leaks.item_id").cast("array<string>")).alias("items"),
    )


def quality_grades(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being good, and whether it is kept."""
    model = corpus.fit_quality_model(spark, corpus_dir)
    graded = grade_documents(read_corpus(spark, corpus_dir), model, corpus.GOOD)
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def document_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    tokenizer = BroadcastTokenizer.load(spark, tokenizer_path("piece_bpe_32k.model"))
    over_limit = F.col("n_tokens") > corpus.SEQUENCE_TOKENS
    with_counts = count_tokens(read_corpus(spark, corpus_dir), tokenizer)
    return with_counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    rule_index = build_rule_index(
        spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    )
    classified = classify_urls(read_table(spark, corpus_dir, "pages"), rule_index)
    return classified.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = """
WITH parsed AS (
  SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages),
rules(domain, prefix, verdict) AS (
  VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
         ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow'))
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""


def stored_token_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write a new token store and read back each document's offset, length and checksum."""
    tokenizer = BroadcastTokenizer.load(spark, tokenizer_path("byte_bpe_50k.json"))
    documents = read_table(spark, corpus_dir, "documents")
    store = write_token_store(
        documents, scratch_path(spark, "tokens"), tokenizer, end_id=0
    )
    return store.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")
