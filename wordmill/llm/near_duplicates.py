"""Near-duplicate detection using SimHash."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.batches import add_computed_columns, sanitize_text
from wordmill.llm.graphs import connected_components
from wordmill.llm.hamming import FINGERPRINT_BITS, to_bit_matrix, find_spanning_edges
from wordmill.operators.joins import skew_join
from wordmill.storage.scratch import materialize, scratch_scope

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# Texts are hashed in chunks that end on a word boundary and contain fewer than 2^16 words.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lower-cased, words are split on ASCII whitespace, and a shingle's words are
    joined with spaces. A text with fewer than ``shingle_words`` words is a single shingle, and a
    text without words has fingerprint 0.
    """
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingle_batches(text.lower(), shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        bit_counts += to_bit_matrix(hashes).sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little"), "little"
    )


def _iter_shingle_batches(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    words: list[bytes] = []
    has_full_shingle = False
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words = words[max(0, len(words) - size + 1) :] + chunk[0].split()
        has_full_shingle |= len(words) >= size
        yield map(b" ".join, zip(*(words[shift:] for shift in range(size))))
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def add_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``fingerprint`` column with each text's ``simhash`` as a signed long."""

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        fingerprints = [
            simhash(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
        ]
        return [np.array(fingerprints, np.uint64).view(np.int64)]

    return add_computed_columns(
        documents, sanitize_text(), compute_fingerprints, "fingerprint long"
    )


def find_duplicate_clusters(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, fingerprint, component_id, leads)`` per row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in the connected component, or null if all its ids are null. ``leads`` marks the
    representative rows: those with that id and, among them, the smallest fingerprint. Null and
    blank texts have fingerprint 0 and are clustered like any other. Texts are read once and never
    shuffled, and fingerprints are deduplicated before the search.
    """
    with scratch_scope(documents.sparkSession) as keep_result:
        fingerprinted = add_fingerprints(
            documents.select("doc_id", "text"), shingle_words
        )
        fingerprinted = materialize(fingerprinted.drop("text"))
        aggregations = [F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows")]
        unique_fingerprints = materialize(
            fingerprinted.groupBy("fingerprint").agg(*aggregations)
        )
        components = connected_components(
            find_spanning_edges(unique_fingerprints, max_distance)
        )

        # Most fingerprints form single-row clusters, which need no representative lookup.
        labelled = unique_fingerprints.join(
            components.toDF("fingerprint", "label"), "fingerprint", "left"
        )
        duplicates = labelled.filter("n_rows > 1 OR label IS NOT NULL")
        duplicates = materialize(
            duplicates.withColumn("label", F.coalesce("label", "fingerprint"))
        )
        sort_key = F.struct(
            F.isnull("doc_id").alias("unnamed"), "doc_id", "fingerprint"
        )
        representatives = materialize(
            duplicates.groupBy("label").agg(F.min(sort_key).alias("leader"))
        )
        lookup = materialize(
            skew_join(duplicates, representatives, "label").select(
                "fingerprint", "leader"
            )
        )

        representative = F.coalesce("leader", sort_key)
        cluster_cols = [
            representative["doc_id"].alias("component_id"),
            (representative == sort_key).alias("leads"),
        ]
        return keep_result(
            skew_join(fingerprinted, lookup, "fingerprint", "left").select(
                *fingerprinted.columns, *cluster_cols
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from ``find_duplicate_clusters``.

    Rows that share an id, including a null id, are distinguished by fingerprint.
    """
    # Wrap the id in a struct to make the join key null-safe.
    key = F.struct("doc_id").alias("key")
    clusters = find_duplicate_clusters(documents, shingle_words, max_distance)
    counts_by_id = clusters.groupBy(key).agg(
        F.count("*").alias("n"), F.count_if("leads").alias("n_leads")
    )
    duplicate_ids = materialize(counts_by_id.filter("n > 1 OR n_leads = 0"))
    rows = documents.select(key, F.struct("*").alias("row"))
    deduplicated = skew_join(
        rows, duplicate_ids.select("key"), "key", "left_anti"
    ).select("row")

    ambiguous_ids = duplicate_ids.filter("n_leads > 0").select("key")
    if not ambiguous_ids.isEmpty():
        representatives = (
            clusters.filter("leads")
            .select(key, "fingerprint")
            .distinct()
            .join(ambiguous_ids, "key")
        )
        candidates = skew_join(rows, ambiguous_ids, "key", "left_semi").withColumn(
            "text", F.col("row.text")
        )
        candidates = add_fingerprints(candidates, shingle_words)
        matched = skew_join(
            candidates,
            materialize(representatives),
            ["key", "fingerprint"],
            "left_semi",
        )
        deduplicated = deduplicated.union(
            matched.dropDuplicates(["fingerprint"]).select("row")
        )
    return deduplicated.select("row.*")
