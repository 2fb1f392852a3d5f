"""Fuzzy licence notice detection using n-gram matching and diagonal voting.

Each word n-gram of a document is joined to its occurrences in the templates. Hits from the same
notice share a diagonal (document position minus template position), and insertions or deletions
shift later hits to a neighbouring diagonal. When a band of diagonals has enough votes, the
candidate span is verified by word-level alignment with the template. Each run of hits includes the
context words needed for alignment, so the full texts are never shuffled.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.storage.shipping import ship_package

NGRAM_SIZE = 3
# Limit the total template size because the templates are broadcast.
MAX_TEMPLATE_WORDS = 1_000_000
# Matches runs of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_SPANS_DDL = (
    "array<struct<label string, first_word long, last_word long, similarity double>>"
)


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence notice to match, allowing edits to at most ``max_edit_percent`` of its words."""

    label: str
    text: str
    max_edit_percent: int = 0

    def words(self) -> list[str]:
        return re.findall(WORD_PATTERN, self.text.encode().lower().decode())

    def max_edits(self) -> int:
        return len(self.words()) * self.max_edit_percent // 100


# Names of common licences, which must match exactly, and their standard notices.
LICENSE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        max_edit_percent=20,
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
        max_edit_percent=20,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        max_edit_percent=20,
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        max_edit_percent=20,
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        max_edit_percent=20,
    ),
)


def _document_key() -> Column:
    """Build a null-safe struct join key that distinguishes different texts with the same id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def _explode_ngrams(df: DataFrame, position_col: str) -> DataFrame:
    """Explode ``words`` into one row per n-gram, adding ``position_col`` and the hash ``gram``."""
    words = F.col("words")
    starts = F.when(
        F.size(words) >= NGRAM_SIZE, F.sequence(F.lit(0), F.size(words) - NGRAM_SIZE)
    )
    ngram_hash = F.xxhash64(
        *(words[F.col(position_col) + shift] for shift in range(NGRAM_SIZE))
    )
    return df.withColumn(position_col, F.explode(starts)).withColumn("gram", ngram_hash)


def _adjacent_words(position_col: str) -> tuple[Column, Column]:
    """Return the words before and after the n-gram at ``position_col``, or null if out of range."""
    return F.get("words", F.col(position_col) - 1), F.get(
        "words", F.col(position_col) + NGRAM_SIZE
    )


def _build_template_ngrams(
    documents: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    words = [template.words() for template in templates]
    if sum(map(len, words)) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"the templates may hold at most {MAX_TEMPLATE_WORDS} words")
    for template in templates:
        if len(template.words()) < NGRAM_SIZE * (template.max_edits() + 1):
            raise ValueError(
                f"too short to keep {NGRAM_SIZE} words in a row: {template}"
            )
    table = pa.table(
        {
            "template": pa.array(range(len(templates)), pa.int32()),
            "words": pa.array(words, pa.list_(pa.string())),
            "edits": pa.array(
                [template.max_edits() for template in templates], pa.int32()
            ),
        }
    )
    ngrams_df = _explode_ngrams(documents.sparkSession.createDataFrame(table), "place")
    before, after = _adjacent_words("place")
    n_grams = F.size("words") - NGRAM_SIZE + 1
    return ngrams_df.withColumns(
        {"n_grams": n_grams, "before": before, "after": after}
    ).drop("words")


def _context_bounds(diagonal: Column) -> tuple[Column, Column]:
    """Return the start and exclusive end positions of a hit's context words.

    A span lies within ``edits`` words of the template position implied by its hits. Only the first
    and last hit of a run extend that far, which avoids copying a long notice once per word.
    """
    before, after = _adjacent_words("at")
    pos, max_edits = F.col("at"), F.col("edits")
    end = diagonal + F.col("n_grams") + NGRAM_SIZE - 1
    start = F.when((max_edits == 0) | (before == F.col("before")), pos).otherwise(
        diagonal - max_edits
    )
    stop = F.when(
        (max_edits == 0) | (after == F.col("after")), pos + NGRAM_SIZE
    ).otherwise(end + max_edits)
    return F.greatest(start, F.lit(0)), stop


def _candidates(
    documents: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return ``(document, template, diagonal, hits)`` for diagonal bands with enough votes."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
    tokenized = documents.select(_document_key(), words.alias("words"))
    hits = _explode_ngrams(tokenized, "at").join(
        F.broadcast(_build_template_ngrams(documents, templates)), "gram"
    )
    diagonal = F.col("at") - F.col("place")
    start, stop = _context_bounds(diagonal)
    context = F.slice("words", start + 1, stop - start)
    diagonals = (
        hits.withColumn(
            "hit", F.struct(start.alias("first"), context.alias("words"), "place")
        )
        .groupBy("document", "template", "edits", "n_grams", diagonal.alias("diagonal"))
        .agg(F.collect_set("hit").alias("hits"))
        .withColumn("votes", F.size("hits"))
    )
    # The band extends one diagonal to either side for each edit the template allows.
    window = Window.partitionBy("document", "template")
    band = window.orderBy(F.col("diagonal") / (F.col("edits") + 0.5)).rangeBetween(
        -1, 1
    )
    rank_key = F.struct("votes", "diagonal")
    is_peak = (F.col("votes") == F.col("n_grams")) | (
        rank_key == F.max(rank_key).over(band)
    )
    # Each edit affects at most NGRAM_SIZE template n-grams, so no true match has fewer votes.
    has_enough_votes = F.sum("votes").over(band) >= F.col(
        "n_grams"
    ) - NGRAM_SIZE * F.col("edits")
    band_hits = F.flatten(F.collect_list("hits").over(band))
    return diagonals.withColumns(
        {"chosen": is_peak & has_enough_votes, "hits": band_hits}
    ).filter("chosen")


def align_template(
    template: Sequence[str], words: Sequence[str | None]
) -> tuple[int, int, int]:
    """Return ``(edit distance, start, stop)`` for the span of ``words`` closest to the template."""
    tokens = np.array(words, object)
    # Encode each cell as edits * edit_cost + span start, so a single minimum selects both.
    edit_cost = len(words) + 1
    row = np.arange(edit_cost)
    insertion_costs = edit_cost * row
    for word in template:
        best = row + edit_cost
        best[1:] = np.minimum(best[1:], row[:-1] + edit_cost * (tokens != word))
        row = np.minimum.accumulate(best - insertion_costs) + insertion_costs
    stop = int(np.argmin(row // edit_cost))
    return *divmod(int(row[stop]), edit_cost), stop


def _verify_candidate(
    template: list[str], max_edits: int, diagonal: int, hits: list[dict]
) -> list[tuple]:
    word_by_pos = {
        pos: word for hit in hits for pos, word in enumerate(hit["words"], hit["first"])
    }
    if all(word_by_pos.get(pos) == word for pos, word in enumerate(template, diagonal)):
        return [(diagonal, diagonal + len(template) - 1, 1.0)]
    offset = min(word_by_pos)
    edits, start, stop = align_template(
        template, [word_by_pos.get(pos) for pos in range(offset, max(word_by_pos) + 1)]
    )
    span = (offset + start, offset + stop - 1, 1 - edits / len(template))
    return [span] if edits <= max_edits else []


def _find_spans(
    documents: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    ship_package(documents.sparkSession)
    specs = [(template.words(), template.max_edits()) for template in templates]
    labels = [template.label for template in templates]

    @F.udf(_SPANS_DDL, useArrow=True)
    def verify(template_idx, diagonal, hits):
        return [
            (labels[template_idx], *span)
            for span in _verify_candidate(*specs[template_idx], diagonal, hits)
        ]

    spans = F.inline(verify("template", "diagonal", "hits"))
    return _candidates(documents, templates).select("document", "template", spans)


def scan_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES
) -> DataFrame:
    """Detect licence notices and return ``(doc_id, n_words, spans, labels, score)`` for every row.

    ASCII letters are lower-cased, and words are split on non-alphanumeric ASCII characters.
    ``spans`` lists every verified notice in text order, with its zero-based ``first_word`` and
    ``last_word``, ``template`` index, ``label`` and ``similarity`` (1 minus the fraction of edited
    words). ``labels`` holds the sorted distinct labels, and ``score`` is the highest similarity.
    Texts without notices, including null and empty texts, get empty lists and a score of 0.
    """
    span = F.struct("first_word", "last_word", "template", "label", "similarity")
    matches = (
        _find_spans(documents, templates)
        .groupBy("document")
        .agg(F.collect_set(span).alias("spans"))
    )
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    spans = F.sort_array(F.coalesce("spans", F.array()))
    return (
        documents.select(_document_key(), n_words.alias("n_words"))
        .join(matches, "document", "left")
        .select("document.doc_id", "n_words", spans.alias("spans"))
        .withColumn("labels", F.sort_array(F.array_distinct("spans.label")))
        .withColumn("score", F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)))
    )
