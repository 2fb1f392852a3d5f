"""Corpus and document reports as a resumable pipeline of checkpointed stages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from wordmill.operators.counts import count_words, merge_counts
from wordmill.plans.reports import ReportOptions, union_rankings
from wordmill.storage.store import Store
from wordmill.tokenizer import Tokenizer

log = logging.getLogger(__name__)


def run_stages(
    lines: DataFrame,
    out: str,
    tokenizer: Tokenizer = Tokenizer(),
    options: ReportOptions = ReportOptions(),
    stop_after: str | None = None,
) -> Store:
    """Run the stages not yet checkpointed in ``out``, up to and including ``stop_after``.

    A stage is complete only once it is committed. Use each folder for a single input and
    configuration; resuming with different settings raises an error.
    """
    store = Store(lines.sparkSession, out)
    stages = {
        "document_counts": lambda: count_words(lines, tokenizer, "file_name"),
        "corpus_counts": lambda: merge_counts(store.read("document_counts")),
        "corpus_ranking": lambda: options.rank(store.read("corpus_counts")),
        "document_rankings": lambda: options.rank(
            store.read("document_counts"), "file_name"
        ),
    }
    if stop_after is not None and stop_after not in stages:
        raise ValueError(
            f"unknown stage {stop_after!r}; the stages are {', '.join(stages)}"
        )
    store.require_settings((tokenizer, options))

    for name, compute in stages.items():
        if name in store:
            log.info("reusing the finished stage %s", name)
        else:
            with store.transaction():
                store.overwrite(name, compute())
        if name == stop_after:
            break
    return store


def run_resumable_report(
    lines: DataFrame,
    out: str,
    tokenizer: Tokenizer = Tokenizer(),
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Run all remaining stages and return ``(scope, file_name, rank, word, cnt)``."""
    store = run_stages(lines, out, tokenizer, options)
    return union_rankings(store.read("corpus_ranking"), store.read("document_rankings"))
