"""Separate counting and ranking jobs, so stored counts can be ranked and merged later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators.counts import count_words, merge_counts, token_total
from wordmill.operators.joins import skew_join
from wordmill.plans.reports import (
    CORPUS_REPORT_FILE,
    CountResult,
    ReportOptions,
    finish_job,
    write_labelled_reports,
)
from wordmill.sinks.reports import write_report
from wordmill.sinks.tables import write_counts_tsv, write_table
from wordmill.sources.listing import list_files
from wordmill.sources.stored_counts import (
    ValidationResult,
    parse_count_files,
    check_count_lines,
    check_subtotals,
    read_counts_tsv,
)
from wordmill.sources.text_files import explode_numbered_lines, read_chunks
from wordmill.storage.scratch import materialize
from wordmill.storage.store import Store
from wordmill.tokenizer import Tokenizer

# Validator for each run type. Run IDs are scoped to their run type.
RUN_VALIDATORS = {"count_lines": check_count_lines, "subtotals": check_subtotals}


def store_corpus_counts(
    lines: DataFrame, out: str, tokenizer: Tokenizer
) -> CountResult:
    """Count words across the corpus and write ``word<tab>count`` lines to the folder ``out``."""
    write_counts_tsv(count_words(lines, tokenizer), out)
    counts = read_counts_tsv(lines.sparkSession, out)
    return finish_job(counts, token_total(counts), out)


def store_document_counts(
    lines: DataFrame, out: str, tokenizer: Tokenizer
) -> CountResult:
    """Count words per document and write the counts to the typed table ``out``."""
    counts = write_table(count_words(lines, tokenizer, "file_name"), out)
    return finish_job(counts, token_total(counts), out)


def rank_count_lines(
    count_lines: DataFrame, out: str, options: ReportOptions = ReportOptions()
) -> DataFrame:
    """Aggregate count lines into one corpus report. Invalid lines go to ``<out>/rejected``."""
    return _rank_validated_lines(check_count_lines(count_lines), out, options)


def rank_count_folder(
    spark: SparkSession, folder: str, out: str, options: ReportOptions = ReportOptions()
) -> DataFrame:
    """Validate, sum and rank all ``word<tab>count`` files under ``folder`` into one corpus report.

    Invalid lines go to ``<out>/rejected`` with their file and line number.
    """
    chunks = materialize(read_chunks(list_files(spark, folder)))
    return _rank_validated_lines(
        parse_count_files(explode_numbered_lines(chunks)), out, options
    )


def _rank_validated_lines(
    lines: ValidationResult, out: str, options: ReportOptions
) -> DataFrame:
    write_table(lines.rejected, f"{out}/rejected")
    ranking = materialize(options.report(merge_counts(lines.accepted)))
    write_report(ranking, f"{out}/{CORPUS_REPORT_FILE}", options.compression)
    return ranking


def rank_subtotals(
    subtotals: DataFrame, out: str, options: ReportOptions = ReportOptions()
) -> DataFrame:
    """Aggregate subtotals into one report per document. Invalid rows go to ``<out>/rejected``."""
    counts, rejected = check_subtotals(subtotals)
    write_table(rejected, f"{out}/rejected")
    rankings = options.report(merge_counts(counts, "file_name"), "file_name")
    stored_rankings = write_table(rankings, f"{out}/document_rankings")
    return write_labelled_reports(stored_rankings, out, options.compression).select(
        "file_name", "rank", "label", "word", "cnt", "report_line", "written"
    )


def merge_runs(store: Store, run_type: str, df: DataFrame) -> DataFrame:
    """Merge complete runs into the master table ``words`` and return ``(word, cnt, n_runs)``.

    ``run_type`` is ``count_lines`` or ``subtotals``. The merge is idempotent: run IDs are recorded
    in ``<run_type>_runs`` in the same commit as the counts, so a resubmitted run is skipped rather
    than double-counted. Invalid rows go to ``<run_type>_rejected``.
    """
    runs_table = f"{run_type}_runs"
    with store.transaction():
        if runs_table in store:
            df = skew_join(
                df, store.read(runs_table), "run_id", "left_anti", reread=True
            )
        accepted, rejected = RUN_VALIDATORS[run_type](df)
        increments = accepted.groupBy("word").agg(
            F.sum("cnt").alias("cnt"), F.count_distinct("run_id").alias("n_runs")
        )
        store.add_up("words", increments, ["word"])
        store.append(f"{run_type}_rejected", rejected)
        store.append(runs_table, df.select("run_id").distinct())
    return store.read("words")
