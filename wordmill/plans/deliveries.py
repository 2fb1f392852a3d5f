"""Jobs for raw corpus files that are compressed, archived or selected by glob patterns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators.counts import count_words, token_total
from wordmill.operators.joins import skew_join
from wordmill.plans.reports import CountResult, ReportOptions, finish_job
from wordmill.sinks.reports import write_reports_by
from wordmill.sinks.tables import write_table
from wordmill.sources.listing import (
    InputPath,
    resolve_existing_path,
    list_files,
    list_inputs,
)
from wordmill.sources.text_files import explode_lines, read_chunks
from wordmill.storage.scratch import materialize, scratch_scope
from wordmill.tokenizer import Tokenizer


def count_compressed_folder(
    spark: SparkSession, folder: str, out: str, tokenizer: Tokenizer = Tokenizer()
) -> CountResult:
    """Count words in plain, gzip, bzip2 and zip files and write ``<out>/document_counts``.

    The result, also written to ``<out>/documents``, has a row per document, including empty ones:
    ``(file_name, packing, n_lines, n_words, n_distinct, top_word)``. A corrupt file fails the run.
    Text is decompressed once into a scratch table so that large archives are counted in parallel.
    """
    doc_keys = ["file_name", "packing"]
    with scratch_scope(spark):
        chunks = materialize(read_chunks(list_files(spark, folder), unpack=True))
        counts = count_words(explode_lines(chunks, *doc_keys), tokenizer, *doc_keys)
        counts = write_table(counts, f"{out}/document_counts")
        word_stats = counts.groupBy(*doc_keys).agg(
            F.sum("cnt").alias("n_words"),
            F.count("*").alias("n_distinct"),
            F.min(F.struct(-F.col("cnt"), "word"))["word"].alias("top_word"),
        )
        line_counts = chunks.groupBy(*doc_keys).agg(F.sum("n_lines").alias("n_lines"))
        documents = write_table(
            line_counts.join(word_stats, doc_keys, "left").fillna(0), f"{out}/documents"
        )
    return finish_job(documents, token_total(counts), out)


def write_pattern_reports(
    spark: SparkSession,
    folder: str,
    inputs: Mapping[str, Sequence[str]],
    out: str,
    tokenizer: Tokenizer = Tokenizer(),
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Write ``<out>/reports/<name>.txt`` for each named list of glob patterns under ``folder``.

    A file counts once per input even if several patterns match it, and is read only once even if
    several inputs include it. Patterns that match no file are written to ``<out>/pattern_errors``.
    Returns ``(input_name, rank, word, cnt, n_files, n_words)``.
    """
    root = resolve_existing_path(spark, folder)
    named_patterns = [
        (name, pattern) for name, patterns in inputs.items() for pattern in patterns
    ]
    patterns = spark.createDataFrame(
        [(input_no, *pair) for input_no, pair in enumerate(named_patterns)],
        "input_no int, input_name string, pattern string",
    )
    matches = list_inputs(
        spark, [InputPath(root, pattern) for _, pattern in named_patterns]
    )
    unmatched = patterns.join(
        matches.select("input_no").distinct(), "input_no", "left_anti"
    )
    write_table(unmatched.drop("input_no"), f"{out}/pattern_errors")

    name = F.lit([name for name, _ in named_patterns]).cast("array<string>")[
        F.col("input_no")
    ]
    files = materialize(
        matches.groupBy("path", "file_path", "n_bytes").agg(
            F.collect_set(name).alias("takers")
        )
    )
    file_inputs = files.select("file_path", F.explode("takers").alias("input_name"))
    lines = explode_lines(
        skew_join(read_chunks(files), file_inputs, "file_path"), "input_name"
    )
    counts = materialize(count_words(lines, tokenizer, "input_name"))
    rankings = options.report(counts, "input_name")
    write_reports_by(rankings, "input_name", f"{out}/reports", options.compression)

    n_files = file_inputs.groupBy("input_name").agg(F.count("*").alias("n_files"))
    n_words = counts.groupBy("input_name").agg(F.sum("cnt").alias("n_words"))
    return rankings.drop("report_line").join(
        n_files.join(n_words, "input_name"), "input_name"
    )
