"""Streaming jobs that ingest new files from a directory or apply a file change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.operators.counts import count_words
from wordmill.plans.incremental import apply_changes, open_count_store
from wordmill.plans.reports import CORPUS_REPORT_FILE, ReportOptions
from wordmill.sinks.reports import write_report
from wordmill.sources.listing import list_files
from wordmill.sources.streams import create_file_stream_reader
from wordmill.sources.text_files import explode_lines, read_chunks
from wordmill.storage.files import SharedPath, escape_glob, unique_name
from wordmill.storage.scratch import materialize, scratch_scope
from wordmill.storage.store import Store
from wordmill.streaming.jobs import StreamJob
from wordmill.tokenizer import Tokenizer

ARRIVALS_SCHEMA = "path string, file_path string, n_bytes long"
# Approximate input bytes covered by one manifest file. A micro-batch reads one manifest per core.
LISTED_BYTES = 256 << 20


def stream_documents(job: StreamJob, input_dir: str, unpack: bool = False) -> DataFrame:
    """Stream ``(file_name, text)`` rows, reading each non-empty file under ``input_dir`` once.

    On each trigger, the job lists the directory on the executors and appends new files to the
    manifest table ``<out>/arrivals``. The stream reads that table, so no single process holds all
    the paths.
    """
    spark = job.spark
    manifest_dir = f"{job.out}/arrivals"
    SharedPath(spark, manifest_dir).make_folder()
    read_options = {
        "schema": ARRIVALS_SCHEMA,
        "format": "parquet",
        "recursiveFileLookup": True,
    }

    def register_new_files() -> None:
        with scratch_scope(spark):
            known_paths = spark.read.load(
                escape_glob(manifest_dir), **read_options
            ).select("path")
            current_files = list_files(spark, input_dir).filter("n_bytes > 0")
            new_files = materialize(
                current_files.join(known_paths, "path", "left_anti")
            )
            if total_bytes := new_files.agg(F.sum("n_bytes")).first()[0]:
                manifests = new_files.repartition(
                    total_bytes // LISTED_BYTES + 1, "path"
                )
                manifests.write.parquet(f"{manifest_dir}/{unique_name('listed')}")

    job.repeat(register_new_files)
    reader = create_file_stream_reader(
        spark, maxFilesPerTrigger=spark.sparkContext.defaultParallelism
    )
    return explode_lines(
        read_chunks(reader.load(escape_glob(manifest_dir), **read_options), unpack),
        "file_name",
    )


def maintain_corpus_report(
    job: StreamJob,
    lines: DataFrame,
    tokenizer: Tokenizer,
    options: ReportOptions = ReportOptions(),
) -> StreamJob:
    """Maintain the ``ranking`` table and the report file over a stream of ``lines``.

    Counts never decrease, so only the previous top words and the updated words need to be ranked.
    """
    job.require("corpus report", tokenizer, options)

    def publish_report(store: Store, updates: DataFrame) -> None:
        counts = updates
        if "ranking" in store:
            combined = updates.unionByName(store.read("ranking").select("word", "cnt"))
            counts = combined.groupBy("word").agg(F.max("cnt").alias("cnt"))
        ranking = store.overwrite("ranking", options.report(counts))
        write_report(
            ranking,
            f"{job.out}/{CORPUS_REPORT_FILE}",
            options.compression,
            replace=True,
        )

    return job.maintain(count_words(lines, tokenizer), publish_report)


def keep_corpus_counts(
    job: StreamJob, changes: DataFrame, corpus: DataFrame, tokenizer: Tokenizer
) -> StreamJob:
    """Apply file ``changes`` to a count store, initializing it from ``corpus`` on the first run."""
    open_count_store(corpus, job.out, tokenizer)
    return job.maintain(
        changes, lambda store, batch: apply_changes(store, batch, tokenizer)
    )
