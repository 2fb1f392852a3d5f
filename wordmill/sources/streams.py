"""Shared configuration for streaming file sources."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from wordmill.session import configure_batched_listing

BATCH_BYTES_PER_CORE = 256 << 20


def create_file_stream_reader(spark: SparkSession, **rate_limits) -> DataStreamReader:
    """Create a reader that splits a backlog into micro-batches, so a failure replays at most one.

    ``rate_limits`` may set ``maxFilesPerTrigger`` or ``maxBytesPerTrigger``.
    """
    configure_batched_listing(spark)
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # A moved file keeps its modification time, and by default Spark ignores files over a week old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.options(**(rate_limits or {"maxBytesPerTrigger": batch_bytes}))
