"""Spark session defaults and tuning settings for partitioning large workloads."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark setting that affects physical execution but never the results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum on-disk size, in bytes, of a broadcast lookup table.
BROADCAST_BYTES = Setting("spark.wordmill.broadcastBytes", 32 << 20)
# Join keys with more rows than this are treated as skewed; their rows are joined without a shuffle.
MAX_ROWS_PER_KEY = Setting("spark.wordmill.rowsPerKey", 250_000)
# Target input size, in on-disk bytes, for each aggregation or sort task.
TASK_BYTES = Setting("spark.wordmill.taskBytes", 2 << 20)
# Operations that depend on line order split each file into blocks of this many line numbers.
BLOCK_LINES = Setting("spark.wordmill.blockLines", 16_384)
# Text files above this size are read in parallel splits of this size.
WHOLE_FILE_BYTES = Setting("spark.wordmill.wholeFileBytes", 8 << 20)
# Stored tables above this size are clustered by key so that updates avoid a full scan.
CLUSTER_BYTES = Setting("spark.wordmill.clusterBytes", 1 << 30)
# Approximate maximum number of vectors from each side that a similarity task compares.
TILE_VECTORS = Setting("spark.wordmill.tileVectors", 1_024)
# Vectors with more entries than this are compared with a join instead of within a single task.
VECTOR_ENTRIES = Setting("spark.wordmill.vectorEntries", 100_000)
# Approximate maximum number of entries per sparse matrix tile; longer rows are split.
TILE_ENTRIES = Setting("spark.wordmill.tileEntries", 2_000_000)
# Target entry count per band of tiles. Each task multiplies a band by one copy of the vectors.
BAND_ENTRIES = Setting("spark.wordmill.bandEntries", 16_000_000)

# Aggregation and deduplication state outgrows the heap, so streaming jobs keep it on disk.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tokenising is slow per byte, so the file open cost in bytes is far below Spark's default.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches repeat the same plans; these two settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    **ROCKSDB_STATE_CONF,
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName("wordmill").config(
        map={**DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_cpu_bound_partitions(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound stages.

    Adaptive query execution coalesces partitions by size, which would leave most cores idle.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_min_split_bytes(spark: SparkSession) -> int:
    """Return the size below which Spark does not split a file across tasks."""
    return spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()


def configure_batched_listing(spark: SparkSession) -> None:
    """Cap file listing parallelism so each task lists many paths, unless already configured.

    By default Spark starts one task per path, which for small files costs more than reading them.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, get_cpu_bound_partitions(spark))
