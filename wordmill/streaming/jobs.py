"""Write streaming micro-batches to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wordmill.session import ROCKSDB_STATE_CONF
from wordmill.storage.scratch import materialize
from wordmill.storage.store import Store


@dataclass
class StreamJob:
    """A group of streaming queries that write to the output directory ``out``.

    With a trigger ``interval`` such as ``"1 minute"``, the queries run until stopped. Without one,
    they process all available data and terminate. Restarting with the same directory resumes from
    its checkpoints. State is kept in RocksDB unless the session configures another provider.
    """

    spark: SparkSession
    out: str
    interval: str | None = None
    queries: list[StreamingQuery] = field(default_factory=list, init=False)
    _create_tables: Callable[[Store], object] | None = field(default=None, init=False)
    _repeated: Callable[[], object] | None = field(default=None, init=False)

    def require(self, *settings: object) -> None:
        """Record ``settings`` on the first run and raise if they differ on a restart."""
        store = Store(self.spark, self.out)
        is_first_run = "settings" not in store.notes
        store.require_settings(settings)
        if is_first_run:
            with store.transaction():
                pass

    def repeat(self, callback: Callable[[], object]) -> None:
        """Run ``callback`` now, then at every trigger interval once ``maintain`` is called."""
        callback()
        self._repeated = callback

    def maintain(
        self, updates: DataFrame, apply_batch: Callable[[Store, DataFrame], object]
    ) -> StreamJob:
        """Call ``apply_batch`` on each micro-batch of new or updated rows in a store transaction.

        The batch id is committed with the writes, so a batch that Spark replays after a crash is
        detected and skipped.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            store = Store(self.spark, self.out)
            if batch_id <= store.notes.get("batch_id", -1):
                # Already committed, but Spark must still evaluate it to update the streaming state.
                batch.write.format("noop").mode("append").save()
                return
            with store.transaction(batch_id=batch_id):
                apply_batch(store, materialize(batch, self.spark))

        self._create_tables = lambda store: apply_batch(
            store, materialize(self.spark.createDataFrame([], updates.schema))
        )
        self._start(
            updates.writeStream.outputMode("update").foreachBatch(process_batch),
            "tables",
        )
        if self.interval and self._repeated:
            ticks = self.spark.readStream.format("rate-micro-batch").load(
                rowsPerBatch=1
            )
            self._start(
                ticks.writeStream.foreachBatch(lambda *_: self._repeated()), "clock"
            )
        return self

    def quarantine(self, rejected: DataFrame) -> StreamJob:
        """Append a stream of rejected rows to ``<out>/quarantine``."""
        writer = rejected.writeStream.format("parquet").option(
            "path", f"{self.out}/quarantine"
        )
        self._start(writer, "quarantine")
        return self

    def _start(self, writer: DataStreamWriter, name: str) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.out}/checkpoints/{name}")
        # A query copies the session config when it starts, so the config can be restored afterwards.
        unset_keys = [
            key for key in ROCKSDB_STATE_CONF if self.spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            self.spark.conf.set(key, ROCKSDB_STATE_CONF[key])
        try:
            self.queries.append(writer.trigger(**trigger).start())
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)

    def wait(self) -> Store:
        """Wait for all queries to terminate, propagate any failure, and return the store.

        If no input has arrived yet, the tables are created empty.
        """
        try:
            while not all(
                [query.awaitTermination(timeout=1) for query in self.queries]
            ):
                continue
        finally:
            self.stop()
        store = Store(self.spark, self.out)
        if self._create_tables and "batch_id" not in store.notes:
            with store.transaction(batch_id=-1):
                self._create_tables(store)
        return store

    def stop(self) -> None:
        """Stop all queries immediately. An in-progress micro-batch is reprocessed on restart."""
        for query in self.queries:
            query.stop()
