"""A directory of Parquet tables with atomic multi-table commits.

An update writes new data directories and then one small commit file that references them. Data is
never modified in place, so an interrupted job leaves the previous version readable, and partial
writes are never read. Tables are merge-on-read: an update writes only the changed rows, and later
parts override earlier ones at read time.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordmill.operators.joins import skew_join
from wordmill.session import CLUSTER_BYTES
from wordmill.sinks.tables import write_table
from wordmill.storage.files import SharedPath, escape_glob, unique_name
from wordmill.storage.scratch import materialize, scratch_scope

# Compact a table's recent parts once it has more parts than this.
MAX_PARTS = 8
# Maximum number of key values to push down as a filter on the Parquet scan.
MAX_PUSHED_KEYS = 1_000


def cluster_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``key``, using the other columns to split up hot keys."""
    range_cols = [*key, *(column for column in df.columns if column not in key)]
    return df.repartitionByRange(*range_cols).sortWithinPartitions(*key)


@dataclass
class _Part:
    """The directories of a single write: its rows, and the keys it replaces in earlier parts."""

    rows: str
    keys: str | None = None


@dataclass
class _TableMetadata:
    """Table metadata recorded in a commit file."""

    schema_json: dict
    parts: list[_Part] = field(default_factory=list)
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.schema_json)


class Store:
    """The tables under ``folder`` as of the latest commit. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._load(self._latest_version())

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table's current rows, unaffected by later updates."""
        return self._combine(self._tables[name])

    def rows_for(self, name: str, keys: DataFrame) -> DataFrame:
        """Semi-join the table with the materialized DataFrame ``keys`` on all columns of ``keys``.

        For a large table, a small key set is pushed down so that the scan skips most row groups.
        """
        df, keys, leading_col = self.read(name), keys.distinct(), keys.columns[0]
        if sum(self._part_bytes(self._tables[name])) > CLUSTER_BYTES.of(self.spark):
            key_values = keys.select(leading_col).distinct().take(MAX_PUSHED_KEYS + 1)
            if len(key_values) <= MAX_PUSHED_KEYS:
                df = df.filter(
                    F.col(leading_col).isin([value for (value,) in key_values])
                )
        return skew_join(df, keys, keys.columns, "left_semi")

    def require_settings(self, settings: object) -> None:
        """Raise if the rules or options differ from those recorded for this store.

        If none are recorded yet, the next commit saves a digest of ``settings``.
        """
        digest = hashlib.sha256(repr(settings).encode()).hexdigest()
        if self.notes.setdefault("settings", digest) != digest:
            raise ValueError(f"{self.folder} was started with other rules or options")

    def folders_in_use(self) -> set[str]:
        """Return this version's data directories. Others can be deleted once readers finish."""
        parts = [part for table in self._tables.values() for part in table.parts]
        paths = {part.rows for part in parts} | {
            part.keys for part in parts if part.keys
        }
        return {f"{self.folder}/{path}" for path in paths}

    @contextmanager
    def transaction(self, **notes) -> Iterator[None]:
        """Commit the block's writes with ``notes`` as commit metadata, or roll back on failure."""
        try:
            with scratch_scope(self.spark):
                yield
            tables = {name: asdict(table) for name, table in self._tables.items()}
            temp_file = SharedPath(
                self.spark, f"{self.folder}/commits/{unique_name('_draft')}"
            )
            temp_file.write_text(
                json.dumps({"tables": tables, "notes": self.notes | notes})
            )
            temp_file.move_to(self._commit_file(self.version + 1))
        except BaseException:
            self._load(self.version)
            raise
        self.version += 1
        self.notes |= notes

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return a scan of the written rows."""
        self._tables.pop(name, None)
        return self.append(name, df)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return a scan of the written rows."""
        path, written_df = self._write(name, df)
        self._add_part(name, written_df.schema, _Part(path))
        return written_df

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert ``df``, replacing all existing rows that have the same non-null ``key``.

        Returns a scan of the written rows.
        """
        path, written_df = self._write(name, df, partition_by)
        self._add_part(
            name, written_df.schema, _Part(path, keys=path), key, partition_by
        )
        return written_df

    def replace(self, name: str, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Delete the rows that match ``keys`` and insert ``df``, which may have fewer rows.

        Returns a scan of the written rows.
        """
        path, written_df = self._write(name, df)
        keys_path, _ = self._write(name, keys.distinct())
        self._add_part(name, written_df.schema, _Part(path, keys_path), keys.columns)
        return written_df

    def add_up(self, name: str, increments_df: DataFrame, key: Sequence[str]) -> None:
        """Add ``increments_df`` (one row per key) to the stored totals, inserting new keys."""
        totals_df = increments_df
        if name in self:
            increments_df = materialize(increments_df)
            union_df = increments_df.unionByName(
                self.rows_for(name, increments_df.select(*key))
            )
            sums = [
                F.sum(column).alias(column)
                for column in union_df.columns
                if column not in key
            ]
            totals_df = union_df.groupBy(*key).agg(*sums)
        self.upsert(name, totals_df, key)

    def _write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> tuple[str, DataFrame]:
        path = f"{name}/{unique_name(f'v{self.version + 1}')}"
        write_table(df, f"{self.folder}/{path}", partition_by)
        return path, self._scan(path, df.schema)

    def _scan(self, path: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(
            escape_glob(f"{self.folder}/{path}")
        )
        return df.select(*schema.names)

    def _part_bytes(self, table: _TableMetadata) -> list[int]:
        return [
            SharedPath(self.spark, f"{self.folder}/{part.rows}").size()
            for part in table.parts
        ]

    def _add_part(
        self,
        name: str,
        schema: StructType,
        part: _Part,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        table = self._tables.setdefault(
            name, _TableMetadata(schema.jsonValue(), partition_by=partition_by)
        )
        if key and table.key and set(key) != set(table.key):
            raise ValueError(f"{name} is keyed by {', '.join(table.key)}")
        table.key = table.key or key
        table.parts.append(part)
        if len(table.parts) > MAX_PARTS:
            self._compact(name)

    def _replaced_keys(self, table: _TableMetadata, start: int) -> DataFrame | None:
        """Return each key replaced in ``parts[start:]`` and the last part index to replace it."""
        key_schema = StructType([table.schema[column] for column in table.key])
        key_dfs = [
            self._scan(part.keys, key_schema).withColumn("_part", F.lit(part_index))
            for part_index, part in enumerate(table.parts[start:], start)
            if part.keys
        ]
        if not key_dfs:
            return None
        latest_part = F.max("_part").alias("_replaced_by")
        return reduce(DataFrame.union, key_dfs).groupBy(*table.key).agg(latest_part)

    def _combine(self, table: _TableMetadata, start: int = 0) -> DataFrame:
        """Merge ``parts[start:]``, dropping rows that a later part replaces."""
        *older_dfs, latest_df = [
            self._scan(part.rows, table.schema) for part in table.parts[start:]
        ]
        replaced_keys_df = self._replaced_keys(table, start + 1)
        if replaced_keys_df is None:
            return reduce(DataFrame.union, older_dfs, latest_df)
        indexed_dfs = [
            df.withColumn("_part", F.lit(i)) for i, df in enumerate(older_dfs, start)
        ]
        joined_df = skew_join(
            reduce(DataFrame.union, indexed_dfs), replaced_keys_df, table.key, "left"
        )
        current_df = joined_df.filter("_replaced_by IS NULL OR _replaced_by <= _part")
        return current_df.select(*latest_df.columns).union(latest_df)

    def _compact(self, name: str) -> None:
        """Compact recent parts, skipping old parts that are larger than all later ones combined."""
        table = self._tables[name]
        sizes, start = self._part_bytes(table), 0
        while start < len(sizes) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        df = self._combine(table, start)
        df = cluster_by_key(df, table.key) if table.key else df.hint("rebalance")
        compacted_part = _Part(self._write(name, df, table.partition_by)[0])
        replaced_keys_df = self._replaced_keys(table, start)
        if start > 0 and replaced_keys_df is not None:
            compacted_part.keys, _ = self._write(
                name, replaced_keys_df.select(*table.key)
            )
        table.parts[start:] = [compacted_part]

    def _commit_file(self, version: int) -> str:
        return f"{self.folder}/commits/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest commit by exponential search; contiguous versions need no listing."""
        version, step = 0, 1
        while step:
            if SharedPath(self.spark, self._commit_file(version + step)).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _load(self, version: int) -> None:
        commit = {"tables": {}, "notes": {}}
        if version:
            commit = json.loads(
                SharedPath(self.spark, self._commit_file(version)).read_text()
            )
        self.version, self.notes = version, commit["notes"]
        self._tables = {
            name: _TableMetadata(
                **table | {"parts": [_Part(**part) for part in table["parts"]]}
            )
            for name, table in commit["tables"].items()
        }
