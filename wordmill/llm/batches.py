"""Helpers for processing Arrow batches with NumPy in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordmill.storage.shipping import ship_package

# Texts are processed in chunks of about this many bytes. A longer text gets its own chunk.
MAX_CHUNK_BYTES = 2 << 20


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def add_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in ``schema_ddl``; ``compute`` maps strings to one array per column."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    names = schema.names

    def process_batch(texts: pa.Array) -> pa.Array:
        results = (compute(chunk) for chunk in iter_text_chunks(texts))
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(arrays, names) for arrays in results]
        )

    result = F.arrow_udf(process_batch, schema)(input_col)
    return df.withColumns({name: result[name] for name in names})


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``, or of one oversized element."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        upper_bound = cumulative_sizes[start] - sizes[start] + limit
        stop = max(
            start + 1, int(np.searchsorted(cumulative_sizes, upper_bound, side="right"))
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        texts[span]
        for span in iter_chunk_slices(
            pc.binary_length(texts).to_numpy(), MAX_CHUNK_BYTES
        )
    )


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + counts - np.cumsum(counts))[range_ids],
    )


def find_equal_ranges(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and match count of each key in a sorted array."""
    starts = np.searchsorted(sorted_values, keys)
    return starts, np.searchsorted(sorted_values, keys, side="right") - starts


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and value offsets of a string or binary array."""
    large_values = values.cast(pa.large_binary())
    _, offsets, data = large_values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        large_values.offset : large_values.offset + len(large_values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and value offsets without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def serialize_arrow_table(table: pa.Table, compression: str | None = None) -> pa.Buffer:
    """Serialize a table in the Arrow IPC file format as a single record batch."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression)
    with pa.ipc.new_file(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue()
