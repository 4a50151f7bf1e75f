"""Helpers for running this package's NumPy and Arrow code inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from turnout.session import using_setting
from turnout.shipping import distribute_package

Batches = Iterator[pa.RecordBatch]

# Processing text takes tens of times its size in memory, so limit how much is handled at once.
_SLICE_BYTES = 4 << 20
_ESTIMATED_ROW_BYTES = 500


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str | pa.Schema
) -> DataFrame:
    """Apply ``mapInArrow``, shipping this package so executors do not need it installed."""
    distribute_package(df.sparkSession)
    spark_schema = schema if isinstance(schema, str) else from_arrow_schema(schema)
    return df.mapInArrow(transform, spark_schema)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches sent to Python to a few MB, regardless of row width."""
    return using_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_SLICE_BYTES)
    )


def in_slices(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Split batches into slices holding a few MB of ``column``, plus at most one extra value."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from split_batch(batch, row_sizes, _SLICE_BYTES)


def split_batch(batch: pa.RecordBatch, row_sizes: np.ndarray, limit: int) -> Batches:
    """Split a batch so each slice's total size, excluding its last row, is below ``limit``."""
    row_offsets = np.cumsum(row_sizes, dtype=np.int64) - row_sizes
    slice_starts = np.flatnonzero(np.diff(row_offsets // limit, prepend=-1))
    for start, end in pairwise([*slice_starts, len(batch)]):
        yield batch.slice(start, end - start)


def rows_to_batches(rows: Iterable[dict], schema: pa.Schema, column: str) -> Batches:
    """Group Python rows into Arrow batches holding a few MB of ``column``."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ESTIMATED_ROW_BYTES + len(row.get(column) or "")
        if buffered_bytes >= _SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's contiguous bytes and value offsets. Nulls become empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, without copying the data."""
    offsets_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert a string or binary array to a list of Python bytes. Nulls become empty."""
    return (
        values.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False).tolist()
    )
