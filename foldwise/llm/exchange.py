"""Helpers for shuffling large numbers of integers, packed into one row per batch and bucket.

Spark's per-row overhead exceeds the cost of a single integer. Tasks therefore pack whole arrays with ``scatter``,
and ``groupBy("bucket").applyInArrow`` passes each bucket to a function that reads it with ``unpack_column``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from foldwise.llm.text import run_starts


def bucket_count(spark: SparkSession, n_items: int, per_bucket: int) -> int:
    """Return a bucket count that keeps the mean bucket size within ``per_bucket`` and uses every core."""
    return max(spark.sparkContext.defaultParallelism, -(-n_items // per_bucket))


def packed_schema(*names: str) -> str:
    """Return the DDL schema that ``scatter`` produces for the given column names."""
    return ", ".join(["bucket long", *[f"{name} binary" for name in names]])


def scatter(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack 64-bit columns into one row per bucket, preserving the order of values within each bucket."""
    order = np.argsort(buckets, kind="stable")
    starts = run_starts(buckets[order])
    offsets = pa.py_buffer((8 * np.append(starts, len(order))).astype(np.int32))
    packed = {
        name: pa.Array.from_buffers(
            pa.binary(), len(starts), [None, offsets, pa.py_buffer(values[order])]
        )
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int64), **packed}
    )


def unpack_column(table: pa.Table, name: str) -> np.ndarray:
    """Return all values of a packed column as unsigned 64-bit integers."""
    return np.frombuffer(b"".join(table[name].to_pylist()), np.uint64)


def rebatch(
    parts: Iterable[tuple[np.ndarray, ...]], size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate consecutive tuples of parallel arrays, flushing at ``size`` or more elements and at the end."""
    buffer, n_buffered = [], 0
    for part in parts:
        buffer.append(part)
        n_buffered += len(part[0])
        if n_buffered >= size:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield tuple(map(np.concatenate, zip(*buffer)))
