"""Conversions between Spark types, Arrow batches and NumPy arrays."""

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 64
# This many GC-tracked objects at task start can only come from imported modules, which live as long as the worker.
_IMPORTED_OBJECTS = 30_000


@cache
def spark_schema(types: str) -> StructType:
    """Parse a DDL schema string. The result is cached and shared, so it must not be mutated."""
    return StructType.fromDDL(types)


def arrow_schema(types: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(spark_schema(types))


def create_literal_df(
    spark: SparkSession, rows: Iterable[dict], types: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as settings, whose size is known to the optimiser."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), arrow_schema(types)))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix. ``width`` is required if the column is empty."""
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), width)
    )


def flatten_with_row_indices(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column, returning each element's parent row index and the elements."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), pc.list_flatten(lists)


def get_positions_in_group(group_ids: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position within its group. ``group_ids`` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


def shipped(function: Callable) -> Callable:
    """Wrap ``function`` to reduce serialization and garbage collection overhead across many short stages.

    The function is pickled once instead of once per stage. Workers run garbage collection after every task,
    which takes longer than a short task itself, so objects from imported modules are excluded with ``gc.freeze``.
    """
    pickled = cloudpickle.dumps(function)
    function_cache = []

    def wrapper(*args):
        if not function_cache:
            if len(gc.get_objects()) > _IMPORTED_OBJECTS:
                gc.freeze()
            function_cache.append(pickle.loads(pickled))
        return function_cache[0](*args)

    return wrapper


def group_reducer(
    keys: Sequence[str],
    order_col: str,
    reducer: Callable[[Iterator[dict]], Iterable[dict]],
    types: str,
) -> Callable[[DataFrame], DataFrame]:
    """Build a DataFrame transform that streams each group's rows through ``reducer``, sorted by ``order_col``.

    Unlike ``applyInArrow``, this never loads a whole group into memory and has negligible per-group overhead.
    """
    schema = arrow_schema(types)

    @shipped
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _ROWS_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        groups = groupby(
            (row for chunk in chunks for row in chunk.to_pylist()), itemgetter(*keys)
        )
        for output_rows in batched(
            (row for _, group in groups for row in reducer(group)), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(output_rows), schema)

    return (
        lambda df: df.repartition(*keys)
        .sortWithinPartitions(*keys, order_col)
        .mapInArrow(reduce_partition, spark_schema(types))
    )
