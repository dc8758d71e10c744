"""Build size-balanced shards using histogram sort (Kale and Krishnan, 1993).

Each pass computes the exact number of bytes below each candidate boundary (probe) across all partitions.
Boundaries that are still too far from their target are refined with finer probes, and the rows are
shuffled only once, after all boundaries have converged. The histogram's row counts also determine each
row's slot without sorting a whole shard in one task.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.rows import temp_column_name
from foldwise.session import ScratchTable, get_shuffle_partitions

_MIN_KEY = -(2**63)
_PROBES_PER_BOUNDARY = 32
# Shards are split into parts only to parallelise sorting, so the parts need only be roughly balanced.
_PART_TOLERANCE = 0.25


class HistogramBin(NamedTuple):
    """The minimum key, maximum key, total size and count of the rows between two adjacent probes."""

    low: int
    high: int
    size: int
    n_rows: int


def stored_size(text: Column) -> Column:
    """Return the text's length in UTF-8 bytes plus one for its separator, or 1 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def content_key(text: Column, doc_id: Column, seed: int = 0) -> Column:
    """Build a pseudo-random sort key that keeps identical texts adjacent but lets a shard boundary split them."""
    text_hash_bits = F.shiftleft(F.shiftright(F.xxhash64(text, F.lit(seed)), 20), 20)
    return text_hash_bits + F.shiftrightunsigned(F.xxhash64(doc_id), 44)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: Column,
    size: Column,
    tiebreakers: Sequence[Column] = (),
    tolerance: float = 0.002,
) -> DataFrame:
    """Range-partition ``docs`` by the integer ``key`` into shards of nearly equal total ``size``.

    Adds a zero-based ``shard`` and a ``slot``, the row's contiguous zero-based position in its shard.
    Existing columns with those names are overwritten and all others are preserved. Each boundary is
    within ``tolerance`` times the mean shard size of its ideal position, or otherwise at the nearest
    position between two distinct keys.

    Rows with equal keys, such as duplicate rows, go to the same shard and get consecutive slots ordered
    by ``tiebreakers``. Null keys sort first, and null or negative sizes count as 0. A row larger than a
    shard may leave other shards empty. Empty input produces empty output.
    """
    if n_shards < 1 or tolerance < 0:
        raise ValueError(
            "There must be at least one shard, and the tolerance cannot be negative."
        )
    key = F.coalesce(key.cast("long"), F.lit(_MIN_KEY))
    sizes = ScratchTable(
        docs.select(
            key.alias("key"), F.greatest(size.cast("long"), F.lit(0)).alias("size")
        )
    )
    parts_per_shard = -(-4 * get_shuffle_partitions(docs.sparkSession) // n_shards)
    bins, starts = find_splitters(sizes.rows, n_shards, parts_per_shard, tolerance)
    sizes.discard()

    row_offsets = [0, *accumulate(hist_bin.n_rows for hist_bin in bins)]
    non_empty_parts = [
        part
        for part, (start, end) in enumerate(zip(starts, [*starts[1:], len(bins)]))
        if start < end
    ]
    shard_ids = np.array(
        [part // parts_per_shard for part in non_empty_parts], np.int32
    )
    first_slots = [
        row_offsets[starts[part]] - row_offsets[starts[part - part % parts_per_shard]]
        for part in non_empty_parts
    ]
    parts = pa.record_batch(
        {"shard": shard_ids, "first_slot": np.array(first_slots, np.int64)}
    ).to_struct_array()
    lower_bounds = [bins[starts[part]].low for part in non_empty_parts]

    part_col = temp_column_name("part")
    row_number = F.row_number().over(
        Window.partitionBy(part_col).orderBy(key, *tiebreakers)
    )
    assigned_df = docs.withColumn(
        part_col,
        _lookup_by_range(key, lower_bounds, parts, "shard int, first_slot long"),
    )
    slot = F.col(part_col)["first_slot"] + row_number - 1
    return assigned_df.withColumns(
        {"shard": F.col(part_col)["shard"], "slot": slot}
    ).drop(part_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new Parquet directory, partitioned by shard with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    sizes: DataFrame, n_shards: int, parts_per_shard: int, tolerance: float
) -> tuple[list[HistogramBin], list[int]]:
    """Return the final histogram of ``size`` by ``key`` and the starting bin index of each part of each shard.

    Each pass narrows every unconverged bin by a factor of at least 32, so 64-bit keys need at most 13
    passes. The histogram's length depends on the number of parts, not on the data.
    """
    n_parts = n_shards * parts_per_shard
    bins = _histogram(
        sizes, _split_key_range(_MIN_KEY, -_MIN_KEY - 1, n_parts * _PROBES_PER_BOUNDARY)
    )
    while True:
        prefix_sums = [0, *accumulate(hist_bin.size for hist_bin in bins)]
        starts, probes = [0], set()
        for part in range(1, n_parts):
            target = prefix_sums[-1] * part / n_parts
            max_error = prefix_sums[-1] * (
                _PART_TOLERANCE / n_parts
                if part % parts_per_shard
                else tolerance / n_shards
            )
            idx = bisect_right(prefix_sums, target) - 1
            nearest = (
                idx + 1
                if idx < len(bins)
                and prefix_sums[idx + 1] - target < target - prefix_sums[idx]
                else idx
            )
            starts.append(nearest)
            if (
                abs(prefix_sums[nearest] - target) > max_error
                and bins[idx].low < bins[idx].high
            ):
                probes.update(
                    _split_key_range(
                        bins[idx].low, bins[idx].high, _PROBES_PER_BOUNDARY
                    )
                )
        if not probes:
            return bins, starts
        bins = _histogram(
            sizes, sorted(probes.union(hist_bin.low for hist_bin in bins))
        )


def _split_key_range(low: int, high: int, n_ranges: int) -> list[int]:
    """Return the lower bounds of ``n_ranges`` equal-width ranges covering ``low`` to ``high`` inclusive."""
    return [low + (high - low + 1) * i // n_ranges for i in range(n_ranges)]


def _lookup_by_range(
    key: Column, lower_bounds: Sequence[int], values: pa.Array, value_type: str
) -> Column:
    """Look up the value of the range containing ``key`` by binary search on the sorted, inclusive ``lower_bounds``."""
    bounds = np.array(lower_bounds, np.int64)

    @F.arrow_udf(value_type)
    def lookup_values(keys: pa.Array) -> pa.Array:
        return values.take(np.searchsorted(bounds, keys.to_numpy(), "right") - 1)

    return lookup_values(key)


def _histogram(sizes: DataFrame, probes: Sequence[int]) -> list[HistogramBin]:
    by_bin = sizes.groupBy(
        _lookup_by_range(
            F.col("key"), probes, pa.array(probes, pa.int64()), "long"
        ).alias("probe")
    )
    bin_stats = by_bin.agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    ).drop("probe")
    return sorted(
        map(HistogramBin._make, zip(*bin_stats.toArrow().to_pydict().values()))
    )
