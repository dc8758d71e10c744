"""Joins, ranks and medians that stay parallel under data skew."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.session import pin, get_shuffle_partitions

# Maximum number of narrow rows (up to about 100 bytes each) that a job will broadcast.
BROADCAST_ROWS = 1_000_000
# Number of narrow rows that one task can group or sort without spilling.
TASK_ROWS = 400_000
# Keys with more rows than this are split into salt buckets; one task handles several buckets.
SLICE_ROWS = TASK_ROWS // 4


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table that has few rows per key but may have any number of keys.

    Adaptive query execution (AQE) broadcasts the table if it is small at runtime, and otherwise splits
    hot keys across tasks. Skew join handling requires both sides to come directly from a shuffle. A table
    just aggregated on the join keys does not, so it is repartitioned by a different expression to force one.
    """
    return rows.join(table.repartition(F.xxhash64(*keys)), list(keys), how)


def size_aware_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    table_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table of at most ``table_rows`` rows.

    A small table is broadcast to avoid shuffling ``rows``; a larger one falls back to ``lookup_join``.
    """
    if table_rows <= BROADCAST_ROWS:
        return rows.join(F.broadcast(table), list(keys), how)
    return lookup_join(rows, table, keys, how)


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return enough partitions to use every core and keep each at about ``TASK_ROWS`` narrow rows or fewer.

    AQE sizes partitions by compressed bytes, which underestimates the work for repetitive rows.
    """
    return max(spark.sparkContext.defaultParallelism, -(-n_rows // TASK_ROWS))


def repartition_with_salt(
    rows: DataFrame,
    keys: Sequence[str],
    hash_col: str,
    salt_col: str,
    n_rows: int | None = None,
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` and a new ``salt_col``. Rows of a key with the same ``hash_col`` share a salt.

    Only hot keys get multiple salt values. The rows of a key therefore stay together in the shuffle, which
    compresses well, and any grouping that includes the keys and the salt needs no further shuffle. Triggers
    a count unless ``n_rows`` is given.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    hot_keys = (
        rows.groupBy(*keys)
        .agg(F.ceil(F.count("*") / SLICE_ROWS).alias(salt_col))
        .filter(F.col(salt_col) > 1)
    )
    salt = F.pmod(F.xxhash64(hash_col), F.coalesce(salt_col, F.lit(1))).cast("int")
    salted = size_aware_lookup_join(
        rows, hot_keys, keys, n_rows // SLICE_ROWS, "left"
    ).withColumn(salt_col, salt)
    return salted.repartition(
        estimate_partition_count(rows.sparkSession, n_rows), *keys, salt_col
    )


def top_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per key. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") <= limit)
        .drop("_place")
    )


def _compute_range_boundaries(
    rows: DataFrame, column: str, n_ranges: int
) -> list[float]:
    """Return the distinct quantiles that split a numeric column into about ``n_ranges`` equal-sized ranges."""
    return sorted(
        set(
            rows.approxQuantile(
                column, [i / n_ranges for i in range(1, n_ranges)], 0.1 / n_ranges
            )
        )
    )


def split_into_batches(rows: DataFrame, order: str, n_batches: int) -> list[DataFrame]:
    """Split ``rows`` into batches of about equal size by consecutive ranges of a non-null integer column."""
    boundaries = [
        int(boundary) for boundary in _compute_range_boundaries(rows, order, n_batches)
    ]
    lower_filters = [F.lit(True), *[F.col(order) > boundary for boundary in boundaries]]
    upper_filters = [
        *[F.col(order) <= boundary for boundary in boundaries],
        F.lit(True),
    ]
    return [
        rows.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def _bucket_by_range(
    rows: DataFrame, keys: Sequence[str], order: str, amounts: dict[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Return ``rows`` with their amounts and ``_range`` bucket, and the sums per key and range.

    In the sums, ``_before`` holds the totals of the key's preceding ranges.
    """
    boundaries = _compute_range_boundaries(
        rows, order, 4 * get_shuffle_partitions(rows.sparkSession)
    )
    splits = sorted({float("-inf"), 0.0, *boundaries, float("inf")})
    ranged = (
        Bucketizer(splits=splits, inputCol=order, outputCol="_range")
        .transform(rows)
        .withColumns(amounts)
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = ranged.groupBy(*keys, "_range").agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    offsets = F.struct(
        *[
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in amounts
        ]
    )
    return ranged, sums.withColumn("_before", offsets)


def _summed_in_ranges(
    ranged: DataFrame,
    sums: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amounts: Iterable[str],
) -> DataFrame:
    range_keys = [*keys, "_range"]
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranged.repartition(*range_keys)
        .join(sums.select(*range_keys, "_before"), range_keys)
        .withColumns(
            {
                name: F.col("_before")[name] + F.sum(name).over(running_window)
                for name in amounts
            }
        )
        .drop("_range", "_before")
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    amounts: dict[str, Column],
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of each amount per key, ordered by a numeric column; ``then_by`` breaks rare ties.

    A key is never sorted as a whole. Its rows are bucketed into ranges at quantiles of ``order``; each
    range is summed independently and offset by the totals of the preceding ranges. The quantiles
    only balance the work and do not affect the result. ``rows`` is scanned three times.
    """
    return _summed_in_ranges(
        *_bucket_by_range(rows, keys, order, amounts), keys, [order, *then_by], amounts
    )


def with_running_levels(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    amounts: dict[str, Column],
    level_fn: Callable[[Column], Column],
) -> DataFrame:
    """Add the level of each running total (see ``with_running_totals``), given by a non-decreasing ``level_fn``.

    Amounts must be non-null and non-negative, and ``level_fn`` may reference the keys. Only ranges in which
    a level changes are shuffled and sorted; rows in any other range take that range's constant levels.
    """
    ranged, sums = _bucket_by_range(rows, keys, order, amounts)
    range_keys = [*keys, "_range"]
    offsets = F.col("_before")
    start_levels = [level_fn(offsets[name]).alias(name) for name in amounts]
    end_levels = [level_fn(offsets[name] + F.col(name)).alias(name) for name in amounts]
    ranges = pin(
        sums.select(
            *range_keys,
            offsets,
            *start_levels,
            (F.struct(*start_levels) == F.struct(*end_levels)).alias("_even"),
        )
    )
    n_ranges = ranges.count()
    constant_ranges = ranges.filter("_even")
    varying_ranges = ranges.filter("NOT _even")
    constant_rows = size_aware_lookup_join(
        ranged.drop(*amounts),
        constant_ranges.select(*range_keys, *amounts),
        range_keys,
        n_ranges,
    ).drop("_range")
    varying_rows = size_aware_lookup_join(
        ranged, varying_ranges.select(*range_keys), range_keys, n_ranges
    )
    running_totals = _summed_in_ranges(
        varying_rows, varying_ranges, keys, [order], amounts
    )
    return constant_rows.unionByName(
        running_totals.withColumns({name: level_fn(F.col(name)) for name in amounts})
    )


def compute_exact_medians(
    value_counts: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Compute the exact ``median`` per key from distinct values and their counts ``n``."""
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("n").alias("size"))
    cumulative_counts = lookup_join(
        with_running_totals(value_counts, keys, value, {"up_to": F.col("n")}),
        group_sizes,
        keys,
    )
    is_middle_value = (2 * F.col("up_to") >= F.col("size")) & (
        2 * (F.col("up_to") - F.col("n")) <= F.col("size")
    )
    return (
        cumulative_counts.filter(is_middle_value)
        .groupBy(*keys)
        .agg(F.avg(value).alias("median"))
    )
