"""Helper expressions for array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(values: Column | str) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_argmax(values: Column) -> Column:
    """Return the zero-based index of the first maximum. ``values`` is evaluated only once."""
    sort_keys = F.transform(
        values, lambda x, i: F.struct(x.alias("value"), (-i).alias("back"))
    )
    return -F.array_max(sort_keys)["back"]


def array_mode(values: Column) -> Column:
    """Return the most frequent element, breaking ties by the smallest value."""
    sort_keys = F.transform(
        values, lambda x: F.struct(F.size(F.array_remove(values, x)), x.alias("value"))
    )
    return F.array_min(sort_keys)["value"]


def collect_ordered(value: Column | str, *order_by: Column | str) -> Column:
    """Collect a group's values into an array sorted by ``order_by``. Use only for small, bounded groups."""
    cols = [F.col(col) if isinstance(col, str) else col for col in (*order_by, value)]
    entry = F.struct(*[col.alias(f"part_{i}") for i, col in enumerate(cols)])
    return F.sort_array(F.collect_list(entry))[f"part_{len(order_by)}"]
