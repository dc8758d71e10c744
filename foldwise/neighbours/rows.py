"""Row-level nearest-neighbour search that deduplicates vectors so each is searched only once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import collect_ordered
from foldwise.functions.numbers import to_scaled_units
from foldwise.operators.skew import lookup_join, top_rows


def find_nearest_neighbours(
    vectors: DataFrame, k: int, search_fn: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Return each row's ``k`` nearest other rows as ``neighbours`` (``distance``, ``row_id``, ``label``), nearest first.

    ``vectors`` is the output of ``features.build_vector_examples``. The search fetches ``k + 1`` neighbours so
    that self-matches can be removed. Duplicates of a vector beyond the first ``k + 1`` can never be selected,
    so they are dropped from the candidates.
    """
    points = (
        top_rows(vectors, ["pattern"], ["row_id"], k + 1)
        .groupBy("pattern", "label")
        .agg(
            F.first("features").alias("features"),
            F.collect_list("row_id").alias("first_ids"),
        )
        .withColumn("asks", F.lit(True))
    )
    entry = F.struct("distance", "row_id", "label")
    sort_key = to_scaled_units(F.col("distance"))
    neighbour_lists = (
        search_fn(points, k + 1)
        .groupBy("pattern")
        .agg(collect_ordered(entry, sort_key, "row_id").alias("neighbours"))
    )
    without_self = F.slice(
        F.filter(
            "neighbours", lambda neighbour: neighbour["row_id"] != F.col("row_id")
        ),
        1,
        k,
    )
    joined = lookup_join(
        vectors.select("row_id", "label", "pattern"), neighbour_lists, ["pattern"]
    )
    return joined.select("row_id", "label", without_self.alias("neighbours")).filter(
        F.size("neighbours") > 0
    )
