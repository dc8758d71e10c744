"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only built-in Spark functions.

Each source first contributes as many full epochs as fit in its target. The remainder is a weighted
sample without replacement: each document gets an exponentially distributed key divided by its quality,
and documents are selected in key order until their cumulative size fills the remainder.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.rows import temp_column_name, uniform
from foldwise.session import get_shuffle_partitions, materialize_to_storage

# The plan has one row per source and is broadcast, so exceeding this limit raises an error.
MAX_SOURCES = 100_000
_PLAN_SCHEMA = "name string, source_size long, target double, epochs long, missing double, scale double, n_ranges long"

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


def cyclic_weights(*pattern: float) -> Weights:
    """Return a weight function that cycles ``pattern`` over the sources, sorted by code point with nulls last."""
    return lambda sources: dict(
        zip(sorted(sources, key=lambda name: (name is None, name)), cycle(pattern))
    )


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(
        F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")


def prose_quality(text: Column) -> Column:
    """Return a quality weight in (0, 1], which is about 0.5 at one run of digits or symbols per 20 bytes."""
    symbol_runs = F.regexp_count(
        text, F.lit(r"[\x23-\x26\x2A\x2B\x2F-\x39\x3C-\x3E\x40\x5B-\x60\x7B-\x7E]+")
    )
    return 1 / (1 + 20.0 * symbol_runs / (F.octet_length(text) + 1))


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: Fraction,
    max_epochs: Fraction,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` and redistributing the excess by weight."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Source weights cannot be negative.")
    positive_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            max_epochs * sizes[source],
            total * positive_weights[source] / remaining_weight,
        )
        total -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


class Mixture:
    """A data mixture of ``budget`` times the total ``size`` of ``docs``, allocated across sources by ``weights``.

    No source is repeated more than ``max_epochs`` times. Documents are never split or truncated, so a
    source deviates from its target by at most half a document. The result depends on ids, qualities and
    ``seed``, but not on row order or partitioning.

    Null is treated as a regular source. Sources with no weight or a size of 0 contribute nothing. Null or
    negative sizes count as 0. Null or NaN qualities count as 1, and all others are clamped to
    [1e-9, 1e9]. Rows with the same sampling key, such as duplicate rows or null ids with equal quality,
    are sampled together as one document. Empty input produces an empty mixture.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        size: Column,
        quality: Column,
        budget: float = 1.0,
        max_epochs: float = 4,
        seed: int = 0,
        id_col: str = "doc_id",
        source_col: str = "source",
    ):
        weight = F.coalesce(F.nanvl(quality.cast("double"), F.lit(1.0)), F.lit(1.0))
        exponential_sample = -F.log(uniform(docs[id_col], F.lit(seed)))
        self._docs = docs
        self._source = F.struct(docs[source_col].cast("string").alias("name"))
        self._size = F.greatest(size.cast("long"), F.lit(0))
        self._key = exponential_sample / F.least(
            F.greatest(weight, F.lit(1e-9)), F.lit(1e9)
        )
        keyed_df = materialize_to_storage(
            docs.select(
                self._source.alias("source"),
                self._size.alias("size"),
                self._key.alias("key"),
            )
        )
        plan = _plan(
            keyed_df, weights, Fraction(str(budget)), Fraction(str(max_epochs))
        )
        self._plan = plan.join(_find_cutoff_keys(keyed_df, plan), "source", "left")

    def decisions(self) -> DataFrame:
        """Return every input row with ``source_size``, ``target`` and ``copies`` columns added or overwritten."""
        plan_col = temp_column_name("plan")
        plan = F.col(plan_col)
        new_columns = {
            "source_size": plan["source_size"],
            "target": plan["target"],
            "copies": self._copies(plan),
        }
        return self._with_plan(plan_col).withColumns(new_columns).drop(plan_col)

    def documents(self) -> DataFrame:
        """Return the mixture, with one row per sampled copy and the input's schema. Texts are not shuffled."""
        plan_col = temp_column_name("plan")
        copy_col = temp_column_name("copy")
        repeats = F.array_repeat(F.lit(0), self._copies(F.col(plan_col)).cast("int"))
        return (
            self._with_plan(plan_col)
            .withColumn(copy_col, F.explode(repeats))
            .drop(plan_col, copy_col)
        )

    def _with_plan(self, name: str) -> DataFrame:
        plan = F.broadcast(self._plan.select(F.struct("*").alias(name)))
        return self._docs.join(plan, self._source == F.col(name)["source"], "left")

    def _copies(self, plan: Column) -> Column:
        return plan["epochs"] + F.when(plan["last_key"] >= self._key, 1).otherwise(0)


def _plan(
    keyed_df: DataFrame, weights: Weights, budget: Fraction, max_epochs: Fraction
) -> DataFrame:
    """Compute each source's size, target, number of full ``epochs`` and remaining size to sample (``missing``)."""
    stats_df = keyed_df.groupBy("source.name").agg(
        F.sum("size").alias("size"),
        F.count("*").alias("n_docs"),
        F.percentile_approx("key", 0.5, 100).alias("scale"),
    )
    source_stats = stats_df.limit(MAX_SOURCES + 1).collect()
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"A mixture can weigh at most {MAX_SOURCES} sources.")
    sizes = {row.name: row.size for row in source_stats}
    resolved_weights = weights(list(sizes)) if callable(weights) else weights
    targets = compute_capped_targets(
        sizes, resolved_weights, budget * sum(sizes.values()), max_epochs
    )
    docs_per_range = 1 + sum(row.n_docs for row in source_stats) // (
        8 * get_shuffle_partitions(keyed_df.sparkSession)
    )
    rows = []
    for name, size, n_docs, scale in source_stats:
        epochs, remainder = divmod(targets[name], size or 1)
        allocation = {
            "source_size": size,
            "target": float(targets[name]),
            "epochs": epochs,
            "missing": float(remainder),
        }
        rows.append(
            {
                "name": name,
                **allocation,
                "scale": scale,
                "n_ranges": 1 + n_docs // docs_per_range,
            }
        )
    return (
        _create_literal_df(keyed_df.sparkSession, rows, _PLAN_SCHEMA)
        .withColumn("source", F.struct("name"))
        .drop("name")
    )


def _create_literal_df(spark: SparkSession, rows: list[dict], types: str) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{types}>>"))
    )


def _find_cutoff_keys(keyed_df: DataFrame, plan: DataFrame) -> DataFrame:
    """Find each source's cutoff (``last_key``), the key at which the cumulative size is closest to ``missing``.

    To avoid sorting a whole source in one task, its keys are partitioned into ranges of similar probability,
    and each range's prefix sums are offset by the total of the preceding ranges. The range boundaries do
    not affect the result.
    """
    candidates = keyed_df.join(F.broadcast(plan.filter("missing > 0")), "source")
    ranged_df = candidates.withColumn(
        "range",
        F.floor(F.col("n_ranges") * (1 - F.pow(2.0, -F.col("key") / F.col("scale")))),
    )
    partition_cols = ["source", "range"]
    preceding_total = F.sum("total").over(
        Window.partitionBy("source").orderBy("range")
    ) - F.col("total")
    offsets = (
        ranged_df.groupBy(*partition_cols)
        .agg(F.sum("size").alias("total"))
        .select(*partition_cols, preceding_total.alias("offset"))
    )

    key_sizes = ranged_df.groupBy(*partition_cols, "missing", "key").agg(
        F.sum("size").alias("size")
    )
    prefix_sums = key_sizes.withColumn(
        "within", F.sum("size").over(Window.partitionBy(*partition_cols).orderBy("key"))
    )
    selected_df = prefix_sums.join(offsets, partition_cols).filter(
        F.col("offset") + F.col("within") - F.col("size") / 2 <= F.col("missing")
    )
    return selected_df.groupBy("source").agg(F.max("key").alias("last_key"))
