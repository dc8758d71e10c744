"""Training data for many splits at once.

A single aggregation groups examples by dataset, pattern and label, with a train count and a test count
for every split. The resulting *points* are the only input to the classifiers. With binary features,
their number stops growing once every pattern has been seen. Each split's points are partitioned into
blocks of bounded size, and a task holds either one block or all the blocks of a small split.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import collect_ordered
from foldwise.operators.features import FeatureSet, build_moment_aggregates, with_scaler
from foldwise.operators.folds import OUTER_SEED
from foldwise.operators.skew import size_aware_lookup_join, top_rows
from foldwise.session import pin, get_shuffle_partitions

SPLIT_KEYS = ["dataset", "fold", "part"]
FIT_KEYS = [*SPLIT_KEYS, "model", "candidate_no"]
# Smaller blocks do not justify the overhead of launching a task.
_MIN_BLOCK_POINTS = 256
# Upper bounds for a small ("light") split: its size in full blocks, and its total number of feature values.
_LIGHT_BLOCKS, _LIGHT_VALUES = 32, 6_000_000


@dataclass(frozen=True)
class Split:
    """Predicates that select the training and test rows of each dataset.

    ``part`` identifies a split within its fold: the inner fold number or learning curve step,
    or 0 for the fold's full training set.
    """

    fold: int
    part: int
    train: Column
    test: Column


@dataclass(frozen=True)
class TrainingOptions:
    """Settings shared by all fits in a job."""

    # Maximum points per block. Bounds memory use and affects results only through summation order.
    block_points: int = 8192
    # If true, all classes have equal total weight. Otherwise all examples have equal weight.
    balanced: bool = True
    # Error tolerance of the RBF kernel approximation, and the maximum landmarks per class used to
    # reach it. A fit that needs more is reported as not converged.
    kernel_tolerance: float = 0.4
    max_landmarks: int = 512
    max_iterations: int = 5000
    seed: int = OUTER_SEED

    @property
    def limits(self) -> str:
        """A human-readable description of the iteration and landmark limits."""
        return f"{self.max_iterations} iterations and {self.max_landmarks} kernel landmarks per class"


@dataclass(frozen=True)
class TrainingData:
    """The points for a set of splits, with a ``summary`` of each split's classes, scaler and sizes.

    ``n_split_classes`` is the class count summed over all splits, and bounds the size of per-split broadcasts.
    Models with high per-block overhead may raise ``min_block_points``; ``block_points`` remains the upper bound.
    """

    rows: DataFrame
    splits: Sequence[Split]
    features: FeatureSet
    options: TrainingOptions
    points: DataFrame
    summary: DataFrame
    n_split_classes: int
    points_by_part: Mapping[int, int]
    min_block_points: int = 0

    @classmethod
    def measured(cls, *fields, summary: DataFrame) -> "TrainingData":
        """Build an instance from its first five fields, materializing ``summary`` to derive the counts."""
        summary = pin(summary)
        part_totals = (
            summary.groupBy("part")
            .agg(F.sum(F.size("classes")), F.sum("n_points"))
            .collect()
        )
        return cls(
            *fields,
            summary,
            sum(n_classes for _, n_classes, _ in part_totals),
            {part: n_points for part, _, n_points in part_totals},
        )

    @property
    def block_size(self) -> int:
        """The number of points per block, chosen to use the whole cluster, similar to how Spark sizes file splits."""
        n_points = sum(
            self.points_by_part.get(part, 0)
            for part in {split.part for split in self.splits}
        )
        points_per_task = (
            n_points // get_shuffle_partitions(self.points.sparkSession) + 1
        )
        return min(
            self.options.block_points,
            max(_MIN_BLOCK_POINTS, self.min_block_points, points_per_task),
        )

    @property
    def stats(self) -> DataFrame:
        """The ``summary`` with each split's ``n_blocks``."""
        return self.with_block_count(self.summary)

    def has_many_light_splits(self) -> bool:
        """Return whether every core has a split and each fits in one task, making further partitioning unnecessary."""
        n_splits, max_split_points = self.summary.agg(
            F.count("*"), F.max("n_points")
        ).first()
        point_limit = min(
            _LIGHT_BLOCKS * self.options.block_points,
            _LIGHT_VALUES // self.features.size,
        )
        return (
            n_splits >= self.points.sparkSession.sparkContext.defaultParallelism
            and max_split_points <= point_limit
        )

    def with_block_count(self, splits: DataFrame) -> DataFrame:
        """Add ``n_blocks``, computed from each split's ``n_points`` column."""
        return splits.withColumn(
            "n_blocks", F.ceil(F.col("n_points") / self.block_size).cast("int")
        )

    def parts(self, part_numbers: Collection[int]) -> "TrainingData":
        """Filter to the splits with the given ``part`` numbers. The counts remain valid as upper bounds."""
        is_selected = F.col("part").isin(*part_numbers)
        splits = [split for split in self.splits if split.part in part_numbers]
        return replace(
            self,
            splits=splits,
            points=self.points.filter(is_selected),
            summary=self.summary.filter(is_selected),
        )

    def test_rows(self) -> DataFrame:
        """Return each split's test rows with ``row_id``, ``pattern``, ``label`` and ``baseline_seed`` (null if absent)."""
        test_splits = [
            F.when(split.test, F.expr(f"({split.fold} AS fold, {split.part} AS part)"))
            for split in self.splits
        ]
        seed = (
            "baseline_seed"
            if "baseline_seed" in self.rows.columns
            else F.lit(None).cast("int").alias("baseline_seed")
        )
        rows = self.rows.select(
            "dataset",
            "row_id",
            "pattern",
            "label",
            seed,
            F.inline(F.array(*test_splits)),
        )
        return rows.filter(F.col("part").isNotNull())

    def blocks(self) -> DataFrame:
        """Return the points with ``block`` and their split's ``n_blocks`` added, and ``first_ids`` dropped."""
        block_counts = self.stats.select(*SPLIT_KEYS, "n_blocks")
        return with_block(
            size_aware_lookup_join(
                self.points.drop("first_ids"),
                block_counts,
                SPLIT_KEYS,
                self.n_split_classes,
            )
        )


def with_block(points: DataFrame) -> DataFrame:
    """Add ``block`` by hashing ``pattern`` into ``n_blocks`` buckets, so a pattern's points share a block."""
    return points.withColumn(
        "block", F.pmod(F.xxhash64("pattern"), "n_blocks").cast("int")
    )


def build_training_data(
    rows: DataFrame,
    splits: Sequence[Split],
    features: FeatureSet,
    options: TrainingOptions = TrainingOptions(),
    n_neighbors: int = 0,
) -> TrainingData:
    """Aggregate ``rows`` (``dataset``, ``row_id``, ``pattern``, ``label``) into points for every split.

    Splits without training rows are omitted. Test rows may be unlabelled. If ``n_neighbors`` is set, each
    point also lists that many of its lowest training row ids, used to break ties between neighbours.
    """
    cell_keys = ["dataset", "pattern", "label"]
    cells = rows.groupBy(*cell_keys, *features.carried).agg(
        F.array(*[F.count_if(split.train) for split in splits]).alias("n_train"),
        F.array(*[F.count_if(split.test) for split in splits]).alias("n_test"),
    )
    per_split_columns = ["fold", "part", "n_train", "n_test"]
    if n_neighbors:
        cells = _with_first_ids(cells, rows, cell_keys, splits, n_neighbors)
        per_split_columns.append("first_ids")
    else:
        cells = pin(cells)
    points = (
        cells.withColumns(
            {
                name: F.lit([getattr(split, name) for split in splits])
                for name in ("fold", "part")
            }
        )
        .withColumn("features", features.column)
        .select(*cell_keys, "features", F.inline(F.arrays_zip(*per_split_columns)))
        .filter(F.col("n_train") + F.col("n_test") > 0)
    )
    return TrainingData.measured(
        rows,
        splits,
        features,
        options,
        points,
        summary=_summarize_splits(points, features.size, options),
    )


def _with_first_ids(
    cells: DataFrame,
    rows: DataFrame,
    cell_keys: list[str],
    splits: Sequence[Split],
    wanted: int,
) -> DataFrame:
    """Add ``first_ids``: the ``wanted`` lowest training row ids of each cell, per split.

    One short list of a cell's lowest-id rows almost always covers all splits. The result is checked
    against the training counts and recomputed with a higher limit if it is incomplete.
    """
    train_flags = F.array(
        *[F.coalesce(split.train, F.lit(False)) for split in splits]
    ).alias("trains")
    training_rows = rows.filter(reduce(or_, (split.train for split in splits)))
    sorted_rows = F.sort_array(F.collect_list(F.struct("row_id", "trains"))).alias(
        "earliest"
    )

    def get_first_ids(_: Column, split_idx: Column) -> Column:
        split_rows = F.filter(
            F.coalesce("earliest", F.array()), lambda row: row["trains"][split_idx]
        )
        return F.slice(split_rows["row_id"], 1, wanted)

    expected_sizes = F.transform(
        "n_train", lambda n: F.least(n, F.lit(wanted)).cast("int")
    )
    is_complete = F.transform("first_ids", F.size) == expected_sizes
    row_limit = 8 * wanted
    while True:
        flagged_rows = top_rows(training_rows, cell_keys, ["row_id"], row_limit).select(
            *cell_keys, "row_id", train_flags
        )
        rows_by_cell = flagged_rows.groupBy(*cell_keys).agg(sorted_rows)
        cells_with_ids = cells.join(rows_by_cell, cell_keys, "left").withColumn(
            "first_ids", F.transform("n_train", get_first_ids)
        )
        cells_with_ids = pin(cells_with_ids.drop("earliest"))
        if cells_with_ids.filter(~is_complete).isEmpty():
            return cells_with_ids
        row_limit *= 4


def _summarize_splits(
    points: DataFrame, n_features: int, options: TrainingOptions
) -> DataFrame:
    moment_aggs = build_moment_aggregates(n_features, "n_train")
    train_classes = F.filter(
        collect_ordered(F.struct("label", "n"), "label"), lambda entry: entry["n"] > 0
    )

    def class_weight(entry: Column) -> Column:
        return (
            F.col("n") / (F.size("trained") * entry["n"])
            if options.balanced
            else F.lit(1.0)
        )

    return (
        points.groupBy(*SPLIT_KEYS, "label")
        .agg(
            F.count("*").alias("n_points"),
            F.count_if(F.col("n_train") > 0).alias("n_trained_points"),
            F.sum("n_test").alias("n_test"),
            *[value.alias(name) for name, value in moment_aggs.items()],
        )
        .groupBy(*SPLIT_KEYS)
        .agg(
            train_classes.alias("trained"),
            *[
                F.expr(f"sum({name}) AS {name}")
                for name in ("n_points", "n_trained_points", "n_test", *moment_aggs)
            ],
        )
        .filter(F.col("n") > 0)
        .transform(with_scaler, n_features)
        .select(
            *SPLIT_KEYS,
            F.col("n").alias("n_examples"),
            "n_test",
            F.col("trained.label").alias("classes"),
            F.col("trained.n").alias("class_sizes"),
            "means",
            "scales",
            "n_varying",
            "n_points",
            "n_trained_points",
            F.transform("trained", class_weight).alias("class_weights"),
            F.lit(options.seed).alias("seed"),
        )
    )
