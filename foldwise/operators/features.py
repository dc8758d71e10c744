"""Feature engineering on forms: features, labels, rare class merging, scaling and class weights."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.answers import (
    is_complete,
    get_target_label,
    pattern,
    unpack_features,
)
from foldwise.functions.numbers import is_finite
from foldwise.operators.skew import lookup_join
from foldwise.schema import ANSWER_GROUPS, ANSWERS, TARGETS

RARE_CLASS_SUPPORT = 50
# A variance this small relative to the mean square is floating-point error from summing a constant feature.
_CONSTANT_VARIANCE_THRESHOLD = 1e-14


@dataclass(frozen=True)
class FeatureSet:
    """Specification of how to derive ``size`` features from an example.

    If ``terms`` is set, the features are unpacked from the answer pattern after duplicate examples
    have been aggregated into counts. Otherwise they are read from the ``features`` column.
    """

    size: int
    terms: tuple[tuple[int, ...], ...] | None = None

    @property
    def carried(self) -> list[str]:
        """The columns other than ``pattern`` that are required to build the features."""
        return ["features"] if self.terms is None else []

    @property
    def column(self) -> Column:
        """The column expression for the feature array."""
        return F.col("features") if self.terms is None else unpack_features(self.terms)


def build_answer_features(
    answers: Sequence[str] = ANSWERS, groups: Mapping[str, Sequence[str]] | None = None
) -> FeatureSet:
    """Build a feature set of the answers, followed by the pairwise interactions within ``groups`` if given."""
    pairs = [
        tuple(answers.index(name) for name in pair)
        for pair in get_interaction_pairs(groups or {}).values()
    ]
    terms = (*[(bit,) for bit in range(len(answers))], *pairs)
    return FeatureSet(len(terms), terms)


def get_interaction_pairs(
    groups: Mapping[str, Sequence[str]] = ANSWER_GROUPS,
) -> dict[str, tuple[str, str]]:
    """Return the pairs of answers within each group, keyed by interaction column name."""
    pairs = {}
    for group in groups.values():
        for first, second in combinations(group, 2):
            name = f"{first[:3]}_x_{second[:3]}"
            if name in pairs:
                raise ValueError(
                    f"{pairs[name]} and {(first, second)} would both be named {name}"
                )
            pairs[name] = (first, second)
    return pairs


def with_interactions(
    forms: DataFrame, groups: Mapping[str, Sequence[str]] = ANSWER_GROUPS
) -> DataFrame:
    """Add an interaction column for each pair of answers in a group: 1 if both are correct, otherwise 0."""
    return forms.withColumns(
        {
            name: F.expr(f"double(`{a}` = 1 AND `{b}` = 1)")
            for name, (a, b) in get_interaction_pairs(groups).items()
        }
    )


def resolve_targets(
    requested: Sequence[str], known: Sequence[str] = TARGETS
) -> list[str]:
    """Return the distinct requested targets, or all if none is requested. Raise ``ValueError`` on unknown names."""
    unknown = [name for name in requested if name not in known]
    if unknown:
        raise ValueError(
            f"Unknown targets: {', '.join(unknown)}. Expected any of: {', '.join(known)}"
        )
    return list(dict.fromkeys(requested or known))


def unpivot_targets(
    forms: DataFrame, id_columns: Sequence[str], targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Unpivot to one row per form and non-null target, with ``target`` and ``label`` columns, in a single scan."""
    return forms.unpivot(list(id_columns), list(targets), "target", "label").filter(
        F.col("label").isNotNull()
    )


def filter_complete_forms(
    forms: DataFrame, extra_columns: Sequence[str], answers: Sequence[str] = ANSWERS
) -> DataFrame:
    """Return ``row_id``, ``pattern`` and ``extra_columns`` for forms whose answers are all 0 or 1."""
    return forms.filter(is_complete(answers)).select(
        "row_id", pattern(answers).alias("pattern"), *extra_columns
    )


def examples(
    forms: DataFrame, targets: Sequence[str] = TARGETS, answers: Sequence[str] = ANSWERS
) -> DataFrame:
    """Return ``row_id``, ``pattern``, ``target`` and ``label`` for each complete form and non-null target."""
    return unpivot_targets(
        filter_complete_forms(forms, targets, answers), ["row_id", "pattern"], targets
    )


def rejected_rows(
    forms: DataFrame, targets: Sequence[str] = TARGETS, answers: Sequence[str] = ANSWERS
) -> DataFrame:
    """Count valid examples and rejected forms per target, with a breakdown by rejection reason."""
    complete = F.col("complete")
    labelled = F.col("label").isNotNull()
    return (
        forms.select(is_complete(answers).alias("complete"), *targets)
        .unpivot(["complete"], list(targets), "target", "label")
        .groupBy("target")
        .agg(
            F.count_if(complete & labelled).alias("n_examples"),
            F.count_if(~(complete & labelled)).alias("n_rejected"),
            F.count_if(~complete).alias("n_incomplete"),
            F.count_if(complete & ~labelled).alias("n_unlabelled"),
        )
    )


def infer_vector_size(df: DataFrame, vector_column: str) -> int:
    """Return the most common non-zero vector length, preferring the smallest on ties, or 1 if there is none."""
    size_counts = (
        df.groupBy(F.array_size(vector_column).alias("width"))
        .count()
        .filter(F.col("width") > 0)
    )
    most_common = size_counts.orderBy(F.desc("count"), "width").first()
    return most_common.width if most_common else 1


def build_vector_examples(
    df: DataFrame,
    id_column: str,
    vector_column: str,
    size: int,
    label_column: str = "label",
) -> DataFrame:
    """Return ``row_id``, ``label``, ``features`` and ``pattern`` for labelled rows with ``size`` finite values.

    The pattern is a 64-bit hash of the vector, used to deduplicate vectors for search and training.
    """
    is_valid = (
        F.col(label_column).isNotNull()
        & (F.size(vector_column) == size)
        & F.forall(vector_column, is_finite)
    )
    return df.filter(is_valid).select(
        F.col(id_column).cast("bigint").alias("row_id"),
        F.col(label_column).cast("int").alias("label"),
        F.col(vector_column).alias("features"),
        F.xxhash64(F.col(vector_column).cast("array<double>")).alias("pattern"),
    )


def join_member_forms(
    members: DataFrame, forms: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join deduplicated fold members to complete forms, adding ``pattern`` and a nullable ``label``."""
    return (
        members.select(*keys, "row_id", "fold")
        .distinct()
        .join(filter_complete_forms(forms, TARGETS), "row_id")
        .select(*keys, "row_id", "fold", "pattern", get_target_label().alias("label"))
    )


def find_rare_classes(
    df: DataFrame,
    keys: Sequence[str],
    label_column: str,
    min_support: int = RARE_CLASS_SUPPORT,
) -> DataFrame:
    """Return each key's classes with fewer than ``min_support`` rows, with ``merged`` set to its highest label plus 1."""
    return (
        df.filter(F.col(label_column).isNotNull())
        .groupBy(*keys, label_column)
        .count()
        .withColumn("highest", F.max(label_column).over(Window.partitionBy(*keys)))
        .filter(F.col("count") < min_support)
        .select(*keys, label_column, (F.col("highest") + 1).alias("merged"))
    )


def merge_rare_classes(
    df: DataFrame,
    keys: Sequence[str],
    label_column: str,
    output_column: str,
    min_support: int = RARE_CLASS_SUPPORT,
) -> DataFrame:
    """Add ``output_column``: the label, with each key's rare classes merged into one new class in a single pass."""
    joined = lookup_join(
        df,
        find_rare_classes(df, keys, label_column, min_support),
        [*keys, label_column],
        "left",
    )
    return joined.withColumn(output_column, F.coalesce("merged", label_column)).drop(
        "merged"
    )


def build_moment_aggregates(size: int, weight: str) -> dict[str, Column]:
    """Build named aggregates for the weighted count and each feature's weighted sum and sum of squares."""
    exprs = {"n": f"sum({weight})"}
    for i in range(size):
        value = f"double(features[{i}])"
        exprs |= {
            f"sum_{i}": f"sum({weight} * {value})",
            f"square_{i}": f"sum({weight} * {value} * {value})",
        }
    return {name: F.expr(expr) for name, expr in exprs.items()}


def with_scaler(sums: DataFrame, size: int) -> DataFrame:
    """Add ``means``, ``scales`` and ``n_varying``, derived from the ``build_moment_aggregates`` columns.

    A feature's scale is its population standard deviation, or 1 if it is constant.
    """

    def build_mean_array(prefix: str) -> Column:
        return F.expr(f"array({', '.join(f'{prefix}_{i} / n' for i in range(size))})")

    def stddev_or_null(mean: Column, mean_square: Column) -> Column:
        variance = mean_square - mean * mean
        return F.when(
            variance > _CONSTANT_VARIANCE_THRESHOLD * mean_square, F.sqrt(variance)
        )

    stddevs = F.zip_with("means", build_mean_array("square"), stddev_or_null)
    return sums.withColumn("means", build_mean_array("sum")).withColumns(
        {
            "scales": F.transform(stddevs, lambda value: F.coalesce(value, F.lit(1.0))),
            "n_varying": F.size(F.filter(stddevs, F.isnotnull)),
        }
    )


def standardize_features(size: int) -> Column:
    """Return the ``features`` column standardized by the ``means`` and ``scales`` columns."""
    return F.expr(
        f"array({', '.join(f'(features[{i}] - means[{i}]) / scales[{i}]' for i in range(size))})"
    )


def standardize_held_out(
    members: DataFrame, keys: Sequence[str], feature_set: FeatureSet
) -> DataFrame:
    """Add ``scaled``: each row's features standardized by the mean and scale of the *other* folds of its key.

    Rows are aggregated once per fold; a training split's sums are its key's totals minus the held-out fold's sums.
    """
    fold_keys = [*keys, "fold"]
    aggregates = build_moment_aggregates(feature_set.size, "1")
    by_fold = members.withColumn("features", feature_set.column).groupBy(*fold_keys)
    scalers = (
        by_fold.agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .select(
            *fold_keys,
            *[
                (F.sum(name).over(Window.partitionBy(*keys)) - F.col(name)).alias(name)
                for name in aggregates
            ],
        )
        .filter(F.col("n") > 0)
        .transform(with_scaler, feature_set.size)
        .select(*fold_keys, "means", "scales")
    )
    joined = lookup_join(members, scalers, fold_keys).withColumn(
        "features", feature_set.column
    )
    return joined.select(
        *members.columns, standardize_features(feature_set.size).alias("scaled")
    )


def count_fold_classes(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``count`` of members per key, fold and label."""
    return members.groupBy(*keys, "fold", "label").count()


def compute_training_class_sizes(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_class`` and ``n_folds`` for each training split from the output of ``count_fold_classes``.

    ``n_class`` is a label's row count in the other folds. Labels with no such rows are omitted.
    """
    return (
        counts.withColumn(
            "folds", F.collect_set("fold").over(Window.partitionBy(*keys))
        )
        .select(
            *keys,
            "label",
            "count",
            F.size("folds").alias("n_folds"),
            F.explode(F.array_remove("folds", F.col("fold"))).alias("fold"),
        )
        .groupBy(*keys, "n_folds", "fold", "label")
        .agg(F.sum("count").alias("n_class"))
    )


def compute_balanced_class_weights(
    members: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute class weights that give every class in a training split the same total weight."""
    split_window = Window.partitionBy(*keys, "fold")
    weight = F.sum("n_class").over(split_window) / (
        F.count("*").over(split_window) * F.col("n_class")
    )
    class_sizes = compute_training_class_sizes(count_fold_classes(members, keys), keys)
    return class_sizes.select(*keys, "fold", "label", "n_class", weight.alias("weight"))
