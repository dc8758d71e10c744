"""Cross-validation fold assignments for whole datasets, persisted once and shared by every model.

A dataset here is one target of a job, so the number of datasets stays small regardless of table
size, and their fold counts are safe to collect to the driver.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from foldwise.config import ValidationConfig
from foldwise.functions.arrays import collect_ordered
from foldwise.models.training import Split
from foldwise.operators import features, folds
from foldwise.schema import ANSWERS, TARGETS
from foldwise.sources.outputs import Output

log = logging.getLogger(__name__)

DATASET_KEYS = ["dataset"]


@dataclass(frozen=True)
class CVDesign:
    """Examples with their fold assignments, the resulting splits, and any skipped datasets or warnings."""

    rows: DataFrame
    splits: Sequence[Split]
    # Maps each skipped dataset to the reason it was skipped.
    skipped: dict[str, str]
    # One entry (dataset, fold, message) per outer fold whose inner folds were reduced or left unstratified.
    warnings: Sequence[dict] = ()


def pool_examples(
    forms: DataFrame, targets: Sequence[str] = TARGETS, answers: Sequence[str] = ANSWERS
) -> DataFrame:
    """Pool the examples of all studies, treating each target as a ``dataset``."""
    return features.examples(forms, targets, answers).withColumnRenamed(
        "target", "dataset"
    )


def lookup_by_dataset(values: dict[str, object], data_type: str) -> Column:
    """Map each row's dataset to its entry in ``values``, or to null if it has none."""
    cases = [
        F.when(F.col("dataset") == dataset, F.lit(value))
        for dataset, value in values.items()
    ]
    return F.coalesce(*cases, F.lit(None)).cast(data_type)


def _find_unsplittable_datasets(summaries: Sequence[Row]) -> dict[str, str]:
    skipped = {}
    for summary in summaries:
        if summary.n_classes < 2 or summary.n_min < 2:
            skipped[summary.dataset] = (
                "it has only one class"
                if summary.n_classes < 2
                else "a class has a single example"
            )
            log.warning(
                "%s cannot be split: %s", summary.dataset, skipped[summary.dataset]
            )
    return skipped


def _make_holdout_split(fold: int) -> Split:
    return Split(fold, 0, F.col("fold") != fold, F.col("fold") == fold)


def build_kfold_design(
    examples: DataFrame, max_folds: int, seed: int, output: Output
) -> CVDesign:
    """Build a stratified k-fold design and write its fold assignments to the ``folds`` table."""
    summaries = folds.summarize_classes(examples, DATASET_KEYS).collect()
    skipped = _find_unsplittable_datasets(summaries)
    assigned_df = folds.assign_stratified_folds(
        examples.filter(~F.col("dataset").isin(*skipped)), DATASET_KEYS, max_folds, seed
    )
    folds_df = output.store("folds", assigned_df.select(*examples.columns, "fold"))
    return CVDesign(
        folds_df,
        [_make_holdout_split(fold) for fold in range(1, max_folds + 1)],
        skipped,
    )


def build_nested_design(
    examples: DataFrame, validation: ValidationConfig, output: Output
) -> CVDesign:
    """Build a nested cross-validation design, assigning outer and inner folds in a single shuffle.

    In the persisted ``folds`` table, ``inner_folds`` holds a row's inner fold for each outer fold,
    and null for the outer fold in which the row is held out.
    """
    class_counts = examples.groupBy(*DATASET_KEYS, "label").count()
    fold_class_counts = folds.compute_expected_fold_class_counts(
        class_counts, DATASET_KEYS, validation.max_outer_folds
    )
    grouped_schemes = folds.plan_inner_folds(
        fold_class_counts, DATASET_KEYS, validation.max_inner_folds
    ).groupBy(*DATASET_KEYS)
    plans = (
        grouped_schemes.agg(
            collect_ordered(
                F.struct("fold", "k_inner", "stratified", "message"), "fold"
            ).alias("schemes")
        )
        .join(folds.summarize_classes(examples, DATASET_KEYS), DATASET_KEYS, "right")
        .collect()
    )
    skipped = _find_unsplittable_datasets(plans)
    schemes_by_dataset = {
        plan.dataset: plan.schemes
        for plan in sorted(plans)
        if plan.dataset not in skipped
    }

    k_inner = {
        name: [scheme.k_inner for scheme in schemes]
        for name, schemes in schemes_by_dataset.items()
    }
    splittable_df = examples.filter(~F.col("dataset").isin(*skipped))
    assigned_df = folds.with_inner_folds(
        folds.assign_stratified_folds(
            splittable_df,
            DATASET_KEYS,
            validation.max_outer_folds,
            validation.outer_seed,
        ),
        lookup_by_dataset(k_inner, "array<int>"),
        lookup_by_dataset(
            {name: math.lcm(*counts) for name, counts in k_inner.items()}, "bigint"
        ),
        validation.max_outer_folds,
        validation.inner_seed,
    ).select(*examples.columns, "fold", "inner_folds")
    unstratified_folds = {
        name: [scheme.fold for scheme in schemes if not scheme.stratified]
        for name, schemes in schemes_by_dataset.items()
    }
    if any(unstratified_folds.values()):
        assigned_df = _reassign_unstratified_inner_folds(
            assigned_df, unstratified_folds, validation
        )

    def make_inner_split(fold: int, inner_fold: int) -> Split:
        inner_fold_col = F.col("inner_folds")[fold - 1]
        return Split(
            fold, inner_fold, inner_fold_col != inner_fold, inner_fold_col == inner_fold
        )

    outer_folds = range(1, validation.max_outer_folds + 1)
    inner_folds = range(
        1, max(2, min(validation.max_inner_folds, validation.max_outer_folds)) + 1
    )
    warnings = [
        {"dataset": name, "fold": scheme.fold, "message": scheme.message}
        for name, schemes in schemes_by_dataset.items()
        for scheme in schemes
        if scheme.message
    ]
    splits = [
        *map(_make_holdout_split, outer_folds),
        *[
            make_inner_split(fold, inner_fold)
            for fold in outer_folds
            for inner_fold in inner_folds
        ],
    ]
    return CVDesign(output.store("folds", assigned_df), splits, skipped, warnings)


def _reassign_unstratified_inner_folds(
    assigned_df: DataFrame,
    unstratified_folds: dict[str, list[int]],
    validation: ValidationConfig,
) -> DataFrame:
    """Reassign inner folds without stratification for the outer folds listed per dataset.

    A training class can have a single row only when there are two outer folds, so each affected
    row belongs to exactly one outer training set.
    """
    train_fold = 3 - F.col("fold")
    is_affected = F.array_contains(
        lookup_by_dataset(unstratified_folds, "array<int>"), train_fold
    )
    reassigned_df = folds.assign_shuffled_folds(
        assigned_df.filter(is_affected),
        [*DATASET_KEYS, "fold"],
        2,
        train_fold + validation.inner_seed,
        "half",
    )
    inner_folds = [
        F.when(train_fold == fold, F.col("half"))
        for fold in range(1, validation.max_outer_folds + 1)
    ]
    return assigned_df.filter(~is_affected).unionByName(
        reassigned_df.withColumn("inner_folds", F.array(*inner_folds)).drop("half")
    )
