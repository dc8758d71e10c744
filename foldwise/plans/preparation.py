"""Jobs that turn forms into features, cross-validation folds and class weights."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.answers import is_complete
from foldwise.operators import features, folds
from foldwise.operators.skew import estimate_partition_count
from foldwise.schema import ANSWERS, STAGE, STUDY_TARGET
from foldwise.session import pin
from foldwise.sources.outputs import Output
from foldwise.sources.tables import read_screenings, read_table

log = logging.getLogger(__name__)


def prepare_examples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    targets: Sequence[str] = (),
) -> DataFrame:
    """Return a feature vector and label per complete form and target, and write the rejected row counts."""
    selected_targets = features.resolve_targets(targets)
    forms = read_screenings(spark, data_dir)
    Output(spark, out_dir, "examples").store(
        "rejected_rows", features.rejected_rows(forms, selected_targets), "csv"
    )
    vectors = forms.filter(is_complete()).select(
        "row_id", F.array(*ANSWERS).alias("features"), *selected_targets
    )
    return features.unpivot_targets(
        vectors, ["row_id", "features"], selected_targets
    ).select("row_id", "target", "label", "features")


def add_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an interaction feature (both correct) to complete forms for each pair of answers testing the same ability."""
    return features.with_interactions(
        read_screenings(spark, data_dir)
        .filter(is_complete())
        .select("row_id", *ANSWERS)
    )


def group_rare_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each study's rare stages into one new class, which may allow more folds."""
    columns = ["row_id", "study_id", STAGE]
    stages = read_screenings(spark, data_dir).select(*columns)
    return features.merge_rare_classes(
        stages, ["study_id"], STAGE, "grouped_gds"
    ).select(*columns, "grouped_gds")


def _load_labelled_members(spark: SparkSession, data_dir: str) -> DataFrame:
    members = read_table(spark, data_dir, "fold_members")
    # Repartition by row_id so that deduplicating members and joining their forms share one shuffle.
    repartitioned = members.repartition(
        estimate_partition_count(spark, members.count()), "row_id"
    )
    joined = features.join_member_forms(
        repartitioned, read_screenings(spark, data_dir), STUDY_TARGET
    )
    return joined.filter(F.col("label").isNotNull())


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each held-out form using only its training split's statistics, to avoid data leakage."""
    members = pin(_load_labelled_members(spark, data_dir).drop("label"))
    return features.standardize_held_out(
        members, STUDY_TARGET, features.build_answer_features()
    ).drop("pattern")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights per training split, so that rare and common classes contribute equally."""
    return features.compute_balanced_class_weights(
        _load_labelled_members(spark, data_dir), STUDY_TARGET
    )


def fold_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outer and inner fold counts for each study's selected targets, or the reason none are possible."""
    examples = features.unpivot_targets(
        read_screenings(spark, data_dir).filter(is_complete()), ["study_id"]
    )
    return folds.plan_study_folds(read_table(spark, data_dir, "studies"), examples)


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = folds.OUTER_SEED
) -> DataFrame:
    """Assign examples to stratified folds per target; log and skip targets that cannot be stratified."""
    examples = features.examples(read_screenings(spark, data_dir)).drop("pattern")
    for summary in (
        folds.summarize_classes(examples, ["target"])
        .filter(F.col("n_min") < 2)
        .collect()
    ):
        log.warning(
            "%s cannot be split into stratified folds: a class has a single example",
            summary.target,
        )
    assignments = folds.assign_stratified_folds(examples, ["target"], seed=seed)
    return assignments.filter(F.col("n_min") > 1).select(
        "target", "row_id", "label", "k_outer", "fold"
    )


def shuffled_folds(
    spark: SparkSession, data_dir: str, seed: int = folds.INNER_SEED + 1
) -> DataFrame:
    """Randomly split each study's complete forms into two folds, for data with too few examples to stratify."""
    forms = (
        read_screenings(spark, data_dir)
        .filter(is_complete())
        .select("row_id", "study_id")
    )
    return folds.assign_shuffled_folds(forms, ["study_id"], 2, seed)


def inner_folds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split each outer training set into inner folds for tuning, and write a warning where a class is too small."""
    members = pin(_load_labelled_members(spark, data_dir).drop("pattern"))
    fold_plans = pin(
        folds.plan_inner_folds(
            features.count_fold_classes(members, STUDY_TARGET), STUDY_TARGET
        )
    )
    warnings = fold_plans.filter(F.col("message").isNotNull()).select(
        *STUDY_TARGET, "fold", "message"
    )
    Output(spark, out_dir, "inner-folds").store("fold_warnings", warnings, "csv")
    return folds.inner_folds(members, fold_plans, STUDY_TARGET)


def fold_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the training and test rows of every outer fold."""
    return folds.expand_fold_roles(
        read_table(spark, data_dir, "fold_members"), STUDY_TARGET
    )


def respondent_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out forms whose respondent is also in the training split, since resubmitted forms inflate scores."""
    members = read_table(spark, data_dir, "fold_members")
    return folds.count_respondent_leakage(
        members, read_screenings(spark, data_dir), STUDY_TARGET
    )
