"""Model rankings and the source tables for the comparison charts.

``summary_df`` has one row per model with its fold means, composite indexes and ``model_rank``,
which is the tiebreaker between models.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.numbers import weighted_count_if, round_off_noise
from foldwise.operators.metrics import INDEX_WEIGHTS
from foldwise.operators.skew import top_rows
from foldwise.schema import BASELINE

MATRIX_METRICS = ("f1_macro", "balanced_accuracy")


def _keys_without_target(keys: Sequence[str]) -> list[str]:
    return [key for key in keys if key != "target"]


def select_best_models(summary_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the model with the highest normalised index per comparison, with its F1 gain over the baseline."""
    baseline_f1 = F.max(
        F.when(F.col("model") == BASELINE, F.col("f1_macro_mean"))
    ).over(Window.partitionBy(*keys))
    with_gain_df = summary_df.withColumn(
        "f1_over_dummy", round_off_noise(F.col("f1_macro_mean") - baseline_f1)
    )
    best_df = top_rows(with_gain_df, keys, [F.desc("icn"), "model_rank"])
    return best_df.select(
        *keys, "model", "icn", "icn_raw", "f1_macro_mean", "f1_over_dummy"
    )


def count_model_wins(summary_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the comparisons each model appears in, and those it wins by F1 and by composite index."""

    def is_top_ranked(score: Column) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(*keys).orderBy(score.desc(), "model_rank")
            )
            == 1
        )

    return (
        summary_df.select(
            "model",
            is_top_ranked(round_off_noise("f1_macro_mean")).alias("f1"),
            is_top_ranked(F.col("icn")).alias("icn"),
        )
        .groupBy("model")
        .agg(
            F.count("*").alias("n_contests"),
            F.count_if("f1").alias("f1_wins"),
            F.count_if("icn").alias("icn_wins"),
        )
    )


def pivot_metrics_by_target(
    summary_df: DataFrame, keys: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Pivot mean F1 and balanced accuracy to one row per metric and model, with one column per target."""
    mean_cols = [F.col(f"{name}_mean").alias(name) for name in MATRIX_METRICS]
    return (
        summary_df.filter(F.col("target").isin(*targets))
        .unpivot([*keys, "model"], mean_cols, "metric", "score")
        .groupBy(*_keys_without_target(keys), "metric", "model")
        .agg(
            *[
                F.max(F.when(F.col("target") == name, F.col("score"))).alias(name)
                for name in targets
            ]
        )
    )


def metric_profiles(summary_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot six raw scores per model. The radar chart shows the index components but not the index itself."""
    score_cols = [
        *[F.col(f"{name}_mean").alias(name) for name in INDEX_WEIGHTS],
        "stability_raw",
        "icn_raw",
    ]
    return summary_df.unpivot(
        [*keys, "model"], score_cols, "metric", "score"
    ).withColumn("on_radar", F.col("metric") != "icn_raw")


def compare_index_to_mean(summary_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare each raw index with the mean over all targets and models in its study."""
    return (
        summary_df.select(*keys, "model", "icn_raw")
        .withColumn(
            "study_mean",
            F.avg("icn_raw").over(Window.partitionBy(*_keys_without_target(keys))),
        )
        .withColumn(
            "difference", round_off_noise(F.col("icn_raw") - F.col("study_mean"))
        )
    )


def rank_targets_by_difficulty(
    summary_df: DataFrame, target_stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Rank each study's targets from easiest to hardest by their best raw index."""
    rank = F.rank().over(
        Window.partitionBy(*_keys_without_target(keys)).orderBy(F.desc("icn_raw"))
    )
    return (
        top_rows(summary_df, keys, [F.desc("icn_raw"), "model_rank"])
        .join(target_stats_df, list(keys))
        .select(
            *keys,
            rank.alias("rank_no"),
            "model",
            "icn_raw",
            "f1_macro_mean",
            "n_classes",
            "n_min",
            "k_outer",
        )
    )


def build_forest_plot_data(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank models by ascending mean F1 and compute their error bar lengths. Requires ``model_rank``."""
    mean = F.col("score_mean")
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(round_off_noise(mean), "model_rank")
    )
    return intervals_df.filter(F.col("metric") == "f1_macro").select(
        *keys,
        "model",
        rank.alias("rank_no"),
        mean.alias("f1_mean"),
        (mean - F.col("ci_lower")).alias("error_low"),
        (F.col("ci_upper") - mean).alias("error_high"),
    )


def find_top_misclassifications(
    confusion_df: DataFrame, keys: Sequence[str], limit: int = 2
) -> DataFrame:
    """Return each model's majority and minority class recall and its ``limit`` most frequent misclassifications."""
    label, n_rows = F.col("label"), F.col("n_rows")
    is_correct = label == F.col("prediction")
    misclassification = F.struct(
        -n_rows,
        label,
        "prediction",
        F.format_string("%d>%d:%d", label, "prediction", n_rows).alias("text"),
    )
    recall = (F.col("hits") / F.col("support")).alias("recall")
    majority_class, minority_class = (
        F.min(F.struct(sort_key, label, recall))
        for sort_key in (-F.col("support"), F.col("support"))
    )
    return (
        confusion_df.groupBy(*keys, "model", "label", "prediction")
        .agg(F.sum(n_rows).alias("n_rows"))
        .groupBy(*keys, "model", "label")
        .agg(
            F.sum(n_rows).alias("support"),
            weighted_count_if(is_correct).alias("hits"),
            F.slice(
                F.sort_array(F.collect_list(F.when(~is_correct, misclassification))),
                1,
                limit,
            ).alias("mistakes"),
        )
        .groupBy(*keys, "model")
        .agg(
            majority_class["label"].alias("majority_label"),
            majority_class["recall"].alias("majority_recall"),
            minority_class["label"].alias("minority_label"),
            minority_class["recall"].alias("minority_recall"),
            F.slice(F.sort_array(F.flatten(F.collect_list("mistakes"))), 1, limit)[
                "text"
            ].alias("mistakes"),
        )
    )
