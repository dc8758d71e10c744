"""Classification metrics from held-out predictions.

``confusion_counts`` is the only metric step that scales with the number of predictions. Later steps
use its output, which has at most models x folds x classes squared rows per comparison. ``keys``
are the columns that identify one model comparison, such as a study and a target.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.arrays import collect_ordered
from foldwise.functions.numbers import (
    EPSILON,
    ratio,
    weighted_count_if,
    round_off_noise,
    spread,
)

METRICS = (
    "accuracy",
    "balanced_accuracy",
    "precision_macro",
    "recall_macro",
    "f1_macro",
)
CLASS_SCORES = ("precision_score", "recall_score", "f1_score")

# The weights of the composite index (ICN).
INDEX_WEIGHTS = {
    "f1_macro": 0.40,
    "balanced_accuracy": 0.25,
    "recall_macro": 0.20,
    "precision_macro": 0.10,
}
STABILITY_WEIGHT = 0.05


def deduplicate_predictions(
    prediction_log: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop null predictions and duplicate deliveries from a prediction log."""
    non_null_df = prediction_log.filter(F.col("prediction").isNotNull())
    return non_null_df.select(
        *keys, "model", "row_id", "fold", "label", "prediction"
    ).distinct()


def confusion_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows (``n_rows``) per model, fold, label and prediction."""
    return predictions.groupBy(*keys, "model", "fold", "label", "prediction").agg(
        F.count("*").alias("n_rows")
    )


def label_supports(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each true label's ``support``: the number of distinct rows with a prediction from any model."""
    return (
        predictions.select(*keys, "label", "row_id")
        .distinct()
        .groupBy(*keys, "label")
        .agg(F.count("*").alias("support"))
    )


def compute_class_margins(
    confusion_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``support``, ``predicted`` and ``hits`` (true positives) per true or predicted class in a group."""
    class_label = F.col("side")
    cell_classes = F.when(
        F.col("label") == F.col("prediction"), F.array("label")
    ).otherwise(F.array("label", "prediction"))
    is_actual = F.col("label") == class_label
    is_predicted = F.col("prediction") == class_label
    return (
        confusion_df.withColumn("side", F.explode(cell_classes))
        .groupBy(*group_cols, "side")
        .agg(
            weighted_count_if(is_actual).alias("support"),
            weighted_count_if(is_predicted).alias("predicted"),
            weighted_count_if(is_actual & is_predicted).alias("hits"),
        )
        .withColumnRenamed("side", "label")
    )


def with_class_scores(margins: DataFrame) -> DataFrame:
    """Add precision, recall and F1 to class margins. A score is 0 when its denominator is 0."""
    return margins.withColumns(
        {
            "precision_score": ratio("hits", "predicted"),
            "recall_score": ratio("hits", "support"),
            "f1_score": ratio(2 * F.col("hits"), F.col("support") + F.col("predicted")),
        }
    )


def scores(confusion_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and the five metrics for each group of confusion counts.

    Balanced accuracy averages over the true classes only; the macro metrics also include classes
    that appear only in the predictions.
    """
    return (
        with_class_scores(compute_class_margins(confusion_df, group_cols))
        .groupBy(*group_cols)
        .agg(
            F.sum("support").alias("n_rows"),
            (F.sum("hits") / F.sum("support")).alias("accuracy"),
            F.avg(F.when(F.col("support") > 0, F.col("recall_score"))).alias(
                "balanced_accuracy"
            ),
            F.avg("precision_score").alias("precision_macro"),
            F.avg("recall_score").alias("recall_macro"),
            F.avg("f1_score").alias("f1_macro"),
        )
    )


def summarize_folds(fold_scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each model's metric means and sample standard deviations across folds, plus ``stability_raw``."""
    metric_aggs = [
        agg_expr
        for name in METRICS
        for agg_expr in (
            F.avg(name).alias(f"{name}_mean"),
            spread(name).alias(f"{name}_std"),
        )
    ]
    return (
        fold_scores.groupBy(*keys, "model")
        .agg(F.count("*").cast("int").alias("n_folds"), *metric_aggs)
        .withColumn("stability_raw", F.greatest(F.lit(0.0), 1 - F.col("f1_macro_std")))
    )


def with_composite_index(summary_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``icn_raw``, which is comparable across targets, and ``stability`` and ``icn``, which are not.

    The last two min-max scale each component across the models in a comparison.
    If a comparison has only one model, its raw values are used.
    """
    comparison_window = Window.partitionBy(*keys)
    component_cols = {
        f"_{name}": round_off_noise(f"{name}_mean") for name in INDEX_WEIGHTS
    }

    def min_max_scale(name: str) -> Column:
        min_value = F.min(name).over(comparison_window)
        max_value = F.max(name).over(comparison_window)
        has_multiple_models = F.count("*").over(comparison_window) > 1
        return F.when(
            has_multiple_models,
            (F.col(name) - min_value) / (max_value - min_value + EPSILON),
        ).otherwise(F.col(name))

    def compute_index(get_component: Callable[[str], Column]) -> Column:
        weighted_sum = sum(
            weight * get_component(f"_{name}") for name, weight in INDEX_WEIGHTS.items()
        )
        return round_off_noise(
            weighted_sum + STABILITY_WEIGHT * (1 - get_component("f1_macro_std"))
        )

    index_cols = {
        "icn_raw": compute_index(F.col),
        "stability": round_off_noise(1 - min_max_scale("f1_macro_std")),
        "icn": compute_index(min_max_scale),
    }
    return (
        summary_df.withColumns(component_cols)
        .withColumns(index_cols)
        .drop(*component_cols)
    )


def compute_tuning_bias(
    fold_scores: DataFrame, winners_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute how far the best inner scores exceed held-out macro F1, over the folds that have both."""
    return (
        fold_scores.join(winners_df, [*keys, "model", "fold"])
        .groupBy(*keys, "model")
        .agg(
            F.count("*").cast("int").alias("n_folds"),
            round_off_noise(F.avg("inner_score")).alias("inner_mean"),
            spread("inner_score").alias("inner_std"),
            round_off_noise(F.avg("f1_macro")).alias("outer_mean"),
            collect_ordered(
                round_off_noise(F.col("inner_score") - F.col("f1_macro")), "fold"
            ).alias("fold_bias"),
            round_off_noise(F.avg("inner_score") - F.avg("f1_macro")).alias(
                "selection_bias"
            ),
        )
    )


def pool_class_metrics(confusion_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pool the folds and return the margins, scores and confusion matrix row for each model and class.

    The classes (``labels``) are the true labels of the whole comparison, so all its models get tables
    of the same shape. ``cells`` counts the class's rows by predicted class, in ``labels`` order.
    """
    model_keys = [*keys, "model"]
    label, n_rows = F.col("label"), F.col("n_rows")
    is_actual = F.col("actual") == label
    is_predicted = F.col("prediction") == label
    counts_by_prediction = F.map_from_entries(
        F.collect_list(F.when(is_actual, F.struct("prediction", n_rows)))
    )
    return (
        confusion_df.groupBy(*model_keys, label.alias("actual"), "prediction")
        .agg(F.sum(n_rows).alias("n_rows"))
        .withColumn(
            "labels",
            F.sort_array(F.collect_set("actual").over(Window.partitionBy(*keys))),
        )
        .withColumn("label", F.explode("labels"))
        .groupBy(*model_keys, "label")
        .agg(
            F.first("labels").alias("labels"),
            weighted_count_if(is_actual).alias("support"),
            weighted_count_if(is_predicted).alias("predicted"),
            weighted_count_if(is_actual & is_predicted).alias("hits"),
            counts_by_prediction.alias("counts"),
        )
        .withColumn(
            "cells",
            F.transform(
                "labels",
                lambda predicted_label: F.coalesce(
                    F.col("counts")[predicted_label], F.lit(0)
                ),
            ),
        )
        .drop("counts")
        .transform(with_class_scores)
    )


def build_confusion_cells(
    class_metrics_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return every cell of each model's confusion matrix, with ``n_rows`` and its ``rate`` within the true label."""
    row_total = F.aggregate(
        "cells", F.lit(0).cast("bigint"), lambda acc, cell: acc + cell
    )
    return (
        class_metrics_df.withColumn("line_total", row_total)
        .select(
            *keys,
            "model",
            "label",
            "line_total",
            F.inline(F.arrays_zip("labels", "cells")),
        )
        .withColumnsRenamed({"labels": "prediction", "cells": "n_rows"})
        .withColumn("rate", F.col("n_rows") / (F.col("line_total") + EPSILON))
        .drop("line_total")
    )


def build_classification_report(
    class_metrics_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each model's per-class scores, followed by 'macro avg', 'weighted avg' and 'accuracy' rows."""

    def build_report_row(
        class_name: Column, score_fn: Callable[[str], Column], support: Column
    ) -> Column:
        score_cols = [score_fn(score).alias(score) for score in CLASS_SCORES]
        return F.struct(
            class_name.alias("class_name"), *score_cols, support.alias("support")
        )

    n_rows = F.sum("support")
    average_rows = F.array(
        build_report_row(F.lit("macro avg"), F.avg, n_rows),
        build_report_row(
            F.lit("weighted avg"),
            lambda score: F.sum(F.col(score) * F.col("support")) / n_rows,
            n_rows,
        ),
        build_report_row(F.lit("accuracy"), lambda _: F.sum("hits") / n_rows, n_rows),
    )
    class_rows = F.collect_list(
        build_report_row(F.col("label").cast("string"), F.col, F.col("support"))
    )
    report_df = class_metrics_df.groupBy(*keys, "model").agg(
        F.concat(class_rows, average_rows).alias("lines")
    )
    return report_df.select(*keys, "model", F.inline("lines"))
