"""Jobs that compute metrics and diagnostics from the logged held-out predictions."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators import diagnostics, metrics
from foldwise.plans.logged import load_logged_comparison
from foldwise.schema import MODELS, STUDY_TARGET
from foldwise.session import pin
from foldwise.sources.outputs import Output


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, balanced accuracy and macro precision, recall and F1 for each outer fold."""
    return load_logged_comparison(spark, data_dir).fold_scores


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each model's fold scores, plus its F1 stability."""
    comparison = load_logged_comparison(spark, data_dir)
    return metrics.summarize_folds(comparison.fold_scores, comparison.keys)


def composite_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's composite index: raw to compare targets, normalised to rank models within a target."""
    comparison = load_logged_comparison(spark, data_dir)
    return comparison.summary.select(
        *comparison.keys, "model", "icn_raw", "stability", "icn"
    )


def selection_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the selection bias from tuning: the best inner CV score minus the held-out score."""
    return load_logged_comparison(spark, data_dir, tuning=True).bias


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's confusion matrix, pooled across folds."""
    comparison = load_logged_comparison(spark, data_dir)
    return metrics.build_confusion_cells(comparison.classes, comparison.keys).drop(
        "rate"
    )


def confusion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each best model's confusion matrix, with rates normalised by true class."""
    comparison = load_logged_comparison(spark, data_dir, shared={"confusion"})
    return metrics.build_confusion_cells(
        comparison.of_best_models(comparison.classes), comparison.keys
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 pooled across folds, plus their averages."""
    comparison = load_logged_comparison(spark, data_dir)
    return metrics.build_classification_report(comparison.classes, comparison.keys)


def _find_zero_recall_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    margins = metrics.compute_class_margins(
        load_logged_comparison(spark, data_dir).confusion, [*STUDY_TARGET, "model"]
    )
    return diagnostics.never_recalled(metrics.with_class_scores(margins), STUDY_TARGET)


def zero_recall_classes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each model's zero-recall classes, and write them both in long format and pivoted by model."""
    zero_recall_df = pin(_find_zero_recall_classes(spark, data_dir))
    Output(spark, out_dir, "zero-recall").report(
        {
            "zero_recall_classes": lambda: zero_recall_df,
            "zero_recall_by_model": lambda: diagnostics.never_recalled_by_model(
                zero_recall_df, STUDY_TARGET, MODELS
            ),
        }
    )
    return zero_recall_df


def zero_recall_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot zero-recall classes into one row per class and one column per model, showing which models miss each."""
    return diagnostics.never_recalled_by_model(
        _find_zero_recall_classes(spark, data_dir), STUDY_TARGET, MODELS
    )


def low_support_classes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each model's scores on classes whose support is too low for reliable metrics."""
    comparison = load_logged_comparison(spark, data_dir, shared={"classes"})
    low_support_df = diagnostics.thin_classes(
        comparison.supports, comparison.classes, comparison.specs, comparison.keys
    )
    return Output(spark, out_dir, "low-support").store(
        "low_support_classes", low_support_df, "csv"
    )


def fold_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of each model's F1 across folds, including the outlier folds."""
    comparison = load_logged_comparison(spark, data_dir)
    return diagnostics.fold_boxes(comparison.fold_scores, comparison.keys)
