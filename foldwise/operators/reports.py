"""Report tables for a model comparison: summary, formatted results, details and per-class tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import collect_ordered
from foldwise.functions.numbers import format_fixed, format_ratio
from foldwise.operators import diagnostics, metrics, rankings, search, significance
from foldwise.operators.catalog import (
    list_report_models,
    with_model_name,
    with_model_rank,
)
from foldwise.operators.comparison import Comparison
from foldwise.operators.folds import MAX_INNER_FOLDS, inner_fold_count
from foldwise.schema import MODELS, TARGETS

# Labels that report consumers expect: the two statuses and the confusion matrix's top-left header cell.
IMPLEMENTED = "Implementado"
NOT_IMPLEMENTED = "No implementado"
MATRIX_CORNER = "real/predicho"

SUMMARY_SCORES = (
    "f1_macro_mean",
    "f1_macro_std",
    "balanced_accuracy_mean",
    "recall_macro_mean",
    "precision_macro_mean",
    "stability_raw",
    "stability",
    "icn_raw",
    "icn",
    "selection_bias",
)

TableBuilders = dict[str, Callable[[], DataFrame]]


def _join_model_results(comparison: Comparison) -> DataFrame:
    """Join the metadata and results of each reported model into one row."""
    model_keys = [*comparison.keys, "model"]
    param_modes_df = search.select_most_frequent_settings(
        comparison.winners, comparison.keys
    )
    return (
        with_model_name(
            list_report_models(comparison.summary, comparison.keys, comparison.specs),
            comparison.specs,
        )
        .join(comparison.specs.select("model", "note"), "model", "left")
        .join(comparison.shapes, comparison.keys)
        .join(comparison.summary, model_keys, "left")
        .join(comparison.bias.select(*model_keys, "selection_bias"), model_keys, "left")
        .join(
            param_modes_df.select(*model_keys, "best_params_mode"), model_keys, "left"
        )
    )


def build_summary_table(comparison: Comparison) -> DataFrame:
    """Return one row of scores per model. Disabled models get their note in ``message`` instead."""
    has_run = F.col("ran")
    return _join_model_results(comparison).select(
        *comparison.keys,
        "model",
        "model_name",
        F.when(has_run, IMPLEMENTED).otherwise(NOT_IMPLEMENTED).alias("status"),
        "n_min",
        "k_outer",
        *SUMMARY_SCORES,
        F.when(has_run, F.col("best_params_mode"))
        .otherwise(NOT_IMPLEMENTED)
        .alias("best_params_mode"),
        F.when(has_run, "").otherwise(F.col("note")).alias("message"),
    )


def format_summary_for_csv(summary_df: DataFrame) -> DataFrame:
    """Format ``build_summary_table`` output for CSV: six-decimal scores, and nulls for empty strings."""
    formatted_scores = {name: format_fixed(name, 6) for name in SUMMARY_SCORES}
    return summary_df.withColumns(
        formatted_scores
        | {name: F.nullif(name, F.lit("")) for name in ("model_name", "message")}
    )


def format_results_for_display(comparison: Comparison) -> DataFrame:
    """Format the results as display text, with three decimals and the class supports as a caption."""
    display_cols = {
        **{
            name: format_fixed(f"{name}_mean", 3)
            for name in ("balanced_accuracy", "recall_macro", "precision_macro")
        },
        **{name: format_fixed(name, 3) for name in ("stability_raw", "icn_raw", "icn")},
        "selection_bias": F.coalesce(
            format_fixed("selection_bias", 3), F.lit(NOT_IMPLEMENTED)
        ),
        "best_params_mode": F.col("best_params_mode"),
    }
    f1_text = F.concat(
        format_fixed("f1_macro_mean", 3),
        F.lit(" +/- "),
        format_fixed("f1_macro_std", 3),
    )
    return _join_model_results(comparison).select(
        *comparison.keys,
        "model",
        "model_name",
        "caption",
        F.coalesce(f1_text, F.lit(NOT_IMPLEMENTED)).alias("f1_macro"),
        *[
            F.coalesce(F.when(F.col("ran"), column), F.lit("")).alias(name)
            for name, column in display_cols.items()
        ],
    )


def build_detail_records(
    comparison: Comparison,
    warnings_df: DataFrame,
    max_inner_folds: int = MAX_INNER_FOLDS,
) -> DataFrame:
    """Build one nested record per reported model: status and fold counts, plus results and warnings if it ran."""
    model_keys = [*comparison.keys, "model"]
    class_details_df = comparison.classes.groupBy(*model_keys).agg(
        F.first("labels").alias("labels"),
        collect_ordered("support", "label").alias("supports"),
        collect_ordered("cells", "label").alias("confusion"),
        collect_ordered(
            F.struct("label", *metrics.CLASS_SCORES, "support"), "label"
        ).alias("class_report"),
    )
    fold_details_df = comparison.fold_scores.groupBy(*model_keys).agg(
        collect_ordered("f1_macro", "fold").alias("fold_f1"),
        collect_ordered(F.struct("fold", "n_rows", *metrics.METRICS), "fold").alias(
            "fold_metrics"
        ),
    )
    winning_settings = collect_ordered("params_text", "fold")

    def build_win_count_entry(setting: Column) -> Column:
        return F.struct(
            setting, F.size(F.filter(winning_settings, lambda other: other == setting))
        )

    search_details_df = comparison.winners.groupBy(*model_keys).agg(
        collect_ordered("inner_score", "fold").alias("inner_scores"),
        F.map_from_entries(
            F.transform(F.array_distinct(winning_settings), build_win_count_entry)
        ).alias("setting_wins"),
    )
    model_warnings_df = warnings_df.groupBy(*model_keys).agg(
        collect_ordered("message", "warning_id").alias("warnings")
    )
    all_classes_df = comparison.supports.groupBy(*comparison.keys).agg(
        collect_ordered(F.struct("label", "support"), "label").alias("all_classes")
    )
    has_run = F.col("ran")
    derived_cols = {
        "status": F.when(has_run, IMPLEMENTED).otherwise(NOT_IMPLEMENTED),
        "k_inner_requested": F.when(
            has_run, inner_fold_count(F.col("k_outer"), max_inner_folds)
        ),
        "best_params_mode": F.when(has_run, F.col("best_params_mode")).otherwise(
            NOT_IMPLEMENTED
        ),
        "labels": F.coalesce("labels", "all_classes.label"),
        "supports": F.coalesce("supports", "all_classes.support"),
        "warnings": F.coalesce("warnings", F.array()),
    }
    records_df = _join_model_results(comparison).join(all_classes_df, comparison.keys)
    for details_df in (
        class_details_df,
        fold_details_df,
        search_details_df,
        comparison.bias.drop("n_folds", "selection_bias"),
        model_warnings_df,
    ):
        records_df = records_df.join(details_df, model_keys, "left")
    return records_df.withColumns(derived_cols).drop(
        "ran", "model_rank", "caption", "all_classes"
    )


def format_confusion_matrix_lines(comparison: Comparison) -> DataFrame:
    """Format each model's confusion matrix as CSV in ``line``: a header with a null label, then one row per class."""

    def build_csv_line(first_cell: Column, array_col: str) -> Column:
        return F.concat_ws(
            ",", first_cell, F.col(array_col).cast("array<string>")
        ).alias("line")

    header_line = F.struct(
        F.lit(None).cast("int").alias("label"),
        build_csv_line(F.lit(MATRIX_CORNER), "labels"),
    )
    class_line = F.struct("label", build_csv_line(F.col("label"), "cells"))
    lines = F.when(
        F.col("label") == F.col("labels")[0], F.array(header_line, class_line)
    ).otherwise(F.array(class_line))
    return comparison.classes.select(*comparison.keys, "model", F.inline(lines))


def format_class_scores(comparison: Comparison) -> DataFrame:
    """Format each model's per-class scores to three decimals, using the exact ratios."""
    true_positives = F.col("hits")
    support = F.col("support")
    predicted = F.col("predicted")
    return comparison.classes.select(
        *comparison.keys,
        "model",
        "label",
        format_ratio(true_positives, predicted, 3).alias("precision_score"),
        format_ratio(true_positives, support, 3).alias("recall_score"),
        format_ratio(2 * true_positives, support + predicted, 3).alias("f1_score"),
        "support",
    )


def get_chart_tables(
    comparison: Comparison, targets: Sequence[str] = TARGETS
) -> TableBuilders:
    """Return a builder for each comparison chart's source table, keyed by table name."""
    return {
        "metric_profiles": lambda: rankings.metric_profiles(
            comparison.summary, comparison.keys
        ),
        "metric_matrix": lambda: rankings.pivot_metrics_by_target(
            comparison.summary, comparison.keys, targets
        ),
        "confusion_rates": lambda: metrics.build_confusion_cells(
            comparison.of_best_models(comparison.classes), comparison.keys
        ),
        "composite_vs_mean": lambda: rankings.compare_index_to_mean(
            comparison.summary, comparison.keys
        ),
        "class_supports": lambda: comparison.supports,
        "selection_bias": lambda: comparison.bias.withColumn(
            "fold_bias", F.to_json("fold_bias")
        ),
        "head_to_head": lambda: significance.compare_svm_kernels(
            comparison.pairs,
            comparison.predictions,
            comparison.keys,
            sliced_by=comparison.sliced_by,
        ),
    }


def get_diagnostic_tables(comparison: Comparison) -> TableBuilders:
    """Return builders, keyed by table name, for diagnostics that need only the predictions and search log."""
    zero_recall_df = diagnostics.never_recalled(comparison.classes, comparison.keys)
    box_plot_df = diagnostics.fold_boxes(comparison.fold_scores, comparison.keys)
    f1_intervals_df = significance.compute_bootstrap_intervals(
        comparison.fold_scores, comparison.keys, ["f1_macro"]
    )
    return {
        "param_stability": lambda: search.count_setting_wins(
            comparison.winners, comparison.keys
        ),
        "zero_recall_classes": lambda: zero_recall_df,
        "zero_recall_by_model": lambda: diagnostics.never_recalled_by_model(
            zero_recall_df, comparison.keys, MODELS
        ),
        "low_support_classes": lambda: diagnostics.thin_classes(
            comparison.supports, comparison.classes, comparison.specs, comparison.keys
        ),
        "fold_distribution": lambda: box_plot_df.withColumn(
            "outlier_folds", F.to_json("outlier_folds")
        ),
        "bootstrap_ci": lambda: significance.compute_bootstrap_intervals(
            comparison.fold_scores, comparison.keys
        ),
        "interval_ranking": lambda: rankings.build_forest_plot_data(
            with_model_rank(f1_intervals_df, comparison.specs), comparison.keys
        ),
    }
