"""Jobs that rank the logged models and targets."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators import rankings
from foldwise.plans.logged import load_logged_comparison
from foldwise.schema import TARGETS


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each target's best model by normalised composite index, with its F1 gain over the baseline."""
    return load_logged_comparison(spark, data_dir).best


def model_win_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the targets on which each model ranks first across all studies, by F1 and by composite index."""
    comparison = load_logged_comparison(spark, data_dir)
    return rankings.count_model_wins(comparison.summary, comparison.keys)


def metric_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each study's mean F1 and balanced accuracy per model into one column per target."""
    comparison = load_logged_comparison(spark, data_dir)
    return rankings.pivot_metrics_by_target(
        comparison.summary, comparison.keys, TARGETS
    )


def composite_vs_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each model's raw composite index and the study mean."""
    comparison = load_logged_comparison(spark, data_dir)
    return rankings.compare_index_to_mean(comparison.summary, comparison.keys)


def target_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each study's targets from easiest to hardest, including their class and fold counts."""
    comparison = load_logged_comparison(
        spark, data_dir, shared={"fold_scores", "supports"}
    )
    return rankings.rank_targets_by_difficulty(
        comparison.summary, comparison.shapes, comparison.keys
    )


def top_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each best model's top two misclassifications and its majority- and minority-class recall."""
    comparison = load_logged_comparison(spark, data_dir, shared={"confusion"})
    return rankings.find_top_misclassifications(
        comparison.of_best_models(comparison.confusion), comparison.keys
    )
