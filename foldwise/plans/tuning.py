"""Jobs that analyse hyperparameter grids and grid search logs."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators import search
from foldwise.operators.catalog import expand_grids
from foldwise.schema import STUDY_TARGET
from foldwise.session import pin
from foldwise.sources.outputs import Output
from foldwise.sources.tables import read_table


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand_grids(read_table(spark, data_dir, "model_specs"))


def _load_search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.summarize_searches(
        read_table(spark, data_dir, "search_scores"),
        _candidates(spark, data_dir),
        STUDY_TARGET,
    )


def grid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each model's hyperparameter grid into numbered candidates."""
    return _candidates(spark, data_dir).drop("params")


def search_winners(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the best candidate of each logged search, and write the aborted searches to CSV."""
    outcomes = pin(_load_search_outcomes(spark, data_dir))
    aborted = outcomes.filter("aborted").select(*STUDY_TARGET, "model", "fold")
    Output(spark, out_dir, "searches").store("aborted_searches", aborted, "csv")
    return search.winners(outcomes)


def best_params_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's most frequently selected hyperparameters across outer folds."""
    return search.select_most_frequent_settings(
        search.winners(_load_search_outcomes(spark, data_dir)), STUDY_TARGET
    )


def param_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure tuning stability by counting the folds that selected each setting, per study, target and model."""
    return search.count_setting_wins(
        search.winners(_load_search_outcomes(spark, data_dir)), STUDY_TARGET
    )


def param_value_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the folds that selected each hyperparameter value across all studies, to guide grid pruning."""
    return search.count_param_value_wins(
        search.winners(_load_search_outcomes(spark, data_dir)),
        _candidates(spark, data_dir),
        ["target"],
    )
