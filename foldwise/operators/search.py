"""Best hyperparameter settings from grid searches, and their stability across folds.

A search covers one model and outer fold of a comparison. Its log has one row per setting, with the
inner fold scores in ``split_scores``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.arrays import total
from foldwise.functions.numbers import to_scaled_units, is_finite
from foldwise.operators.skew import top_rows

_CANDIDATE_KEYS = ["model", "candidate_no"]


def summarize_searches(
    search_log: DataFrame, candidates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each search's best setting and ``inner_score``, and whether a failed fit ``aborted`` it.

    The highest mean score wins, with ties broken by the lowest ``candidate_no``. Duplicate
    deliveries do not affect the maximum, so the log is not deduplicated.
    """
    score = F.col("inner_score")
    sort_key = F.struct(
        to_scaled_units(score),
        (-F.col("candidate_no")).alias("earliness"),
        "inner_score",
    )
    return (
        search_log.join(candidates_df, _CANDIDATE_KEYS, "left_semi")
        .withColumn(
            "inner_score", F.try_divide(total("split_scores"), F.size("split_scores"))
        )
        .groupBy(*keys, "model", "fold")
        .agg(
            F.max(sort_key).alias("best"), F.bool_or(~is_finite(score)).alias("aborted")
        )
        .withColumn("candidate_no", -F.col("best.earliness"))
        .join(candidates_df, _CANDIDATE_KEYS)
        .select(
            *keys,
            "model",
            "fold",
            "candidate_no",
            "params_text",
            "best.inner_score",
            "aborted"
        )
    )


def winners(search_results_df: DataFrame) -> DataFrame:
    """Return the results of the searches that were not aborted."""
    return search_results_df.filter(~F.col("aborted")).drop("aborted")


def setting_wins(winners_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_wins`` and the ``first_fold`` won for each model and winning setting."""
    return winners_df.groupBy(*keys, "model", "params_text").agg(
        F.count("*").cast("int").alias("n_wins"), F.min("fold").alias("first_fold")
    )


def select_most_frequent_settings(
    winners_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Select the setting that won the most folds for each model, breaking ties by the earliest fold won."""
    model_keys = [*keys, "model"]
    win_counts_df = setting_wins(winners_df, keys).withColumn(
        "n_folds", F.sum("n_wins").over(Window.partitionBy(*model_keys)).cast("int")
    )
    mode_text = F.format_string("%s (%d/%d)", "params_text", "n_wins", "n_folds")
    return (
        top_rows(win_counts_df, model_keys, [F.desc("n_wins"), "first_fold"])
        .drop("first_fold")
        .withColumn("best_params_mode", mode_text)
    )


def count_setting_wins(winners_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each model's wins for every setting that won anywhere in its comparison, including zero counts."""
    return (
        setting_wins(winners_df, keys)
        .withColumn(
            "settings", F.collect_set("params_text").over(Window.partitionBy(*keys))
        )
        .groupBy(*keys, "model", "settings")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("params_text", "n_wins"))).alias(
                "wins"
            )
        )
        .withColumn("params_text", F.explode("settings"))
        .select(
            *keys,
            "model",
            "params_text",
            F.zeroifnull(F.try_element_at("wins", "params_text")).alias("n_wins")
        )
    )


def count_param_value_wins(
    winners_df: DataFrame, candidates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the searches won by each parameter value in a model's grid, and compute its ``win_share``."""
    win_counts_df = (
        winners_df.groupBy(*keys, *_CANDIDATE_KEYS)
        .count()
        .groupBy(*keys, "model")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("candidate_no", "count"))).alias(
                "wins"
            ),
            F.sum("count").alias("n_searches"),
        )
    )
    param_values_df = candidates_df.select(
        *_CANDIDATE_KEYS, F.inline(F.array_distinct("params"))
    )
    n_wins = F.sum(F.zeroifnull(F.try_element_at("wins", "candidate_no")))
    return (
        win_counts_df.join(param_values_df, "model")
        .groupBy(*keys, "model", "param", "choice")
        .agg(n_wins.alias("n_wins"), (n_wins / F.max("n_searches")).alias("win_share"))
    )
