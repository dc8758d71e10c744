"""Paired significance tests between models, and bootstrap confidence intervals of their scores.

Pairs are formed between models, never between predictions. Rows are first aggregated by which models
predicted them correctly and incorrectly, so the number of pairs does not multiply the number of predictions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import collect_ordered, total
from foldwise.functions.distributions import (
    bootstrap_interval,
    chi_square_tail,
    doubled_signed_ranks,
    signed_rank_p_value,
)
from foldwise.functions.numbers import (
    format_fixed,
    weighted_count_if,
    round_off_noise,
    spread,
)
from foldwise.operators.catalog import with_model_rank

ALPHA = 0.05
TESTS = ("wilcoxon", "mcnemar")
INTERVAL_METRICS = ("f1_macro", "balanced_accuracy", "recall_macro")
SVM_MODELS = ("svm_linear", "svm_rbf")
_MIN_P_VALUE = 1e-12


def build_model_pairs(
    fold_scores: DataFrame, keys: Sequence[str], specs: DataFrame
) -> DataFrame:
    """Return every pair of models in a comparison, with ``model_a`` first in model order.

    Each pair has both mean F1 scores (``f1_a``, ``f1_b``), the F1 ``differences`` on the folds the
    two share, and ``same_fold_count``.
    """
    model_scores = F.struct(
        "model_rank",
        "model",
        collect_ordered("fold", "fold").alias("folds"),
        collect_ordered("f1_macro", "fold").alias("f1"),
    )
    a, b = F.col("a"), F.col("b")

    def get_fold_f1(scores: Column, fold: Column) -> Column:
        return F.element_at(
            scores["f1"], F.array_position(scores["folds"], fold).cast("int")
        )

    shared_folds = F.array_intersect(a["folds"], b["folds"])
    return (
        with_model_rank(fold_scores, specs)
        .groupBy(*keys, "model", "model_rank")
        .agg(model_scores.alias("entrant"))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("entrant")).alias("entrants"))
        .select(*keys, "entrants", F.posexplode("entrants").alias("position", "a"))
        .select(
            *keys,
            "a",
            F.explode(
                F.slice("entrants", F.col("position") + 2, F.size("entrants"))
            ).alias("b"),
        )
        .select(
            *keys,
            a["model"].alias("model_a"),
            b["model"].alias("model_b"),
            (total(a["f1"]) / F.size(a["f1"])).alias("f1_a"),
            (total(b["f1"]) / F.size(b["f1"])).alias("f1_b"),
            F.transform(
                shared_folds,
                lambda fold: round_off_noise(
                    get_fold_f1(a, fold) - get_fold_f1(b, fold)
                ),
            ).alias("differences"),
            (F.size(a["folds"]) == F.size(b["folds"])).alias("same_fold_count"),
        )
    )


def with_signed_rank_test(pairs: DataFrame) -> DataFrame:
    """Add the exact Wilcoxon signed-rank test columns: ``n_folds``, ``w_plus`` and ``p_wilcoxon``.

    The last two are null with fewer than two folds. The rank of a zero difference is split evenly
    between the positive and negative rank sums.
    """
    n_folds = F.size("differences")
    w_plus = (n_folds * (n_folds + 1) + total("ranks")) / 4
    result_cols = {
        "n_folds": n_folds,
        "w_plus": F.when(n_folds > 1, w_plus),
        "p_wilcoxon": F.when(n_folds > 1, signed_rank_p_value(F.col("ranks"))),
    }
    return (
        pairs.withColumn("ranks", doubled_signed_ranks(F.col("differences")))
        .withColumns(result_cols)
        .drop("ranks")
    )


def verdict_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows (``n_rows``) by the sets of models that predicted them ``right`` and ``wrong``."""
    is_correct = F.col("prediction") == F.col("label")

    def collect_models(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.col("model"))))

    return (
        predictions.groupBy(*keys, "row_id")
        .agg(
            collect_models(is_correct).alias("right"),
            collect_models(~is_correct).alias("wrong"),
        )
        .groupBy(*keys, "right", "wrong")
        .agg(F.count("*").alias("n_rows"))
    )


def aggregate_verdict_counts(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``verdict_counts`` from rows pre-aggregated by their per-model predictions (``said``)."""

    def filter_models(is_correct: bool) -> Column:
        return F.filter(
            "said", lambda x: (x["prediction"] == x["label"]) == is_correct
        )["model"]

    verdict_cols = filter_models(True).alias("right"), filter_models(False).alias(
        "wrong"
    )
    return outcomes.groupBy(*keys, *verdict_cols).agg(F.sum("n_rows").alias("n_rows"))


def run_mcnemar_test(
    pairs: DataFrame, verdicts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run McNemar's test per pair, returning ``n_shared``, ``only_a``, ``only_b``, ``statistic`` and ``p_value``.

    The continuity correction is not clamped at zero, so equal counts give a p-value just below 1.
    """
    pair_keys = [*keys, "model_a", "model_b"]
    a_right, a_wrong = (
        F.array_contains(verdict, F.col("model_a")) for verdict in ("right", "wrong")
    )
    b_right, b_wrong = (
        F.array_contains(verdict, F.col("model_b")) for verdict in ("right", "wrong")
    )
    only_a = F.col("only_a")
    only_b = F.col("only_b")
    p_value = F.col("p_value")
    return (
        pairs.select(*pair_keys)
        .join(verdicts, list(keys))
        .groupBy(*pair_keys)
        .agg(
            weighted_count_if((a_right | a_wrong) & (b_right | b_wrong)).alias(
                "n_shared"
            ),
            weighted_count_if(a_right & b_wrong).alias("only_a"),
            weighted_count_if(a_wrong & b_right).alias("only_b"),
        )
        .withColumn(
            "statistic",
            F.try_divide(F.pow(F.abs(only_a - only_b) - 1, 2), only_a + only_b),
        )
        .withColumn(
            "p_value", F.coalesce(chi_square_tail(F.col("statistic")), F.lit(1.0))
        )
        .withColumn("p_value", F.when(p_value < _MIN_P_VALUE, 0.0).otherwise(p_value))
    )


def run_paired_tests(
    pairs: DataFrame, verdicts: DataFrame, keys: Sequence[str], alpha: float = ALPHA
) -> DataFrame:
    """Return both p-values, their significance flags and the F1 difference for each pair.

    No multiple-testing correction is applied. The McNemar p-value is null when the fold counts differ.
    """
    pair_keys = [*keys, "model_a", "model_b"]
    test_results = with_signed_rank_test(pairs).join(
        run_mcnemar_test(pairs, verdicts, keys), pair_keys
    )
    return test_results.withColumn(
        "p_mcnemar", F.when(F.col("same_fold_count"), F.col("p_value"))
    ).select(
        *pair_keys,
        *[f"p_{test}" for test in TESTS],
        *[
            _is_significant(F.col(f"p_{test}"), alpha).alias(f"{test}_significant")
            for test in TESTS
        ],
        round_off_noise(F.col("f1_a") - F.col("f1_b")).alias("f1_difference"),
    )


def _is_significant(p_value: Column, alpha: float) -> Column:
    return F.coalesce(p_value < alpha, F.lit(False))


def _unpivot_tests(test_results: DataFrame, keys: Sequence[str]) -> DataFrame:
    result_structs = [
        F.struct(
            F.lit(test).alias("test_name"),
            F.col(f"p_{test}").alias("p"),
            F.col(f"{test}_significant").alias("marked"),
        )
        for test in TESTS
    ]
    return test_results.select(
        *keys, "model_a", "model_b", F.inline(F.array(*result_structs))
    )


def build_p_value_matrix(
    test_results: DataFrame, keys: Sequence[str], models: Sequence[str]
) -> DataFrame:
    """Build a symmetric p-value matrix of ``models`` per test, to three decimals and starred if significant."""
    symmetric_pairs = F.create_map("model_a", "model_b", "model_b", "model_a")
    cell = F.concat(format_fixed("p", 3), F.when(F.col("marked"), "*").otherwise(""))
    return (
        _unpivot_tests(
            test_results.filter(
                F.col("model_a").isin(*models) & F.col("model_b").isin(*models)
            ),
            keys,
        )
        .select(
            *keys,
            "test_name",
            cell.alias("cell"),
            F.explode(symmetric_pairs).alias("model", "other"),
        )
        .groupBy(*keys, "test_name", "model")
        .pivot("other", list(models))
        .agg(F.max("cell"))
        .fillna("", list(models))
    )


def compute_significant_shares(
    test_results: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the count and share of significantly different model pairs per comparison and test."""
    return (
        _unpivot_tests(test_results, keys)
        .groupBy(*keys, "test_name")
        .agg(
            F.count("*").cast("int").alias("n_pairs"),
            F.count_if("marked").cast("int").alias("n_significant"),
        )
        .withColumn("significant_share", F.col("n_significant") / F.col("n_pairs"))
    )


def compare_svm_kernels(
    pairs: DataFrame,
    predictions: DataFrame,
    keys: Sequence[str],
    alpha: float = ALPHA,
    sliced_by: Sequence[str] = (),
) -> DataFrame:
    """Compare the RBF and linear SVMs wherever both have predictions.

    Predictions already partitioned by ``keys`` and ``sliced_by`` are counted without another shuffle.
    """
    svm_pairs = pairs.filter(
        F.col("model_a").isin(*SVM_MODELS) & F.col("model_b").isin(*SVM_MODELS)
    )
    verdicts = verdict_counts(
        predictions.filter(F.col("model").isin(*SVM_MODELS)), [*keys, *sliced_by]
    )

    def get_model_f1(model: str) -> Column:
        return F.when(F.col("model_a") == model, F.col("f1_a")).otherwise(F.col("f1_b"))

    linear_f1, rbf_f1 = map(get_model_f1, SVM_MODELS)
    p_value = F.when(F.col("same_fold_count"), F.col("p_value"))
    return svm_pairs.join(
        run_mcnemar_test(svm_pairs, verdicts, keys), [*keys, "model_a", "model_b"]
    ).select(
        *keys,
        linear_f1.alias("linear_f1"),
        rbf_f1.alias("rbf_f1"),
        round_off_noise(rbf_f1 - linear_f1).alias("f1_gain"),
        (round_off_noise(rbf_f1 - linear_f1) > 0).alias("rbf_wins"),
        p_value.alias("p_mcnemar"),
        _is_significant(p_value, alpha).alias("significant"),
    )


def compute_bootstrap_intervals(
    fold_scores: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str] = INTERVAL_METRICS,
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute a percentile bootstrap interval of the mean per model and metric, resampling folds (not rows)."""
    return (
        fold_scores.unpivot([*keys, "model", "fold"], list(metrics), "metric", "score")
        .groupBy(*keys, "model", "metric")
        .agg(
            F.count("*").cast("int").alias("n_folds"),
            F.avg("score").alias("score_mean"),
            spread("score").alias("score_std"),
            collect_ordered("score", "fold").alias("scores"),
        )
        .withColumn(
            "interval", bootstrap_interval(F.col("scores"), resamples, confidence, seed)
        )
        .withColumns(
            {"ci_lower": F.col("interval.lower"), "ci_upper": F.col("interval.upper")}
        )
        .drop("scores", "interval")
    )
