"""Jobs that tune and evaluate models on examples pooled across all studies."""

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.config import ExperimentConfig
from foldwise.functions.arrays import total
from foldwise.models import fitting, saved
from foldwise.models.candidates import Candidate, create_candidates_df, build_candidates
from foldwise.models.training import SPLIT_KEYS
from foldwise.operators import metrics
from foldwise.operators.catalog import build_standard_specs
from foldwise.operators.features import build_answer_features
from foldwise.schema import MODELS
from foldwise.selection import designs
from foldwise.selection.curves import learning_curves
from foldwise.selection.designs import pool_examples
from foldwise.selection.nested import cross_validate, search_grids
from foldwise.sources.outputs import Output
from foldwise.sources.tables import read_screenings, read_table


def grid_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ExperimentConfig = ExperimentConfig(),
) -> DataFrame:
    """Score all candidates on ``gds_r3``, and save each model's best candidate refitted on all examples."""
    out = Output(spark, out_dir, "grid-search")
    candidates = build_candidates(read_table(spark, data_dir, "model_specs"))
    examples = pool_examples(read_screenings(spark, data_dir), ["gds_r3"])
    search_result = search_grids(
        examples, candidates, build_answer_features(), config, out
    )
    saved.store(search_result.refits, out.within("winning_models"))
    candidate_keys = ["model", "candidate_no"]
    return (
        search_result.search_log.join(
            create_candidates_df(spark, candidates), candidate_keys
        )
        .join(
            search_result.winners.select(*candidate_keys, "inner_score"),
            candidate_keys,
            "left",
        )
        .select(
            *candidate_keys,
            "params_text",
            (total("split_scores") / F.size("split_scores")).alias("mean_f1"),
            F.col("inner_score").isNotNull().alias("is_best"),
        )
    )


def run_nested_cv(
    screenings: DataFrame,
    target: str,
    model: str,
    out: Output,
    config: ExperimentConfig = ExperimentConfig(),
) -> DataFrame:
    """Return out-of-fold predictions for a target, with the hyperparameters selected for each fold.

    Also writes the fold assignments, inner scores, predictions and warnings.
    """
    design = designs.build_nested_design(
        pool_examples(screenings, [target], config.answers), config.validation, out
    )
    candidates = build_candidates(build_standard_specs(out.spark, [model]))
    cv_result = cross_validate(
        design, candidates, build_answer_features(config.answers), config, out
    )
    best_params_by_fold = F.broadcast(
        cv_result.tuned.winners.select("fold", "params_text", "inner_score")
    )
    predictions_with_params = cv_result.predictions.join(best_params_by_fold, "fold")
    return predictions_with_params.select(
        "row_id", "label", "fold", "prediction", "params_text", "inner_score"
    )


def _run_nested_cv_job(
    spark: SparkSession, data_dir: str, out_dir: str | None, target: str, model: str
) -> DataFrame:
    return run_nested_cv(
        read_screenings(spark, data_dir), target, model, Output(spark, out_dir, model)
    )


def nested_cv_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run nested CV on ``gds`` with logistic regression, excluding each held-out fold from tuning."""
    return _run_nested_cv_job(spark, data_dir, out_dir, "gds", "logistic")


def nested_cv_svm_linear(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run nested CV on ``gds_r2`` with one-vs-one linear SVMs."""
    return _run_nested_cv_job(spark, data_dir, out_dir, "gds_r2", "svm_linear")


def nested_cv_svm_rbf(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run nested CV on ``gds_r3`` with an RBF-kernel SVM, tuning C and gamma."""
    return _run_nested_cv_job(spark, data_dir, out_dir, "gds_r3", "svm_rbf")


def nested_cv_tree(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run nested CV on ``gds_r1`` with a decision tree, tuning depth and leaf size."""
    return _run_nested_cv_job(spark, data_dir, out_dir, "gds_r1", "tree")


def nested_cv_knn(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run nested CV on ``gds_r4`` with k-nearest neighbours, tuning k, distance metric and vote weights."""
    return _run_nested_cv_job(spark, data_dir, out_dir, "gds_r4", "knn")


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ExperimentConfig = ExperimentConfig(),
) -> DataFrame:
    """Compute each untuned model's held-out F1 at eight training sizes, to show whether more data would help."""
    examples = pool_examples(
        read_screenings(spark, data_dir), config.chosen_targets, config.answers
    )
    curves = learning_curves(examples, MODELS, config, Output(spark, out_dir, "curves"))
    return curves.withColumnRenamed("dataset", "target")


def model_fit_cost(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: ExperimentConfig = ExperimentConfig(),
) -> DataFrame:
    """Benchmark each untuned model's fit time and F1 on the first fold of ``gds_r2``.

    ``fit_seconds`` is wall-clock time for fitting and predicting, one model at a time, and varies
    between runs. It excludes the shared step that aggregates the examples into ``n_points`` points.
    """
    examples = pool_examples(read_screenings(spark, data_dir), ["gds_r2"])
    out = Output(spark, out_dir, "fit-cost")
    design = designs.build_kfold_design(
        examples, config.validation.max_outer_folds, config.validation.outer_seed, out
    )
    candidates = [Candidate(model) for model in MODELS]
    training_data = fitting.build_candidate_training_data(
        candidates,
        design.rows,
        design.splits[:1],
        build_answer_features(),
        config.training,
    )
    tasks = fitting.build_tasks(training_data, candidates)
    confusion_dfs = []
    for model in MODELS:
        start_time = time.perf_counter()
        fitted = fitting.fit(training_data, tasks, [model], keep=True)
        elapsed_seconds = time.perf_counter() - start_time
        confusion_dfs.append(
            fitted.confusion().withColumn(
                "fit_seconds", F.lit(round(elapsed_seconds, 3))
            )
        )
    scores = metrics.scores(
        reduce(DataFrame.unionByName, confusion_dfs),
        [*SPLIT_KEYS, "model", "fit_seconds"],
    )
    scores_with_stats = scores.join(
        training_data.stats.withColumnRenamed("n_examples", "n_train"), SPLIT_KEYS
    )
    return scores_with_stats.select(
        "model", "n_train", "n_test", "n_points", "fit_seconds", "f1_macro"
    )
