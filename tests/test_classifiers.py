"""Test each classifier against its reference implementation across block sizes."""

import logging
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foldwise.models import hinge, newton, svm, training, tree
from foldwise.models.blocks import Block
from foldwise.models.candidates import Candidate, build_candidates, get_distinct_models
from foldwise.models.fitting import (
    build_candidate_training_data,
    fit,
    fit_on_full_data,
    build_tasks,
)
from foldwise.models.training import Split, TrainingOptions
from foldwise.operators import features
from foldwise.operators.catalog import build_standard_specs
from foldwise.operators.features import FeatureSet, build_answer_features
from foldwise.selection.designs import pool_examples
from foldwise.sources.tables import read_screenings
from tests import plain
from tests.samples import (
    get_answer_matrix,
    read_complete_forms,
    random_forms,
    build_training_set,
    write_forms,
)
from tests.tables import assert_same_rows

parametrize_block_sizes = pytest.mark.parametrize(
    "options",
    [TrainingOptions(), TrainingOptions(block_points=70)],
    ids=["usual blocks", "small blocks"],
)


def _expected_unlabelled_predictions(data_dir, target, model, params):
    forms = read_complete_forms(data_dir)
    unlabelled = forms[forms[target].isna()]
    return dict(
        zip(
            unlabelled.index,
            plain.predict(
                model,
                params,
                *build_training_set(forms, target),
                get_answer_matrix(unlabelled),
            ),
        )
    )


def _assert_logistic_minimum(model_rows, x, labels):
    coefs = np.array([[*row.coefs, row.intercept] for row in model_rows])
    x_scaled = plain.scale(x, x)
    objective, gradient = plain.log_loss(coefs, x_scaled, labels)
    assert {row.n_examples for row in model_rows} == {len(x)}
    assert model_rows[0].objective == pytest.approx(objective, rel=1e-9)
    assert np.abs(gradient).max() < 1e-4 * objective
    assert objective <= plain.log_loss(
        plain.fit_logistic_regression(x_scaled, labels), x_scaled, labels
    )[0] * (1 + 1e-8)


def test_many_single_block_splits_are_solved_in_place_with_identical_models(
    spark, forms_dir, monkeypatch
):
    candidates = [Candidate(model) for model in ("logistic", "svm_linear", "svm_rbf")]
    all_rows = F.lit(True)
    dataset_col = F.least(F.pmod("row_id", F.lit(8)), F.lit(4)).cast("string")
    examples_df = pool_examples(
        read_screenings(spark, forms_dir), ["gds_r2"]
    ).withColumn("dataset", dataset_col)
    options = TrainingOptions(block_points=70, max_iterations=4)
    data = build_candidate_training_data(
        candidates,
        examples_df,
        [Split(0, 0, all_rows, all_rows)],
        build_answer_features(),
        options,
    )
    original_routes, routed_rows = newton._routes, []

    def fit_models():
        fitted = fit(
            data,
            build_tasks(data, candidates),
            get_distinct_models(candidates),
            keep=True,
        )
        return sorted(map(repr, fitted.pieces.collect()))

    gathered_models = fit_models()
    monkeypatch.setattr(newton, "_share_count", lambda _: 4)
    monkeypatch.setattr(
        newton,
        "_routes",
        lambda df: routed_rows.extend(df.collect()) or original_routes(df),
    )
    assert fit_models() == gathered_models
    assert min(row.n_blocks for row in routed_rows) > 1


def test_broadcast_and_shuffle_solvers_produce_bitwise_identical_models(
    spark, forms_dir, monkeypatch
):
    candidates = [Candidate(model) for model in ("logistic", "svm_linear", "svm_rbf")]
    examples_df = pool_examples(read_screenings(spark, forms_dir), ["gds_r1", "gds_r3"])
    all_rows = F.lit(True)
    options = TrainingOptions(block_points=25, max_iterations=9)
    data = build_candidate_training_data(
        candidates,
        examples_df,
        [Split(0, 0, all_rows, all_rows)],
        build_answer_features(),
        options,
    )

    def fit_models():
        fitted = fit(
            data,
            build_tasks(data, candidates),
            get_distinct_models(candidates),
            keep=True,
        )
        return sorted(
            fitted.linear_models()
            .select("dataset", "model", "coefs", "intercepts", "objectives")
            .collect()
        )

    with monkeypatch.context() as patch:
        patch.delattr(newton, "_solve_shuffled")
        broadcast_models = fit_models()
    monkeypatch.setattr(newton, "BROADCAST_BYTES", 0)
    monkeypatch.delattr(newton, "_solve_broadcast")
    assert len(broadcast_models) == 6 and fit_models() == broadcast_models


def test_small_splits_use_gathered_solver_and_match_distributed_models(
    spark, forms_dir, monkeypatch
):
    candidates = [Candidate(model) for model in ("logistic", "svm_linear", "svm_rbf")]
    examples_df = pool_examples(read_screenings(spark, forms_dir), ["gds_r1"])
    all_rows = F.lit(True)
    options = TrainingOptions(block_points=25, max_iterations=4)
    data = build_candidate_training_data(
        candidates,
        examples_df,
        [Split(0, 0, all_rows, all_rows)],
        build_answer_features(),
        options,
    )

    def fit_models():
        fitted = fit(
            data,
            build_tasks(data, candidates),
            get_distinct_models(candidates),
            keep=True,
        )
        return sorted(
            fitted.linear_models()
            .select("model", "coefs", "intercepts", "objectives")
            .collect()
        )

    with monkeypatch.context() as patch:
        patch.delattr(newton, "_solve_gathered")
        distributed_models = fit_models()
    monkeypatch.setattr(newton, "BROADCAST_BYTES", 1)
    monkeypatch.setattr(newton, "_GATHERED_BROADCASTS", 1 << 30)
    monkeypatch.delattr(newton, "_solve_shuffled")
    monkeypatch.delattr(newton, "_solve_broadcast")
    assert len(distributed_models) == 3 and fit_models() == distributed_models


def test_rbf_svm_predicts_every_row_with_larger_blocks_than_other_models(spark):
    df = spark.range(900).selectExpr(
        "'d' AS dataset", "id AS row_id", "id AS pattern", "int(id % 2) AS label"
    )
    candidates = [Candidate("svm_rbf")]
    all_rows = F.lit(True)
    splits = [Split(fold, 0, all_rows, all_rows) for fold in (1, 2)]
    data = build_candidate_training_data(
        candidates, df, splits, build_answer_features(), TrainingOptions()
    )
    fitted = fit(
        data, build_tasks(data, candidates), get_distinct_models(candidates), keep=True
    )
    assert data.stats.first().n_blocks > 1 and fitted.pieces.count() == len(splits)
    assert fitted.predictions().where("label = prediction").count() == 900 * len(splits)


@parametrize_block_sizes
def test_trees_on_numeric_features_match_reference_for_all_hyperparameters(
    spark, options
):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 9, size=(420, 3)).astype(float) ** 2
    labels = np.where(x[:, 0] > 20, 7, rng.integers(0, 2, 420) + (x[:, 1] > 10))
    rows = [
        ("d", i, i, int(labels[i]) if i < 300 else None, x[i].tolist())
        for i in range(420)
    ]
    df = spark.createDataFrame(
        rows,
        "dataset string, row_id long, pattern long, label int, features array<double>",
    )
    candidates = [
        *build_candidates(build_standard_specs(spark, ["tree"])),
        Candidate("tree", 99, (("max_depth", "1"),)),
    ]
    expected = [
        (candidate.candidate_no, 300 + i, int(label))
        for candidate in candidates
        for i, label in enumerate(
            plain.predict(
                "tree", dict(candidate.params), x[:300], labels[:300], None, x[300:]
            )
        )
    ]
    predictions_df = fit_on_full_data(
        df, candidates, FeatureSet(3), options
    ).predictions()
    assert_same_rows(
        predictions_df.select("candidate_no", "row_id", "prediction").collect(),
        expected,
    )


def test_solvers_converge_with_counts_scaled_to_a_trillion_rows(spark, forms_dir):
    candidates = [
        Candidate(model, 1, (("C", "10"),))
        for model in ("logistic", "svm_linear", "svm_rbf")
    ]
    examples_df = pool_examples(read_screenings(spark, forms_dir), ["gds"])
    all_rows = F.lit(True)
    data = build_candidate_training_data(
        candidates,
        examples_df,
        [Split(0, 0, all_rows, all_rows)],
        build_answer_features(),
        TrainingOptions(),
    )
    scale_factor = 3_000_000_000
    scaled_counts = {
        "n_examples": F.col("n_examples") * scale_factor,
        "class_sizes": F.transform("class_sizes", lambda n: n * scale_factor),
    }
    points_df = data.points.withColumn("n_train", F.col("n_train") * scale_factor)
    data = replace(
        data, points=points_df, summary=data.summary.withColumns(scaled_counts)
    )
    for keep in (True, False):
        fitted = fit(
            data, build_tasks(data, candidates), get_distinct_models(candidates), keep
        )
        assert fitted.unconverged().isEmpty()
        assert min(row.f1_macro for row in fitted.scores().collect()) > 0.6


def _make_vector_df(spark, x, labels, n_train):
    columns = {
        "dataset": "d",
        "row_id": range(len(x)),
        "pattern": range(len(x)),
        "label": labels,
        "features": list(x),
    }
    df = spark.createDataFrame(pa.Table.from_pandas(pd.DataFrame(columns)))
    return df.withColumn(
        "label", F.when(F.col("row_id") < n_train, F.col("label").cast("int"))
    )


def _collect_ordered_predictions(predictions_df):
    return np.array(
        [row.prediction for row in predictions_df.orderBy("row_id").collect()]
    )


def test_rbf_svm_matches_reference_f1_on_many_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    cluster_ids = rng.integers(100, size=2000)
    x = rng.normal(size=(100, 64))[cluster_ids] * 0.6 + rng.normal(size=(2000, 64))
    labels = cluster_ids % 10
    expected = plain.predict("svm_rbf", {}, x[:1600], labels[:1600], None, x[1600:])
    fitted = fit_on_full_data(
        _make_vector_df(spark, x, labels, 1600), [Candidate("svm_rbf")], FeatureSet(64)
    )
    predicted = _collect_ordered_predictions(fitted.predictions())
    assert plain.macro_f1(labels[1600:], predicted) == pytest.approx(
        plain.macro_f1(labels[1600:], expected), abs=0.02
    )
    assert np.mean(predicted == expected) > 0.9 and fitted.unconverged().isEmpty()
    assert fitted.pieces.select(F.spark_partition_id()).distinct().count() > 1


def test_rbf_svm_matches_reference_with_few_landmarks_and_reports_unconverged_with_too_few(
    spark, tmp_path
):
    data_dir = write_forms(tmp_path, random_forms(3500))
    columns = [F.lit("gds_r3").alias("dataset"), F.col("gds_r3").alias("label")]
    df = features.filter_complete_forms(read_screenings(spark, data_dir), columns)
    param_grid = [{}, {"C": "10", "gamma": "1"}]
    candidates = [
        Candidate("svm_rbf", candidate_no, tuple(params.items()))
        for candidate_no, params in enumerate(param_grid)
    ]
    fitted = fit_on_full_data(df, candidates, build_answer_features())
    assert all(
        3 * len(row.landmarks) < row.n_trained_points
        for row in fitted.linear_models().collect()
    )
    for candidate_no, params in enumerate(param_grid):
        expected = _expected_unlabelled_predictions(
            data_dir, "gds_r3", "svm_rbf", params
        )
        actual = (
            fitted.predictions().where(F.col("candidate_no") == candidate_no).collect()
        )
        assert (
            np.mean([row.prediction == expected[row.row_id] for row in actual]) >= 0.95
        )
    capped_fit = fit_on_full_data(
        df, candidates[:1], build_answer_features(), TrainingOptions(max_landmarks=4)
    )
    assert capped_fit.unconverged().count() == 1


def test_disabling_class_weights_weights_examples_equally(
    spark, forms_dir, monkeypatch
):
    monkeypatch.setattr(plain, "balanced", lambda labels: np.ones(len(labels)))
    columns = [F.lit("gds").alias("dataset"), F.col("gds").alias("label")]
    df = features.filter_complete_forms(read_screenings(spark, forms_dir), columns)
    models = ("logistic", "svm_rbf", "tree")
    fitted = fit_on_full_data(
        df,
        list(map(Candidate, models)),
        build_answer_features(),
        TrainingOptions(balanced=False),
    )
    predictions_df = fitted.predictions()
    for model in models:
        predicted = dict(
            predictions_df.where(F.col("model") == model)
            .select("row_id", "prediction")
            .collect()
        )
        assert predicted == _expected_unlabelled_predictions(
            forms_dir, "gds", model, {}
        )


def test_small_tree_is_fitted_without_per_level_passes(spark, monkeypatch):
    df = spark.range(900).selectExpr(
        "'d' AS dataset", "id AS row_id", "id AS pattern", "int(id % 3) AS label"
    )
    candidates = [Candidate("tree")]
    all_rows = F.lit(True)
    data = build_candidate_training_data(
        candidates,
        df,
        [Split(0, 0, all_rows, all_rows)],
        build_answer_features(),
        TrainingOptions(),
    )
    monkeypatch.delattr(tree, "_decide")
    fitted = fit(
        data, build_tasks(data, candidates), get_distinct_models(candidates), keep=True
    )
    assert fitted.predictions().where("label = prediction").count() == 900


def test_design_matrix_deduplicates_patterns_across_classes_without_changing_sums():
    pattern_counts = [(0, 1, 3), (0, 2, 1), (1, 2, 2), (2, 1, 4), (2, 2, 5), (3, 1, 0)]
    points = [
        {
            "pattern": pattern,
            "label": y,
            "features": [pattern / 2],
            "n_train": n,
            "n_test": 1,
        }
        for pattern, y, n in pattern_counts
    ]
    stats = {
        "classes": [1, 2],
        "class_weights": np.array([1.5, 0.5]),
        "means": np.zeros(1),
        "scales": np.ones(1),
    }
    task = stats | {"params": {}, "n_examples": 15, "n_trained_points": 5}
    deduplicated, penalty = svm._LinearSvmObjective(
        Block(pa.Table.from_pylist(points), task), None
    )._margins(task, 0)
    assert len(deduplicated.design) == 3 and deduplicated.cost.tolist() == [
        4.5,
        0.5,
        1,
        6,
        2.5,
    ]
    expanded = deduplicated._replace(
        design=deduplicated.design[[0, 0, 1, 2, 2]], line=np.arange(5)
    )
    iterate = SimpleNamespace(
        thetas=np.array([[0, 0], [0.7, -0.2]]), widths=np.array([1, 0.3])
    )
    assert hinge.sums(deduplicated, penalty, iterate) == pytest.approx(
        hinge.sums(expanded, penalty, iterate), rel=1e-12
    )
