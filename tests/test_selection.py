"""Tests for grid search and nested cross-validation, checked against reference implementations."""

import numpy as np
import pytest

from foldwise.config import ExperimentConfig, ValidationConfig
from foldwise.models.candidates import Candidate, build_candidates
from foldwise.models.fitting import FitError
from foldwise.models.training import TrainingOptions
from foldwise.operators.catalog import build_standard_specs
from foldwise.operators.features import build_answer_features
from foldwise.plans import validation
from foldwise.schema import ANSWERS, MODELS
from foldwise.sources.outputs import Output
from foldwise.sources.tables import read_screenings
from tests import plain
from tests.laws import (
    NESTED_JOBS,
    assert_balanced_folds,
    assert_nested_job_matches_reference,
    reference_inner_scores,
    reference_predictions,
    read_output_table,
)
from tests.samples import read_complete_forms, make_form, random_forms, write_forms
from tests.tables import assert_same_rows, run_concurrently


@pytest.fixture(scope="module")
def nested_jobs(request, spark, forms_dir):
    def check(model):
        assert_nested_job_matches_reference(spark, forms_dir, model, Output(spark))

    return run_concurrently(request, check)


@pytest.mark.parametrize("model", NESTED_JOBS)
def test_each_fold_is_predicted_by_refitted_best_candidate(request, nested_jobs, model):
    nested_jobs[request.node.name].result()


def test_rbf_search_selects_same_params_as_exact_svm(spark, sample_dir, tmp_path):
    out = Output(spark, str(tmp_path))
    forms = read_complete_forms(sample_dir)
    best_params = dict(
        validation.nested_cv_svm_rbf(spark, sample_dir, out.path)
        .select("fold", "params_text")
        .collect()
    )
    candidates = build_candidates(build_standard_specs(spark, ["svm_rbf"]))
    folds = read_output_table(out, "folds")
    exact_scores = {
        fold: reference_inner_scores(forms, candidates, folds, fold).mean(axis=1)
        for fold in best_params
    }
    assert best_params == {
        fold: candidates[means.round(10).argmax()].params_text
        for fold, means in exact_scores.items()
    }


def test_held_out_features_do_not_leak_into_tuning_or_training(
    spark, forms_dir, tmp_path
):
    config = ExperimentConfig(training=TrainingOptions(max_landmarks=12))

    def predict_first_fold(data_dir):
        forms_df = read_screenings(spark, data_dir)
        predictions_df = validation.run_nested_cv(
            forms_df, "gds_r3", "svm_rbf", Output(spark), config
        )
        return sorted(predictions_df.where("fold = 1").collect())

    baseline = predict_first_fold(forms_dir)
    perturbed_ids = {row.row_id for row in baseline[::2]}
    forms = [
        row | dict.fromkeys(ANSWERS, 0.0) if row["row_id"] in perturbed_ids else row
        for row in random_forms(450)
    ]
    assert_same_rows(
        predict_first_fold(write_forms(tmp_path, forms))[1::2], baseline[1::2]
    )


def test_nested_knn_is_independent_of_block_size(spark, forms_dir):
    def predict(options):
        forms_df = read_screenings(spark, forms_dir)
        config = ExperimentConfig(validation=ValidationConfig(2), training=options)
        return validation.run_nested_cv(
            forms_df, "gds", "knn", Output(spark), config
        ).collect()

    assert_same_rows(
        predict(TrainingOptions(block_points=150)), predict(TrainingOptions())
    )


def test_unsplittable_targets_return_no_rows_and_failed_fit_raises(spark, tmp_path):
    data_dir = write_forms(
        tmp_path,
        [
            make_form(i, gds=1 + (i < 2), gds_r1=1 + (i < 1), gds_r4=1)
            for i in range(12)
        ],
    )
    for job in (
        validation.nested_cv_tree,
        validation.nested_cv_knn,
        validation.nested_cv_svm_rbf,
    ):
        assert job(spark, data_dir).collect() == []
    with pytest.raises(FitError, match="logistic cannot be fitted on gds"):
        validation.nested_cv_logistic(spark, data_dir)


def test_grid_search_scores_all_candidates_and_saves_best_models(
    spark, forms_dir, tmp_path
):
    out = Output(spark, str(tmp_path))
    forms = read_complete_forms(forms_dir)
    results = (
        validation.grid_search(spark, forms_dir, out.path)
        .toPandas()
        .sort_values("candidate_no")
    )
    folds = read_output_table(out, "folds")
    saved_models = read_output_table(out, "winning_models/estimators").set_index(
        "model"
    )
    assert len(results) == 61
    assert_balanced_folds(folds.fold, 3, folds.label)
    for model, model_results in results.groupby("model"):
        assert (
            model_results.candidate_no[model_results.is_best].tolist()
            == [model_results.mean_f1.round(10).argmax() + 1]
            == [saved_models.candidate_no[model]]
        )
        assert sum(saved_models.estimator[model]["class_sizes"]) == len(folds)
    for row in results[results.model != "dummy"].itertuples():
        params = plain.parse_setting(row.params_text)
        scores = [
            plain.macro_f1(
                held_out.label,
                reference_predictions(
                    forms, row.model, params, folds[folds.fold != fold], held_out
                ),
            )
            for fold, held_out in folds.groupby("fold")
        ]
        assert row.mean_f1 == pytest.approx(np.mean(scores), abs=0.01), row


def test_fit_cost_reports_every_model_and_dummy_baseline_scores_lowest(
    spark, forms_dir
):
    costs = {
        row.model: row for row in validation.model_fit_cost(spark, forms_dir).collect()
    }
    assert set(costs) == set(MODELS) and all(
        row.fit_seconds > 0 for row in costs.values()
    )
    assert (
        costs["tree"].n_train + costs["tree"].n_test
        == read_complete_forms(forms_dir).gds_r2.count()
    )
    assert min(costs, key=lambda model: costs[model].f1_macro) == "dummy"


def test_unknown_hyperparameter_raises():
    with pytest.raises(ValueError, match="tree has no parameter depth"):
        Candidate("tree", 1, (("depth", "3"),))
