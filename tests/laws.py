"""Shared assertions and reference implementations for fold assignments and nested cross-validation."""

import numpy as np
import pandas as pd

from foldwise.models.candidates import build_candidates
from foldwise.operators.catalog import build_standard_specs
from foldwise.plans import validation
from tests import plain
from tests.samples import get_answer_matrix, read_complete_forms


def read_output_table(output, name):
    """Read a Parquet output table into a pandas DataFrame."""
    return pd.concat(
        pd.read_parquet(folder.removeprefix("file:"))
        for folder in output.table(name).folders()
    )


def assert_balanced_folds(folds, n_folds, labels=None):
    """Assert that folds run from 1 to ``n_folds`` and differ in size by at most one, overall and per label."""
    folds = np.asarray(folds, dtype=int)
    assert 1 <= folds.min() and folds.max() <= n_folds
    groups = (
        []
        if labels is None
        else [folds[np.asarray(labels) == label] for label in set(labels)]
    )
    for group in (folds, *groups):
        assert np.ptp(np.bincount(group, minlength=n_folds + 1)[1:]) <= 1


def expected_inner_scheme(labels, n_outer):
    """Return the number of inner folds, whether they are stratified, and whether a warning is expected."""
    requested_folds = max(2, min(3, n_outer))
    min_class_size = pd.Series(labels).value_counts().min()
    return (
        max(2, min(requested_folds, min_class_size)),
        min_class_size > 1,
        min_class_size < requested_folds,
    )


def assert_nested_folds(folds):
    """Assert that the stored outer and inner folds of one dataset are balanced."""
    n_outer = min(5, folds.label.value_counts().min())
    assert_balanced_folds(folds.fold, n_outer, folds.label)
    for fold in range(1, n_outer + 1):
        inner_folds = folds.inner_folds.str[fold - 1]
        assert (inner_folds.isna() == (folds.fold == fold)).all()
        labels = folds.label[inner_folds.notna()]
        n_inner, stratified, _ = expected_inner_scheme(labels, n_outer)
        assert_balanced_folds(
            inner_folds.dropna(), n_inner, labels if stratified else None
        )


def reference_predictions(forms, model, params, train, test):
    """Fit the reference model on the ``train`` rows and return its predictions for the ``test`` rows."""
    x_train, x_test = (
        get_answer_matrix(forms.loc[rows.row_id]) for rows in (train, test)
    )
    return plain.predict(
        model, params, x_train, train.label.to_numpy(), train.row_id.to_numpy(), x_test
    )


def reference_inner_scores(forms, candidates, folds, fold):
    """Return reference macro F1 scores for an outer fold, with a row per candidate and a column per inner fold."""
    outer_train = folds[folds.fold != fold]
    inner_folds = outer_train.inner_folds.str[fold - 1]

    def score(candidate, inner_fold):
        train = outer_train[inner_folds != inner_fold]
        test = outer_train[inner_folds == inner_fold]
        return plain.macro_f1(
            test.label,
            reference_predictions(
                forms, candidate.model, dict(candidate.params), train, test
            ),
        )

    return np.array(
        [
            [score(candidate, inner_fold) for inner_fold in sorted(set(inner_folds))]
            for candidate in candidates
        ]
    )


# Model name -> (nested CV job, target column, minimum fraction of predictions that must match the reference model).
NESTED_JOBS = {
    "logistic": (validation.nested_cv_logistic, "gds", 0.98),
    "svm_linear": (validation.nested_cv_svm_linear, "gds_r2", 0.95),
    "svm_rbf": (validation.nested_cv_svm_rbf, "gds_r3", 0.95),
    "tree": (validation.nested_cv_tree, "gds_r1", 1.0),
    "knn": (validation.nested_cv_knn, "gds_r4", 1.0),
}


def assert_nested_job_matches_reference(spark, data_dir, model, output):
    """Assert that a nested CV job predicts each example once, using the best candidate tuned and refit on the other folds."""
    job, target, min_agreement = NESTED_JOBS[model]
    forms = read_complete_forms(data_dir)
    predictions = job(spark, data_dir, output.path).toPandas()
    assert sorted(zip(predictions.row_id, predictions.label)) == sorted(
        forms[target].dropna().items()
    )
    folds = read_output_table(output, "folds")
    scores = read_output_table(output, "search_scores").sort_values("candidate_no")
    assert_nested_folds(folds)
    assert dict(zip(folds.row_id, folds.fold)) == dict(
        zip(predictions.row_id, predictions.fold)
    )

    candidates = build_candidates(build_standard_specs(spark, [model]))
    for fold, held_out in predictions.groupby("fold"):
        mean_scores = np.stack(scores.split_scores[scores.fold == fold]).mean(axis=1)
        best_candidate = candidates[mean_scores.round(10).argmax()]
        assert len(mean_scores) == len(candidates) and set(held_out.params_text) == {
            best_candidate.params_text
        }
        assert np.allclose(held_out.inner_score, mean_scores.max())
        expected = reference_predictions(
            forms,
            model,
            dict(best_candidate.params),
            predictions[predictions.fold != fold],
            held_out,
        )
        assert np.mean(expected == held_out.prediction) >= min_agreement

    logged_scores = np.stack(scores.split_scores[scores.fold == 1])
    reference_scores = reference_inner_scores(forms, candidates, folds, 1)
    assert np.abs(logged_scores - reference_scores).max() <= 1 - min_agreement + 1e-12
    assert (
        logged_scores.mean(axis=1).round(10).argmax()
        == reference_scores.mean(axis=1).round(10).argmax()
    )
