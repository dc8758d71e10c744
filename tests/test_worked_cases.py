"""Tests that run jobs on small tables and check them against hand-computed results."""

from datetime import datetime
from math import sqrt

import pytest

from foldwise.operators.catalog import build_standard_specs
from foldwise.plans import preparation, ranking, scoring, tuning, variant_reports
from foldwise.schema import ANSWER_GROUPS, ANSWERS, PREDICTION_TYPES, to_ddl
from tests.awkward import ESTIMATOR_CACHE_SCHEMA
from tests.samples import make_form, write_forms, write_table
from tests.tables import assert_same_rows


def _write(data_dir, table_name, schema, rows):
    columns = [field.split()[0].strip("`") for field in schema.split(",")]
    write_table(data_dir, table_name, [dict(zip(columns, row)) for row in rows], schema)


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny")
    key_ddl = "study_id bigint, target string"
    build_standard_specs(spark).write.parquet(f"{data_dir}/model_specs.parquet")
    _write(
        data_dir,
        "fold_members",
        f"{key_ddl}, row_id bigint, fold int",
        [(1, "gds", i, 1 + i // 4) for i in range(6)],
    )

    # Candidates 1 to 4 are C = 0.01, 0.1, 1 and 10. Each tuple lists the best candidate per fold, starting at fold 1.
    best_candidates = {"logistic": (3, 2, 2, 3, 1), "svm_linear": (4,)}
    scores = [
        (
            1,
            "gds",
            model,
            fold,
            candidate_no,
            [0.9 if candidate_no == best_candidate else 0.5],
        )
        for model, best_per_fold in best_candidates.items()
        for fold, best_candidate in enumerate(best_per_fold, 1)
        for candidate_no in (1, 2, 3, 4)
    ]
    _write(
        data_dir,
        "search_scores",
        f"{key_ddl}, model string, fold int, candidate_no int, split_scores array<double>",
        scores,
    )

    # Each fold has the labels 1, 1 and 2. Macro F1 is 1 for predictions '112', 2/3 for '122', and 0 for '221'.
    predictions_by_target = {
        "gds": ("112", "112", "122", "122", "221"),
        "gds_r1": ("112", "112"),
    }
    predictions = [
        (1, target, "tree", 10 * fold + i, fold, (1, 1, 2)[i], int(prediction))
        for target, folds in predictions_by_target.items()
        for fold, fold_predictions in enumerate(folds, 1)
        for i, prediction in enumerate(fold_predictions)
    ]
    _write(data_dir, "heldout_predictions", to_ddl(PREDICTION_TYPES), predictions)

    f1_by_report = {
        1: (0.5, 0.6),
        2: (0.5, 0.4),
        3: (0.2, 0.8),
        4: (0.5, 0.5),
        5: (None, 0.9),
    }
    variant_rows = [
        (report_id, line_no, ("BASE", "FE")[line_no], "gds", "knn", f1)
        for report_id, f1_scores in f1_by_report.items()
        for line_no, f1 in enumerate(f1_scores)
    ]
    schema = "report_id bigint, line_no bigint, variant_name string, target string, model string, f1_macro_mean double"
    _write(data_dir, "variant_scores", schema, variant_rows)

    groups = [
        (name, ANSWERS.index(name) + 1, group)
        for group, names in ANSWER_GROUPS.items()
        for name in names
    ]
    _write(
        data_dir,
        "answer_groups",
        "answer string, answer_no int, group_name string",
        groups,
    )
    base_estimator = {
        "classes": [1, 3],
        "means": [0] * 15,
        "scales": [1] * 15,
        "intercepts": [0],
    }
    estimators = [
        base_estimator | {"fold": fold, "coefs": [[1, -fold, *[0] * 12, last_coef]]}
        for fold, last_coef in ((1, -5), (2, 0))
    ]
    entry = {
        "entry_id": 1,
        "study_id": 1,
        "target": "gds",
        "model": "logistic",
        "saved_at": datetime(2025, 1, 1),
    }
    write_table(
        data_dir,
        "estimator_cache",
        [entry | {"estimators": estimators}],
        ESTIMATOR_CACHE_SCHEMA,
    )

    first_two_answers = [(1, 1), (1, 1), (1, 0), (0, 0), (0, 0), (1, 0), (9, 1)]
    respondent_ids = [7, 7, 8, None, 7, None, 8]
    return write_forms(
        data_dir,
        [
            make_form(i, (*answers, *[1] * 13), gds=1, respondent_id=respondent_ids[i])
            for i, answers in enumerate(first_two_answers)
        ],
    )


def test_standardize_uses_only_training_fold_statistics(spark, tiny_dir):
    scaled = {
        row.row_id: row.scaled[:3]
        for row in preparation.standardize(spark, tiny_dir).collect()
    }
    assert scaled[0] == pytest.approx([1, 1, 0]) and scaled[4] == pytest.approx(
        [-sqrt(3), -1, 0]
    )


def test_leakage_counts_only_non_null_respondents_in_multiple_folds(spark, tiny_dir):
    assert preparation.respondent_leakage(spark, tiny_dir).collect() == [
        (1, "gds", 6, 1, 3, 0.5)
    ]


def test_best_params_mode_breaks_ties_by_earliest_fold(spark, tiny_dir):
    modes = dict(
        tuning.best_params_mode(spark, tiny_dir)
        .select("model", "best_params_mode")
        .collect()
    )
    assert modes == {"logistic": "C=1 (2/5)", "svm_linear": "C=10 (1/1)"}


def test_counts_wins_by_candidate_and_by_param_value(spark, tiny_dir):
    wins = {"logistic": (1, 2, 2, 0), "svm_linear": (0, 0, 0, 1)}
    expected = [
        (model, param_value, n, n / sum(win_counts))
        for model, win_counts in wins.items()
        for param_value, n in zip(("0.01", "0.1", "1", "10"), win_counts)
    ]
    assert_same_rows(
        tuning.param_stability(spark, tiny_dir).collect(),
        [(1, "gds", m, f"C={c}", n) for m, c, n, _ in expected],
    )
    assert_same_rows(
        tuning.param_value_wins(spark, tiny_dir).collect(),
        [("gds", m, "C", *rest) for m, *rest in expected],
    )


def test_fold_below_lower_iqr_fence_is_outlier(spark, tiny_dir):
    expected = [
        (1, "gds", "tree", 5, 2 / 3, 2 / 3, 1.0, 2 / 3, 1.0, [5]),
        (1, "gds_r1", "tree", 2, *[1.0] * 5, []),
    ]
    assert_same_rows(scoring.fold_distribution(spark, tiny_dir).collect(), expected)


def test_top_confusions_reports_misclassifications_and_recalls(spark, tiny_dir):
    expected = [
        (1, "gds", "tree", 1, 0.6, 2, 0.8, ["1>2:4", "2>1:1"]),
        (1, "gds_r1", "tree", 1, 1.0, 2, 1.0, []),
    ]
    assert_same_rows(ranking.top_confusions(spark, tiny_dir).collect(), expected)


def test_target_without_misclassifications_ranks_easiest(spark, tiny_dir):
    # Across folds, recall and precision both average 0.7, and F1 has a variance of 1/6.
    composite_index = 0.4 * 2 / 3 + (0.25 + 0.2 + 0.1) * 0.7 + 0.05 * (1 - sqrt(1 / 6))
    expected = [
        (1, "gds", 2, "tree", composite_index, 2 / 3, 2, 5, 5),
        (1, "gds_r1", 1, "tree", 1.0, 1.0, 2, 2, 2),
    ]
    assert_same_rows(ranking.target_difficulty(spark, tiny_dir).collect(), expected)


def test_variant_gains_require_both_baseline_and_variant_scores(spark, tiny_dir):
    assert_same_rows(
        variant_reports.variant_gains(spark, tiny_dir).collect(),
        [("gds", "knn", "FE", 4, 2, 0.15, 0.05)],
    )
