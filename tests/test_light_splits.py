"""Tests for training on many light splits, each small enough to fit in a single task."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.models import knn, logistic, newton, svm, training, tree
from foldwise.models.blocks import Block
from foldwise.models.candidates import Candidate, build_candidates
from foldwise.models.fitting import build_candidate_training_data, fit, build_tasks
from foldwise.models.training import Split, TrainingOptions
from foldwise.operators.catalog import build_standard_specs
from foldwise.operators.features import build_answer_features
from tests.tables import assert_same_rows


@pytest.fixture(scope="module")
def data(spark):
    n_folds = max(2, spark.sparkContext.defaultParallelism)
    examples_df = spark.range(400).selectExpr(
        "'d' AS dataset",
        "id AS row_id",
        "pmod(xxhash64(id), 150) * 217 AS pattern",
        "pmod(hash(id), 3) AS label",
    )
    fold = F.col("row_id") % n_folds + 1
    splits = [
        Split(fold_no, 0, fold != fold_no, fold == fold_no)
        for fold_no in range(1, n_folds + 1)
    ]
    candidates = build_candidates(build_standard_specs(spark, ["knn"]))
    return build_candidate_training_data(
        candidates,
        examples_df,
        splits,
        build_answer_features(),
        TrainingOptions(block_points=200),
    )


def _fit_model(data, model):
    candidates = build_candidates(
        build_standard_specs(data.points.sparkSession, [model])
    )
    return fit(data, build_tasks(data, candidates), [model], keep=True)


def _assert_same_results(actual, expected):
    assert_same_rows(actual.predictions().collect(), expected.predictions().collect())
    assert_same_rows(actual.scores().collect(), expected.scores().collect())


def test_has_many_light_splits_requires_enough_splits_and_small_size(data, monkeypatch):
    assert data.has_many_light_splits()
    assert not replace(
        data, summary=data.summary.filter("fold > 1")
    ).has_many_light_splits()
    assert not replace(
        data, options=TrainingOptions(block_points=4)
    ).has_many_light_splits()
    assert not data.parts({1}).has_many_light_splits()
    monkeypatch.setattr(training, "_LIGHT_VALUES", 1000)
    assert not data.has_many_light_splits()


def test_tree_on_light_splits_skips_per_level_passes_with_same_results(
    data, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(training, "_LIGHT_VALUES", 0)
        level_wise_fit = _fit_model(data, "tree")
    monkeypatch.delattr(tree, "_decide")
    single_pass_fit = _fit_model(data, "tree")
    _assert_same_results(single_pass_fit, level_wise_fit)
    assert_same_rows(
        single_pass_fit.tree_nodes().collect(), level_wise_fit.tree_nodes().collect()
    )


def test_knn_on_light_splits_skips_neighbour_shuffle_with_same_results(
    data, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(training, "_LIGHT_VALUES", 0)
        tiled_fit = _fit_model(data, "knn")
    monkeypatch.delattr(knn, "neighbour_lists")
    _assert_same_results(_fit_model(data, "knn"), tiled_fit)


def test_serialized_solver_blocks_are_compressed(data):
    serialized_df = newton._serialize_blocks(
        data.blocks(), build_tasks(data, [Candidate("logistic")]), logistic._LogLoss, 4
    )
    compressed_bytes, uncompressed_bytes = serialized_df.agg(
        F.sum(F.length("content")), F.sum("n_bytes")
    ).first()
    assert compressed_bytes < uncompressed_bytes / 2


def test_linear_svm_caches_design_matrix_across_passes(data, monkeypatch):
    first_task = data.stats.filter("fold = 1").first().asDict() | {
        "block": 0,
        "candidate_no": 1,
        "params": {"C": "1"},
    }
    second_task = first_task | {"candidate_no": 2, "params": {"C": "10"}}
    block = Block(data.points.filter("fold = 1").toArrow(), first_task)
    with_ones_calls = []
    original_with_ones = svm.with_ones
    objective = svm._LinearSvmObjective(block, None)
    passes = [(first_task, 0)] * 3 + [(second_task, 0)] * 2 + [(second_task, 1)]
    iterate = SimpleNamespace(**objective.starts(first_task)[0])
    expected = [
        svm._LinearSvmObjective(block, None).sums(*subproblem, iterate)
        for subproblem in passes
    ]
    monkeypatch.setattr(
        svm,
        "with_ones",
        lambda features: with_ones_calls.append(features)
        or original_with_ones(features),
    )
    assert np.array_equal(
        [objective.sums(*subproblem, iterate) for subproblem in passes], expected
    )
    assert len(with_ones_calls) == 3
    assert objective.trim(1 << 30) > 0 == objective.trim(0) == objective.trim(1 << 30)
