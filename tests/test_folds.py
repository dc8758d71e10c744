"""Tests that fold assignment is balanced, shuffled, and determined only by ids, labels and seed."""

import logging

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.config import ValidationConfig
from foldwise.operators import folds, skew
from foldwise.plans import preparation
from foldwise.schema import TARGETS
from foldwise.selection import designs
from foldwise.sources.outputs import Output
from tests.laws import (
    assert_balanced_folds,
    assert_nested_folds,
    expected_inner_scheme,
    read_output_table,
)
from tests.samples import read_complete_forms, make_form, write_forms, write_table
from tests.tables import sql_settings


def _make_examples(spark, sizes_by_dataset):
    rows = [
        (dataset, row_id, 0, int(label))
        for dataset, sizes in sizes_by_dataset.items()
        for row_id, label in enumerate(np.repeat(range(len(sizes)), sizes))
    ]
    return spark.createDataFrame(
        rows, "dataset string, row_id long, pattern long, label int"
    )


def test_stratified_folds_are_balanced_and_assign_each_example_once(spark, forms_dir):
    assignments = preparation.stratified_folds(spark, forms_dir).toPandas()
    forms = read_complete_forms(forms_dir)
    for target in TARGETS:
        target_rows = assignments[assignments.target == target]
        assert sorted(zip(target_rows.row_id, target_rows.label)) == sorted(
            forms[target].dropna().items()
        )
        assert_balanced_folds(target_rows.fold, 5, target_rows.label)


def test_folds_depend_on_seed_but_not_partitioning(spark):
    input_df = spark.range(3000).select(
        F.col("id").alias("row_id"), (F.col("id") % 7 == 0).cast("int").alias("label")
    )

    def assign_folds(df, seed=42):
        keyed_df = df.withColumn("key", F.lit("all"))
        return [
            row.fold
            for row in sorted(
                folds.assign_stratified_folds(keyed_df, ["key"], seed=seed).collect()
            )
        ]

    baseline = assign_folds(input_df)
    with sql_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            assign_folds(input_df.repartition(5).sortWithinPartitions(F.desc("row_id")))
            == baseline
        )
    assert 0.15 < np.mean(np.equal(assign_folds(input_df, seed=43), baseline)) < 0.25
    assert 0.15 < np.mean(np.diff(baseline) == 0) < 0.25


def test_singleton_class_logs_warning_without_affecting_other_targets(
    spark, tmp_path, caplog
):
    forms = [make_form(i, gds=1 if i else 2, gds_r1=i % 2, gds_r2=3) for i in range(6)]
    with caplog.at_level(logging.WARNING):
        assignments = preparation.stratified_folds(
            spark, write_forms(tmp_path, forms)
        ).collect()
    assert {(row.target, row.k_outer) for row in assignments} == {
        ("gds_r1", 3),
        ("gds_r2", 5),
    }
    assert "gds cannot be split" in caplog.text


def test_shuffled_folds_ignore_labels_and_assign_remainder_to_first_fold(
    spark, tmp_path
):
    forms = [
        make_form(i, study_id=study_id)
        for i, study_id in enumerate([1] * 51 + [2] * 2 + [3])
    ]
    assignments = (
        preparation.shuffled_folds(spark, write_forms(tmp_path / "a", forms))
        .toPandas()
        .sort_values("row_id")
    )
    assert assignments.groupby(["study_id", "fold"]).size().to_dict() == {
        (1, 1): 26,
        (1, 2): 25,
        (2, 1): 1,
        (2, 2): 1,
    }
    relabelled_dir = write_forms(
        tmp_path / "b", [row | {"gds": row["row_id"] % 3} for row in forms]
    )
    assert [
        row.fold
        for row in sorted(preparation.shuffled_folds(spark, relabelled_dir).collect())
    ] == assignments.fold.tolist()


def test_inner_folds_fall_back_and_warn_for_predefined_outer_folds(spark, tmp_path):
    # Outer folds of each study's minority-class rows. Its 30 majority-class rows go to folds 1 to 3 round-robin.
    minority_folds_by_study = {
        1: [1, 1, 2, 2, 3, 3],
        2: [1, 2, 3],
        3: [1, 1, 2],
        4: [4],
    }
    assignments = [
        (study, label, fold)
        for study, minority_folds in minority_folds_by_study.items()
        for label, label_folds in ((1, [1, 2, 3] * 10), (7, minority_folds))
        for fold in label_folds
    ]
    members = [
        {"study_id": study, "target": "gds", "row_id": i, "fold": fold}
        for i, (study, _, fold) in enumerate(assignments)
    ]
    write_table(
        tmp_path,
        "fold_members",
        members * 2,
        "study_id long, target string, row_id long, fold int",
    )
    data_dir = write_forms(
        tmp_path,
        [make_form(i, gds=label) for i, (_, label, _) in enumerate(assignments)],
    )
    out = Output(spark, str(tmp_path / "out"))

    splits = (
        preparation.inner_folds(spark, data_dir, out.path)
        .toPandas()
        .groupby(["study_id", "fold"])
    )
    expected_warnings = set()
    assert len(splits) == 13
    for (study, fold), rows in splits:
        assert sorted(rows.row_id) == [
            i
            for i, entry in enumerate(assignments)
            if entry[0] == study and entry[2] != fold
        ]
        k_inner, stratified, should_warn = scheme = expected_inner_scheme(rows.label, 3)
        assert set(zip(rows.k_inner, rows.stratified, rows.warned)) == {scheme}
        assert_balanced_folds(
            rows.inner_fold, k_inner, rows.label if stratified else None
        )
        expected_warnings |= {(study, fold)} if should_warn else set()
    logged_warnings = (
        out.table("fold_warnings", "csv")
        .read("study_id long, target string, fold int, message string")
        .collect()
    )
    assert sorted((row.study_id, row.fold) for row in logged_warnings) == sorted(
        expected_warnings
    )
    assert expected_warnings == {
        (2, 1),
        (2, 2),
        (2, 3),
        (3, 1),
        (3, 2),
        (4, 1),
        (4, 2),
        (4, 3),
    }


def test_nested_folds_are_balanced_for_any_class_sizes(spark, tmp_path):
    rng = np.random.default_rng(2)
    sizes = {
        f"random {i}": rng.integers(2, 70, size=rng.integers(2, 6)) for i in range(12)
    }
    sizes |= {
        "two": [40, 2, 9],
        "three": [3, 40],
        "four": [40, 4],
        "single row": [40, 1],
        "one class": [40],
    }
    out = Output(spark, str(tmp_path))
    design = designs.build_nested_design(
        _make_examples(spark, sizes), ValidationConfig(), out
    )

    assert set(design.skipped) == {"single row", "one class"}
    by_dataset = read_output_table(out, "folds").groupby("dataset")
    assert by_dataset.size().to_dict() == {
        name: sum(counts)
        for name, counts in sizes.items()
        if name not in design.skipped
    }
    for _, rows in by_dataset:
        assert_nested_folds(rows)
    messages = {
        name: [
            warning["message"]
            for warning in design.warnings
            if warning["dataset"] == name
        ]
        for name in sizes
    }
    assert (
        messages["two"]
        == ["Inner folds are not stratified: a training class has a single row."] * 2
    )
    assert (
        messages["three"]
        == ["Inner folds cut from 3 to 2: the smallest training class has 2 rows."] * 3
    )
    assert messages["four"] == []


def test_inner_folds_are_independent_across_outer_folds_and_seeds(spark, tmp_path):
    def build_inner_folds(seed):
        out = Output(spark, str(tmp_path / str(seed)))
        designs.build_nested_design(
            _make_examples(spark, {"d": [9000, 3000]}),
            ValidationConfig(inner_seed=seed),
            out,
        )
        return np.stack(
            read_output_table(out, "folds")
            .query("fold > 2")
            .sort_values("row_id")
            .inner_folds
        )

    first = build_inner_folds(123)
    second = build_inner_folds(500)
    assert np.mean(first[:, 0] == first[:, 1]) == pytest.approx(1 / 3, abs=0.06)
    assert np.mean(first[:, 0] == second[:, 0]) == pytest.approx(1 / 3, abs=0.06)


def test_inner_fold_sort_parallelism_scales_with_row_count_without_changing_results(
    spark, monkeypatch
):
    members_df = spark.range(3000).selectExpr(
        "least(id % 7, 3) AS key",
        "id AS row_id",
        "int(id % 2) AS label",
        "int(id % 5 + 1) AS fold",
    )
    schemes = folds.plan_inner_folds(
        members_df.groupBy("key", "fold", "label").count(), ["key"]
    )
    unsliced = sorted(folds.inner_folds(members_df, schemes, ["key"]).collect())
    monkeypatch.setattr(skew, "TASK_ROWS", 500)
    monkeypatch.setattr(folds, "SLICE_ROWS", 400)
    sliced = (
        folds.inner_folds(members_df, schemes, ["key"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(sliced) == 12_000 and sorted(row[:-1] for row in sliced) == unsliced
    assert np.bincount([row.task for row in sliced]).max() < 1500
