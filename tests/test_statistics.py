"""Tests for metrics, the composite index, paired significance tests and numeric helpers against known values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.functions.distributions import erfc
from foldwise.functions.numbers import format_fixed, format_ratio
from foldwise.operators import metrics, significance
from foldwise.operators.catalog import build_standard_specs
from foldwise.operators.comparison import Comparison
from foldwise.plans import scoring
from tests.tables import assert_same_rows


def _make_comparison(spark, rows):
    df = spark.createDataFrame(
        rows,
        "target string, model string, row_id long, fold int, label int, prediction int",
    )
    return Comparison(df, ["target"], build_standard_specs(spark))


def test_predicted_class_absent_from_labels_lowers_macro_recall_but_not_balanced_accuracy(
    spark,
):
    folds = {1: ("111223", "112221"), 2: ("1122", "1322"), 3: ("123", "123")}
    rows = [
        ("t", "tree", 10 * fold + i, fold, int(label), int(prediction))
        for fold, pair in folds.items()
        for i, (label, prediction) in enumerate(zip(*pair))
    ]
    comparison = _make_comparison(spark, rows)
    expected = [
        (1, 2 / 3, 5 / 9, 4 / 9, 5 / 9, 22 / 45),
        (2, 0.75, 0.75, 2 / 3, 0.5, 5 / 9),
        (3, *[1.0] * 5),
    ]
    assert_same_rows(
        comparison.fold_scores.select("fold", *metrics.METRICS).collect(), expected
    )
    summary = comparison.summary.first()
    assert (summary.f1_macro_mean, summary.f1_macro_std) == pytest.approx(
        (0.68148, 0.27785), abs=1e-5
    )


def test_composite_index_for_multiple_single_and_tied_models(spark):
    a = (0.5, 0.5, 0.5, 0.5, 0.02)
    b = (0.7, 0.8, 0.8, 0.6, 0.04)
    c = (0.8, 0.7, 0.7, 0.9, 0.10)
    rows = [
        ("rivals", "a", *a),
        ("rivals", "b", *b),
        ("rivals", "c", *c),
        ("alone", "b", *b),
        ("equal", "b", *b),
        ("equal", "c", *b),
    ]
    columns = [
        "target",
        "model",
        *[f"{name}_mean" for name in metrics.INDEX_WEIGHTS],
        "f1_macro_std",
    ]
    result_df = metrics.with_composite_index(
        spark.createDataFrame(rows, columns), ["target"]
    )
    expected = [
        ("rivals", "a", 0.524, 1.0, 0.05),
        ("rivals", "b", 0.748, 0.75, 0.7791666667),
        ("rivals", "c", 0.770, 0.0, 0.8),
        ("alone", "b", 0.748, 0.96, 0.748),
        ("equal", "b", 0.748, 1.0, 0.05),
        ("equal", "c", 0.748, 1.0, 0.05),
    ]
    assert_same_rows(
        result_df.select("target", "model", "icn_raw", "stability", "icn").collect(),
        expected,
    )


def test_signed_rank_test_is_exact_with_zeros_ties_and_many_folds(spark):
    cases = {
        (1, 2, 3, 4, 5): (15.0, 0.0625),
        (-1, 2, 3, 4, 5): (14.0, 0.125),
        (1, -2, 3, -4, 5): (9.0, 0.8125),
        (0, 1, 2, 3, 4): (14.5, 0.125),
        (1, 1, -1, 2, 2): (13.0, 0.25),
        (0, 0, 0): (3.0, 1.0),
        (4,): (None, None),
        tuple(range(1, 41)): (820.0, 2.0**-39),
    }
    differences_df = spark.createDataFrame(
        [([float(d) for d in case],) for case in cases], "differences array<double>"
    )
    results = significance.with_signed_rank_test(differences_df).collect()
    assert {
        tuple(row.differences): (row.w_plus, row.p_wilcoxon) for row in results
    } == cases


def test_mcnemar_test_does_not_clamp_continuity_correction(spark):
    cases = {
        (0, 0): (None, 1.0),
        (1, 0): (0.0, 1.0),
        (5, 5): (0.1, 0.751830),
        (10, 2): (49 / 12, 0.043308),
        (90, 0): (89**2 / 90, 0.0),
    }
    rows = [
        (str(case), model, row_id, 1, 1, prediction)
        for case in cases
        for row_id, prediction_pair in enumerate(
            [(1, 2)] * case[0] + [(2, 1)] * case[1] + [(1, 1), (2, 2)]
        )
        for model, prediction in zip(("logistic", "tree"), prediction_pair)
    ]
    comparison = _make_comparison(spark, rows)
    result_df = significance.run_mcnemar_test(
        comparison.pairs, comparison.verdicts, comparison.keys
    ).select("only_a", "only_b", "statistic", "p_value")
    assert_same_rows(
        result_df.collect(),
        [(*case, *expected) for case, expected in cases.items()],
        tolerance=1e-6,
    )


def test_erfc_preserves_relative_accuracy_in_far_tail(spark):
    for x, value in (
        spark.range(801)
        .select((F.col("id") / 100).alias("x"))
        .select("x", erfc(F.col("x")))
        .collect()
    ):
        assert value == pytest.approx(math.erfc(x), rel=1e-11, abs=0)


def test_number_formatting_rounds_half_to_even_and_avoids_negative_zero(spark):
    scores = [
        format_fixed(F.lit(value), 3)
        for value in (0.0625, 0.0635, 0.1 + 0.0125, -0.0004, -0.0006, 1e-12)
    ]
    ratios = [
        format_ratio(F.lit(numerator), F.lit(denominator), 1)
        for numerator, denominator in ((1, 4), (7, 20), (860, 20), (0, 0))
    ]
    expected = [
        "0.062",
        "0.064",
        "0.112",
        "0.000",
        "-0.001",
        "0.000",
        "0.2",
        "0.4",
        "43.0",
        "0.0",
    ]
    assert list(spark.range(1).select(*scores, *ratios).first()) == expected
