"""Tests for the properties that keep jobs parallel on large, skewed tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise import session
from foldwise.models import fitting, training
from foldwise.models.candidates import Candidate
from foldwise.models.training import Split, TrainingOptions, build_training_data
from foldwise.operators import folds, skew
from foldwise.operators.comparison import Comparison
from foldwise.operators.features import build_answer_features
from foldwise.operators.metrics import deduplicate_predictions
from foldwise.plans import scoring
from foldwise.plans.logged import load_logged_comparison
from foldwise.sources.outputs import Output
from foldwise.sources.tables import read_table
from tests.tables import sql_settings

_NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_lookup_join_splits_skewed_key_when_lookup_table_is_aggregated(spark, capsys):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    skewed_df = spark.range(0, 300_000, 1, 16).select(
        key.alias("key"), F.xxhash64("id").alias("payload")
    )
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with sql_settings(spark, _NO_BROADCAST_CONF | small_partition_conf):
        joined_df = skew.lookup_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        assert len(joined_df.collect()) == 300_000
        assert "skew=true" in _plan(joined_df, capsys)


def test_lookup_table_is_broadcast_only_up_to_row_threshold(spark, capsys):
    df, lookup_df = spark.range(10), spark.range(5)
    with sql_settings(spark, _NO_BROADCAST_CONF):
        assert "Broadcast" in _plan(
            skew.size_aware_lookup_join(df, lookup_df, ["id"], skew.BROADCAST_ROWS),
            capsys,
        )
        assert "Broadcast" not in _plan(
            skew.size_aware_lookup_join(df, lookup_df, ["id"], skew.BROADCAST_ROWS + 1),
            capsys,
        )


def test_sliced_comparison_shuffles_predictions_once_and_matches_unsliced(
    spark, awkward_dir, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "SLICE_ROWS", 20)
    sliced = load_logged_comparison(spark, awkward_dir)
    predictions_df = read_table(spark, awkward_dir, "heldout_predictions")
    unsliced = Comparison(
        deduplicate_predictions(predictions_df, sliced.keys), sliced.keys, sliced.specs
    )
    shuffles = [
        line
        for line in _plan(sliced.confusion, capsys).splitlines()
        if "hashpartitioning" in line
    ]
    assert sum("slice" in line for line in shuffles) == 1
    assert not any("row_id" in line for line in shuffles)
    assert sliced.predictions.agg(F.max("slice")).first()[0] > 1
    for name in ("confusion", "supports", "verdicts", "outcomes"):
        assert sorted(getattr(sliced, name).collect()) == sorted(
            getattr(unsliced, name).collect()
        )


@pytest.mark.parametrize("shared", [(), ("confusion",)])
def test_scoring_partitions_scale_with_row_count_not_compressed_size(
    spark, awkward_dir, monkeypatch, shared
):
    n_rows = read_table(spark, awkward_dir, "heldout_predictions").count()
    n_cores = skew.estimate_partition_count(spark, 0)
    monkeypatch.setattr(skew, "TASK_ROWS", n_rows // (2 * n_cores))
    comparison = load_logged_comparison(spark, awkward_dir, shared)
    for df in (comparison.classes, comparison.fold_scores):
        assert (
            df.rdd.getNumPartitions()
            == skew.estimate_partition_count(spark, n_rows)
            >= 2 * n_cores
        )


def test_running_totals_and_medians_match_full_sort(spark):
    rng = np.random.default_rng(4)
    sizes = {"hot": 2001, "even": 6, "one": 1}
    values = {key: np.sort(rng.standard_cauchy(size)) for key, size in sizes.items()}
    counts = {
        key: rng.integers(1, 4, size) if key == "hot" else np.ones(size, int)
        for key, size in sizes.items()
    }
    rows = [
        (key, float(value), int(n))
        for key in sizes
        for value, n in zip(values[key], counts[key])
    ]
    counts_df = spark.createDataFrame(
        rows, "key string, value double, n long"
    ).repartition(5)

    totals_df = skew.with_running_totals(
        counts_df, ["key"], "value", {"so_far": F.col("n")}
    ).filter("key = 'hot'")
    assert [row.so_far for row in sorted(totals_df.collect())] == counts[
        "hot"
    ].cumsum().tolist()
    medians = dict(skew.compute_exact_medians(counts_df, ["key"], "value").collect())
    assert medians == pytest.approx(
        {key: np.median(np.repeat(values[key], counts[key])) for key in sizes}
    )


def test_running_levels_match_full_sort_but_sort_only_ranges_where_level_changes(
    spark, monkeypatch
):
    original_summed_in_ranges = skew._summed_in_ranges
    sorted_row_counts = []

    def spy_summed_in_ranges(ranged_df, *args):
        sorted_row_counts.append(ranged_df.count())
        return original_summed_in_ranges(ranged_df, *args)

    monkeypatch.setattr(skew, "_summed_in_ranges", spy_summed_in_ranges)
    df = (
        spark.range(-1000, 3000)
        .withColumn("key", F.pmod("id", F.lit(2)))
        .repartition(3)
    )
    amounts = {"all": F.lit(1), "some": (F.col("id") % 5 != 0).cast("int")}
    levels_df = skew.with_running_levels(
        df, ["key"], "id", amounts, lambda total: F.floor(total / (1100 + F.col("key")))
    )
    expected = []
    for key in (0, 1):
        ids = np.arange(key - 1000, 3000, 2)
        totals = np.arange(1, 2001), np.cumsum(ids % 5 != 0)
        expected += zip(ids, [key] * 2000, *[total // (1100 + key) for total in totals])
    assert sorted(
        map(tuple, levels_df.select("id", "key", *amounts).collect())
    ) == sorted(expected)
    assert 0 < sorted_row_counts[0] < 1000


def test_fold_assignment_excludes_random_sort_key_from_shuffle(spark, capsys):
    df = spark.range(100).selectExpr(
        "id AS row_id", "id % 2 AS key", "id % 2 + 1 AS label"
    )
    assignments_df = folds.assign_stratified_folds(df, ["key"])
    assignments_df.explain("formatted")
    plan_nodes = [
        node.strip().splitlines() for node in capsys.readouterr().out.split("\n\n")
    ]
    (exchange_input,) = [
        node[1]
        for node in plan_nodes
        if node and node[0].endswith(") Exchange") and "row_id" in node[1]
    ]
    assert exchange_input.count("#") == len([*df.columns, "_stratum", "_slice"])
    sorted_df = assignments_df.filter("key = 0").orderBy(
        F.xxhash64(F.lit(folds.OUTER_SEED).cast("bigint"), "row_id")
    )
    assert [row.fold for row in sorted_df.collect()] == [1, 2, 3, 4, 5] * 10


def test_first_rows_per_pattern_are_selected_before_adding_split_columns(
    spark, monkeypatch
):
    sorted_columns = set()

    def spy_top_rows(df, *args):
        sorted_columns.update(df.columns)
        return skew.top_rows(df, *args)

    monkeypatch.setattr(training, "top_rows", spy_top_rows)
    examples_df = spark.range(200).selectExpr(
        "'d' AS dataset", "id AS row_id", "id % 2 AS pattern", "1 AS label"
    )
    fold = F.nullif(F.col("row_id") % 3, F.lit(0))
    splits = [Split(fold_no, 0, fold != fold_no, fold == fold_no) for fold_no in (1, 2)]
    points_df = build_training_data(
        examples_df, splits, build_answer_features(), n_neighbors=2
    ).points
    assert dict(
        points_df.filter("pattern = 0").select("fold", "first_ids").collect()
    ) == {1: [2, 8], 2: [4, 10]}
    assert sorted_columns == set(examples_df.columns)


def test_joining_predictions_from_multiple_models_does_not_shuffle_rows(
    spark, monkeypatch, capsys
):
    examples_df = spark.range(400).selectExpr(
        "string(id % 2) AS dataset",
        "id AS row_id",
        "id % 38 AS pattern",
        "if(id < 300, int(id % 3), NULL) AS label",
    )
    candidates = [Candidate("logistic"), Candidate("svm_linear")]
    requested_df = spark.createDataFrame(
        [("0", "logistic"), ("0", "svm_linear"), ("1", "svm_linear")],
        ["dataset", "model"],
    )
    fitted = fitting.fit_on_full_data(
        examples_df, candidates, build_answer_features(), wanted=requested_df
    )
    expected = sorted(fitted.predictions().collect())
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 38)
    with sql_settings(spark, _NO_BROADCAST_CONF):
        predictions_df = fitted.predictions()
        assert "SortMergeJoin" not in _plan(predictions_df, capsys)
        assert len(expected) == 150 and sorted(predictions_df.collect()) == expected
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    svm_predictions_df = fitting.join_predictions(
        fitted.data.test_rows().withColumn("model", F.lit("svm_linear")), fitted.pieces
    )
    assert sorted(svm_predictions_df.collect()) == [
        row for row in expected if row.model == "svm_linear"
    ]


def test_stored_ids_compress_to_near_their_significant_bytes(spark, tmp_path):
    ids_df = spark.range(0, 100_000, 1, 1).select(
        F.pmod(F.xxhash64("id"), F.lit(1 << 24)).alias("row_id")
    )
    Output(spark, str(tmp_path)).store("ids", ids_df)
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 4 * 100_000
    )


def test_points_are_deduplicated_and_block_size_is_bounded(spark):
    pattern = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1024)
    examples_df = spark.range(200_000).select(
        F.lit("d").alias("dataset"),
        F.col("id").alias("row_id"),
        pattern.alias("pattern"),
        F.lit(1).alias("label"),
    )
    is_high_id = F.col("row_id") >= 3000
    data = build_training_data(
        examples_df,
        [Split(1, 0, is_high_id, ~is_high_id), Split(2, 0, ~is_high_id, is_high_id)],
        build_answer_features(),
        TrainingOptions(block_points=200),
        3,
    )
    assert (data.points.count(), data.stats.first().n_blocks) == (2 * 1024, 6)
    assert (
        data.blocks().groupBy("fold", "block").count().agg(F.max("count")).first()[0]
        < 240
    )
    first_ids = dict(
        data.points.filter("pattern = 0").select("fold", "first_ids").collect()
    )
    assert first_ids == {1: [3000, 3003, 3006], 2: [0, 3, 6]}


def test_max_partition_bytes_default_applies_unless_overridden(spark):
    new_session = spark.newSession()
    key = "spark.sql.files.maxPartitionBytes"
    session.apply_defaults(new_session)
    assert new_session.conf.get(key) == str(16 << 20)
    new_session.conf.set(key, "1g")
    session.apply_defaults(new_session)
    assert new_session.conf.get(key) == "1g"


def test_scratch_path_uses_checkpoint_dir_which_is_required_on_cluster(
    spark, monkeypatch
):
    assert session.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_dir(spark)
