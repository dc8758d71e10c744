import random

import pytest
from pyspark.sql import functions as F

from foldwise.llm import sharding
from foldwise.llm.queries import standard_shards
from tests.llm.corpus import (
    documents,
    generate_text,
    collect_sorted,
    table,
    with_conflicting_columns,
)


def group_by_shard(rows, n_shards):
    shards = [
        sorted((row for row in rows if row.shard == shard), key=lambda row: row.slot)
        for shard in range(n_shards)
    ]
    assert sum(map(len, shards)) == len(rows)
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in shards
    )
    return shards


def test_zero_tolerance_finds_optimal_boundaries_for_skewed_keys(spark):
    rng = random.Random(0)
    keys = {
        -(2**63),
        2**63 - 1,
        *[int(1.03**i) for i in range(1400)],
        *range(10**9, 10**9 + 700),
    }
    docs = table(
        spark, [(key, rng.randint(1, 50)) for key in keys], "position long, bytes long"
    )
    sharded_df = sharding.assign_shards(
        docs, 5, F.col("position"), F.col("bytes"), tolerance=0
    )
    shards = group_by_shard(sharded_df.collect(), 5)
    ordered_rows = [row for shard in shards for row in shard]
    assert [row.position for row in ordered_rows] == sorted(keys)
    prefix_sums = [
        sum(row.bytes for row in ordered_rows[:i]) for i in range(len(ordered_rows) + 1)
    ]
    for i in range(1, 5):
        target_bytes = prefix_sums[-1] * i / 5
        assert abs(prefix_sums[sum(map(len, shards[:i]))] - target_bytes) == min(
            abs(total - target_bytes) for total in prefix_sums
        )
    assert (
        sharded_df._jdf.queryExecution()
        .executedPlan()
        .finalPhysicalPlan()
        .toString()
        .count("Exchange")
        == 1
    )


def test_shards_stay_balanced_with_duplicate_texts_and_round_trip_through_parquet(
    spark, tmp_path
):
    docs = documents(
        spark, [(i, generate_text(i if i % 3 else 0, 20)) for i in range(6000)]
    )
    sharded_df = standard_shards(docs)
    shard_sizes = [
        sum(len(row.text) + 1 for row in shard)
        for shard in group_by_shard(sharded_df.collect(), 8)
    ]
    assert shard_sizes == pytest.approx([sum(shard_sizes) / 8] * 8, rel=0.004)
    sharding.write_shards(standard_shards(docs.repartition(5)), f"{tmp_path}/shards")
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/shards").select(*sharded_df.columns)
    ) == collect_sorted(sharded_df)


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (None, None),
        (3, "again"),
        (3, "again"),
        (4, "x" * 2_000_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    sharded_df = standard_shards(docs)
    group_by_shard(sharded_df.collect(), 8)
    assert sharded_df.columns == docs.columns
    assert collect_sorted(sharded_df.drop("shard", "slot")) == collect_sorted(
        docs.drop("shard", "slot")
    )
    assert [
        size for (size,) in docs.select(sharding.stored_size(F.col("text"))).take(3)
    ] == [1, 1, 3]


def test_handles_empty_table_and_rejects_zero_shards(spark):
    assert standard_shards(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        sharding.assign_shards(documents(spark, []), 0, F.col("doc_id"), F.lit(1))
