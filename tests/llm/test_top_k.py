import math
import random

import pytest
from pyspark.sql import functions as F

from foldwise.llm.top_k import quantize, top_k
from tests.llm.corpus import sort_rows, collect_sorted, table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    def filter_valid(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id is not None and vector is not None and None not in vector
        ]

    for query_id, query in dict(sorted(filter_valid(queries))).items():
        neg_scores = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in filter_valid(candidates)
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        )


def assert_matches_brute_force(spark, queries, candidates, k, **settings):
    input_dfs = [
        with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))
        for rows in (queries, candidates)
    ]
    assert collect_sorted(top_k(*input_dfs, k, **settings)) == sort_rows(
        brute_force_top_k(queries, candidates, k)
    )


@pytest.mark.parametrize(("reach", "bins"), [(1, 3), (200, 512), (400_000_000, 2048)])
def test_handles_ties_and_scores_beyond_double_precision_across_tiles(
    spark, reach, bins
):
    rng = random.Random(reach)
    rows = [
        (i - 20, [rng.randint(-reach, reach) for _ in range(4)]) for i in range(200)
    ]
    rows += [(1000 + i, rows[0][1]) for i in range(100)]
    assert_matches_brute_force(spark, rows[::7], rows, 5, bins=bins, block_rows=25)


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [3, 4]),
        (2, None),
        (3, [1, None]),
        (None, [9, 9]),
        (4, []),
        (5, [0, 0]),
        (6, [-1]),
        (6, [-1]),
    ]
    rows += [(7, [1] * 5000), (8, [2, 2]), (8, [1, 7])]
    assert_matches_brute_force(spark, rows, rows, 9)


def test_handles_empty_inputs_and_single_vector(spark):
    for queries, candidates in (
        ([], [(1, [1])]),
        ([(1, [1])], []),
        ([(1, [1])], [(1, [1])]),
    ):
        assert_matches_brute_force(spark, queries, candidates, 2)


def test_quantize_floors_values_and_maps_non_finite_to_null(spark):
    vectors_df = table(
        spark,
        [([0.5, -0.001, math.nan, -math.inf, None],), (None,)],
        "vector array<float>",
    )
    assert collect_sorted(vectors_df.select(quantize(F.col("vector")))) == [
        (None,),
        ([128, -1, None, None, None],),
    ]


def test_raises_when_scores_could_overflow(spark):
    large_values_df = table(spark, [(1, [2**40]), (2, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(ValueError, match="overflow"):
        top_k(large_values_df, large_values_df, 1)
