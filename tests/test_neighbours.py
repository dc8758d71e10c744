"""Tests for exact and approximate nearest-neighbour search on continuous features."""

from functools import partial

import numpy as np
import pytest

from foldwise.neighbours import exact
from foldwise.neighbours.approximate import approximate_neighbours
from foldwise.neighbours.exact import exact_neighbours
from foldwise.neighbours.rows import find_nearest_neighbours
from foldwise.operators.features import build_vector_examples
from foldwise.sources.tables import read_table
from tests import plain
from tests.samples import random_vectors, write_vectors
from tests.tables import sql_settings


def _brute_force_neighbours(x, ids, query_index, k=5):
    indices, distances = plain.nearest(x, ids, x[query_index], k + 1)
    return indices[indices != query_index][:k], distances[indices != query_index][:k]


def test_cell_pruning_matches_brute_force_with_tied_distances(spark, tmp_path):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 30, size=(700, 2)).astype(float) + 1e6
    ids = rng.permutation(700)
    rows = [
        {"vec_id": int(vec_id), "embedding": vector.tolist(), "label": 0}
        for vec_id, vector in zip(ids, x)
    ]
    examples = build_vector_examples(
        read_table(spark, write_vectors(tmp_path, rows), "embeddings"),
        "vec_id",
        "embedding",
        2,
    )
    result = find_nearest_neighbours(
        examples, 5, partial(exact_neighbours, tile=12)
    ).collect()
    expected = {
        ids[i]: ids[_brute_force_neighbours(x, ids, i)[0]].tolist()
        for i in range(len(x))
    }
    assert {
        row.row_id: [neighbour.row_id for neighbour in row.neighbours] for row in result
    } == expected


def test_cell_count_scales_with_cores_not_shuffle_partitions(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    original_sample = exact.sample
    sample_sizes = []
    columns = (
        "id AS pattern",
        "0 AS label",
        "array(double(id)) AS features",
        "array(id) AS first_ids",
        "true AS asks",
    )
    monkeypatch.setattr(
        exact,
        "sample",
        lambda df, count, keys: sample_sizes.append(count)
        or original_sample(df, count, keys),
    )
    monkeypatch.setattr(exact, "pin", lambda df: df)
    with sql_settings(spark, {"spark.sql.shuffle.partitions": str(100 * n_cores)}):
        exact.neighbour_lists(spark.range(10_000 * n_cores).selectExpr(*columns), 3)
    assert sample_sizes == [4 * n_cores]


def test_exact_search_matches_brute_force_when_large_regions_are_split(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact, "_MAX_SIDE", 70)
    rows, (x, _, ids) = random_vectors(400)
    embeddings_df = read_table(spark, write_vectors(tmp_path, rows), "embeddings")
    result_df = find_nearest_neighbours(
        build_vector_examples(embeddings_df, "vec_id", "embedding", 64),
        5,
        partial(exact_neighbours, tile=12),
    )
    expected = {
        ids[i]: ids[_brute_force_neighbours(x, ids, i)[0]].tolist()
        for i in range(len(x))
    }
    assert {
        row.row_id: [neighbour.row_id for neighbour in row.neighbours]
        for row in result_df.collect()
    } == expected


@pytest.mark.parametrize("stretch", [1.1, 1.0])
def test_approximate_search_keeps_most_distances_within_stretch_factor(
    spark, tmp_path, stretch
):
    rows, (x, _, ids) = random_vectors(900)
    examples = build_vector_examples(
        read_table(spark, write_vectors(tmp_path, rows), "embeddings"),
        "vec_id",
        "embedding",
        64,
    )
    result = find_nearest_neighbours(
        examples, 5, partial(approximate_neighbours, stretch=stretch, tile=8)
    ).collect()
    exact_distances = {
        ids[i]: _brute_force_neighbours(x, ids, i)[1] for i in range(len(x))
    }
    within_bound = [
        [neighbour.distance for neighbour in row.neighbours]
        <= stretch * exact_distances[row.row_id] + 1e-9
        for row in result
    ]
    assert np.mean(within_bound) > 0.95
