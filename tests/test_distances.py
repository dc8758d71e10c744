"""Tests for nearest-neighbour search between two sets of vectors."""

import numpy as np
import pytest

from foldwise.functions.distances import VectorMembers, find_nearest_neighbours


@pytest.mark.parametrize(("metric", "order"), [("euclidean", 2), ("manhattan", 1)])
def test_finds_nearest_neighbours_among_ties_without_ranking_all_vectors(
    metric, order, monkeypatch
):
    rng = np.random.default_rng(1)
    original_partition = np.partition
    partition_widths = []

    def partition_spy(values, kth, axis):
        partition_widths.append(values.shape[1])
        return original_partition(values, kth, axis=axis)

    monkeypatch.setattr(np, "partition", partition_spy)
    queries, vectors = (
        rng.integers(0, 2, (count, 12)).astype(float) for count in (40, 3000)
    )
    row_ids = rng.permutation(len(vectors))
    neighbours = find_nearest_neighbours(
        queries,
        vectors,
        VectorMembers(np.arange(len(vectors)), row_ids, row_ids % 3),
        5,
        metric,
    )
    distances = np.linalg.norm(queries[:, None] - vectors, order, axis=2).round(10)
    assert neighbours.row_id.tolist() == [
        row_ids[i]
        for query_distances in distances
        for i in np.lexsort((row_ids, query_distances))[:5]
    ]
    assert max(partition_widths) < len(vectors) / 4
