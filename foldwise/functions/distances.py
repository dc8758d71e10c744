"""Pairwise distances and nearest-neighbour search over two bounded sets of vectors within a single task."""

from typing import NamedTuple

import numpy as np

from foldwise.functions.batches import get_positions_in_group
from foldwise.functions.numbers import DECIMALS

# Number of distances computed per chunk, sized to fit in the CPU cache.
_CHUNK_SIZE = 1 << 17
# With fewer queries, matrix multiplication time is dominated by reading the vectors.
_MIN_QUERIES_PER_CHUNK = 16
# Candidates within this tolerance of a cutoff have their exact distance computed before they are filtered.
DISTANCE_TOLERANCE = 1e-9


class VectorMembers(NamedTuple):
    """The source rows of a set of deduplicated vectors: each row's vector index (``owner``), id and label."""

    owner: np.ndarray
    row_id: np.ndarray
    label: np.ndarray


class Neighbours(NamedTuple):
    """Nearest-neighbour results, sorted by query, distance and row id."""

    query: np.ndarray
    distance: np.ndarray
    row_id: np.ndarray
    label: np.ndarray


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with a single matrix multiplication."""
    return np.maximum(
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T, 0
    )


def find_nearest_neighbours(
    queries: np.ndarray,
    vectors: np.ndarray,
    members: VectorMembers,
    k: int,
    metric: str,
    max_distances: np.ndarray | None = None,
) -> Neighbours:
    """Find each query's ``k`` nearest members by 'euclidean' or 'manhattan' distance, breaking ties by row id.

    If ``max_distances`` gives a search radius per query, members outside that radius may be omitted.
    """
    norm_order = {"euclidean": 2, "manhattan": 1}[metric]
    member_order = np.argsort(members.owner, kind="stable")
    vector_ids, offsets, member_counts = np.unique(
        members.owner[member_order], return_index=True, return_counts=True
    )
    query_idx, vector_idx = _find_candidate_pairs(
        queries, vectors[vector_ids], k, metric, max_distances
    )
    distances = np.linalg.norm(
        queries[query_idx] - vectors[vector_ids[vector_idx]], norm_order, axis=1
    )

    # Only vectors within the distance of a query's k-th nearest row need to be expanded into member rows.
    rounded = distances.round(DECIMALS)
    order = np.lexsort((rounded, query_idx))
    query_idx = query_idx[order]
    vector_idx = vector_idx[order]
    distances = distances[order]
    rounded = rounded[order]
    rows_before = np.cumsum(member_counts[vector_idx]) - member_counts[vector_idx]
    in_top_k = rows_before - rows_before[np.searchsorted(query_idx, query_idx)] < k
    kth_distances = np.zeros(len(queries))
    np.maximum.at(kth_distances, query_idx[in_top_k], rounded[in_top_k])
    selected_pairs = np.flatnonzero(rounded <= kth_distances[query_idx])

    pair_idx = np.repeat(selected_pairs, member_counts[vector_idx[selected_pairs]])
    member_idx = member_order[
        offsets[vector_idx[pair_idx]] + get_positions_in_group(pair_idx)
    ]
    top_k = np.lexsort(
        (members.row_id[member_idx], rounded[pair_idx], query_idx[pair_idx])
    )[get_positions_in_group(query_idx[pair_idx]) < k]
    return Neighbours(
        query_idx[pair_idx[top_k]],
        distances[pair_idx[top_k]],
        members.row_id[member_idx[top_k]],
        members.label[member_idx[top_k]],
    )


def _kth_value_upper_bound(distances: np.ndarray, kth: int) -> np.ndarray:
    """Return a close upper bound on each row's ``kth`` smallest value (zero-based), using column-group minima."""
    n_groups = 251 + 16 * kth
    if (group_size := distances.shape[1] // n_groups) > 1:
        distances = (
            distances[:, : group_size * n_groups]
            .reshape(len(distances), group_size, n_groups)
            .min(axis=1)
        )
    return np.partition(distances, kth, axis=1)[:, [kth]]


def _find_candidate_pairs(
    queries: np.ndarray,
    vectors: np.ndarray,
    k: int,
    metric: str,
    max_distances: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate (query, vector) indices that cover each query's ``k`` nearest vectors, including ties."""
    if not len(queries) or not len(vectors):
        return np.empty(0, int), np.empty(0, int)
    points = np.concatenate([queries, vectors])
    points -= np.partition(points, len(points) // 2, axis=0)[len(points) // 2]
    use_matmul = metric == "euclidean"
    if (
        not use_matmul
        and ((points == points.min(axis=0)) | (points == points.max(axis=0))).all()
    ):
        # Centring makes one value of each binary feature 0, so Manhattan distance reduces to squared Euclidean.
        points, use_matmul = np.sqrt(np.abs(points)), True
    left, right = points[: len(queries)], np.ascontiguousarray(points[len(queries) :].T)
    squared_norms = (left**2).sum(axis=1, keepdims=True)
    if use_matmul:
        # The product gives the squared distance minus the query's squared norm, which preserves the ranking.
        left, right = np.column_stack([-2 * left, np.ones(len(left))]), np.vstack(
            [right, (right**2).sum(axis=0)]
        )

    if max_distances is not None:
        max_distances = max_distances[:, None] ** (
            2 if metric == "euclidean" else 1
        ) - (squared_norms if use_matmul else 0)

    def find_within_cutoff(
        distances: np.ndarray, cutoff: np.ndarray, rows: slice
    ) -> np.ndarray:
        return np.flatnonzero(
            distances
            <= cutoff + DISTANCE_TOLERANCE * (1 + np.abs(cutoff) + squared_norms[rows])
        )

    flat_indices = []
    step = max(_MIN_QUERIES_PER_CHUNK, _CHUNK_SIZE // len(vectors))
    kth = min(k, len(vectors)) - 1
    for start in range(0, len(left), step):
        rows = slice(start, start + step)
        chunk = left[rows]
        if use_matmul:
            distances = chunk @ right
        else:
            distances = sum(
                np.abs(query_col[:, None] - vector_col)
                for query_col, vector_col in zip(chunk.T, right)
            )
        candidates = (
            None
            if max_distances is None
            else find_within_cutoff(distances, max_distances[rows], rows)
        )
        if candidates is None or len(candidates) > k * len(chunk):
            candidates = find_within_cutoff(
                distances, _kth_value_upper_bound(distances, kth), rows
            )
        flat_indices.append(candidates + start * len(vectors))
    return np.divmod(np.concatenate(flat_indices), len(vectors))
