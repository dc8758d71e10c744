"""Exact k-nearest-neighbours classification on standardised features.

All parameter settings of a split share one search per metric, run with the largest k. With many small
splits of binary features, the search and the vote run in the same task, so no neighbours are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.batches import flatten_with_row_indices, get_positions_in_group
from foldwise.functions.distances import (
    VectorMembers,
    Neighbours,
    find_nearest_neighbours,
)
from foldwise.functions.numbers import DECIMALS
from foldwise.models.blocks import Block, map_blocks, map_single_block_splits
from foldwise.models.training import SPLIT_KEYS, TrainingData
from foldwise.neighbours.exact import neighbour_lists
from foldwise.operators.features import standardize_features
from foldwise.operators.skew import size_aware_lookup_join

_QUERY_BATCH_SIZE = 4096


def n_neighbors(params: dict[str, str]) -> int:
    """Return the number of neighbours for a parameter setting."""
    return int(params.get("n_neighbors", 5))


def _get_choice_param(
    params: dict[str, str], param: str, default: str, alternative: str
) -> str:
    choice = params.get(param, default)
    if choice not in (default, alternative):
        raise ValueError(f"{param} must be {default} or {alternative}, not {choice}")
    return choice


def _get_metric(params: dict[str, str]) -> str:
    return _get_choice_param(params, "metric", "euclidean", "manhattan")


def _vote(block: Block, near: Neighbours, task: dict) -> dict:
    """Predict by uniform or inverse-distance voting. In the latter, only exact matches vote if there are any."""
    weights = (get_positions_in_group(near.query) < n_neighbors(task["params"])).astype(
        float
    )
    if (
        _get_choice_param(task["params"], "weights", "uniform", "distance")
        == "distance"
    ):
        is_exact_match = near.distance.round(DECIMALS) == 0
        has_exact_match = is_exact_match[np.searchsorted(near.query, near.query)]
        weights *= np.where(
            has_exact_match,
            is_exact_match,
            1 / np.where(is_exact_match, 1, near.distance),
        )
    votes = np.zeros(block.train.shape)
    np.add.at(votes, (near.query, np.searchsorted(block.classes, near.label)), weights)
    return block.piece(task, votes.round(DECIMALS).argmax(axis=1))


def _vote_on_precomputed_neighbours(block: Block, todo: list[dict]) -> Iterator[dict]:
    distinct_patterns = block.points.take(np.unique(block.owner, return_index=True)[1])
    for metric in {_get_metric(task["params"]) for task in todo}:
        query, records = flatten_with_row_indices(distinct_patterns[metric])
        distance, row_id, label = (
            pc.struct_field(records, name).to_numpy() for name in Neighbours._fields[1:]
        )
        order = np.lexsort((row_id, distance.round(DECIMALS), query))
        neighbours = Neighbours(query, distance[order], row_id[order], label[order])
        yield from (
            _vote(block, neighbours, task)
            for task in todo
            if _get_metric(task["params"]) == metric
        )


def _search_and_vote(block: Block, todo: list[dict]) -> Iterator[dict]:
    point_indices, row_ids = flatten_with_row_indices(block.points["first_ids"])
    if not len(row_ids):
        return
    members = VectorMembers(
        block.owner[point_indices], row_ids.to_numpy(), block.labels[point_indices]
    )
    k = max(n_neighbors(task["params"]) for task in todo)
    for metric in {_get_metric(task["params"]) for task in todo}:
        batch_results = []
        for query_indices in np.array_split(
            block.tested, len(block.tested) // _QUERY_BATCH_SIZE + 1
        ):
            neighbours = find_nearest_neighbours(
                block.scaled[query_indices], block.scaled, members, k, metric
            )
            batch_results.append(
                neighbours._replace(query=query_indices[neighbours.query])
            )
        neighbours = Neighbours(*map(np.concatenate, zip(*batch_results)))
        yield from (
            _vote(block, neighbours, task)
            for task in todo
            if _get_metric(task["params"]) == metric
        )


def fit(data: TrainingData, tasks: DataFrame) -> DataFrame:
    """Predict for each task using ``n_neighbors`` (default 5), ``metric`` ('euclidean') and ``weights`` ('uniform').

    Distance ties are broken by lowest ``row_id``, and vote ties by lowest label.
    """
    if data.features.terms and data.has_many_light_splits():
        return map_single_block_splits(data.points, tasks, _search_and_vote)
    param_maps = [
        dict(row.params) for row in tasks.select("params").distinct().collect()
    ] or [{}]
    metrics = sorted(set(map(_get_metric, param_maps)))
    query_keys = [*SPLIT_KEYS, "pattern"]
    scalers_df = data.stats.select(*SPLIT_KEYS, "means", "scales")
    joined_df = size_aware_lookup_join(
        data.points, scalers_df, SPLIT_KEYS, data.n_split_classes * data.features.size
    )
    scaled_df = joined_df.withColumns(
        {
            "features": standardize_features(data.features.size),
            "asks": F.col("n_test") > 0,
        }
    )
    neighbours_df = neighbour_lists(
        scaled_df, max(map(n_neighbors, param_maps)), SPLIT_KEYS, metrics
    )
    pivoted_df = neighbours_df.groupBy(*query_keys).agg(
        *[
            F.flatten(
                F.collect_list(F.when(F.col("metric") == metric, F.col("neighbours")))
            ).alias(metric)
            for metric in metrics
        ]
    )
    return map_blocks(
        data.blocks().filter(F.col("n_test") > 0).join(pivoted_df, query_keys),
        tasks,
        _vote_on_precomputed_neighbours,
    )
