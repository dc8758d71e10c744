"""Class-weighted Gini decision trees, grown level by level (after Panda, Herbach, Basu and Bayardo, 2009).

Every threshold is evaluated at every node. For a multi-block node, each block builds value histograms,
which Spark merges by feature and value range for all trees and nodes of the level at once. Once a node
fits in one block, a single task grows its subtree with the same criterion. Test points are routed along
with the training points, so no task needs a whole tree. A shallow tree is a truncated deep tree, so one
tree per minimum leaf size covers every depth limit.

Many small splits provide enough parallelism on their own. Each split is then shuffled once for all its trees.
"""

import pickle
from collections.abc import Iterator
from dataclasses import replace
from functools import reduce
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import array_argmax, total
from foldwise.functions.batches import group_reducer
from foldwise.functions.numbers import round_off_noise
from foldwise.models.blocks import (
    PARTIAL_RESULT_SCHEMA,
    SPLIT_SCHEMA,
    Block,
    map_blocks,
    map_single_block_splits,
)
from foldwise.models.subtrees import (
    grow_subtrees,
    weighted_majority_class,
    split_impurity,
    midpoint_threshold,
)
from foldwise.models.training import FIT_KEYS, SPLIT_KEYS, TrainingData, with_block
from foldwise.operators.skew import lookup_join, top_rows
from foldwise.session import ScratchTable, pin, materialize_to_storage

_UNLIMITED_DEPTH = 2**31 - 1
# Histograms are merged in value ranges that each cover roughly this many blocks' worth of points.
_BLOCKS_PER_RANGE = 8
# A distributed level runs about a dozen jobs, far slower than finishing a node of this size in one task.
_MIN_BLOCK_POINTS = 4096
# A saved tree is applied in chunks (slabs) of this many levels, each with at most 2**levels nodes.
_LEVELS_PER_CHUNK = 12
_TREE_KEYS = [*SPLIT_KEYS, "min_leaf"]
_NODE_KEYS = [*_TREE_KEYS, "path"]
_NODE_KEY_SCHEMA = f"{SPLIT_SCHEMA}, min_leaf int, path string"
_SPLIT_STATS_COLUMNS = ["classes", "class_weights", "means"]


def fit(data: TrainingData, tasks: DataFrame) -> DataFrame:
    """Fit a tree and predict for each task, given ``max_depth`` (default 'None') and ``min_samples_leaf`` (default 1).

    An impure node uses the split with the lowest weighted impurity, even if the gain is zero.
    Ties go to the first feature and threshold, and to the lowest class.
    """
    data = replace(data, min_block_points=_MIN_BLOCK_POINTS)
    tasks = data.with_block_count(tasks)
    params = F.map_from_entries("params")
    limits = {
        "max_depth": F.coalesce(
            F.nullif(params["max_depth"], F.lit("None")).cast("int"),
            F.lit(_UNLIMITED_DEPTH),
        ),
        "min_leaf": F.coalesce(params["min_samples_leaf"].cast("int"), F.lit(1)),
    }
    if data.has_many_light_splits():
        return map_single_block_splits(
            data.points.drop("first_ids"), tasks.withColumns(limits), _grow_from_roots
        )
    fits = F.collect_list(F.struct("model", "candidate_no", "keep", "max_depth")).alias(
        "fits"
    )
    trees = (
        tasks.withColumns(limits)
        .groupBy(*_TREE_KEYS, *_SPLIT_STATS_COLUMNS, "n_blocks")
        .agg(F.max("max_depth").alias("deepest"), fits)
    )
    empty_array = F.array().cast("array<int>")
    level = pin(
        trees.withColumns(
            {"path": F.lit(""), "asked": empty_array, "trail": empty_array}
        )
    )
    points = lookup_join(
        data.points.drop("first_ids"), level.select(*_NODE_KEYS), SPLIT_KEYS
    )

    partial_results, points_table = [], None
    while True:
        blocks = with_block(
            lookup_join(points, level.select(*_NODE_KEYS, "n_blocks"), _NODE_KEYS)
        )
        if level.filter("n_blocks > 1").isEmpty():
            return reduce(
                DataFrame.unionByName, partial_results, _build_subtrees(blocks, level)
            )
        large_nodes = materialize_to_storage(
            _decide(
                blocks.filter("n_blocks > 1"),
                level.filter("n_blocks > 1"),
                data.block_size,
            )
        )
        internal_nodes = large_nodes.filter(F.col("feature").isNotNull())
        leaves = large_nodes.filter(F.col("feature").isNull())
        points_with_rules = lookup_join(
            blocks,
            internal_nodes.select(*_NODE_KEYS, "feature", "threshold"),
            _NODE_KEYS,
            "left",
        )
        subtree_roots = level.filter("n_blocks = 1").unionByName(
            leaves.select(*level.columns)
        )
        subtree_results = _build_subtrees(
            points_with_rules.filter(F.col("feature").isNull()), subtree_roots
        )
        partial_results.append(
            pin(
                subtree_results.unionByName(
                    _build_large_node_records(large_nodes), allowMissingColumns=True
                )
            )
        )

        branch = (F.get("features", "feature") > F.col("threshold")).cast("int")
        child_points = points_with_rules.filter(
            F.col("feature").isNotNull()
        ).withColumn("path", F.concat("path", branch))
        previous_table = points_table
        points_table = ScratchTable(child_points.select(*points.columns))
        if previous_table:
            previous_table.discard()
        points = points_table.rows
        block_counts = points.groupBy(*_NODE_KEYS).agg(
            F.ceil(F.count("*") / data.block_size).cast("int").alias("n_blocks")
        )
        level = materialize_to_storage(
            _expand_child_nodes(internal_nodes)
            .drop("n_blocks")
            .join(block_counts, _NODE_KEYS)
            .select(*level.columns)
        )


def heaviest(weights: Column) -> Column:
    """Return the index of a node's weighted majority class. Ties go to the lowest index."""
    return array_argmax(
        F.transform(weights, lambda weight: round_off_noise(weight / total(weights)))
    )


def _grow_from_roots(block: Block, todo: list[dict]) -> Iterator[dict]:
    for min_leaf in {task["min_leaf"] for task in todo}:
        fits = [task for task in todo if task["min_leaf"] == min_leaf]
        root = {
            "path": "",
            "asked": [],
            "trail": [],
            "deepest": max(task["max_depth"] for task in fits),
        }
        yield from grow_subtrees(block, [task | root for task in fits])


def _build_subtrees(blocks: DataFrame, subtree_roots: DataFrame) -> DataFrame:
    return map_blocks(
        blocks,
        subtree_roots.select("*", F.inline("fits")).drop("fits"),
        grow_subtrees,
        keys=[*_NODE_KEYS, "block"],
    )


def _expand_child_nodes(splits: DataFrame) -> DataFrame:
    paths = F.explode(F.array(*[F.concat("path", F.lit(branch)) for branch in "01"]))
    return splits.withColumn("path", paths).withColumn(
        "asked", F.array_append("asked", F.col("feature") + 1)
    )


def _decide(blocks: DataFrame, nodes: DataFrame, block_size: int) -> DataFrame:
    """Add each node's ``n_rows``, ``weights``, majority class, and best split ``feature`` and ``threshold``.

    Range boundaries come from a small sample of the node's points. They affect only load balancing.
    """
    sampled_points = blocks.filter(
        F.pmod(F.xxhash64("pattern", "path"), F.lit(_BLOCKS_PER_RANGE * block_size))
        == 0
    )
    edges = sampled_points.groupBy(*_NODE_KEYS).agg(
        F.flatten(F.collect_list(F.col("features").cast("array<double>"))).alias(
            "edges"
        )
    )
    schema = f"{_NODE_KEY_SCHEMA}, feature int, range int, block int, counts binary"
    histograms = map_blocks(
        blocks,
        nodes.drop("fits").join(edges, _NODE_KEYS, "left"),
        _compute_range_histograms,
        schema,
        [*_NODE_KEYS, "block"],
    )
    schema = f"""{_NODE_KEY_SCHEMA}, impurity double, feature int, threshold double,
        n_rows bigint, weights array<double>, heaviest int"""
    candidate_splits = histograms.transform(
        group_reducer(
            [*_NODE_KEYS, "feature", "range"],
            "block",
            _find_best_split_in_range,
            schema,
        )
    )
    best_splits = top_rows(
        candidate_splits, _NODE_KEYS, ["impurity", "feature", "threshold"]
    )
    return nodes.join(best_splits, _NODE_KEYS).withColumn(
        "trail", F.array_append("trail", F.col("heaviest"))
    )


def _sum_counts_by_value(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct, inverse = np.unique(values, return_inverse=True)
    return distinct, np.column_stack(
        [np.bincount(inverse, column, len(distinct)) for column in counts.T]
    )


def _compute_range_histograms(block: Block, todo: list[dict]) -> Iterator[dict]:
    """Yield the block's histogram per feature and range, with counts below the range, totals and the next value."""
    (node,) = todo
    has_train_rows = block.train.any(axis=1)
    key = {name: node[name] for name in (*_NODE_KEYS, "block")}
    edges = np.reshape(
        () if node["edges"] is None else node["edges"], (-1, block.features.shape[1])
    )
    for feature, column in enumerate(block.features[has_train_rows].T):
        values, counts = _sum_counts_by_value(column, block.train[has_train_rows])
        cumulative_counts = np.vstack(
            [np.zeros(len(block.classes)), counts.cumsum(axis=0)]
        )
        bounds = [
            0,
            *np.searchsorted(values, np.unique(edges[:, feature])),
            len(values),
        ]
        for range_idx, (start, stop) in enumerate(zip(bounds, bounds[1:])):
            next_value = values[stop] if stop < len(values) else np.inf
            split_params = block.class_weights, len(node["path"]) < node["deepest"]
            payload = (
                values[start:stop],
                counts[start:stop],
                cumulative_counts[start],
                cumulative_counts[-1],
                next_value,
                split_params,
            )
            yield key | {
                "feature": feature,
                "range": range_idx,
                "counts": pickle.dumps(payload),
            }


def _find_best_split_in_range(rows: Iterator[dict]) -> Iterator[dict]:
    first_row = next(rows)
    values, counts, counts_below, total_counts, next_values, split_params = zip(
        *[pickle.loads(row["counts"]) for row in chain([first_row], rows)]
    )
    values, counts = _sum_counts_by_value(
        np.concatenate(values), np.concatenate(counts)
    )
    (weights, can_split), total_counts, upper_values = (
        split_params[0],
        sum(total_counts),
        np.append(values, min(next_values))[1:],
    )
    node_stats = {
        "n_rows": int(total_counts.sum()),
        "weights": total_counts * weights,
        "heaviest": weighted_majority_class(total_counts[None], weights)[0],
    }
    left_counts = (sum(counts_below) + counts.cumsum(axis=0))[np.isfinite(upper_values)]
    impurity = np.append(
        split_impurity(left_counts, total_counts, weights, first_row["min_leaf"]),
        np.inf,
    )
    best_idx = impurity.argmin()
    if (
        can_split
        and np.count_nonzero(total_counts) > 1
        and np.isfinite(impurity[best_idx])
    ):
        best_split = {
            "impurity": impurity[best_idx],
            "threshold": float(
                midpoint_threshold(values[best_idx], upper_values[best_idx])
            ),
        }
    else:
        best_split = {"impurity": np.inf, "feature": None}
    yield first_row | node_stats | best_split


def _build_large_node_records(large_nodes: DataFrame) -> DataFrame:
    """Build records for multi-block nodes, which ``grow_subtrees`` does not emit, for fits with ``keep`` set."""
    depth = F.length("path")
    is_internal = depth < F.col("max_depth")
    answer_no = F.when(is_internal, F.col("feature") + 1)
    threshold = F.when(is_internal, F.col("threshold"))
    node = F.struct(
        "path",
        "asked",
        answer_no.alias("answer_no"),
        threshold.alias("threshold"),
        "n_rows",
        "weights",
    )
    nodes_to_save = large_nodes.select("*", F.inline("fits")).filter(
        F.col("keep") & (depth <= F.col("max_depth"))
    )
    return nodes_to_save.select(*FIT_KEYS, F.array(node).alias("nodes"))


def apply(data: TrainingData, estimators: DataFrame, nodes: DataFrame) -> DataFrame:
    """Predict each test point with its split's saved tree, stored as one row per node.

    Each pass traverses one slab (a subtree of bounded depth), so no task holds more than one slab of a tree.
    """
    slab_root = F.substring(
        "path", 1, F.length("path") - F.length("path") % _LEVELS_PER_CHUNK
    )
    node = F.struct(
        "path", "answer_no", "threshold", heaviest(F.col("weights")).alias("heaviest")
    )
    slabs = (
        nodes.groupBy(*SPLIT_KEYS, slab_root.alias("slab"))
        .agg(F.collect_list(node).alias("nodes"))
        .join(estimators, SPLIT_KEYS)
    )
    slab_keys = [*SPLIT_KEYS, "slab"]
    points = data.points.withColumn("slab", F.lit(""))
    partial_results = []
    while not (partial_results and points.isEmpty()):
        block_counts = points.groupBy(*slab_keys).agg(
            F.ceil(F.count("*") / data.block_size).cast("int").alias("n_blocks")
        )
        blocks = with_block(lookup_join(points, block_counts, slab_keys))
        tasks = slabs.drop("n_blocks").join(block_counts, slab_keys)
        schema = f"{PARTIAL_RESULT_SCHEMA}, exits array<struct<pattern: bigint, slab: string>>"
        slab_results = materialize_to_storage(
            map_blocks(blocks, tasks, _traverse_slab, schema, [*slab_keys, "block"])
        )
        partial_results.append(slab_results.drop("exits"))
        points = data.points.join(
            slab_results.select(*SPLIT_KEYS, F.inline("exits")),
            [*SPLIT_KEYS, "pattern"],
        )
    return reduce(DataFrame.unionByName, partial_results)


def _traverse_slab(block: Block, todo: list[dict]) -> Iterator[dict]:
    """Yield predictions for the patterns that reach a leaf in this slab, and the next slab for the rest."""
    (task,) = todo
    nodes = {node["path"]: node for node in task["nodes"]}
    class_idx = np.full(len(block.patterns), -1)
    exits = []
    stack = [(task["slab"], np.arange(len(block.patterns)))]
    while stack:
        path, pattern_idx = stack.pop()
        if path not in nodes:
            exits += [(pattern, path) for pattern in block.patterns[pattern_idx]]
        elif nodes[path]["answer_no"] is None:
            class_idx[pattern_idx] = nodes[path]["heaviest"]
        elif len(pattern_idx):
            goes_right = (
                block.features[pattern_idx, nodes[path]["answer_no"] - 1]
                > nodes[path]["threshold"]
            )
            stack += [
                (path + "0", pattern_idx[~goes_right]),
                (path + "1", pattern_idx[goes_right]),
            ]
    predictions = {
        "patterns": block.patterns[class_idx >= 0],
        "predictions": block.classes[class_idx[class_idx >= 0]],
    }
    yield {key: task[key] for key in FIT_KEYS} | predictions | {"exits": exits}
