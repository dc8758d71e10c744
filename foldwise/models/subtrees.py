"""Subtree construction with exhaustive threshold search, for nodes that fit in a single block."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from foldwise.functions.numbers import DECIMALS
from foldwise.models.blocks import Block

_LEAF = -1


class _Level(NamedTuple):
    """The nodes at one depth of a subtree, and each pattern's predicted class if the tree is truncated there."""

    counts: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    chosen: np.ndarray


class _Histogram(NamedTuple):
    """Class counts for each observed (node, feature, value), sorted by that key."""

    node: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    counts: np.ndarray


def grow_subtrees(block: Block, todo: list[dict]) -> Iterator[dict]:
    """Grow one node's subtree and predict at each task's maximum depth.

    Each task has the node's ``path``, the features tested along it (``asked``) and the majority classes
    along it (``trail``). A node that spans several blocks is a leaf whose class is already known.
    """
    path, path_classes, depth_limit = (
        todo[0][name] for name in ("path", "trail", "deepest")
    )
    levels = (
        list(
            _SubtreeBuilder(block).levels(todo[0]["min_leaf"], depth_limit - len(path))
        )
        if todo[0]["n_blocks"] == 1
        else []
    )
    for task in todo:
        task_levels = levels[: max(task["max_depth"] - len(path) + 1, 0)]
        predictions = (
            task_levels[-1].chosen
            if task_levels
            else np.full(
                len(block.patterns), path_classes[min(task["max_depth"], len(path))]
            )
        )
        nodes = (
            list(_iter_nodes(block, task_levels, path, task["asked"]))
            if task["keep"]
            else None
        )
        yield block.piece(task, predictions) | {"nodes": nodes}


def weighted_majority_class(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted majority class index for each row of counts. Ties go to the lowest index."""
    return (
        (counts * weights / (counts @ weights)[:, None]).round(DECIMALS).argmax(axis=1)
    )


def split_impurity(
    left_counts: np.ndarray,
    total_counts: np.ndarray,
    weights: np.ndarray,
    min_leaf: int,
) -> np.ndarray:
    """Return the weighted Gini impurity of each candidate split, or infinity if a child is below ``min_leaf``."""
    child_counts = left_counts, total_counts - left_counts
    purity = sum(child**2 @ weights**2 / (child @ weights) for child in child_counts)
    is_valid = (
        np.minimum(*[child @ np.ones(len(weights)) for child in child_counts])
        >= min_leaf
    )
    return np.where(
        is_valid, (1 - purity / (total_counts @ weights)).round(DECIMALS), np.inf
    )


def midpoint_threshold(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the midpoint of ``low`` and ``high``, or ``low`` if no float lies between them."""
    midpoint = (low + high) / 2
    return np.where(midpoint < high, midpoint, low)


class _SubtreeBuilder:
    """Subtree builder that integer-encodes a block's (feature, value) pairs, so each level needs one counting pass."""

    def __init__(self, block: Block):
        self.block = block
        values, codes = zip(
            *[np.unique(column, return_inverse=True) for column in block.features.T]
        )
        cardinalities = np.array([len(distinct) for distinct in values])
        self.value_of = np.concatenate(values)
        self.feature_of = np.repeat(np.arange(len(cardinalities)), cardinalities)
        self.codes = np.column_stack(codes) + np.cumsum(cardinalities) - cardinalities

    def levels(self, min_leaf: int, max_depth: int) -> Iterator[_Level]:
        block, n_nodes = self.block, 1
        node_ids, predictions = np.zeros((2, len(block.patterns)), int)
        pattern_idx, class_idx = np.nonzero(block.train)
        for depth in range(max_depth + 1):
            counts = np.zeros((n_nodes, len(block.classes)))
            np.add.at(
                counts,
                (node_ids[pattern_idx], class_idx),
                block.train[pattern_idx, class_idx],
            )
            predictions = np.where(
                node_ids == _LEAF,
                predictions,
                weighted_majority_class(counts, block.class_weights)[node_ids],
            )

            feature = np.full(n_nodes, _LEAF)
            threshold = np.zeros(n_nodes)
            is_impure = ((counts > 0).sum(axis=1) > 1)[node_ids[pattern_idx]]
            if depth < max_depth and is_impure.any():
                histogram = self._histogram(
                    node_ids, pattern_idx[is_impure], class_idx[is_impure]
                )
                best_bins = _find_best_splits(
                    histogram, counts, block.class_weights, min_leaf
                )
                feature[histogram.node[best_bins]] = histogram.feature[best_bins]
                threshold[histogram.node[best_bins]] = midpoint_threshold(
                    histogram.value[best_bins], histogram.value[best_bins + 1]
                )
            yield _Level(counts, feature, threshold, predictions)

            is_internal = feature != _LEAF
            if not is_internal.any():
                return
            goes_right = (
                block.features[np.arange(len(node_ids)), feature[node_ids]]
                > threshold[node_ids]
            )
            node_ids = np.where(
                (node_ids != _LEAF) & is_internal[node_ids],
                2 * np.cumsum(is_internal)[node_ids] - 2 + goes_right,
                _LEAF,
            )
            is_active = node_ids[pattern_idx] != _LEAF
            n_nodes = 2 * is_internal.sum()
            pattern_idx = pattern_idx[is_active]
            class_idx = class_idx[is_active]

    def _histogram(
        self, node_ids: np.ndarray, pattern_idx: np.ndarray, class_idx: np.ndarray
    ) -> _Histogram:
        n_classes = len(self.block.classes)
        n_codes = len(self.value_of)
        bin_keys, bin_idx = _factorize(
            node_ids[pattern_idx, None] * n_codes + self.codes[pattern_idx]
        )
        row_counts = np.repeat(
            self.block.train[pattern_idx, class_idx], self.codes.shape[1]
        )
        counts = np.bincount(
            (bin_idx * n_classes + class_idx[:, None]).ravel(),
            row_counts,
            len(bin_keys) * n_classes,
        )
        node, code = np.divmod(bin_keys, n_codes)
        return _Histogram(
            node,
            self.feature_of[code],
            self.value_of[code],
            counts.reshape(-1, n_classes),
        )


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the inverse indices, avoiding a sort when the keys are dense."""
    if keys.max() > 4 * keys.size:
        return np.unique(keys, return_inverse=True)
    present = np.bincount(keys.ravel()) > 0
    return np.flatnonzero(present), (np.cumsum(present) - 1)[keys]


def _find_best_splits(
    histogram: _Histogram, node_counts: np.ndarray, weights: np.ndarray, min_leaf: int
) -> np.ndarray:
    """Return the index of the last bin left of the best split, for each node that has a valid split."""
    has_next_bin = (np.diff(histogram.node) == 0) & (np.diff(histogram.feature) == 0)
    candidates = np.flatnonzero(has_next_bin)
    group_start = np.maximum.accumulate(
        np.where(np.append(False, has_next_bin), 0, np.arange(len(histogram.node)))
    )[candidates]
    cumulative_counts = histogram.counts.cumsum(axis=0)
    node = histogram.node[candidates]
    left_counts = (
        cumulative_counts[candidates]
        - cumulative_counts[group_start]
        + histogram.counts[group_start]
    )
    impurity = split_impurity(left_counts, node_counts[node], weights, min_leaf)
    min_impurity = np.full(len(node_counts), np.inf)
    np.minimum.at(min_impurity, node, impurity)
    is_best = np.isfinite(impurity) & (impurity == min_impurity[node])
    return candidates[is_best][np.unique(node[is_best], return_index=True)[1]]


def _iter_nodes(
    block: Block, levels: list[_Level], root_path: str, ancestor_features: list[int]
) -> Iterator[tuple]:
    frontier = [(root_path, ancestor_features)]
    for level in levels:
        children = []
        for (path, path_features), feature, threshold, counts in zip(
            frontier, level.feature, level.threshold, level.counts
        ):
            is_internal = feature != _LEAF and level is not levels[-1]
            split_rule = (feature + 1, threshold) if is_internal else (None, None)
            yield path, path_features, *split_rule, int(
                counts.sum()
            ), counts * block.class_weights
            children += [
                (path + branch, [*path_features, feature + 1])
                for branch in "01"
                if is_internal
            ]
        frontier = children
