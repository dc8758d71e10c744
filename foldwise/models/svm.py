"""Class-weighted one-vs-one support vector machines with a linear or RBF kernel.

Each binary classifier casts one vote, and ties go to the lowest class. An RBF classifier is linear in the
kernel values against its landmarks. The *residual* of a pattern is the part of the kernel diagonal that the
landmarks do not capture. It gives each training pattern its own offset, which is a narrow kernel's main effect.
"""

from collections.abc import Iterator
from dataclasses import replace
from itertools import combinations
from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.batches import flatten_with_row_indices, get_positions_in_group
from foldwise.models import hinge
from foldwise.models.blocks import Block, map_blocks
from foldwise.models.kernels import (
    Landmarks,
    choose_landmarks,
    gram,
    resolve_gamma,
    nominees,
    rbf_kernel,
)
from foldwise.models.newton import Objective, fit_all, loss_weight, with_ones
from foldwise.models.training import SPLIT_KEYS, TrainingData

# With binary features, the exact linear SVM often scores a tenth of all forms at exactly 0. A score must
# exceed this margin to count as positive, so such ties go to the lower class regardless of solver noise.
TIE_MARGIN = 1e-4
# Each block has an overhead quadratic in the number of landmarks, which would dominate in smaller blocks.
_MIN_RBF_BLOCK_POINTS = 4096


def _class_pairs(block: Block) -> np.ndarray:
    return np.array(list(combinations(range(len(block.classes)), 2)))


def _build_partial_result(
    block: Block, task: dict, model: dict, offsets: np.ndarray
) -> dict:
    """Predict a block. ``model`` has ``coefs`` and ``intercepts``, plus ``gamma`` and ``landmarks`` for RBF."""
    coefs = np.array(model["coefs"])
    pairs = _class_pairs(block)
    scores = offsets + model["intercepts"]
    if model.get("gamma") is None:
        scores += block.scaled @ coefs.T - TIE_MARGIN
    else:
        landmarks = np.array(model["landmarks"])
        for batch in np.array_split(block.tested, len(block.tested) // 1024 + 1):
            scores[batch] += (
                rbf_kernel(block.scaled[batch], landmarks, model["gamma"]) @ coefs.T
            )
    votes = np.where(scores > 0, pairs[:, 1], pairs[:, 0])
    return block.piece(
        task,
        np.argmax(
            [
                (votes == class_idx).sum(axis=1)
                for class_idx in range(len(block.classes))
            ],
            axis=0,
        ),
    )


class _LinearSvmObjective(Objective):
    precision = 1e-6

    def __init__(self, block: Block, prepared: object):
        super().__init__(block, prepared)
        self.pairs = _class_pairs(block)
        self.weights = block.train * block.class_weights
        self._latest = {}

    def size(self, task: dict, problem: int) -> int:
        """Return the number of coefficients of a binary classifier."""
        return self.block.features.shape[1]

    def basis(
        self, task: dict, problem: int, patterns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the design matrix, kernel residuals and penalty matrix of a binary classifier."""
        penalty = np.diag(np.append(np.ones(self.size(task, problem)), 0))
        return with_ones(self.block.scaled[patterns]), np.zeros(len(patterns)), penalty

    def model(self, task: dict, thetas: list[np.ndarray]) -> dict:
        """Return the model fields of the fitted classifiers."""
        return {
            "coefs": [theta[:-1] for theta in thetas],
            "intercepts": [theta[-1] for theta in thetas],
        }

    def patterns(self, problem: int) -> np.ndarray:
        """Return the indices of the patterns with training rows in either class of a pair."""
        lower_class, higher_class = self.pairs[problem]
        return np.flatnonzero(
            self.weights[:, lower_class] + self.weights[:, higher_class]
        )

    def _margins(self, task: dict, problem: int) -> tuple[hinge.Margins, np.ndarray]:
        patterns = self.patterns(problem)
        costs = loss_weight(task) * self.weights[patterns[:, None], self.pairs[problem]]
        row_idx, binary_label = np.nonzero(costs)
        design, residuals, penalty = self.basis(task, problem, patterns)
        label_costs = costs[row_idx, binary_label]
        opposite_costs = costs[row_idx, 1 - binary_label]
        mean_cost = loss_weight(task) * task["n_examples"] / task["n_trained_points"]
        return (
            hinge.Margins(
                design,
                row_idx,
                2.0 * binary_label - 1,
                label_costs,
                opposite_costs,
                residuals[row_idx],
                mean_cost,
            ),
            penalty,
        )

    def starts(self, task: dict) -> list[dict]:
        return [
            hinge.start(self.size(task, problem) + 1, self.precision)
            for problem in range(len(self.pairs))
        ]

    def sums(self, task: dict, problem: int, iterate: SimpleNamespace) -> np.ndarray:
        """Return the block's partial sums. Margins are constant across passes, so the latest classifier's are cached."""
        cache_key = task["candidate_no"], problem
        if cache_key not in self._latest:
            self._latest.clear()
            self._latest[cache_key] = self._margins(task, problem)
        margins, penalty = self._latest[cache_key]
        return hinge.sums(margins, penalty if task["block"] == 0 else None, iterate)

    def trim(self, max_bytes: int) -> int:
        cached_bytes = sum(
            margins.design.nbytes for margins, _ in self._latest.values()
        )
        if cached_bytes > max_bytes:
            self._latest, cached_bytes = {}, 0
        return cached_bytes

    merge, advance = staticmethod(hinge.merge), staticmethod(hinge.advance)

    def report(self, task: dict, solutions: list[SimpleNamespace]) -> dict:
        block = self.block
        model = self.model(task, [solution.thetas[-1] for solution in solutions])
        offsets = np.zeros((len(block.patterns), len(solutions)))
        for problem, solution in enumerate(solutions):
            offsets[self.patterns(problem), problem] = self._margins(task, problem)[
                0
            ].offsets(solution)
        result = _build_partial_result(block, task, model, offsets)
        has_offset = offsets.any(axis=1)
        if task["keep"]:
            result |= {
                "offset_patterns": block.patterns[has_offset],
                "offsets": offsets[has_offset].tolist(),
            }
        if task["keep"] and task["block"] == 0:
            result |= model | {
                "objectives": [solution.objective for solution in solutions]
            }
        return result


class _RbfSvmObjective(_LinearSvmObjective):
    """RBF SVM objective. ``prepared`` maps each gamma to its ``Landmarks`` fields and per-classifier residuals."""

    precision = 1e-3

    @staticmethod
    def prepare(block: Block, tasks: list[dict]) -> dict:
        (landmark_candidates,) = [
            candidates
            for candidates in [task.pop("nominees") for task in tasks]
            if candidates is not None
        ]
        objective = _RbfSvmObjective(block, {})
        task_by_gamma = {resolve_gamma(task): task for task in tasks}
        for gamma, task in task_by_gamma.items():
            residuals = []
            objective.prepared[gamma] = (
                tuple(choose_landmarks(landmark_candidates, task)),
                residuals,
            )
            for problem in range(len(objective.pairs)):
                landmarks = objective._landmarks(task).vectors[
                    objective._columns(task, problem)
                ]
                cross_kernel = rbf_kernel(
                    landmarks, block.scaled[objective.patterns(problem)], gamma
                )
                whitening = np.linalg.inv(np.linalg.cholesky(gram(landmarks, gamma)))
                residuals.append(
                    np.maximum(1 - ((whitening @ cross_kernel) ** 2).sum(axis=0), 0)
                )
        return objective.prepared

    def __init__(self, block: Block, prepared: dict):
        super().__init__(block, prepared)
        self._problem, self._bases = None, {}

    def _landmarks(self, task: dict) -> Landmarks:
        return Landmarks(*self.prepared[resolve_gamma(task)][0])

    def _columns(self, task: dict, problem: int) -> np.ndarray:
        return np.union1d(
            *[
                self._landmarks(task).of_class[class_idx]
                for class_idx in self.pairs[problem]
            ]
        )

    def size(self, task: dict, problem: int) -> int:
        return len(self._columns(task, problem))

    def basis(
        self, task: dict, problem: int, patterns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the basis, cached for the current class pair and shared by candidates that differ only in ``C``."""
        gamma = resolve_gamma(task)
        if problem != self._problem:
            self._problem, self._bases = problem, {}
        if gamma not in self._bases:
            landmarks = self._landmarks(task).vectors[self._columns(task, problem)]
            design = with_ones(
                rbf_kernel(self.block.scaled[patterns], landmarks, gamma)
            )
            penalty = (
                np.pad(gram(landmarks, gamma), (0, 1)) if task["block"] == 0 else None
            )
            self._bases[gamma] = design, self.prepared[gamma][1][problem], penalty
        return self._bases[gamma]

    def trim(self, max_bytes: int) -> int:
        cached_bytes = sum(design.nbytes for design, _, _ in self._bases.values())
        if cached_bytes > max_bytes:
            self._bases, self._latest, cached_bytes = {}, {}, 0
        return cached_bytes

    def model(self, task: dict, thetas: list[np.ndarray]) -> dict:
        landmarks = self._landmarks(task).vectors
        coefs = np.zeros((len(thetas), len(landmarks)))
        for problem, theta in enumerate(thetas):
            coefs[problem, self._columns(task, problem)] = theta[:-1]
        kernel_params = {"gamma": resolve_gamma(task), "landmarks": list(landmarks)}
        return kernel_params | {
            "coefs": list(coefs),
            "intercepts": [theta[-1] for theta in thetas],
        }

    def report(self, task: dict, solutions: list[SimpleNamespace]) -> dict:
        return super().report(task, solutions) | (
            {} if self._landmarks(task).enough else {"converged": False}
        )


def fit_linear(data: TrainingData, tasks: DataFrame) -> DataFrame:
    """Fit a linear SVM and predict for each task. ``C`` (default 1) is the inverse regularization strength."""
    return fit_all(data, tasks, _LinearSvmObjective)


def fit_radial(data: TrainingData, tasks: DataFrame) -> DataFrame:
    """Like ``fit_linear``, with the RBF kernel exp(-gamma * squared distance); ``gamma`` defaults to 'scale'."""
    is_first = (
        F.row_number().over(Window.partitionBy(*SPLIT_KEYS).orderBy("candidate_no"))
        == 1
    )
    limits = {
        name: F.lit(getattr(data.options, name))
        for name in ("kernel_tolerance", "max_landmarks")
    }
    enriched_tasks = tasks.withColumn("is_first", is_first).join(
        nominees(data), SPLIT_KEYS
    )
    enriched_tasks = enriched_tasks.withColumns(
        limits | {"nominees": F.when(F.col("is_first"), F.col("nominees"))}
    )
    # Keep small blocks for a single split: they are its only source of parallelism in preparation and prediction.
    resized_data = (
        replace(data, min_block_points=_MIN_RBF_BLOCK_POINTS)
        if len(data.splits) > 1
        else data
    )
    return fit_all(
        resized_data, resized_data.with_block_count(enriched_tasks), _RbfSvmObjective
    )


def apply(data: TrainingData, estimators: DataFrame, offsets: DataFrame) -> DataFrame:
    """Predict test points with saved SVMs. ``offsets`` has one row per split and training pattern with offsets."""

    def predict(block: Block, tasks: list[dict]) -> Iterator[dict]:
        pattern_offsets = np.zeros((len(block.patterns), len(tasks[0]["intercepts"])))
        point_idx, values = flatten_with_row_indices(block.points["offsets"])
        pattern_offsets[block.owner[point_idx], get_positions_in_group(point_idx)] = (
            values.to_numpy()
        )
        return (
            _build_partial_result(block, estimator, estimator, pattern_offsets)
            for estimator in tasks
        )

    join_keys = [*SPLIT_KEYS, "pattern"]
    return map_blocks(
        data.blocks().join(offsets.select(*join_keys, "offsets"), join_keys, "left"),
        estimators,
        predict,
    )
