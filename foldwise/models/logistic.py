"""Class-weighted logistic regression with an L2 penalty, fitted with Newton's method."""

from collections.abc import Iterator
from itertools import combinations_with_replacement
from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame

from foldwise.models.blocks import Block, map_blocks
from foldwise.models.newton import (
    Objective,
    fit_all,
    loss_weight,
    newton_step,
    pack_derivatives,
    with_ones,
)
from foldwise.models.training import TrainingData

_TOLERANCE = 1e-10
# Changes below this fraction of the initial objective are lost to floating-point error.
_RESOLUTION = 1e-14
_BACKTRACK_FACTOR = 0.3


def _log_probabilities(
    coefs: np.ndarray, design: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return log probabilities, with one row per class and one column per pattern."""
    scores = np.zeros((n_classes, len(design)))
    scores[-len(coefs) :] = coefs @ design.T
    scores -= scores.max(axis=0)
    return scores - np.log(np.exp(scores).sum(axis=0))


def _build_partial_result(block: Block, task: dict, coefs: np.ndarray) -> dict:
    return block.piece(
        task,
        _log_probabilities(coefs, with_ones(block.scaled), len(block.classes)).argmax(
            axis=0
        ),
    )


class _LogLoss(Objective):
    """L2-regularised weighted log loss, with one coefficient row per class, or a single row for two classes."""

    def __init__(self, block: Block, prepared: None):
        super().__init__(block, prepared)
        train_mask = block.train.any(axis=1)
        self.design = with_ones(block.scaled[train_mask])
        self.weights = (block.train[train_mask] * block.class_weights).T
        self.shape = (
            len(block.classes) if len(block.classes) > 2 else 1,
            self.design.shape[1],
        )

    def starts(self, task: dict) -> list[dict]:
        return [
            {
                "rows": np.zeros(self.shape),
                "step": np.zeros(self.shape),
                "objective": np.inf,
                "first_objective": 0,
            }
        ]

    def sums(self, task: dict, problem: int, iterate: SimpleNamespace) -> np.ndarray:
        (n_rows, n_cols), coefs, costs = (
            self.shape,
            iterate.rows + iterate.step,
            loss_weight(task) * self.weights,
        )
        log_probs = _log_probabilities(coefs, self.design, len(costs))
        pattern_costs = costs.sum(axis=0)
        probs = np.exp(log_probs[-n_rows:])
        hessian = np.empty((n_rows, n_cols, n_rows, n_cols))
        for a, b in combinations_with_replacement(range(n_rows), 2):
            curvature = pattern_costs * probs[a] * ((a == b) - probs[b])
            hessian[a, :, b] = hessian[b, :, a] = (
                self.design.T * curvature
            ) @ self.design
        gradient = (pattern_costs * probs - costs[-n_rows:]) @ self.design

        # Adding a constant to all intercepts leaves the probabilities unchanged, so their sum is held at zero.
        is_intercept = np.arange(coefs.size) % n_cols == n_cols - 1
        theta = coefs.ravel()
        penalty = np.diag(1.0 - is_intercept) + (n_rows > 1) * np.outer(
            is_intercept, is_intercept
        )
        penalty *= task["block"] == 0
        objective = theta @ penalty @ theta / 2 - (costs * log_probs).sum()
        return pack_derivatives(
            [objective],
            gradient.ravel() + penalty @ theta,
            hessian.reshape(penalty.shape) + penalty,
        )

    @staticmethod
    def advance(iterate: SimpleNamespace, totals: np.ndarray) -> None:
        """Accept the trial step and compute the next one, or backtrack if the objective increased."""
        (objective,), step, decrement = newton_step(totals, iterate.rows.size)
        iterate.first_objective = iterate.first_objective or objective
        tolerance = max(_TOLERANCE * objective, _RESOLUTION * iterate.first_objective)
        if objective > iterate.objective + tolerance:
            iterate.step *= _BACKTRACK_FACTOR
            return
        iterate.rows, iterate.step = iterate.rows + iterate.step, step.reshape(
            iterate.rows.shape
        )
        iterate.objective, iterate.converged = objective, bool(decrement < tolerance)

    def report(self, task: dict, solutions: list[SimpleNamespace]) -> dict:
        (solution,) = solutions
        result = _build_partial_result(self.block, task, solution.rows)
        if task["keep"] and task["block"] == 0:
            coefs = solution.rows[:, :-1].tolist()
            intercepts = solution.rows[:, -1]
            result |= {
                "coefs": coefs,
                "intercepts": intercepts,
                "objectives": [solution.objective],
            }
        return result


def fit(data: TrainingData, tasks: DataFrame) -> DataFrame:
    """Fit and predict for each task. The parameter ``C`` (default 1) is the inverse regularisation strength."""
    return fit_all(data, tasks, _LogLoss)


def apply(data: TrainingData, estimators: DataFrame) -> DataFrame:
    """Predict the most likely class of each test point from saved coefficients."""

    def predict(block: Block, models: list[dict]) -> Iterator[dict]:
        return (
            _build_partial_result(
                block, model, np.column_stack([model["coefs"], model["intercepts"]])
            )
            for model in models
        )

    return map_blocks(data.blocks(), estimators, predict)
