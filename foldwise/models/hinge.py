"""Smoothed hinge objective for a binary SVM, so that Newton's method needs no per-point state.

The hinge is smoothed with a width that shrinks as the iterates converge (Chen and
Mangasarian, 1996). The gradient is that of the smoothed loss. The Hessian is the primal-dual Hessian of
Chan, Golub and Mulet (1999), which allows much longer steps; each block reconstructs its dual variables
from the last few iterates.
"""

from types import SimpleNamespace
from typing import NamedTuple

import numpy as np

from foldwise.models.newton import newton_step, pack_derivatives

_ITERATE_HISTORY_SIZE = 8
_SMOOTHING_DECAY = 0.3
_MIN_SMOOTHING = 1e-12
# A step may increase the unsmoothed objective by at most this multiple of the smoothing gap.
_MAX_GAP_RATIO = 50
# Fractions of the last step at which the unsmoothed objective is evaluated, for backtracking after an overshoot.
_BACKTRACK_STEPS = np.append(0.5 ** np.arange(11), 0)


class Margins(NamedTuple):
    """A block's examples for one class pair, each with a ``design`` row index (``line``), a ``sign`` and a ``cost``.

    Examples of a pattern that occurs in both classes share a design row, so its products are computed once.
    A pattern may have its own offset, penalised by ``offset**2 / (2 * remainder)``.
    Minimising over that offset in closed form gives a hinge with a quadratic segment, shifted by
    ``rival_cost``, the cost of the same pattern in the other class. Costs span many orders of magnitude,
    so examples that cost more than ``usual_cost`` get a smaller smoothing width.
    """

    design: np.ndarray
    line: np.ndarray
    sign: np.ndarray
    cost: np.ndarray
    rival_cost: np.ndarray
    remainder: np.ndarray
    usual_cost: float

    def shortfalls(self, thetas: np.ndarray) -> np.ndarray:
        """Return the margin violations, with one row per parameter vector and one column per example."""
        return (
            1
            + self.remainder * self.rival_cost
            - self.sign * (thetas @ self.design.T).take(self.line, axis=-1)
        )

    def by_pattern(self, values: np.ndarray) -> np.ndarray:
        """Sum per-example values by design matrix row."""
        return np.bincount(self.line, values, len(self.design))

    def offsets(self, iterate: SimpleNamespace) -> np.ndarray:
        """Return the offset of each pattern."""
        return self.by_pattern(
            self.sign
            * self.shortfalls(iterate.thetas[-1]).clip(0, self.remainder * self.cost)
        )


def start(n_params: int, precision: float) -> dict:
    """Return the fields of the initial iterate. The smoothing width decays until it is at most ``precision``."""
    return {
        "thetas": np.zeros((1, n_params)),
        "widths": np.ones(1),
        "precision": precision,
        "gap": np.inf,
    }


def sums(
    margins: Margins, penalty: np.ndarray | None, iterate: SimpleNamespace
) -> np.ndarray:
    """Compute a block's partial sums: the values below, in order, followed by the gradient and Hessian.

    - How far the intercept can increase and decrease before an example reaches a kink of the hinge.
    - The total cost of the margin violators in each class.
    - The smoothing gap.
    - The unsmoothed objective at each backtracking step.
    """
    thetas = iterate.thetas
    cost = margins.cost
    quad_width = margins.remainder * margins.cost
    violations = margins.shortfalls(thetas)
    excess = violations - quad_width
    squared_widths = iterate.widths[:, None] ** 2 * (margins.usual_cost / cost)
    lo_norm = np.sqrt(violations**2 + squared_widths)
    hi_norm = np.sqrt(excess**2 + squared_widths)
    # Slope of the smoothed loss, rescaled to [-1, 1].
    slopes = (violations + excess) / (lo_norm + hi_norm)
    norm_grads = violations / lo_norm + excess / hi_norm
    norms = lo_norm + hi_norm
    dual = slopes[0] * (iterate.widths[0] < 1)
    for slope, norm_grad, norm, delta in zip(
        slopes, norm_grads, norms, violations[1:] - violations[:-1]
    ):
        next_dual = slope + (2 - dual * norm_grad) / norm * delta
        centre = dual / 10
        dual = np.minimum(np.maximum(next_dual, centre - 0.9), centre + 0.9)
    curvature = margins.by_pattern(
        cost * np.maximum(1 - dual * norm_grads[-1] / 2, 0) / norms[-1]
    )
    weighted = margins.design * np.sqrt(curvature)[:, None]
    gradient = (
        -margins.by_pattern(margins.sign * cost * (1 + slopes[-1]) / 2) @ margins.design
    )
    hessian = weighted.T @ weighted
    kink_dist = np.maximum(np.maximum(-violations[-1], excess[-1]), 0)
    is_violator = excess[-1] > 0
    is_pos = margins.sign > 0
    gap = cost @ ((1 - np.abs(slopes[-1])) * kink_dist) / 2
    max_shifts = [
        kink_dist.min(initial=np.inf, where=(is_violator == mask) | (kink_dist == 0))
        for mask in (is_pos, ~is_pos)
    ]
    violator_costs = [cost @ (is_violator & mask) for mask in (is_pos, ~is_pos)]

    trial_violations = _interpolate_last_step(violations)
    trial_slopes = np.minimum(
        np.maximum(trial_violations, 0) / np.maximum(quad_width, 1e-100), 1
    )
    objectives = (
        trial_slopes * (trial_violations - trial_slopes * (quad_width / 2))
    ) @ cost - margins.rival_cost @ quad_width / 2
    if penalty is not None:
        trial_thetas = _interpolate_last_step(thetas)
        objectives += ((trial_thetas @ penalty) * trial_thetas).sum(axis=1) / 2
        gradient = gradient + penalty @ thetas[-1]
        hessian = hessian + penalty
    return pack_derivatives(
        [*max_shifts, *violator_costs, gap, *objectives], gradient, hessian
    )


def merge(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the ``sums`` of two blocks, taking the minimum of the intercept bounds and adding the rest."""
    return np.append(np.minimum(one[:2], other[:2]), one[2:] + other[2:])


def _interpolate_last_step(history: np.ndarray) -> np.ndarray:
    previous = history[max(len(history) - 2, 0)]
    return previous + _BACKTRACK_STEPS[:, None] * (history[-1] - previous)


def advance(iterate: SimpleNamespace, totals: np.ndarray) -> None:
    """Backtrack if the objective rose too much; otherwise take a Newton step, reducing the smoothing once stable."""
    (max_increase, max_decrease, pos_cost, neg_cost, gap), objectives = (
        totals[:5],
        totals[5 : 5 + len(_BACKTRACK_STEPS)],
    )
    is_acceptable = (
        objectives[:-2] <= objectives[-1] * (1 + 1e-12) + _MAX_GAP_RATIO * iterate.gap
    )
    if not is_acceptable[0] and np.isfinite(iterate.gap):
        iterate.thetas[-1] = _interpolate_last_step(iterate.thetas)[
            np.append(is_acceptable, True).argmax()
        ]
        iterate.gap = np.inf
        return
    _, step, decrement = newton_step(totals, iterate.thetas.shape[1])
    iterate.gap, iterate.objective = gap, objectives[0]
    width = iterate.widths[-1]
    tolerance = iterate.precision * iterate.objective
    is_final_width = width <= _MIN_SMOOTHING or (
        width <= iterate.precision and iterate.gap <= 10 * tolerance
    )
    iterate.converged = bool(
        is_final_width and decrement <= max(tolerance, iterate.gap) / 100
    )
    if not iterate.converged:
        is_stable = decrement <= 3.5 * iterate.gap + tolerance / 100
        iterate.thetas = np.vstack([iterate.thetas, iterate.thetas[-1] + step])[
            -_ITERATE_HISTORY_SIZE:
        ]
        next_width = width * (
            _SMOOTHING_DECAY if is_stable and not is_final_width else 1
        )
        iterate.widths = np.append(iterate.widths, next_width)[-_ITERATE_HISTORY_SIZE:]
    elif abs(pos_cost - neg_cost) < 1e-9 * pos_cost:
        # The class costs balance, so a whole interval of intercepts is optimal. By convention, use its midpoint.
        iterate.thetas[-1, -1] += (max_increase - max_decrease) / 2
