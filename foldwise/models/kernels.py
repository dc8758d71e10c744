"""Nyström approximation of the RBF kernel (Williams and Seeger, 2001), with an exact diagonal.

Landmarks are sampled per class. Each binary SVM uses the landmarks of its two classes, since its exact
solution lies in their span. The number of landmarks per class is chosen from the approximation error.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import collect_ordered
from foldwise.models.training import SPLIT_KEYS, TrainingData
from foldwise.operators.skew import top_rows

_MIN_LANDMARKS = 32
# Up to this many landmarks are cheap, so fewer are accepted only if the error is well below the tolerance.
_CHEAP_LANDMARKS = 128
_N_PROBES = 128
# Added to the diagonal of the landmark Gram matrix, which is nearly singular for a wide kernel.
_JITTER = 1e-8


def rbf_kernel(left: np.ndarray, right: np.ndarray, gamma: float) -> np.ndarray:
    """Compute the pairwise RBF kernel. Exponents are clipped to avoid slow subnormal numbers in later products."""
    squared_norms = [np.einsum("ij,ij->i", matrix, matrix) for matrix in (left, right)]
    exponents = (
        gamma * np.column_stack([2 * left, -squared_norms[0], np.ones(len(left))])
    ) @ np.vstack([right.T, np.ones(len(right)), -squared_norms[1]])
    return np.exp(exponents.clip(-40, 0, out=exponents), out=exponents)


def resolve_gamma(task: dict) -> float:
    """Return ``gamma``. Standardised features have variance 1 or 0, so 'scale' is 1 / (non-constant feature count)."""
    gamma = task["params"].get("gamma", "scale")
    return 1 / max(task["n_varying"], 1) if gamma == "scale" else float(gamma)


def nominees(data: TrainingData) -> DataFrame:
    """Sample candidate landmarks per split and class, weighted by row count (Efraimidis and Spirakis, 2006).

    The ``nominees`` column is a flattened matrix whose rows hold a label, a count and the features, in sampling order.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit("landmark"), "pattern"), 12) + 0.5
    ) / float(1 << 52)
    keyed_df = data.points.filter(F.col("n_train") > 0).withColumn(
        "key", -F.log(uniform) / F.col("n_train")
    )
    sampled_df = top_rows(
        keyed_df,
        [*SPLIT_KEYS, "label"],
        ["key"],
        data.options.max_landmarks + _N_PROBES,
    )
    row = F.concat(
        F.array("label", "n_train").cast("array<double>"),
        F.col("features").cast("array<double>"),
    )
    return sampled_df.groupBy(*SPLIT_KEYS).agg(
        F.flatten(collect_ordered(row, "label", "key")).alias("nominees")
    )


class Landmarks(NamedTuple):
    """Distinct standardised landmarks.

    ``of_class`` holds each class's indices into ``vectors``, and ``enough`` is whether the error tolerance was met.
    """

    vectors: np.ndarray
    of_class: list[np.ndarray]
    enough: bool


def choose_landmarks(candidates: np.ndarray, task: dict) -> Landmarks:
    """Select each class's landmarks from its ``nominees``, doubling the count until the error is within tolerance.

    If one more doubling would cover all of a class's patterns, all are used, since the kernel is then exact.
    """
    candidates = candidates.reshape(-1, len(task["means"]) + 2)
    gamma = resolve_gamma(task)
    selected, all_within_tolerance = [], True
    for label, n_rows in zip(task["classes"], task["class_sizes"]):
        class_rows = candidates[candidates[:, 0] == label]
        vectors = (class_rows[:, 2:] - task["means"]) / task["scales"]
        count = min(_MIN_LANDMARKS, task["max_landmarks"])
        while True:
            n_remaining = n_rows - class_rows[:count, 1].sum()
            error = (
                n_remaining
                / n_rows
                * _estimate_approximation_error(
                    vectors[:count],
                    vectors[count:][:_N_PROBES],
                    gamma,
                    min(n_remaining, task["n_trained_points"]),
                )
            )
            within_tolerance = (
                error
                <= task["kernel_tolerance"] * min(1, count / _CHEAP_LANDMARKS) ** 3
            )
            if within_tolerance or count >= task["max_landmarks"]:
                break
            count = min(2 * count, task["max_landmarks"])
        use_all = len(vectors) <= min(2 * count, task["max_landmarks"])
        selected.append(vectors if use_all else vectors[:count])
        all_within_tolerance &= bool(within_tolerance)
    distinct, indices = np.unique(np.concatenate(selected), axis=0, return_inverse=True)
    return Landmarks(
        distinct,
        np.split(indices, np.cumsum(list(map(len, selected)))[:-1]),
        all_within_tolerance,
    )


def _estimate_approximation_error(
    landmarks: np.ndarray, probes: np.ndarray, gamma: float, n_others: float
) -> float:
    """Estimate the kernel approximation error of a non-landmark pattern from held-out probes.

    This is the fraction of its variance outside the landmarks' span, unless that residual is nearly uncorrelated
    with those of the ``n_others`` non-landmark patterns, in which case the exact diagonal accounts for it.
    """
    if not len(probes):
        return 0.0
    cross_kernel = rbf_kernel(probes, landmarks, gamma)
    residual = rbf_kernel(probes, probes, gamma) - cross_kernel @ np.linalg.solve(
        gram(landmarks, gamma), cross_kernel.T
    )
    off_diagonal_mse = ((residual**2).sum() - (residual.diagonal() ** 2).sum()) / max(
        residual.size - len(probes), 1
    )
    return min(residual.diagonal().mean(), np.sqrt(max(off_diagonal_mse, 0) * n_others))


def gram(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Return the Gram matrix of the landmarks, with diagonal jitter to keep it invertible."""
    return rbf_kernel(landmarks, landmarks, gamma) + _JITTER * np.eye(len(landmarks))
