"""Naive reference implementations of the models and metrics, used to validate the distributed versions."""

from collections import Counter
from itertools import combinations

import numpy as np


def macro_f1(labels, predictions):
    labels, predictions = np.asarray(labels), np.asarray(predictions)
    return np.mean(
        [
            2
            * np.sum((labels == c) & (predictions == c))
            / (np.sum(labels == c) + np.sum(predictions == c))
            for c in np.union1d(labels, predictions)
        ]
    )


def scale(x_train, rows):
    std = x_train.std(axis=0)
    return (rows - x_train.mean(axis=0)) / np.where(std > 0, std, 1)


def balanced(labels):
    classes, class_idx, class_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    return len(labels) / (len(classes) * class_counts[class_idx])


def _add_intercept_column(x):
    return np.column_stack([x, np.ones(len(x))])


def _predict_proba(rows, x):
    scores = _add_intercept_column(x) @ rows.T
    if len(rows) == 1:
        scores = np.column_stack([np.zeros(len(x)), scores])
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def log_loss(rows, x, labels, c=1.0):
    """Return the logistic regression objective and gradient; ``rows`` holds coefficients with the intercept last."""
    weights = c * balanced(labels)
    one_hot = labels[:, None] == np.unique(labels)
    probabilities = _predict_proba(rows, x)
    gradient = ((probabilities - one_hot) * weights[:, None]).T[
        -len(rows) :
    ] @ _add_intercept_column(x)
    gradient[:, :-1] += rows[:, :-1]
    return (rows[:, :-1] ** 2).sum() / 2 - weights @ np.log(
        probabilities[one_hot] + 1e-300
    ), gradient


def fit_logistic_regression(x, labels, c=1.0):
    """Minimise ``log_loss`` with BFGS and return the coefficients."""
    n_classes = len(np.unique(labels))
    coefs = np.zeros((n_classes if n_classes > 2 else 1, x.shape[1] + 1))
    inv_hessian, (loss, gradient) = np.eye(coefs.size), log_loss(coefs, x, labels, c)
    for _ in range(2000):
        step = -(inv_hessian @ gradient.ravel()).reshape(coefs.shape)
        while (trial := log_loss(coefs + step, x, labels, c))[
            0
        ] > loss + 1e-4 * np.vdot(gradient, step):
            step /= 2
        s, y = step.ravel(), (trial[1] - gradient).ravel()
        coefs, (loss, gradient) = coefs + step, trial
        if np.abs(gradient).max() < 1e-7 * loss or s @ y <= 0:
            break
        projection = np.eye(coefs.size) - np.outer(s, y) / (s @ y)
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(s, s) / (s @ y)
    return coefs


def solve_svm_dual(kernel_matrix, signs, costs, tolerance=1e-4):
    """Return the signed dual coefficients and intercept of an SVM, using sequential minimal optimisation (SMO)."""
    lower = np.minimum(0, signs * costs)
    upper = np.maximum(0, signs * costs)
    beta = np.zeros(len(signs))
    gradient = signs.astype(float)
    while True:
        i = np.where(beta < upper - 1e-12, gradient, -np.inf).argmax()
        gains = np.where(beta > lower + 1e-12, gradient[i] - gradient, -np.inf)
        if gains.max() < tolerance:
            return beta, gradient[i] - gains.max() / 2
        curvature = np.maximum(
            kernel_matrix[i, i] + kernel_matrix.diagonal() - 2 * kernel_matrix[i], 1e-12
        )
        j = (np.maximum(gains, 0) ** 2 / curvature).argmax()
        step = min(gains[j] / curvature[j], upper[i] - beta[i], beta[j] - lower[j])
        beta[i] += step
        beta[j] -= step
        gradient -= step * (kernel_matrix[i] - kernel_matrix[j])


def fit_one_vs_one_svms(x, labels, kernel, c=1.0):
    """Yield (class pair, distinct rows, signed dual coefficients, intercept) for each pair of classes."""
    for pair in combinations(np.unique(labels), 2):
        pair_mask = np.isin(labels, pair)
        signed_rows = np.column_stack(
            [x[pair_mask], np.where(labels[pair_mask] == pair[1], 1, -1)]
        )
        distinct_rows, inverse_idx = np.unique(signed_rows, axis=0, return_inverse=True)
        rows = distinct_rows[:, :-1]
        costs = np.bincount(inverse_idx, c * balanced(labels)[pair_mask])
        yield pair, rows, *solve_svm_dual(
            kernel(rows, rows), distinct_rows[:, -1], costs
        )


def linear_kernel(left, right):
    return left @ right.T


def rbf_kernel(gamma):
    return lambda left, right: np.exp(
        -gamma * np.array([((right - row) ** 2).sum(axis=1) for row in left])
    )


def _majority_label(votes):
    return min(votes, key=lambda label: (-round(votes[label], 10), label))


def grow_tree(x, labels, max_depth=None, min_leaf=1):
    """Fit a Gini decision tree and return {path: (feature, threshold, row count, impurity, prediction, weight)}."""
    weights_by_class = (labels[:, None] == np.unique(labels)) * balanced(labels)[
        :, None
    ]

    def gini_impurity(rows):
        return (
            1
            - (
                (weights_by_class[rows].sum(axis=0) / weights_by_class[rows].sum()) ** 2
            ).sum()
        )

    nodes, stack = {}, [("", np.arange(len(x)))]
    while stack:
        path, rows = stack.pop()
        splits = []
        for feature in (
            range(x.shape[1])
            if len(path) != max_depth and len(set(labels[rows])) > 1
            else ()
        ):
            values = np.unique(x[rows, feature])
            for threshold in (values[1:] + values[:-1]) / 2:
                children = (
                    rows[x[rows, feature] <= threshold],
                    rows[x[rows, feature] > threshold],
                )
                if min(map(len, children)) >= min_leaf:
                    split_impurity = (
                        sum(
                            weights_by_class[child].sum() * gini_impurity(child)
                            for child in children
                        )
                        / weights_by_class[rows].sum()
                    )
                    splits.append(
                        (round(split_impurity, 10), feature, threshold, children)
                    )
        _, feature, threshold, children = min(
            splits, key=lambda split: split[:3], default=(None, None, None, ())
        )
        class_fractions = dict(
            zip(
                np.unique(labels),
                weights_by_class[rows].sum(axis=0) / weights_by_class[rows].sum(),
            )
        )
        nodes[path] = (
            feature,
            threshold,
            len(rows),
            gini_impurity(rows),
            _majority_label(class_fractions),
            weights_by_class[rows].sum(),
        )
        stack += [(path + str(branch), child) for branch, child in enumerate(children)]
    return nodes


def _predict_leaf_class(nodes, row):
    path = ""
    while nodes[path][0] is not None:
        path += str(int(row[nodes[path][0]] > nodes[path][1]))
    return nodes[path][4]


def nearest(x, ids, query, k, metric="euclidean"):
    """Return the indices and distances of the ``k`` nearest rows."""
    distances = (
        np.abs(x - query).sum(axis=1)
        if metric == "manhattan"
        else np.sqrt(((x - query) ** 2).sum(axis=1))
    )
    indices = np.lexsort((ids, distances.round(10)))[:k]
    return indices, distances[indices]


def _neighbour_vote(labels, distances, weights):
    votes = Counter()
    for label, distance in zip(labels, distances):
        if weights == "uniform":
            votes[label] += 1
        elif round(distances[0], 10) == 0:
            votes[label] += int(round(distance, 10) == 0)
        else:
            votes[label] += 1 / distance
    return _majority_label(votes)


def predict(model, params, x_train, labels, ids, x_test):
    """Fit ``model`` with ``params`` on ``x_train`` and return its predictions for ``x_test``."""
    x, queries, c = (
        scale(x_train, x_train),
        scale(x_train, x_test),
        float(params.get("C", 1)),
    )
    queries, first_idx, inverse_idx = np.unique(
        queries, axis=0, return_index=True, return_inverse=True
    )
    if model == "logistic":
        predicted = np.unique(labels)[
            _predict_proba(fit_logistic_regression(x, labels, c), queries).argmax(
                axis=1
            )
        ]
    elif model == "tree":
        depth = params.get("max_depth", "None")
        nodes = grow_tree(
            x_train,
            labels,
            None if depth == "None" else int(depth),
            int(params.get("min_samples_leaf", 1)),
        )
        predicted = [_predict_leaf_class(nodes, row) for row in x_test[first_idx]]
    elif model == "knn":
        neighbours = [
            nearest(
                x, ids, row, int(params.get("n_neighbors", 5)), params.get("metric")
            )
            for row in queries
        ]
        predicted = [
            _neighbour_vote(
                labels[indices], distances, params.get("weights", "uniform")
            )
            for indices, distances in neighbours
        ]
    else:
        gamma = params.get("gamma", "scale")
        gamma = 1 / (x.shape[1] * x.var() or 1) if gamma == "scale" else float(gamma)
        kernel = linear_kernel if model == "svm_linear" else rbf_kernel(gamma)
        votes = [
            np.where(kernel(queries, rows) @ beta + intercept > 0, pair[1], pair[0])
            for pair, rows, beta, intercept in fit_one_vs_one_svms(x, labels, kernel, c)
        ]
        predicted = [
            _majority_label(Counter(query_votes)) for query_votes in zip(*votes)
        ]
    return np.array(predicted)[inverse_idx]


def parse_setting(text):
    return (
        {} if text == "default" else dict(pair.split("=") for pair in text.split(", "))
    )
