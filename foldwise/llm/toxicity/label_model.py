"""A generative label model that estimates each voter's reliability from few or no labels.

Given the latent class, each voter depends on at most one other. The dependencies form the Chow-Liu tree
of the voters' conditional mutual information, so correlated voters are not double-counted.
Expectation maximisation alternates between fitting the tree and its rates and inferring the texts' classes.
It needs only the number of texts per vote combination, which is aggregated in Spark.
"""

from dataclasses import dataclass

import numpy as np

_PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class LabelModel:
    """The toxic class prior, each voter's parent, and the vote probabilities ``rates[voter, class, parent's vote]``.

    ``fire_rates[class, voter]`` holds each voter's marginal false-positive rate and recall, and
    ``dependence`` holds the pairwise mutual information between voters, conditional on the class.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    fire_rates: np.ndarray
    dependence: np.ndarray

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each row of votes and each class."""
        voter_indices = np.arange(len(self.parents))
        parent_votes = votes[:, self.parents] & (self.parents != voter_indices)
        rates = self.rates[voter_indices, :, parent_votes.astype(int)]
        return np.log(np.where(votes[:, :, None], rates, 1 - rates)).sum(
            axis=1
        ) + np.log([1 - self.prior, self.prior])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic class for each row of votes."""
        log_clean, log_toxic = self.log_joint(votes).T
        return np.exp(log_toxic - np.logaddexp(log_clean, log_toxic))

    @property
    def accuracies(self) -> np.ndarray:
        """The accuracy of each voter, treating an abstention as a vote for clean."""
        return self.prior * self.fire_rates[1] + (1 - self.prior) * (
            1 - self.fire_rates[0]
        )


def fit_label_model(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray, iterations: int = 100
) -> LabelModel:
    """Fit the model to distinct rows of ``votes`` weighted by ``counts``. ``labels`` is 0, 1 or NaN for unlabelled.

    EM runs from two initialisations: one treats any vote as toxic, and the other requires agreement.
    Without labels both may fit the votes, so model selection penalises dependence between voters.
    """
    is_labelled = ~np.isnan(labels)
    agreement = votes.sum(axis=1) ** 2 + 0.002

    def run_em(agreement_threshold: float) -> LabelModel:
        p_toxic = np.where(
            is_labelled, labels, agreement / (agreement + agreement_threshold)
        )
        for _ in range(iterations):
            model = _maximisation_step(
                votes, np.stack([counts * (1 - p_toxic), counts * p_toxic])
            )
            previous_p_toxic = p_toxic
            p_toxic = np.where(is_labelled, labels, model.posterior(votes))
            if np.abs(p_toxic - previous_p_toxic).max(initial=0) < 1e-4:
                break
        return model

    def penalised_log_likelihood(model: LabelModel) -> float:
        log_clean, log_toxic = model.log_joint(votes).T
        log_likelihood = counts @ np.where(
            is_labelled,
            np.where(labels == 1, log_toxic, log_clean),
            np.logaddexp(log_clean, log_toxic),
        )
        return (
            log_likelihood
            - counts.sum()
            * model.dependence[range(1, votes.shape[1]), model.parents[1:]].sum()
            / 10
        )

    return max(map(run_em, (0.1, 2.0)), key=penalised_log_likelihood)


def _maximisation_step(votes: np.ndarray, expected_counts: np.ndarray) -> LabelModel:
    """Fit the most likely model, given that vote row ``r`` represents ``expected_counts[class, r]`` texts per class."""
    n_voters = votes.shape[1]
    class_totals = expected_counts.sum(axis=1)
    one_hot = (
        np.stack([~votes, votes], axis=2)
        .reshape(len(votes), 2 * n_voters)
        .astype(float)
    )
    joint_counts = np.stack(
        [(one_hot.T * weights) @ one_hot for weights in expected_counts]
    ).reshape(2, n_voters, 2, n_voters, 2)

    # Smooth rates towards each voter's overall rate, so a voter that never fires contributes no evidence.
    overall_rates = (expected_counts.sum(axis=0) @ votes + _PSEUDO_COUNT) / (
        class_totals.sum() + 2 * _PSEUDO_COUNT
    )
    fire_rates = (expected_counts @ votes + _PSEUDO_COUNT * overall_rates) / (
        class_totals[:, None] + _PSEUDO_COUNT
    )
    marginals = np.stack([1 - fire_rates, fire_rates], axis=2)
    independent_counts = np.einsum(
        "y,yia,yjb->yiajb", class_totals, marginals, marginals
    )
    weighted_pmi = joint_counts * np.log(
        (joint_counts + 1e-12) / (independent_counts + 1e-12)
    )
    dependence = weighted_pmi.sum(axis=(0, 2, 4)) / max(class_totals.sum(), 1)

    parents = _maximum_spanning_tree(dependence.round(12))
    parent_joint_counts = joint_counts[:, np.arange(n_voters), :, parents, :]
    rates = (
        parent_joint_counts[:, :, 1] + _PSEUDO_COUNT * fire_rates.T[:, :, None]
    ) / (parent_joint_counts.sum(axis=2) + _PSEUDO_COUNT)
    rates[0] = fire_rates[:, :1]
    prior = (class_totals[1] + _PSEUDO_COUNT) / (class_totals.sum() + 2 * _PSEUDO_COUNT)
    return LabelModel(
        float(prior), parents, rates.clip(1e-12, 1 - 1e-12), fire_rates, dependence
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree (Prim's algorithm). The root, node 0, is its own parent."""
    parents = np.zeros(len(weights), int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = parent, True
    return parents
