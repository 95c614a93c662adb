"""A generative model of noisy, correlated labeling functions (voters) given a latent binary label.

Given the label, the voters form a tree (Chow and Liu, 1968): each may depend on one other. This
avoids double-counting voters that always fire together. Expectation maximisation (EM) learns the
tree and its conditional probability tables. It needs only the frequency of each vote pattern,
which Spark aggregates over the whole corpus. Known labels, if any, provide supervision.
"""

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 200
_TOLERANCE = 1e-6
_PSEUDO_COUNT = 0.25


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    ``prior`` is the prior probability of label 1. ``parents[j]`` is the voter that j depends on, or
    j itself for a root. ``firing[y, j, p]`` is the probability that j fires, given label y and
    parent state p. ``accuracies[j]`` is the probability that its vote is correct, and
    ``correlations[j, k]`` is the correlation of two voters after controlling for the label.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        fired: np.ndarray,
        counts: np.ndarray,
        known: np.ndarray,
        votes_for: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to binary vote patterns, one per row of ``fired``, weighted by ``counts``.

        ``known`` holds each row's label or NaN, and ``votes_for`` the label each voter emits. Known
        labels are propagated to unlabelled documents with the same votes. Otherwise a heavily
        duplicated text could bias the model toward a wrong label and then reinforce it.
        """
        _, pattern_ids = np.unique(fired, axis=0, return_inverse=True)
        n_known = np.bincount(pattern_ids, counts * ~np.isnan(known))[pattern_ids]
        n_positive = np.bincount(pattern_ids, counts * (known == 1))[pattern_ids]

        def apply_known_labels(probs: np.ndarray) -> np.ndarray:
            return np.where(
                np.isnan(known), (n_positive + probs) / (n_known + 1), known
            )

        posteriors = apply_known_labels(
            np.where(fired @ (2 * votes_for - 1) > 0, 0.9, 0.01)
        )
        for _ in range(_ITERATIONS):
            model = cls._maximise(
                fired, np.stack([1 - posteriors, posteriors]) * counts, votes_for
            )
            previous = posteriors
            posteriors = apply_known_labels(model.posterior(fired))
            if np.abs(posteriors - previous).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        probs = self.firing[:, np.arange(len(self.parents)), fired[:, self.parents]]
        loglik_0, loglik_1 = np.log(np.where(fired, probs, 1 - probs)).sum(axis=2)
        log_odds = loglik_1 - loglik_0 + np.log(self.prior / (1 - self.prior))
        return (1 + np.tanh(log_odds / 2)) / 2

    @classmethod
    def _maximise(cls, fired: np.ndarray, weights: np.ndarray, votes_for: np.ndarray):
        """Run the M-step: fit the model to the expected document counts per label and pattern."""
        voters = np.arange(fired.shape[1])
        states = np.stack([1 - fired, fired], axis=2)
        joint = np.einsum("yn,nja,nkb->yjkab", weights, states, states, optimize=True)
        class_counts = weights.sum(axis=1)
        hits = weights @ fired
        rates = (hits + _PSEUDO_COUNT) / (class_counts[:, None] + 2 * _PSEUDO_COUNT)

        expected = joint.sum(axis=4, keepdims=True) * joint.sum(axis=3, keepdims=True)
        lift = (joint * class_counts.reshape(2, 1, 1, 1, 1) + 1e-12) / (
            expected + 1e-12
        )
        parents = _maximum_spanning_forest(
            (joint * np.log(lift)).sum(axis=(0, 3, 4)), np.log1p(class_counts.sum())
        )

        tables = joint[:, parents, voters]
        firing = (tables[..., 1] + rates[..., None]) / (tables.sum(axis=3) + 1)
        firing[:, parents == voters] = rates[:, parents == voters, None]

        covariance = (joint[..., 1, 1] - hits[:, :, None] * rates[:, None, :]).sum(
            axis=0
        )
        stddevs = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
        return cls(
            prior=float((class_counts[1] + 1) / (class_counts.sum() + 2)),
            parents=parents,
            firing=firing,
            accuracies=(hits[votes_for, voters] + 0.5) / (hits.sum(axis=0) + 1),
            correlations=np.clip(covariance / np.outer(stddevs, stddevs), -1, 1),
        )


def _maximum_spanning_forest(gains: np.ndarray, min_gain: float) -> np.ndarray:
    """Return each node's parent. Edge gains must exceed ``min_gain``, a complexity penalty."""
    parents = np.arange(len(gains))
    best_gains = np.full(len(gains), min_gain)
    unvisited = np.ones(len(gains), bool)
    for _ in range(len(gains)):
        node = np.argmax(np.where(unvisited, best_gains, -np.inf))
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node][improved]
    return parents
