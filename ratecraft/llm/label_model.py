"""A generative label model for noisy votes (Ratner et al., 2016), fitted by expectation maximisation.

Each voter (labelling function) fires with a class-conditional probability. Voters that are more correlated than the
class explains are linked in a dependency forest, so their agreement is not counted as independent evidence. The input
is a histogram of vote patterns, whose size depends on the number of voters rather than on the corpus size.
"""

from dataclasses import dataclass

import numpy as np

# The histogram has at most three rows per vote pattern, so this also bounds the data collected to the driver.
MAX_VOTERS = 20
UNLABELLED = -1

_PRIOR_FRACTION = 0.05
_STEPS = 50
# Minimum correlations for treating two voters as near-duplicates and as dependent, respectively.
_ECHO, _DEPENDENCY = 0.8, 0.2


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """``firing[c, k, p]`` is the probability that voter k fires in class c, given vote p from voter ``parents[k]``.

    A root voter is its own parent, and its probability does not depend on p. ``accuracies`` holds the positive rate
    among the texts on which each voter fires, and ``correlations`` holds the within-class correlations between voters.
    """

    share: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each vote bitmask. Known labels override the prediction."""
        fired = _unpack_votes(votes, len(self.parents))
        firing_probs = self.firing[
            :, np.arange(len(self.parents)), fired[:, self.parents]
        ]
        neg_loglik, pos_loglik = np.log(
            np.where(fired, firing_probs, 1 - firing_probs)
        ).sum(axis=2)
        log_odds = np.log(self.share / (1 - self.share)) + pos_loglik - neg_loglik
        return np.where(labels == UNLABELLED, logistic(log_odds), labels)


def fit_label_model(
    votes: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    initial_weights: np.ndarray,
) -> LabelModel:
    """Fit to the ``counts`` per vote pattern and label. Labels are 0, 1 or ``UNLABELLED``; all may be unlabelled.

    Dependencies are added greedily, strongest first, with a refit after each. Adding them all at once could explain
    away the agreement that identifies the class. Near-duplicate voters are linked before any EM step, which would
    otherwise mistake their agreement for the class itself.
    """
    fired = _unpack_votes(votes, len(initial_weights))
    initial_probs = logistic(
        np.log(_PRIOR_FRACTION / (1 - _PRIOR_FRACTION)) + fired @ initial_weights
    )
    positive_probs = np.where(labels == UNLABELLED, initial_probs, labels)
    parents, tree_ids = np.arange(len(initial_weights)), np.arange(len(initial_weights))

    def refit() -> LabelModel:
        return _estimate_parameters(
            fired, np.array([1 - positive_probs, positive_probs]) * counts, parents
        )

    for n_steps, min_correlation in ((0, _ECHO), (_STEPS, _DEPENDENCY)):
        while True:
            for _ in range(n_steps):
                positive_probs = refit().posterior(votes, labels)
            cross_tree_correlations = np.abs(refit().correlations) * (
                tree_ids[:, None] != tree_ids
            )
            if cross_tree_correlations.max() < min_correlation:
                break
            parent, child = np.unravel_index(
                cross_tree_correlations.argmax(), cross_tree_correlations.shape
            )
            parents = _reparent_tree(parents, child, parent)
            tree_ids[tree_ids == tree_ids[child]] = tree_ids[parent]
    return refit()


def _unpack_votes(votes: np.ndarray, n_voters: int) -> np.ndarray:
    return (votes[:, None] >> np.arange(n_voters)) & 1


def _reparent_tree(parents: np.ndarray, child: int, parent: int) -> np.ndarray:
    """Attach the child's tree to a new parent, reversing the path from the child to its old root."""
    new_parents = parents.copy()
    while child != parent:
        new_parents[child], parent, child = parent, child, parents[child]
    return new_parents


def _estimate_parameters(
    fired: np.ndarray, weights: np.ndarray, parents: np.ndarray
) -> LabelModel:
    """Run the M-step: estimate the model from the expected text count per class and vote pattern."""
    class_sizes = weights.sum(axis=1, keepdims=True)
    fire_counts = weights @ fired
    rates = (fire_counts + _PRIOR_FRACTION) / (class_sizes + 1)
    joint_counts = weights @ (fired * fired[:, parents])
    prob_without_parent = (fire_counts - joint_counts + rates) / (
        class_sizes - fire_counts[:, parents] + 1
    )
    prob_with_parent = (joint_counts + rates) / (fire_counts[:, parents] + 1)
    is_root = parents == np.arange(len(parents))
    firing_probs = np.stack(
        [
            np.where(is_root, rates, prob)
            for prob in (prob_without_parent, prob_with_parent)
        ],
        axis=2,
    )

    scatter = sum(
        (fired - rate).T * weight @ (fired - rate)
        for rate, weight in zip(rates, weights)
    )
    scales = np.sqrt(np.maximum(scatter.diagonal(), 1))
    class_prior = (class_sizes[1, 0] + _PRIOR_FRACTION) / (class_sizes.sum() + 1)
    accuracies = (fire_counts[1] + class_prior) / (fire_counts.sum(axis=0) + 1)
    return LabelModel(
        class_prior,
        parents,
        firing_probs,
        accuracies,
        scatter / np.outer(scales, scales),
    )
