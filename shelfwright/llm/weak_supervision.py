"""Weak supervision from noisy votes. Inputs are counts per distinct pattern, so they do not grow with the corpus."""

import numpy as np

# Weight of a labeler's prior reliability, as a pseudo-count of votes.
_PRIOR_VOTES = 20
_EM_STEPS = 200
_NEWTON_STEPS = 50
_RIDGE = 0.1


def estimate_reliabilities(
    votes: np.ndarray,
    groups: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    priors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each row's probability of being positive (Dawid and Skene, 1979).

    A row represents `counts` candidates with the same `votes` of 1, 0 or -1. Each of the `groups` has its own base
    rate of positives. `labels` is 1 or 0 where the ground truth is known and NaN where expectation-maximisation infers
    it, starting from the reliabilities in `priors`.
    """
    reliabilities, base_rates = priors, np.full(groups.max(initial=0) + 1, 0.5)
    for _ in range(_EM_STEPS):
        posterior = np.where(
            np.isnan(labels),
            _sigmoid(_logit(base_rates)[groups] + votes @ _logit(reliabilities)),
            labels,
        )
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        # Clamp to at least 0.5 so that a labeler's votes can have zero weight but are never inverted.
        reliabilities = np.maximum(
            (n_correct + _PRIOR_VOTES * priors)
            / (counts @ (votes != 0) + _PRIOR_VOTES),
            0.5,
        )
        n_positive, n_total = (
            np.bincount(groups, weights, len(base_rates))
            for weights in (counts * posterior, counts)
        )
        base_rates = (n_positive + 1) / (n_total + 2)
    return reliabilities, posterior


def fit_logistic(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression to probabilistic labels with Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (soft_labels - predicted)) - _RIDGE * weights
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + _RIDGE * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
    return weights


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def _sigmoid(score: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(score / 2)) / 2
