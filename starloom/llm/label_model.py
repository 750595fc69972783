"""Weak supervision from labeler votes, without ground truth (data programming; Ratner et al., 2016).

Both models are fitted on one row per distinct combination of votes and features, weighted by its span count. Spark
aggregates the counts over the whole corpus; the number of labelers and features limits how many rows there can be.
"""

import numpy as np

# Prior on labeler accuracy: 80%, with a pseudo-count of 20 votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20

# Assume labelers are better than random, which rules out the label-flipped solution, but never perfectly accurate.
_RELIABILITY_RANGE = 0.55, 0.99

_EM_STEPS, _DESCENT_STEPS = 100, 300


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation on labeler agreement."""
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_EM_STEPS):
        posterior = soft_labels(votes, reliabilities)
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        reliabilities = (n_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        reliabilities = reliabilities.clip(*_RELIABILITY_RANGE)
    return reliabilities


def soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that each span is positive given its votes, assuming independent labeler errors."""
    return _logistic(votes @ np.log(reliabilities / (1 - reliabilities)))


def fit_classifier(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on soft ``labels``, with a unit L2 penalty centred on the ``prior`` weights."""
    # Using an upper bound on the Hessian guarantees that every step reduces the loss.
    inv_hessian = np.linalg.inv(
        features.T @ (features * counts[:, None]) / 4 + np.eye(len(prior))
    )
    weights = prior
    for _ in range(_DESCENT_STEPS):
        weights = weights - inv_hessian @ (
            features.T @ (counts * (_logistic(features @ weights) - labels))
            + weights
            - prior
        )
    return weights


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
