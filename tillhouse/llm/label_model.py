"""Weak supervision from noisy labelers without ground truth, following Ratner et al., "Data Programming" (2016).

Both models are fitted on a table of distinct vote patterns and their counts, whose size is independent of the corpus.
"""

import numpy as np

# Weight of a labeler's prior accuracy, as a pseudo-count of votes.
PRIOR_VOTES = 20
ACCURACY_RANGE = (0.55, 0.99)
EM_ITERATIONS = 100
RIDGE_PENALTY = 0.1


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation, from rows of `votes` of 1, -1 or 0 (abstain)."""
    accuracies = prior
    for _ in range(EM_ITERATIONS):
        posteriors = compute_posteriors(votes, accuracies)[:, None]
        correct = counts @ ((votes > 0) * posteriors + (votes < 0) * (1 - posteriors))
        accuracies = np.clip(
            (correct + PRIOR_VOTES * prior) / (counts @ (votes != 0) + PRIOR_VOTES),
            *ACCURACY_RANGE
        )
    return accuracies


def compute_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability that each row is positive, assuming independent labeler errors and equal class priors."""
    return _sigmoid(votes @ log_odds(accuracies))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to probabilistic `targets`, with weak L2 regularization towards `prior`."""
    weights = np.zeros(len(prior))
    for _ in range(EM_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + RIDGE_PENALTY * (
            weights - prior
        )
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + RIDGE_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max(), 1)
    return weights


def log_odds(probs: np.ndarray) -> np.ndarray:
    """Return the logit, the inverse of the logistic function."""
    return np.log(probs / (1 - probs))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
