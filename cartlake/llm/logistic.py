"""Logistic regression on a small table that Spark has already aggregated."""

import numpy as np

MAX_ITERATIONS = 200


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    pull: float = 1.0,
) -> np.ndarray:
    """Fit ``targets`` in [0, 1], L2-regularized towards ``prior`` by ``pull``. Empty input returns ``prior``."""

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + pull * np.sum((coefficients - prior) ** 2) / 2
        )

    coefficients = prior.astype(float)
    for _ in range(MAX_ITERATIONS):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - targets)) + pull * (
            coefficients - prior
        )
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + pull * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(coefficients)
        while loss(coefficients - step) > current_loss and np.abs(step).max() > 1e-9:
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-7:
            break
    return coefficients
