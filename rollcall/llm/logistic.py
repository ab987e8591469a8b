"""Logistic regression for a small number of features and a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_NEWTON_STEPS = 50
_STEP_SIZES = 0.5 ** np.arange(12)


def fit_logistic(
    features: Sequence[Sequence[float]],
    labels: Sequence[int],
    prior: Sequence[float],
    stiffness: float,
) -> tuple[float, ...]:
    """Fit weights by Newton's method, with L2 regularization of strength ``stiffness`` towards ``prior``.

    Regularization keeps the weights finite when the classes are separable. With no rows, the result is the prior.
    """
    x = np.reshape(features, (-1, len(prior)))
    y = np.asarray(labels, float)
    weights = np.asarray(prior, float)

    def loss(trial_weights: np.ndarray) -> float:
        logits = x @ trial_weights
        return (
            np.sum(np.logaddexp(0, logits) - y * logits)
            + stiffness * np.sum((trial_weights - prior) ** 2) / 2
        )

    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(x @ weights / 2)) / 2
        gradient = x.T @ (probabilities - y) + stiffness * (weights - prior)
        hessian = (x.T * probabilities * (1 - probabilities)) @ x + stiffness * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - step_size * step for step_size in _STEP_SIZES), key=loss
        )
        if np.abs(step).max() < 1e-7:
            break
    # Round away floating-point differences caused by summation order.
    return tuple(weights.round(5).tolist())
