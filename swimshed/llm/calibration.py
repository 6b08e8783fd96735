"""Probability calibration for raw model scores."""

from __future__ import annotations

import numpy as np


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def fit_sigmoid(
    scores: np.ndarray, is_positive: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and intercept that map a score to positive-class log odds.

    Based on Platt, "Probabilistic Outputs for Support Vector Machines" (1999). Targets are smoothed away from 0 and 1
    so the slope stays finite even when the classes are perfectly separable.
    """
    n_positive = counts[is_positive].sum()
    n_negative = counts[~is_positive].sum()
    target = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])

    def loss(coefs: np.ndarray) -> float:
        margin = inputs @ coefs
        return counts @ (np.logaddexp(0, margin) - target * margin)

    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(inputs @ coefs)
        hessian = inputs.T * (counts * probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(hessian, inputs.T @ (counts * (target - probs)))
        coefs = min(
            (coefs + newton_step * step_size for step_size in (0, 1 / 64, 1 / 8, 1)),
            key=loss,
        )
    return float(coefs[0]), float(coefs[1])
