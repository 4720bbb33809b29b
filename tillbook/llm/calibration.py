"""Probability calibration for raw classifier scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 50


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class Calibration:
    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit Platt scaling to held-out scores (Platt, "Probabilistic outputs for SVMs", 1999).

    Targets are smoothed away from 0 and 1 so the coefficients stay finite when the classes are perfectly separable.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])

    def log_loss(weights: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, inputs @ weights) - targets * (inputs @ weights))

    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(inputs @ weights)
        hessian = (
            inputs.T * (probabilities * (1 - probabilities))
        ) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
        weights = min(
            (weights + step * step_size for step_size in (1, 0.25, 0.05, 0)),
            key=log_loss,
        )
    return Calibration(*weights.tolist())
