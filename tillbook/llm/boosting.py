"""Gradient-boosted trees (Friedman, 2001) over binned integer features, stored as arrays for inference in a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillbook.llm.calibration import sigmoid

NUM_BINS = 64
"""Feature values must be integers in the range [0, NUM_BINS)."""

_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored as one array row per tree.

    Node 1 is the root. Node `n` routes a sample to `2n + 1` if its feature exceeds the threshold `cut`, else to `2n`.
    """

    feature: np.ndarray
    cut: np.ndarray
    leaf_value: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))
        total = np.zeros(len(features))
        for feature, threshold, leaf_value in zip(
            self.feature, self.cut, self.leaf_value
        ):
            node = np.ones(len(features), np.int64)
            for _ in range(len(leaf_value).bit_length() - 1):
                node = 2 * node + (features[rows, feature[node]] > threshold[node])
            total += leaf_value[node - len(leaf_value)]
        return total


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees to minimize logistic loss. Each tree takes a Newton step and finds splits from gradient histograms."""
    num_samples, num_features = features.shape
    rows = np.arange(num_samples)
    feature_bins = features + NUM_BINS * np.arange(num_features)
    model = BoostedTrees(
        *(
            np.zeros((num_trees, 2**depth), dtype)
            for dtype in (np.int64, np.int64, float)
        )
    )
    log_odds = np.zeros(num_samples)

    for feature, threshold, leaf_value in zip(
        model.feature, model.cut, model.leaf_value
    ):
        probabilities = sigmoid(log_odds)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        histogram_weights = np.repeat(residuals, num_features), np.repeat(
            hessians, num_features
        )
        node = np.ones(num_samples, np.int64)
        for num_nodes in 2 ** np.arange(depth):
            bin_ids = (
                feature_bins + ((node - num_nodes) * num_features * NUM_BINS)[:, None]
            ).ravel()
            left_residual, left_hessian = (
                np.bincount(bin_ids, weights, num_nodes * num_features * NUM_BINS)
                .reshape(num_nodes, num_features, NUM_BINS)
                .cumsum(axis=2)
                for weights in histogram_weights
            )
            right_residual = left_residual[..., -1:] - left_residual
            right_hessian = left_hessian[..., -1:] - left_hessian
            gain = left_residual**2 / (
                left_hessian + _L2_REGULARIZATION
            ) + right_residual**2 / (right_hessian + _L2_REGULARIZATION)
            best_splits = gain.reshape(num_nodes, -1).argmax(axis=1)
            feature[num_nodes : 2 * num_nodes], threshold[num_nodes : 2 * num_nodes] = (
                np.divmod(best_splits, NUM_BINS)
            )
            node = 2 * node + (features[rows, feature[node]] > threshold[node])
        leaf = node - 2**depth
        leaf_value[:] = (
            learning_rate
            * np.bincount(leaf, residuals, 2**depth)
            / (np.bincount(leaf, hessians, 2**depth) + _L2_REGULARIZATION)
        )
        log_odds += leaf_value[leaf]
    return model
