"""Gradient-boosted oblivious trees for binary classification on small integer (binned) features.

All nodes at one level of an oblivious tree use the same split. The split outcomes form the bits of the leaf index,
so a task can score thousands of rows with a few array comparisons per tree.
"""

from typing import NamedTuple

import numpy as np

NUM_BINS = 32

_L2_REGULARIZATION = 3.0


class BoostedTrees(NamedTuple):
    """A tree ensemble, storing each tree's split feature and threshold per level and its leaf values in log odds."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 150,
        depth: int = 6,
        learning_rate: float = 0.3,
        sample_size: int = 3000,
        seed: int = 0,
    ) -> "BoostedTrees":
        """Minimize the logistic loss using Newton steps. ``features`` has shape (num_features, num_examples).

        Each tree's splits are chosen on about ``sample_size`` examples, importance-sampled by absolute residual and
        weighted by inverse probability. Leaf values are fitted on all examples.
        """
        rng = np.random.default_rng(seed)
        margins = np.zeros(len(labels))
        trees = []
        for _ in range(num_trees):
            predictions = 1 / (1 + np.exp(-margins))
            residuals = labels - predictions
            hessians = predictions * (1 - predictions)
            importance = np.abs(residuals) + np.abs(residuals).mean() / 4
            sample_probs = np.minimum(1, sample_size * importance / importance.sum())
            sample_idx = np.flatnonzero(rng.random(len(labels)) < sample_probs)
            weighted = (
                residuals[sample_idx] / sample_probs[sample_idx],
                hessians[sample_idx] / sample_probs[sample_idx],
            )
            split_features, thresholds = _find_best_splits(
                features[:, sample_idx], *weighted, depth
            )

            leaf_idx = _compute_leaf_indexes(features, split_features, thresholds)
            steps = np.bincount(leaf_idx, residuals, 1 << depth) / (
                np.bincount(leaf_idx, hessians, 1 << depth) + _L2_REGULARIZATION
            )
            margins += (learning_rate * steps).take(leaf_idx)
            trees.append((split_features, thresholds, learning_rate * steps))
        return cls(*map(np.array, zip(*trees)))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        margins = np.zeros(features.shape[1])
        for split_features, thresholds, leaves in zip(
            self.features.tolist(), self.thresholds.tolist(), self.leaves
        ):
            margins += leaves.take(
                _compute_leaf_indexes(features, split_features, thresholds)
            )
        return margins


def _compute_leaf_indexes(
    features: np.ndarray, split_features: list[int], thresholds: list[int]
) -> np.ndarray:
    leaf_idx = np.zeros(features.shape[1], np.uint16)
    for feature, threshold in zip(split_features, thresholds):
        leaf_idx += leaf_idx
        leaf_idx += features[feature] > threshold
    return leaf_idx


def _find_best_splits(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[list, list]:
    """Greedily choose each level's feature and threshold to maximize the total gain over the current leaves."""
    num_features = len(features)
    split_features = []
    thresholds = []
    bin_idx = features + NUM_BINS * np.arange(num_features)[:, None]
    tiled_stats = [np.tile(values, num_features) for values in (residuals, hessians)]
    for level in range(depth):
        leaf_idx = _compute_leaf_indexes(features, split_features, thresholds).astype(
            np.int64
        )
        hist_idx, shape = (bin_idx + leaf_idx * num_features * NUM_BINS).ravel(), (
            1 << level,
            num_features,
            NUM_BINS,
        )
        cum_residual, cum_hessian = (
            np.bincount(hist_idx, values, np.prod(shape)).reshape(shape).cumsum(2)
            for values in tiled_stats
        )
        gains = cum_residual**2 / (cum_hessian + _L2_REGULARIZATION)
        gains += (cum_residual[..., -1:] - cum_residual) ** 2 / (
            cum_hessian[..., -1:] - cum_hessian + _L2_REGULARIZATION
        )
        feature, threshold = divmod(int(gains.sum(axis=0).argmax()), NUM_BINS)
        split_features.append(feature)
        thresholds.append(threshold)
    return split_features, thresholds
