"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from meterflow.llm.optimise import sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    ``feature_share`` is the fraction of features sampled per tree. ``min_gain`` prevents splits on
    label noise.
    """

    trees: int = 120
    depth: int = 3
    bins: int = 64
    learning_rate: float = 0.08
    l2: float = 0.5
    min_leaf: int = 3
    min_gain: float = 3.0
    feature_share: float = 0.4
    seed: int = 42


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array. Node i has children 2i+1 and 2i+2.

    Values above a node's threshold go right. Nodes that don't split have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1, traversing all trees for all rows level by level."""
        n_trees, n_internal = self.features.shape
        rows = np.arange(len(samples))[:, None]
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            go_right = (
                samples[rows, self.features[trees, nodes]]
                > self.thresholds[trees, nodes]
            )
            nodes = 2 * nodes + 1 + go_right
        return sigmoid(self.base + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings,
    prior: float = 0.5,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss. With no rows, the model predicts ``prior``."""
    n_rows, n_features = samples.shape
    edges = np.stack(
        [_compute_bin_edges(column, settings.bins) for column in samples.T]
    )
    binned = np.stack(
        [np.searchsorted(edge, column) for edge, column in zip(edges, samples.T)]
    )
    base_margin = np.log((labels.sum() + prior) / (n_rows - labels.sum() + 1 - prior))
    n_leaves = 2**settings.depth
    n_sampled = max(1, round(settings.feature_share * n_features))
    features = np.zeros((settings.trees, n_leaves - 1), np.int64)
    thresholds = np.zeros(features.shape)
    leaves = np.zeros((settings.trees, n_leaves))
    margins = np.full(n_rows, base_margin)
    rng = np.random.default_rng(settings.seed)
    for tree in range(settings.trees):
        probabilities = sigmoid(margins)
        gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        sampled_features = rng.permutation(n_features)[:n_sampled]
        nodes = np.zeros(n_rows, np.int64)
        for n_nodes in 2 ** np.arange(settings.depth):
            best_indices, split_bins = _find_best_splits(
                binned[sampled_features], nodes, n_nodes, gradients, hessians, settings
            )
            split_features = sampled_features[best_indices]
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            features[tree, level], thresholds[tree, level] = (
                split_features,
                edges[split_features, split_bins],
            )
            nodes = 2 * nodes + (
                binned[split_features[nodes], np.arange(n_rows)] > split_bins[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, weights, n_leaves) for weights in (gradients, hessians)
        )
        leaves[tree] = settings.learning_rate * grad_sum / (hess_sum + settings.l2)
        margins += leaves[tree, nodes]
    return BoostedTrees(base_margin, features, thresholds, leaves)


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between values. The last edge is infinite."""
    sorted_values = np.sort(column)
    distinct = np.r_[np.unique(sorted_values), np.inf]
    ranks = np.arange(1, n_bins) * len(sorted_values) // n_bins
    quantiles = np.unique(sorted_values[ranks]) if len(sorted_values) else sorted_values
    edges = (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2
    return np.r_[edges, np.full(n_bins - len(edges), np.inf)]


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    n_bins = settings.bins
    hist_indices = nodes * n_bins + binned

    def build_cumulative_histograms(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, n_nodes * n_bins).reshape(n_nodes, n_bins)
            for indices in hist_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_grad, left_hess, left_count = map(
        build_cumulative_histograms, (gradients, hessians, None)
    )
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    total_count = left_count[..., -1:]
    gains = left_grad**2 / (left_hess + settings.l2) - total_grad**2 / (
        total_hess + settings.l2
    )
    gains += (total_grad - left_grad) ** 2 / (total_hess - left_hess + settings.l2)
    gains[np.minimum(left_count, total_count - left_count) < settings.min_leaf] = 0
    gains = gains.reshape(n_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), n_bins)
    return features, np.where(
        gains.max(axis=1) > settings.min_gain, split_bins, n_bins - 1
    )
