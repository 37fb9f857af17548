"""Histogram-based gradient-boosted decision trees for binary classification."""

from dataclasses import dataclass

import numpy as np

from barframe.llm.logistic import sigmoid

_NUM_BINS = 32
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth, with one array row per tree. Node n has children 2n + 1 and 2n + 2."""

    split_features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row of ``features``."""
        tree_indices = np.arange(len(self.leaves))
        num_internal_nodes = self.thresholds.shape[1]
        nodes = np.zeros((len(features), len(tree_indices)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                features, self.split_features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return self.leaves[tree_indices, nodes - num_internal_nodes].sum(axis=1)


def fit_boosted_trees(
    features: np.ndarray,
    targets: np.ndarray,
    num_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees sequentially, each with a Newton step on the current ensemble's log loss."""
    quantiles = np.quantile(
        features, np.arange(1, _NUM_BINS) / _NUM_BINS, axis=0, method="lower"
    )
    # Use the minimum as the lowest bin edge so that trees can also split on rare binary features.
    bin_edges = np.vstack(
        [features.min(axis=0), quantiles[1:], np.full(features.shape[1], np.inf)]
    ).T
    bins = np.array(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(bin_edges, features.T)
        ]
    )
    margins = np.zeros(len(targets))
    fitted_trees = []
    for _ in range(num_trees):
        probabilities = sigmoid(margins)
        gradients, hessians = probabilities - targets, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(targets), np.intp)
        splits = []
        for level in range(depth):
            split_features, split_bins = _find_best_splits(
                bins, nodes, 1 << level, gradients, hessians
            )
            nodes = 2 * nodes + (
                bins[split_features[nodes], np.arange(len(nodes))] > split_bins[nodes]
            )
            splits.append((split_features, bin_edges[split_features, split_bins]))
        gradient_sums, hessian_sums = (
            np.bincount(nodes, values, 1 << depth) for values in (gradients, hessians)
        )
        leaf_values = -learning_rate * gradient_sums / (hessian_sums + _LEAF_PENALTY)
        margins += leaf_values[nodes]
        fitted_trees.append((*map(np.concatenate, zip(*splits)), leaf_values))
    return BoostedTrees(*map(np.array, zip(*fitted_trees)))


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin assigned to the left child for each node in a level."""
    histogram_indices = nodes * _NUM_BINS + bins

    def compute_left_sums(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, values, num_nodes * _NUM_BINS).reshape(
                num_nodes, _NUM_BINS
            )
            for indices in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_grad = compute_left_sums(gradients)
    left_hess = compute_left_sums(hessians)
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    gains = left_grad**2 / (left_hess + _LEAF_PENALTY) + right_grad**2 / (
        right_hess + _LEAF_PENALTY
    )
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)
