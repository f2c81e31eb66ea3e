"""Histogram-based gradient-boosted decision trees with logistic loss and level-wise growth."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_NUM_BINS = 32


class Tree(NamedTuple):
    """A complete binary tree in heap order. Values above a split threshold go to the right child."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as stacked arrays, so that all trees are evaluated at once."""

    trees: Tree

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        features, thresholds, leaves = self.trees
        tree_idx = np.arange(len(leaves))
        nodes = np.zeros((len(rows), len(leaves)), np.int64)
        for _ in range(thresholds.shape[1].bit_length()):
            values = np.take_along_axis(rows, features[tree_idx, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > thresholds[tree_idx, nodes])
        return _logistic(leaves[tree_idx, nodes - thresholds.shape[1]].sum(axis=1))


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 100,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2_penalty: float = 1.0,
) -> BoostedTrees:
    """Fit ``trees`` trees sequentially, each a damped Newton step on the current ensemble's loss."""
    bin_edges = np.quantile(
        rows, np.arange(_NUM_BINS) / _NUM_BINS, axis=0, method="lower"
    ).T
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
    )
    margins, fitted_trees = np.zeros(len(rows)), []
    for _ in range(trees):
        predicted = _logistic(margins)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        features, split_bins, leaf_idx = _grow_tree(
            bins, gradients, hessians, depth, l2_penalty
        )
        grad_sum, hess_sum = (
            np.bincount(leaf_idx, weights, 2**depth)
            for weights in (gradients, hessians)
        )
        leaves = -learning_rate * grad_sum / (hess_sum + l2_penalty)
        margins += leaves[leaf_idx]
        fitted_trees.append(Tree(features, bin_edges[features, split_bins], leaves))
    return BoostedTrees(Tree(*map(np.array, zip(*fitted_trees))))


def _grow_tree(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each internal node's highest-gain split feature and bin, and each row's leaf index."""
    # Most features are sparse binary flags, so only entries above the lowest bin are summed.
    row_idx, feature_idx = np.nonzero(bins)
    cells = feature_idx * _NUM_BINS + bins[row_idx, feature_idx] - 1
    cells_per_node = bins.shape[1] * _NUM_BINS
    node_idx = np.zeros(len(bins), np.int64)
    splits = []
    for level in range(depth):
        n_nodes = 2**level
        histogram_idx = node_idx[row_idx] * cells_per_node + cells
        child_sums = []
        for weights in (gradients, hessians):
            histogram = np.bincount(
                histogram_idx, weights[row_idx], n_nodes * cells_per_node
            )
            right = histogram.reshape(n_nodes, -1, _NUM_BINS)[..., ::-1].cumsum(axis=2)[
                ..., ::-1
            ]
            total = np.bincount(node_idx, weights, n_nodes)[:, None, None]
            child_sums.append(np.stack([total - right, right]))
        gains = (child_sums[0] ** 2 / (child_sums[1] + l2_penalty)).sum(axis=0)
        features, split_bins = np.divmod(
            gains.reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS
        )
        splits.append((features, split_bins))
        node_idx = 2 * node_idx + (
            bins[np.arange(len(bins)), features[node_idx]] > split_bins[node_idx]
        )
    return *np.concatenate(splits, axis=1), node_idx


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
