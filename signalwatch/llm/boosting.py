"""Gradient-boosted trees trained on a bounded sample, and Platt scaling of their margins."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_LEAF_L2_PENALTY = 1.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row. Node n has children 2n + 1 and 2n + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, examples: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of features."""
        tree_ids = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(examples), len(tree_ids)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                examples, self.features[tree_ids, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_trees(
    examples: np.ndarray,
    labels: np.ndarray,
    trees: int = 50,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit boosted trees on the logistic loss, with one Newton step per tree and quantile splits."""
    quantiles = np.linspace(0, 1, _NUM_BINS + 1)[1:]
    bin_edges = np.array(
        [np.quantile(np.unique(column), quantiles) for column in examples.T]
    )
    bins = np.array(
        [edges.searchsorted(column) for edges, column in zip(bin_edges, examples.T)]
    )
    margins, fitted_trees = np.zeros(len(labels)), []
    for _ in range(trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes, features, thresholds = np.zeros(len(labels), np.int64), [], []
        for level in range(depth):
            feature, split_bin = _find_best_splits(
                bins, nodes, 2**level, residuals, hessians
            )
            nodes = 2 * nodes + (
                bins[feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
            )
            features.extend(feature)
            thresholds.extend(
                np.where(
                    split_bin < _NUM_BINS - 1, bin_edges[feature, split_bin], np.inf
                )
            )
        residual_sum, hessian_sum = (
            np.bincount(nodes, weights, 2**depth) for weights in (residuals, hessians)
        )
        leaves = learning_rate * residual_sum / (hessian_sum + _LEAF_L2_PENALTY)
        margins += leaves[nodes]
        fitted_trees.append((features, thresholds, leaves))
    return BoostedTrees(*map(np.array, zip(*fitted_trees, strict=True)))


def fit_platt(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept mapping held-out margins to calibrated log-odds (Platt, 1999)."""
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design_matrix @ weights)
        hessian = design_matrix.T @ (
            design_matrix * (probs * (1 - probs))[:, None]
        ) + np.eye(2)
        weights += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return float(weights[0]), float(weights[1])


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-side bin of the max-gain split for each node in a level."""
    histogram_indices = nodes * _NUM_BINS + bins

    def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        sums = np.array(
            [
                np.bincount(idx, weights, num_nodes * _NUM_BINS)
                for idx in histogram_indices
            ]
        )
        return (
            sums.reshape(len(bins), num_nodes, _NUM_BINS).cumsum(axis=2).swapaxes(0, 1)
        )

    left_residual = cumulative_histogram(residuals)
    left_hessian = cumulative_histogram(hessians)
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    gain = left_residual**2 / (left_hessian + _LEAF_L2_PENALTY)
    gain += right_residual**2 / (right_hessian + _LEAF_L2_PENALTY)
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)
