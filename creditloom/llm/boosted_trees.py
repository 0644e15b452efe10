"""Histogram gradient boosting on a bounded sample, with flat arrays for vectorized inference."""

from dataclasses import dataclass

import numpy as np

N_BINS = 128

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1e-6
_FEATURE_FRACTION = 0.6


@dataclass(frozen=True)
class FlatTrees:
    """Complete binary trees, one per row, in which node `n` has the children `2n + 1` and `2n + 2`.

    A node that does not split has an infinite threshold, so that every row goes left.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, traversing all trees level by level."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - n_splits].sum(axis=1))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> FlatTrees:
    """Fit boosted trees on log-loss, one Newton step per tree. An empty sample predicts 0.5.

    Each tree uses a random subset of the features. When the classes are easily separable, this
    keeps the model from relying only on the first feature that separates them.
    """
    bin_edges = np.stack([_compute_bin_edges(column) for column in rows.T])
    bins = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
    )
    model = FlatTrees(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((n_trees, 2**depth - 1), np.intp),
        thresholds=np.zeros((n_trees, 2**depth - 1)),
        leaves=np.zeros((n_trees, 2**depth)),
    )
    rng = np.random.default_rng(0)
    margins = np.full(len(rows), model.base)
    row_indices = np.arange(len(rows))
    for tree in range(n_trees):
        probs = sigmoid(margins)
        derivatives = probs - labels, probs * (1 - probs)
        feature_subset = rng.permutation(len(bins))[
            : max(1, round(_FEATURE_FRACTION * len(bins)))
        ]
        nodes = np.zeros(len(rows), np.intp)
        for n_nodes in 2 ** np.arange(depth):
            features, split_bins = _find_best_splits(
                bins, feature_subset, nodes, n_nodes, derivatives
            )
            model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (bins[features[nodes], row_indices] > split_bins[nodes])
        gradients, hessians = (
            np.bincount(nodes, deriv, 2**depth) for deriv in derivatives
        )
        model.leaves[tree] = -learning_rate * gradients / (hessians + _L2_PENALTY)
        margins += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper bin edges: the midpoint between each quantile and the next larger value."""
    values = np.append(np.sort(column).astype(float), np.inf)
    quantiles = values[np.arange(1, N_BINS + 1) * len(column) // N_BINS]
    return (
        quantiles
        + values.take(np.searchsorted(values, quantiles, "right"), mode="clip")
    ) / 2


def _find_best_splits(
    bins: np.ndarray,
    feature_subset: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    derivatives: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin that goes left, for each node in a level."""
    cells = bins[feature_subset] + nodes * N_BINS
    histograms = [
        [np.bincount(idx, deriv, n_nodes * N_BINS) for idx in cells]
        for deriv in derivatives
    ]
    left = np.reshape(histograms, (2, len(feature_subset), n_nodes, N_BINS)).cumsum(
        axis=3
    )
    total = left[..., -1:]

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + _L2_PENALTY)

    gains = (
        (score(left) + score(total - left) - score(total))
        .swapaxes(0, 1)
        .reshape(n_nodes, -1)
    )
    best_idx, split_bins = np.divmod(gains.argmax(axis=1), N_BINS)
    return feature_subset[best_idx], np.where(
        gains.max(axis=1) > _MIN_SPLIT_GAIN, split_bins, N_BINS - 1
    )
