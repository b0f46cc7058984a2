"""Gradient-boosted trees for log loss, stored as arrays so that spans can be scored in the task that detects them."""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """An ensemble with one complete binary tree per array row.

    A sample moves from node i to 2i + 1, or to 2i + 2 if its feature value exceeds the split threshold in ``cuts``.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        n_trees, n_internal_nodes = self.features.shape
        tree_indices = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_indices, nodes], 1)
            nodes = 2 * nodes + 1 + (values > self.cuts[tree_indices, nodes])
        return self.leaves[tree_indices, nodes - n_internal_nodes].sum(axis=1)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float,
) -> BoostedTrees:
    """Fit an ensemble with Newton boosting, choosing each level's splits from gradient histograms."""
    n_samples, n_features = samples.shape
    bin_edges = np.quantile(
        samples, np.arange(1, _NUM_BINS + 1) / _NUM_BINS, axis=0, method="lower"
    ).T
    for feature, values in enumerate(map(np.unique, samples.T)):
        if len(values) <= _NUM_BINS:
            bin_edges[feature] = np.pad(values, (0, _NUM_BINS - len(values)), "edge")
    bins = np.stack(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, samples.T)],
        axis=1,
    )
    flat_bins = bins + _NUM_BINS * np.arange(n_features)

    margins, trees = np.zeros(n_samples), []
    for _ in range(n_trees):
        probs = 0.5 + 0.5 * np.tanh(margins / 2)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.zeros(n_samples, np.int64)
        features = []
        thresholds = []
        for n_nodes in (2**level for level in range(depth)):
            hist_indices = (flat_bins + nodes[:, None] * n_features * _NUM_BINS).ravel()
            cum_residuals, cum_hessians = (
                np.bincount(
                    hist_indices,
                    np.repeat(weights, n_features),
                    n_nodes * n_features * _NUM_BINS,
                )
                .reshape(n_nodes, n_features, _NUM_BINS)
                .cumsum(axis=2)
                for weights in (residuals, hessians)
            )
            right_gain = (cum_residuals[..., -1:] - cum_residuals) ** 2 / (
                cum_hessians[..., -1:] - cum_hessians + _L2_PENALTY
            )
            feature, split_bin = np.divmod(
                (cum_residuals**2 / (cum_hessians + _L2_PENALTY) + right_gain)
                .reshape(n_nodes, -1)
                .argmax(1),
                _NUM_BINS,
            )
            nodes = 2 * nodes + (
                bins[np.arange(n_samples), feature[nodes]] > split_bin[nodes]
            )
            features.append(feature)
            thresholds.append(bin_edges[feature, split_bin])
        leaves = (
            learning_rate
            * np.bincount(nodes, residuals, 2**depth)
            / (np.bincount(nodes, hessians, 2**depth) + _L2_PENALTY)
        )
        margins += leaves[nodes]
        trees.append((np.concatenate(features), np.concatenate(thresholds), leaves))
    return BoostedTrees(*map(np.stack, zip(*trees)))
