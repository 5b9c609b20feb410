"""Gradient-boosted decision trees for binary classification, small enough to serialize in a task closure."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wayline.llm.learning import sigmoid

_N_BINS = 32
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees stored as arrays.

    Node `n` routes a sample to `2n + 2` if its feature exceeds the threshold in `cuts`, otherwise to `2n + 1`.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        n_trees, n_internal_nodes = self.features.shape
        tree_indices = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.cuts[tree_indices, nodes])
        return sigmoid(self.leaves[tree_indices, nodes - n_internal_nodes].sum(axis=1))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between the distinct values, or quantiles if there are too many, padded with infinity."""
    distinct = np.unique(values)
    if len(distinct) <= _N_BINS:
        edges = (distinct[1:] + distinct[:-1]) / 2
    else:
        edges = np.unique(np.quantile(values, np.arange(1, _N_BINS) / _N_BINS))
    return np.append(edges, np.full(_N_BINS - len(edges), np.inf))


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    *,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit each tree to the gradients and Hessians of the log loss, using level-wise histogram-based splits."""
    n_features = samples.shape[1]
    n_internal_nodes = 2**depth - 1
    edges = np.array([_bin_edges(values) for values in samples.T])
    bins = np.stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, samples.T)
        ],
        axis=1,
    )
    flat_bins = bins + _N_BINS * np.arange(n_features)
    splits_shape = (n_trees, n_internal_nodes)
    model = BoostedTrees(
        np.zeros(splits_shape, np.int64),
        np.zeros(splits_shape),
        np.zeros((n_trees, 2**depth)),
    )

    logits = np.zeros(len(samples))
    for tree in range(n_trees):
        probabilities = sigmoid(logits)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(samples), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            histogram_indices = (
                flat_bins + nodes[:, None] * n_features * _N_BINS
            ).ravel()
            g, h = (
                np.bincount(
                    histogram_indices,
                    np.repeat(values, n_features),
                    n_nodes * n_features * _N_BINS,
                )
                .reshape(n_nodes, n_features, _N_BINS)
                .cumsum(axis=2)
                for values in (gradients, hessians)
            )
            gains = g**2 / (h + _L2_REGULARIZATION) + (g[..., -1:] - g) ** 2 / (
                h[..., -1:] - h + _L2_REGULARIZATION
            )
            split_features, split_bins = np.divmod(
                gains.reshape(n_nodes, -1).argmax(axis=1), _N_BINS
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            model.features[tree, level], model.cuts[tree, level] = (
                split_features,
                edges[split_features, split_bins],
            )
            nodes = 2 * nodes + (
                bins[np.arange(len(samples)), split_features[nodes]] > split_bins[nodes]
            )
        g, h = (
            np.bincount(nodes, values, 2**depth) for values in (gradients, hessians)
        )
        model.leaves[tree] = -learning_rate * g / (h + _L2_REGULARIZATION)
        logits += model.leaves[tree, nodes]
    return model
