"""Gradient-boosted trees and isotonic calibration for a bounded-size matrix of dense features.

Both models are stored as a few small arrays, so inference can run in the same task that computes
the features.
"""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, stored one per array row. Node `n` has children 2n and 2n + 1."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 3,
        learning_rate: float = 0.2,
        l2_penalty: float = 1.0,
    ) -> "BoostedTrees":
        """Minimize logistic loss with Newton steps and histogram-based split finding.

        Each tree uses a random half of the features so that no single feature dominates.
        """
        bin_edges = np.array([_bin_edges(column) for column in samples.T])
        binned = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        shape = (num_trees, 1 << depth)
        model = cls(
            bias, np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape)
        )
        margins = np.full(len(labels), bias)
        rng = np.random.default_rng(0)
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            feature_subset = rng.permutation(len(bin_edges))[: -(-len(bin_edges) // 2)]
            probabilities = 1 / (1 + np.exp(-margins))
            grad_hess = np.stack(
                [labels - probabilities, probabilities * (1 - probabilities)]
            )
            nodes = np.ones(len(labels), np.int64)
            for num_nodes in 1 << np.arange(depth):
                gains = [
                    _compute_split_gains(
                        binned[f], nodes - num_nodes, num_nodes, grad_hess, l2_penalty
                    )
                    for f in feature_subset
                ]
                gains = np.concatenate(gains, axis=1)
                best_features, best_bins = np.divmod(gains.argmax(axis=1), NUM_BINS - 1)
                level = slice(num_nodes, 2 * num_nodes)
                features[level] = feature_subset[best_features]
                has_gain = gains.max(axis=1) > 1e-9
                thresholds[level] = np.where(
                    has_gain, bin_edges[features[level], best_bins], np.inf
                )
                nodes = _route_to_children(samples, nodes, features, thresholds)
            nodes -= len(leaves)
            residual_sums, hessian_sums = (
                np.bincount(nodes, weights, len(leaves)) for weights in grad_hess
            )
            leaves[:] = learning_rate * residual_sums / (hessian_sums + l2_penalty)
            margins += leaves[nodes]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds for each sample."""
        margins = np.full(len(samples), self.bias)
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(samples), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = _route_to_children(samples, nodes, features, thresholds)
            margins += leaves[nodes - len(leaves)]
        return margins


@dataclass(frozen=True)
class Isotonic:
    """Non-decreasing, piecewise-linear map from margins to probabilities, clamped at both ends."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit with the pool adjacent violators algorithm. Empty input maps every margin to 0."""
        unique_margins, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools = []
        for high, total, count in zip(
            unique_margins, np.bincount(inverse, labels), counts
        ):
            low = high
            while pools and pools[-1][2] * count >= total * pools[-1][3]:
                low, _, pooled_total, pooled_count = pools.pop()
                total = total + pooled_total
                count = count + pooled_count
            pools.append((low, high, total, count))
        pools = np.array(pools or [(0, 0, 0, 1)], float)
        return cls(pools[:, :2].ravel(), np.repeat(pools[:, 2] / pools[:, 3], 2))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return bin edges at midpoints between distinct values, evenly spaced by rank."""
    values = np.unique(column)
    if len(values) < 2:
        return np.full(NUM_BINS - 1, np.inf)
    lower_indices = np.linspace(0, len(values) - 2, NUM_BINS - 1).astype(int)
    return (values[lower_indices] + values[lower_indices + 1]) / 2


def _compute_split_gains(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    grad_hess: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Return the loss reduction for each node and candidate split of one feature."""
    histogram_indices = nodes * NUM_BINS + bins
    sums = np.array(
        [
            np.bincount(histogram_indices, weights, num_nodes * NUM_BINS)
            for weights in grad_hess
        ]
    )
    sums = sums.reshape(2, num_nodes, NUM_BINS).cumsum(axis=2)
    left, parent = sums[..., :-1], sums[..., -1:]

    def leaf_score(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + l2_penalty)

    return leaf_score(left) + leaf_score(parent - left) - leaf_score(parent)


def _route_to_children(
    samples: np.ndarray, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return 2 * nodes + (
        samples[np.arange(len(samples)), features[nodes]] > thresholds[nodes]
    )
