"""Gradient-boosted trees and isotonic calibration for a bounded sample of dense features."""

from dataclasses import dataclass

import numpy as np

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one tree per array row in heap order.

    A sample goes to the right child when its feature value exceeds the node's threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds of each sample."""
        tree_idx = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_idx)), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_idx, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_idx, nodes])
        return self.base + self.leaves[tree_idx, nodes - n_internal].sum(axis=1)


def _split_points(values: np.ndarray) -> np.ndarray:
    """Return candidate thresholds: ascending midpoints between distinct values, padded with infinity (no split)."""
    distinct = np.unique(values)
    gaps = np.unique(
        np.linspace(0, len(distinct) - 2, min(_BINS, len(distinct)) - 1)
        .round()
        .astype(int)
    )
    return np.pad(
        (distinct[gaps] + distinct[gaps + 1]) / 2,
        (0, _BINS - len(gaps)),
        constant_values=np.inf,
    )


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 3,
    learning_rate: float = 0.3,
    l2_penalty: float = 1.0,
    min_gain: float = 4.0,
) -> BoostedTrees:
    """Fit trees by histogram-based Newton boosting of the logistic loss. See Chen and Guestrin, "XGBoost" (2016)."""
    n_internal = 2**depth - 1
    base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = BoostedTrees(
        base,
        np.zeros((n_trees, n_internal), np.intp),
        np.full((n_trees, n_internal), np.inf),
        np.zeros((n_trees, n_internal + 1)),
    )
    if not len(samples):
        return model
    split_points = np.array([_split_points(column) for column in samples.T])
    bins = np.array(
        [edges.searchsorted(column) for edges, column in zip(split_points, samples.T)]
    )
    margins = np.full(len(samples), base)
    for tree in range(n_trees):
        probabilities = 1 / (1 + np.exp(-margins))
        grad_hess = labels - probabilities, probabilities * (1 - probabilities)
        nodes = np.zeros(len(samples), np.intp)
        for width in 2 ** np.arange(depth):
            node_bins = nodes * _BINS + bins
            histograms = [
                [np.bincount(column, stat, width * _BINS) for column in node_bins]
                for stat in grad_hess
            ]
            left_sums = (
                np.reshape(histograms, (2, len(bins), width, _BINS))
                .swapaxes(1, 2)
                .cumsum(axis=3)
            )
            parent_sums = left_sums[..., -1:]
            sums = (left_sums, parent_sums - left_sums, parent_sums)
            left_score, right_score, parent_score = (
                gradient**2 / (hessian + l2_penalty) for gradient, hessian in sums
            )
            gains = (left_score + right_score - parent_score).reshape(width, -1)
            feature, split = np.divmod(
                np.where(gains.max(axis=1) > min_gain, gains.argmax(axis=1), _BINS - 1),
                _BINS,
            )
            level = slice(width - 1, 2 * width - 1)
            model.features[tree, level], model.thresholds[tree, level] = (
                feature,
                split_points[feature, split],
            )
            nodes = 2 * nodes + (
                bins[feature[nodes], np.arange(len(samples))] > split[nodes]
            )
        gradient, hessian = (
            np.bincount(nodes, stat, n_internal + 1) for stat in grad_hess
        )
        model.leaves[tree] = learning_rate * gradient / (hessian + l2_penalty)
        margins += model.leaves[tree, nodes]
    return model


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool-adjacent-violators algorithm and return its knots for `np.interp`."""
    if not len(margins):
        return np.zeros(1), np.zeros(1)
    values, groups = np.unique(margins, return_inverse=True)
    pools: list[tuple[float, float, float, int]] = []
    for high, positives, count in zip(
        values, np.bincount(groups, labels), np.bincount(groups)
    ):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((low, high, positives, count))
    knots = {
        edge: positives / count
        for low, high, positives, count in pools
        for edge in (low, high)
    }
    return np.array(list(knots)), np.array(list(knots.values()))
