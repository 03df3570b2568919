"""Gradient-boosted trees and isotonic calibration, for a bounded sample of dense features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

_DEPTH = 3
_N_BINS = 32
_LEARNING_RATE = 0.2
_LEAF_PENALTY = 1.0
_MIN_GAIN = 1.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per row, with nodes in breadth-first order."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row of features."""
        trees = np.arange(len(self.features))
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(_DEPTH):
            values = np.take_along_axis(rows, self.features[trees, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[trees, node])
        return self.base + self.leaves[trees, node - self.features.shape[1]].sum(axis=1)

    @classmethod
    def average(cls, forests: Sequence[Self]) -> Self:
        """Combine forests into one that predicts their mean margin."""
        return cls(
            float(np.mean([forest.base for forest in forests])),
            np.concatenate([forest.features for forest in forests]),
            np.concatenate([forest.thresholds for forest in forests]),
            np.concatenate([forest.leaves for forest in forests]) / len(forests),
        )


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    monotone_mask: np.ndarray,
    n_trees: int,
) -> Forest:
    """Fit a forest by Newton boosting on the weighted logistic loss, with histogram-based splits.

    Features flagged in ``monotone_mask`` are split only where higher values favour label 1.
    """
    bin_edges = np.stack([_compute_bin_edges(column) for column in rows.T])
    bins = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
    )
    base_margin = float(
        np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5))
    )
    margins = np.full(len(rows), base_margin)
    row_indices = np.arange(len(rows))
    features, thresholds, leaves = [], [], []
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-margins))
        residual, hessian = weights * (labels - probs), weights * probs * (1 - probs)
        node = np.zeros(len(rows), np.int64)
        for level in range(_DEPTH):
            feature, split_bin = _find_best_splits(
                bins, node, 1 << level, residual, hessian, monotone_mask
            )
            features.append(feature)
            thresholds.append(bin_edges[feature, split_bin])
            node = 2 * node + (bins[feature[node], row_indices] > split_bin[node])
        residual_sum, hessian_sum = (
            np.bincount(node, values, 1 << _DEPTH) for values in (residual, hessian)
        )
        leaves.append(_LEARNING_RATE * residual_sum / (hessian_sum + _LEAF_PENALTY))
        margins += leaves[-1][node]
    tree_arrays = map(np.concatenate, (features, thresholds, leaves))
    return Forest(base_margin, *(array.reshape(n_trees, -1) for array in tree_arrays))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints between distinct values.

    The last edge is infinite, so splitting on it sends all rows left.
    """
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= _N_BINS:
        # Counts and densities are most informative near zero, so use finer bins there.
        positions = np.linspace(0, 1, _N_BINS - 1) ** 2 * (len(midpoints) - 1)
        midpoints = midpoints[np.unique(positions.astype(int))]
    return np.concatenate([midpoints, np.full(_N_BINS - len(midpoints), np.inf)])


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
    monotone_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histogram_indices = bins + node * _N_BINS

    def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
        sums = np.stack(
            [
                np.bincount(indices, values, n_nodes * _N_BINS)
                for indices in histogram_indices
            ]
        )
        return sums.reshape(len(bins), n_nodes, _N_BINS).swapaxes(0, 1).cumsum(axis=2)

    left_residual = build_cumulative_histogram(residual)
    left_hessian = build_cumulative_histogram(hessian)
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    left = left_residual / (left_hessian + _LEAF_PENALTY)
    right = right_residual / (right_hessian + _LEAF_PENALTY)
    score = left * left_residual + right * right_residual
    gain = np.where(monotone_mask[:, None] & (right < left), 0, score - score[..., -1:])
    gain[..., -1] = _MIN_GAIN
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), _N_BINS)


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing map from margin to weighted positive rate and return its knots.

    Uses the pool adjacent violators algorithm. Empty input maps every margin to 0.
    """
    unique_margins, group = np.unique(margins, return_inverse=True)
    sums = np.bincount(group, weights * labels), np.bincount(group, weights)
    pools: list[tuple[float, float, float, float]] = []
    for high, positives, weight in zip(unique_margins, *sums):
        low = high
        while pools and pools[-1][2] * weight >= positives * pools[-1][3]:
            low, _, prev_positives, prev_weight = pools.pop()
            positives, weight = positives + prev_positives, weight + prev_weight
        pools.append((low, high, positives, weight))
    knots = {
        bound: positives / weight
        for *bounds, positives, weight in pools
        for bound in bounds
    } or {0: 0}
    return np.array(list(knots), float), np.array(list(knots.values()), float)
