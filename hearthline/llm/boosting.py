"""Gradient-boosted trees with isotonic calibration, for bounded datasets with a few dense features.

The fitted model is just a few arrays, so a task can compute features and score rows in the same step.
"""

from typing import NamedTuple

import numpy as np

NUM_BINS = 32
L2_PENALTY = 1.0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


class Tree(NamedTuple):
    """A complete binary tree, stored as split features and thresholds per level, plus leaf values."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def values(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row. Rows above a split threshold go to the right child."""
        rows = np.arange(len(features))
        nodes = np.zeros(len(features), int)
        for split_features, thresholds in self.levels:
            nodes = 2 * nodes + (
                features[rows, split_features[nodes]] > thresholds[nodes]
            )
        return self.leaves[nodes]


def _bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return NUM_BINS ascending thresholds between a feature's distinct values. The last is infinite and never splits."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, NUM_BINS - 1).round().astype(int)
        ]
    return np.concatenate([midpoints, np.full(NUM_BINS - len(midpoints), np.inf)])


def _grow_tree(
    binned: np.ndarray,
    thresholds: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    """Grow a tree level by level from histograms, choosing the splits that give the best Newton step on the loss."""
    n_rows, n_features = binned.shape
    rows = np.arange(n_rows)
    nodes = np.zeros(n_rows, int)
    levels = []
    feature_bins = binned + np.arange(n_features) * NUM_BINS
    weights = [np.repeat(stat, n_features) for stat in (gradients, hessians)]
    for level in range(depth):
        hist_indices = (feature_bins + nodes[:, None] * n_features * NUM_BINS).ravel()
        grad_left, hess_left = (
            np.bincount(hist_indices, stat, 2**level * n_features * NUM_BINS)
            .reshape(-1, n_features, NUM_BINS)
            .cumsum(axis=2)
            for stat in weights
        )
        gains = grad_left**2 / (hess_left + L2_PENALTY)
        gains += (grad_left[..., -1:] - grad_left) ** 2 / (
            hess_left[..., -1:] - hess_left + L2_PENALTY
        )
        split_features, split_bins = np.divmod(
            gains.reshape(2**level, -1).argmax(axis=1), NUM_BINS
        )
        levels.append((split_features, thresholds[split_features, split_bins]))
        nodes = 2 * nodes + (binned[rows, split_features[nodes]] > split_bins[nodes])
    return Tree(
        levels,
        -np.bincount(nodes, gradients, 2**depth)
        / (np.bincount(nodes, hessians, 2**depth) + L2_PENALTY),
    )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    rounds: int,
    depth: int,
    learning_rate: float = 0.2,
) -> list[Tree]:
    """Fit trees whose outputs sum to the log-odds of label 1. The first is a single leaf with the prior log-odds."""
    thresholds = np.array([_bin_thresholds(column) for column in features.T])
    binned = np.column_stack(
        [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(thresholds, features.T)
        ]
    )
    trees = [Tree([], np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]))]
    margins = trees[0].values(features)
    for _ in range(rounds):
        probabilities = _sigmoid(margins)
        tree = _grow_tree(
            binned,
            thresholds,
            probabilities - labels,
            probabilities * (1 - probabilities),
            depth,
        )
        trees.append(tree._replace(leaves=tree.leaves * learning_rate))
        margins += trees[-1].values(features)
    return trees


def _predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    return sum(tree.values(features) for tree in trees)


def fit_isotonic_curve(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing least-squares curve and return the mean score and positive rate of each pooled block."""
    distinct_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    blocks = []
    for block in np.column_stack(
        [counts, np.bincount(inverse, labels), distinct_scores * counts]
    ):
        while blocks and blocks[-1][1] * block[0] >= block[1] * blocks[-1][0]:
            block = block + blocks.pop()
        blocks.append(block)
    sizes, positives, score_sums = np.transpose(blocks)
    return score_sums / sizes, positives / sizes


class CalibratedTrees(NamedTuple):
    """Boosted trees with a calibration curve that maps their margins to probabilities."""

    trees: list[Tree]
    curve: tuple[np.ndarray, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return np.interp(_predict_margins(self.trees, features), *self.curve)


def fit_calibrated(
    features: np.ndarray, labels: np.ndarray, folds: np.ndarray, rounds: int, depth: int
) -> tuple[CalibratedTrees, np.ndarray]:
    """Return a calibrated model fitted on all rows, and each row's out-of-fold probability.

    The calibration curve is fitted on the out-of-fold margins. With no training rows, the model always predicts 0.
    """
    oof_margins = np.zeros(len(labels))
    for fold in np.unique(folds):
        in_fold = folds == fold
        oof_margins[in_fold] = _predict_margins(
            fit_boosted_trees(features[~in_fold], labels[~in_fold], rounds, depth),
            features[in_fold],
        )
    curve = (
        fit_isotonic_curve(oof_margins, labels)
        if len(labels)
        else (np.zeros(1), np.zeros(1))
    )
    return CalibratedTrees(
        fit_boosted_trees(features, labels, rounds, depth), curve
    ), np.interp(oof_margins, *curve)
