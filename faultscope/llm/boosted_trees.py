"""Gradient-boosted trees for binary classification, small enough to serialize with every task.

The trees are oblivious: all nodes at a level share the same split. Scoring a batch takes only a few
array comparisons inside the task that found the candidates, which avoids exploding spans into
rows and shuffling to join them back to their documents.
"""

from dataclasses import dataclass, replace

import numpy as np

_NUM_BINS = 24
_LEAF_PENALTY = 1.0
_NEWTON_STEPS = 25


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """``columns`` and ``cuts`` are indexed by (tree, level), and ``leaves`` by (tree, leaf)."""

    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 50,
        depth: int = 6,
        learning_rate: float = 0.5,
    ) -> "BoostedTrees":
        """Fit the ensemble by minimizing logistic loss, with one Newton step per tree."""
        bin_edges = np.quantile(
            features, np.linspace(0, 1, _NUM_BINS), axis=0, method="lower"
        ).T
        bins = np.stack(
            [edges.searchsorted(values) for edges, values in zip(bin_edges, features.T)]
        )
        shape = (trees, depth)
        model = cls(np.zeros(shape, int), np.zeros(shape), np.zeros((trees, 2**depth)))
        margins = np.zeros(len(features))
        for tree in range(trees):
            predicted = _sigmoid(margins)
            grad_stats = (labels - predicted, predicted * (1 - predicted))
            node_ids = np.zeros(len(features), int)
            for level in range(depth):
                column, split_bin = _find_best_split(
                    bins, node_ids, 2**level, grad_stats
                )
                model.columns[tree, level], model.cuts[tree, level] = (
                    column,
                    bin_edges[column, split_bin],
                )
                node_ids += (bins[column] > split_bin) * 2**level
            gradient, hessian = (
                np.bincount(node_ids, stat, 2**depth) for stat in grad_stats
            )
            model.leaves[tree] = learning_rate * gradient / (hessian + _LEAF_PENALTY)
            margins += model.leaves[tree, node_ids]
        return model

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated on held-out data with Platt scaling (Platt, 1999)."""
        design = np.column_stack((self._margins(features), np.ones(len(features))))
        coefs = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            predicted = _sigmoid(design @ coefs)
            hessian = (design.T * predicted * (1 - predicted)) @ design + np.eye(2)
            coefs += np.linalg.solve(hessian, design.T @ (labels - predicted) - coefs)
        return replace(self, slope=coefs[0], intercept=coefs[1])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return _sigmoid(self.slope * self._margins(features) + self.intercept)

    def _margins(self, features: np.ndarray) -> np.ndarray:
        leaf_ids = (features[:, self.columns] > self.cuts) @ 2 ** np.arange(
            self.columns.shape[1]
        )
        return self.leaves[np.arange(len(self.leaves)), leaf_ids].sum(axis=1)


def _find_best_split(
    bins: np.ndarray, node_ids: np.ndarray, num_nodes: int, grad_stats: tuple
) -> tuple[int, int]:
    """Return the column and bin with the highest total split gain across a level's nodes."""
    histogram_idx = node_ids * _NUM_BINS + bins
    histograms = [
        [np.bincount(column, stat, num_nodes * _NUM_BINS) for column in histogram_idx]
        for stat in grad_stats
    ]
    left_sums = np.reshape(histograms, (2, len(bins), num_nodes, _NUM_BINS)).cumsum(
        axis=3
    )
    child_sums = (left_sums, left_sums[..., -1:] - left_sums)
    gains = sum(
        gradient**2 / (hessian + _LEAF_PENALTY) for gradient, hessian in child_sums
    )
    return divmod(int(gains.sum(axis=1).argmax()), _NUM_BINS)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
