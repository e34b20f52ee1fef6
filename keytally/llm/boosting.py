"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row, in which node ``i`` has children ``2i+1`` and ``2i+2``.

    A sample goes right if its feature exceeds the threshold, which is infinite for unsplit nodes.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Each level is vectorized over samples and trees."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), dtype=np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[trees, node])
        return _sigmoid(self.bias + self.leaves[trees, node - n_internal].sum(axis=1))


@dataclass(frozen=True)
class GradientBooster:
    """Newton boosting with logistic loss, using quantile bin edges as split candidates."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 2.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Fit an ensemble to 0/1 labels. With no samples, the model always predicts 0.5."""
        n_trees = self.trees if len(samples) else 0
        n_internal = 2**self.depth - 1
        ensemble = TreeEnsemble(
            bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
            features=np.zeros((n_trees, n_internal), dtype=np.intp),
            thresholds=np.zeros((n_trees, n_internal)),
            leaves=np.zeros((n_trees, n_internal + 1)),
        )
        if not n_trees:
            return ensemble
        bin_edges = np.quantile(
            samples, np.arange(1, self.bins + 1) / self.bins, axis=0
        ).T
        bin_edges[:, -1] = np.inf
        binned = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)]
        )

        logits = np.full(len(samples), ensemble.bias)
        for tree in range(n_trees):
            predicted = _sigmoid(logits)
            residuals, hessians = labels - predicted, predicted * (1 - predicted)
            node = np.zeros(len(samples), dtype=np.intp)
            for n_nodes in (2**level for level in range(self.depth)):
                feature, split_bin = self._best_splits(
                    binned, node, n_nodes, residuals, hessians
                )
                ensemble.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
                ensemble.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                    feature, split_bin
                ]
                node = 2 * node + (
                    binned[np.arange(len(samples)), feature[node]] > split_bin[node]
                )
            residual_sum, hessian_sum = (
                np.bincount(node, x, n_internal + 1) for x in (residuals, hessians)
            )
            ensemble.leaves[tree] = (
                self.learning_rate * residual_sum / (hessian_sum + self.l2)
            )
            logits += ensemble.leaves[tree, node]
        return ensemble

    def _best_splits(
        self,
        binned: np.ndarray,
        node: np.ndarray,
        n_nodes: int,
        residuals: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the highest-gain split of each node in a level as (feature, last left bin)."""
        n_features = binned.shape[1]
        shape = (n_nodes, n_features, self.bins)
        flat_idx = (
            (node[:, None] * n_features + np.arange(n_features)) * self.bins + binned
        ).ravel()

        def compute_split_sums(values: np.ndarray) -> np.ndarray:
            histogram = np.bincount(
                flat_idx, np.repeat(values, n_features), np.prod(shape)
            )
            left = histogram.reshape(shape).cumsum(axis=2)
            return np.stack([left, left[:, :, -1:] - left])

        gains = (
            compute_split_sums(residuals) ** 2
            / (compute_split_sums(hessians) + self.l2)
        ).sum(axis=0)
        return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), self.bins)
