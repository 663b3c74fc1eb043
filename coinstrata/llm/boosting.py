"""Histogram-based gradient boosting for binary classification, with trees stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from coinstrata.llm.recurrent import sigmoid


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row. The children of node ``n`` are ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature exceeds the threshold, which is infinite for unsplit nodes.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return class 1 probabilities. Each level is vectorised over all samples and trees."""
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return sigmoid(self.base + self.leaves[tree, node - n_internal].sum(axis=1))


@dataclass(frozen=True)
class Booster:
    """Gradient boosting trainer and its hyperparameters."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    ridge: float = 1.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Minimise the logistic loss with Newton steps. With no samples, the model predicts 0.5."""
        edges = np.array([self._bin_edges(column) for column in samples.T])
        binned = np.stack(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T)], axis=1
        )
        base_margin = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        margins = np.full(len(labels), base_margin)
        fitted_trees = []
        for _ in range(self.trees):
            probs = sigmoid(margins)
            grads, hessians = probs - labels, probs * (1 - probs)
            features, bins, leaf = self._grow(binned, grads, hessians)
            grad_sum, hess_sum = (
                np.bincount(leaf, v, 2**self.depth) for v in (grads, hessians)
            )
            leaf_values = -self.learning_rate * grad_sum / (hess_sum + self.ridge)
            margins += leaf_values[leaf]
            fitted_trees.append((features, edges[features, bins], leaf_values))
        return Forest(base_margin, *map(np.array, zip(*fitted_trees)))

    def _bin_edges(self, column: np.ndarray) -> np.ndarray:
        """Return upper edges midway from each quantile to the next value; the last is infinite."""
        edges = np.full(self.bins, np.inf)
        values = np.unique(column)
        if len(values) > 1:
            quantiles = np.quantile(
                column, np.arange(1, self.bins) / self.bins, method="lower"
            )
            lower_idx = np.unique(
                np.minimum(np.searchsorted(values, quantiles), len(values) - 2)
            )
            edges[: len(lower_idx)] = (values[lower_idx] + values[lower_idx + 1]) / 2
        return edges

    def _grow(
        self, binned: np.ndarray, grads: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Grow one tree level by level.

        Returns each node's split feature and highest left-side bin, and each sample's leaf index.
        """
        n_samples, n_features = binned.shape
        flat_bins = binned + self.bins * np.arange(n_features)
        node = np.zeros(n_samples, np.intp)
        features = []
        bins = []
        for level in range(self.depth):
            shape = (2**level, n_features, self.bins)
            idx = (flat_bins + (node * n_features * self.bins)[:, None]).ravel()
            cum_grad, cum_hess = (
                np.bincount(idx, values.repeat(n_features), np.prod(shape))
                .reshape(shape)
                .cumsum(2)
                for values in (grads, hessians)
            )
            left = cum_grad**2 / (cum_hess + self.ridge)
            right = (cum_grad[..., -1:] - cum_grad) ** 2 / (
                cum_hess[..., -1:] - cum_hess + self.ridge
            )
            gains = (left + right - left[..., -1:]).reshape(2**level, -1)
            feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
            split_bin[gains.max(axis=1) < 1e-9] = self.bins - 1
            node = 2 * node + (
                binned[np.arange(n_samples), feature[node]] > split_bin[node]
            )
            features.append(feature)
            bins.append(split_bin)
        return np.concatenate(features), np.concatenate(bins), node
