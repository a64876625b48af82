"""Gradient-boosted trees for binary classification with logistic loss.

The trees are oblivious: all nodes at a level share the same split, so the split outcomes form the
bits of the leaf index and scoring takes only a few array operations per tree.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 32
_L2_REGULARIZATION = 2.0
_ROWS_PER_TREE = 4000


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of oblivious decision trees.

    ``features`` and ``thresholds`` define the splits, indexed by (tree, level). ``leaves`` holds
    the log-odds contributions, indexed by (tree, leaf).
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit the ensemble to ``inputs``, a matrix of shape (n_features, n_rows).

        Each tree's splits are chosen on rows sampled by residual magnitude. Its leaf values are
        then fitted on all rows.
        """
        bin_edges = np.quantile(
            inputs, np.arange(_BINS) / _BINS, axis=1, method="lower"
        ).T
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, inputs)], np.uint8
        )
        features, split_bins = np.zeros((2, n_trees, depth), np.int64)
        leaves = np.zeros((n_trees, 1 << depth))
        logits = np.zeros(len(labels))
        rng = np.random.default_rng(0)
        for tree in range(n_trees):
            probs = (1 + np.tanh(logits / 2)) / 2
            residuals, hessians = labels - probs, probs * (1 - probs)
            sample_probs = np.clip(
                np.abs(residuals) * _ROWS_PER_TREE / (np.abs(residuals).sum() + 1e-9),
                0.01,
                1,
            )
            sampled = np.flatnonzero(rng.random(len(labels)) < sample_probs)
            weighted = (
                residuals[sampled] / sample_probs[sampled],
                hessians[sampled] / sample_probs[sampled],
            )
            features[tree], split_bins[tree] = _find_best_splits(
                bins[:, sampled], *weighted, depth
            )
            leaf_indices = _get_leaf_indices(bins, features[tree], split_bins[tree])
            residual_sum, hessian_sum = (
                np.bincount(leaf_indices, stat, 1 << depth)
                for stat in (residuals, hessians)
            )
            leaves[tree] = (
                learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION)
            )
            logits += leaves[tree, leaf_indices]
        return cls(features, bin_edges[features, split_bins], leaves)

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each column of ``inputs``."""
        logits = np.zeros(inputs.shape[1])
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            logits += leaves[_get_leaf_indices(inputs, features, thresholds)]
        return logits


def _get_leaf_indices(
    inputs: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_indices = np.zeros(inputs.shape[1], np.int16)
    for feature, threshold in zip(features, thresholds):
        leaf_indices = 2 * leaf_indices + (inputs[feature] > threshold)
    return leaf_indices


def _find_best_splits(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[list[int], list[int]]:
    """Greedily choose the feature and split bin that most reduce the loss at each level."""
    n_features = len(bins)
    features = []
    split_bins = []
    offset_bins = bins + np.arange(n_features)[:, None] * (_BINS + 1)
    tiled_stats = [np.tile(stat, n_features) for stat in (residuals, hessians)]
    for level in range(depth):
        shape = (1 << level, n_features, _BINS + 1)
        leaf_indices = _get_leaf_indices(bins, features, split_bins).astype(np.int64)
        flat_indices = (offset_bins + leaf_indices * n_features * (_BINS + 1)).ravel()
        residual_sum, hessian_sum = (
            np.bincount(flat_indices, stat, np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for stat in tiled_stats
        )
        left_gain = residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)
        right_gain = (residual_sum[..., -1:] - residual_sum) ** 2 / (
            hessian_sum[..., -1:] - hessian_sum + _L2_REGULARIZATION
        )
        feature, split_bin = divmod(
            int((left_gain + right_gain).sum(axis=0)[:, :-1].argmax()), _BINS
        )
        features.append(feature)
        split_bins.append(split_bin)
    return features, split_bins
