"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete and stored in heap order: the children of node i are 2i + 1 and 2i + 2. A batch of rows can
therefore traverse all trees at once, with one array lookup per level.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 100
    depth: int = 4
    learning_rate: float = 0.12
    bins: int = 128
    l2: float = 1.0
    min_leaf_rows: int = 3
    feature_share: float = 0.4
    seed: int = 42


@dataclass(frozen=True)
class Forest:
    """Per-tree arrays of split features, thresholds and leaf values. Values above a threshold go to the right child."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.feature))
        num_internal_nodes = self.feature.shape[1]
        node = np.zeros((len(features), len(trees)), np.int32)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(features, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[trees, node])
        return _sigmoid(
            self.base + self.leaf[trees, node - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit boosted trees with logistic loss and per-tree feature subsampling. With no rows, the model predicts 0.5."""
    num_leaves = 1 << settings.depth
    num_features = features.shape[1]
    forest = Forest(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        feature=np.zeros((settings.trees, num_leaves - 1), np.int32),
        threshold=np.full((settings.trees, num_leaves - 1), np.inf),
        leaf=np.zeros((settings.trees, num_leaves)),
    )
    if not len(features):
        return forest
    edges = np.array([_bin_edges(column, settings.bins) for column in features.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, features.T)
        ]
    )
    rng = np.random.default_rng(settings.seed)
    logits = np.full(len(features), forest.base)
    row_indices = np.arange(len(features))
    for tree in range(settings.trees):
        probabilities = _sigmoid(logits)
        gradient = probabilities - labels
        hessian = probabilities * (1 - probabilities)
        sampled_features = rng.permutation(num_features)[
            : max(1, round(settings.feature_share * num_features))
        ]
        node = np.zeros(len(features), np.intp)
        for num_nodes in (1 << level for level in range(settings.depth)):
            best_feature, split_bin = _find_best_splits(
                binned[sampled_features], node, num_nodes, gradient, hessian, settings
            )
            forest.feature[tree, num_nodes - 1 : 2 * num_nodes - 1] = sampled_features[
                best_feature
            ]
            forest.threshold[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                sampled_features[best_feature], split_bin
            ]
            node = 2 * node + (
                binned[sampled_features[best_feature][node], row_indices]
                > split_bin[node]
            )
        step = np.bincount(node, gradient, num_leaves) / (
            np.bincount(node, hessian, num_leaves) + settings.l2
        )
        forest.leaf[tree] = -settings.learning_rate * step
        logits += forest.leaf[tree, node]
    return forest


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges, ending in infinity. Half are quantiles; half are uniform, to cover gaps in the data."""
    quantile_edges = np.quantile(values, np.linspace(0, 1, num_bins // 2 + 2)[1:-1])
    uniform_edges = np.linspace(
        values.min(), values.max(), num_bins - len(quantile_edges) + 1
    )[1:-1]
    return np.append(np.sort(np.concatenate([quantile_edges, uniform_edges])), np.inf)


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left-child bin for each node in a level. The final bin means no split."""
    histogram_indices = binned + node * settings.bins

    def build_cumulative_histograms(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, num_nodes * settings.bins).reshape(
                num_nodes, -1
            )
            for indices in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score_leaf(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        return gradients**2 / (hessians + settings.l2)

    g = build_cumulative_histograms(gradient)
    h = build_cumulative_histograms(hessian)
    counts = build_cumulative_histograms(None)
    gain = (
        score_leaf(g, h)
        + score_leaf(g[..., -1:] - g, h[..., -1:] - h)
        - score_leaf(g[..., -1:], h[..., -1:])
    )
    gain[np.minimum(counts, counts[..., -1:] - counts) < settings.min_leaf_rows] = 0
    best_feature = gain.max(axis=2).argmax(axis=1)
    bin_gains = gain[np.arange(num_nodes), best_feature]
    # Empty bins have equal gain. Break ties with the middle bin, which leaves the widest margin on both sides.
    cumulative_ties = (bin_gains == bin_gains.max(axis=1, keepdims=True)).cumsum(axis=1)
    middle_bin = (2 * cumulative_ties >= cumulative_ties[:, -1:]).argmax(axis=1)
    return best_feature, np.where(
        bin_gains.max(axis=1) > 0, middle_bin, settings.bins - 1
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
