"""Histogram gradient-boosted trees for two classes, in numpy.

Trees are complete binary trees of one depth kept in flat arrays (node i has
children 2i+1 and 2i+2), so a batch of rows walks all trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """feature and threshold: (trees, inner nodes); value: (trees, leaves)."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def margin(self, rows: np.ndarray) -> np.ndarray:
        n_trees, n_inner = self.feature.shape
        if not n_trees:
            return np.full(len(rows), self.base)
        tree, row = np.arange(n_trees)[None, :], np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), n_trees), np.int64)
        while node[0, 0] < n_inner if len(rows) else False:
            right = rows[row, self.feature[tree, node]] > self.threshold[tree, node]
            node = 2 * node + 1 + right
        return self.base + self.value[tree, node - n_inner].sum(axis=1)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(rows), -500, 500)))


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 4,
    bins: int = 64,
    rate: float = 0.15,
    l2: float = 1.0,
    min_weight: float = 1.0,
) -> Trees:
    """Fit trees to 0/1 labels by second-order boosting on binned features.

    With no rows the model is even (probability 0.5); with one class only it
    is the smoothed share of that class."""
    n, n_features = rows.shape
    share = (labels.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    n_inner = 2**depth - 1
    feature = np.zeros((n_trees, n_inner), np.int64)
    threshold = np.full((n_trees, n_inner), np.inf)
    value = np.zeros((n_trees, n_inner + 1))
    if n == 0 or len(np.unique(labels)) < 2:
        return Trees(feature[:0], threshold[:0], value[:0], base)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T, strict=True)], axis=1)
    cells = binned + np.arange(n_features) * bins
    margin = np.full(n, base)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-margin))
        slope, weight = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (n_features * bins) + cells).ravel()
            size = width * n_features * bins
            total = [
                np.bincount(at, np.repeat(x, n_features), size).reshape(width, n_features, bins) for x in (slope, weight)
            ]
            left_g, left_h = (x.cumsum(axis=2) for x in total)
            all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
            right_g, right_h = all_g - left_g, all_h - left_h
            gain = left_g**2 / (left_h + l2) + right_g**2 / (right_h + l2) - all_g**2 / (all_h + l2)
            gain[(left_h < min_weight) | (right_h < min_weight)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            for k in range(width):
                f, b = divmod(int(best[k]), bins)
                if gain[k, f, b] > 1e-9:
                    feature[t, first + k], threshold[t, first + k] = f, cuts[f][b]
            right = rows[np.arange(n), feature[t, node]] > threshold[t, node]
            node = 2 * node + 1 + right
        leaf = node - n_inner
        g, h = np.bincount(leaf, slope, n_inner + 1), np.bincount(leaf, weight, n_inner + 1)
        value[t] = rate * g / (h + l2)
        margin += value[t][leaf]
    return Trees(feature, threshold, value, base)
