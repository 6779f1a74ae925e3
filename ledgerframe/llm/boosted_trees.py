"""Histogram gradient-boosted trees for a yes-or-no label, flattened into arrays.

All trees are complete binary trees of one depth, so a node's children follow
from its number, and numpy moves all rows down a level at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """``feature`` and ``cut`` of each inner node by tree and node, ``leaf`` values by tree and leaf, and the score before any tree."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float

    @property
    def trained(self) -> bool:
        return len(self.leaf) > 0

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def no_trees() -> BoostedTrees:
    """A model without any training row: it gives every row a probability of one half."""
    return BoostedTrees(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), 0.0)


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 5.0) -> BoostedTrees:
    """Fit trees to labels ``y`` (0 or 1); features are cut at quantiles, and splits are chosen from histograms of these bins."""
    n, width = x.shape
    if not n:
        return BoostedTrees(np.zeros((0, 2**depth - 1), int), np.zeros((0, 2**depth - 1)), np.zeros((0, 2**depth)), 0.0)
    edges = np.quantile(x, np.arange(1, bins) / bins, axis=0).T
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)], 1)
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    score, inner = np.full(n, start), 2**depth - 1
    model = BoostedTrees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    offsets = np.arange(width) * bins
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (width * bins) + offsets + binned).ravel()
            sums = [np.bincount(cell, np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(2) for v in (gradient, weight)]
            (g, w), (all_g, all_w) = sums, (s[:, :, -1:] for s in sums)
            gain = g**2 / (w + ridge) + (all_g - g) ** 2 / (all_w - w + ridge) - all_g**2 / (all_w + ridge)
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(1)
            feature, at = np.divmod(best, bins - 1)
            model.feature[t, first : first + nodes] = feature
            model.cut[t, first : first + nodes] = edges[feature, at]
            own = node - first
            node = 2 * node + 1 + (x[np.arange(n), feature[own]] > edges[feature[own], at[own]])
        own = node - inner
        model.leaf[t] = rate * np.bincount(own, gradient, inner + 1) / (np.bincount(own, weight, inner + 1) + ridge)
        score += model.leaf[t][own]
    return model
