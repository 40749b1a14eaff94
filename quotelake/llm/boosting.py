"""Gradient-boosted decision trees for two classes, small enough to broadcast."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES, DEPTH, BINS = 60, 4, 32
_SHRINK, _RIDGE = 0.2, 2.0


@dataclass
class BoostedTrees:
    """Complete trees in level order: row ``t`` holds tree ``t``'s splits
    (feature and threshold; larger values go right) and its leaves."""
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        score = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            at = np.zeros(len(rows), int)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (rows[every, features[at]] > thresholds[at])
            score += leaves[at - len(features)]
        return 1 / (1 + np.exp(-score))


def fit(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Each tree takes a Newton step on the logistic loss; splits are chosen
    from ``BINS`` quantiles of every feature."""
    count, width = rows.shape
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f], "left") for f in range(width)], axis=1)
    rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(rate / (1 - rate)))
    score, inner = np.full(count, start), 2 ** DEPTH - 1
    trees = []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        pull, weight = labels - chance, chance * (1 - chance)
        features, thresholds = np.zeros(inner, int), np.full(inner, np.inf)
        at = np.zeros(count, int)
        for level in range(DEPTH):
            first, nodes = 2 ** level - 1, 2 ** level
            cell = ((at - first)[:, None] * width + np.arange(width)) * BINS + binned
            pulls, weights = (np.bincount(cell.ravel(), np.repeat(v, width), nodes * width * BINS)
                              .reshape(nodes, width, BINS).cumsum(axis=2) for v in (pull, weight))
            total, mass = pulls[:, :1, -1:], weights[:, :1, -1:]
            gain = pulls ** 2 / (weights + _RIDGE) + (total - pulls) ** 2 / (mass - weights + _RIDGE)
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(axis=1)
            features[first:first + nodes] = best // (BINS - 1)
            thresholds[first:first + nodes] = edges[best % (BINS - 1), best // (BINS - 1)]
            at = 2 * at + 1 + (rows[np.arange(count), features[at]] > thresholds[at])
        leaf = at - inner
        leaves = _SHRINK * np.bincount(leaf, pull, inner + 1) / (np.bincount(leaf, weight, inner + 1) + _RIDGE)
        score += leaves[leaf]
        trees.append((features, thresholds, leaves))
    return BoostedTrees(*(np.array(part) for part in zip(*trees)), start)
