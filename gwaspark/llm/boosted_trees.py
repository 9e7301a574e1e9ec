"""Gradient-boosted regression trees for log odds, on features cut into a few bins."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Complete binary trees of one depth; each inner node asks whether a feature exceeds a value."""

    def __init__(self, depth: int = 4, trees: int = 40, rate: float = 0.3) -> None:
        self.depth, self.trees, self.rate = depth, trees, rate
        self.feature: list[np.ndarray] = []
        self.value: list[np.ndarray] = []
        self.leaf: list[np.ndarray] = []

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in rows.T]
        binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, rows.T, strict=True)], axis=1)
        odds = np.zeros(len(rows))
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-odds))
            slope, curve = labels - chance, chance * (1 - chance)
            place = np.zeros(len(rows), np.int64)
            feature, value = np.zeros(2**self.depth - 1, np.int64), np.full(2**self.depth - 1, np.inf)
            for level in range(self.depth):
                width = 2**level
                best = np.zeros(width)
                for f, cuts in enumerate(edges):
                    cell = (place - width + 1) * BINS + binned[:, f]
                    g, h = (np.bincount(cell, w, width * BINS).reshape(width, BINS).cumsum(axis=1) for w in (slope, curve))
                    score = lambda a, b: a**2 / (b + 1)
                    gain = score(g, h) + score(g[:, -1:] - g, h[:, -1:] - h) - score(g[:, -1:], h[:, -1:])
                    gain = gain[:, : len(cuts)]
                    if gain.shape[1]:
                        at = gain.argmax(axis=1)
                        better = gain[np.arange(width), at] > best + 1e-9
                        best = np.where(better, gain[np.arange(width), at], best)
                        nodes = width - 1 + np.flatnonzero(better)
                        feature[nodes], value[nodes] = f, cuts[at[better]]
                place = 2 * place + 1 + (rows[np.arange(len(rows)), feature[place]] > value[place])
            place -= 2**self.depth - 1
            leaf = self.rate * np.bincount(place, slope, 2**self.depth) / (np.bincount(place, curve, 2**self.depth) + 1)
            odds += leaf[place]
            for kept, new in ((self.feature, feature), (self.value, value), (self.leaf, leaf)):
                kept.append(new)
        return self

    def odds(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of label 1."""
        out, at = np.zeros(len(rows)), np.arange(len(rows))
        for feature, value, leaf in zip(self.feature, self.value, self.leaf, strict=True):
            place = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                place = 2 * place + 1 + (rows[at, feature[place]] > value[place])
            out += leaf[place - 2**self.depth + 1]
        return out
