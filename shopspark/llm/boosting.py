"""Gradient-boosted trees for two classes in numpy: small, shippable to tasks, and the same on every run."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Complete trees of ``depth`` levels over binned features, fitted to the logistic loss with Newton steps."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, penalty: float = 1.0):
        self.trees, self.depth, self.rate, self.penalty = trees, depth, rate, penalty
        self.splits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.start = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None) -> BoostedTrees:
        weight = np.ones(len(y)) if weight is None else weight
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)], 1)
        share = np.clip((y * weight).sum() / weight.sum(), 0.01, 0.99)
        self.start = float(np.log(share / (1 - share)))
        score = np.full(len(y), self.start)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            slope, curve = (p - y) * weight, np.maximum(p * (1 - p), 1e-6) * weight
            node = np.zeros(len(y), np.int64)
            feature, bound = np.zeros(2**self.depth - 1, np.int64), np.full(2**self.depth - 1, np.inf)
            for level in range(self.depth):
                width, first = 2**level, 2**level - 1
                best = np.zeros(width)
                for f, cuts in enumerate(edges):
                    if not len(cuts):
                        continue
                    cell = node * BINS + binned[:, f]
                    g, h = (np.bincount(cell, v, width * BINS).reshape(width, BINS) for v in (slope, curve))
                    gl, hl = g.cumsum(1)[:, :-1], h.cumsum(1)[:, :-1]
                    gt, ht = g.sum(1, keepdims=True), h.sum(1, keepdims=True)
                    gain = (gl**2 / (hl + self.penalty) + (gt - gl)**2 / (ht - hl + self.penalty)
                            - gt**2 / (ht + self.penalty))[:, :len(cuts)]
                    at = gain.argmax(1)
                    better = gain[np.arange(width), at] > best + 1e-9
                    best[better] = gain[np.arange(width), at][better]
                    feature[first:first + width][better] = f
                    bound[first:first + width][better] = cuts[at[better]]
                node = node * 2 + (x[np.arange(len(x)), feature[first + node]] > bound[first + node])
            g, h = (np.bincount(node, v, 2**self.depth) for v in (slope, curve))
            leaf = -self.rate * g / (h + self.penalty)
            self.splits.append((feature, bound, leaf))
            score += leaf[node]
        return self

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        score, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, bound, leaf in self.splits:
            node = np.zeros(len(x), np.int64)
            for level in range(self.depth):
                at = 2**level - 1 + node
                node = node * 2 + (x[rows, feature[at]] > bound[at])
            score += leaf[node]
        return score
