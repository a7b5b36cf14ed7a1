"""Gradient-boosted trees for small labelled tables that fit in memory, scored as numpy arrays inside tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 64


class Trees(NamedTuple):
    """Complete binary trees: node ``k`` sends rows above ``cuts`` to ``2k + 2``, the others to ``2k + 1``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log odds of each row."""
        total = np.full(len(x), self.start)
        rows, inner = np.arange(len(x)), self.features.shape[1]
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            at = np.zeros(len(x), np.int64)
            while len(at) and at[0] < inner:
                at = 2 * at + 1 + (x[rows, features[at]] > cuts[at])
            total += leaves[at - inner]
        return total


def fit(x: np.ndarray, y: np.ndarray, trees: int = 50, depth: int = 4, rate: float = 0.3, smooth: float = 1.0) -> Trees:
    """Boost ``trees`` trees of ``depth`` on the logistic loss of labels 0 and 1."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[:-1], method="lower")) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)]).astype(np.int64)
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    total, inner = np.full(len(y), start), 2**depth - 1
    found = [np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))]
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        at = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-9)
            choice = np.zeros((width, 2), np.int64) - 1
            for f, b in enumerate(binned):
                if len(edges[f]) < 2:
                    continue
                key = (at - first) * (BINS + 1) + b
                g = np.bincount(key, slope, width * (BINS + 1)).reshape(width, -1).cumsum(1)
                h = np.bincount(key, bend, width * (BINS + 1)).reshape(width, -1).cumsum(1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + smooth) + (all_g - g)**2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
                cut = gain[:, :len(edges[f])].argmax(1)
                top = gain[np.arange(width), cut]
                better = top > best
                best[better], choice[better] = top[better], np.stack((np.full(width, f), cut), 1)[better]
            for k, (f, cut) in enumerate(choice):
                if f >= 0:
                    found[0][t, first + k], found[1][t, first + k] = f, edges[f][cut]
            at = 2 * at + 1 + (x[np.arange(len(y)), found[0][t, at]] > found[1][t, at])
        leaf = at - inner
        found[2][t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + smooth)
        total += found[2][t, leaf]
    return Trees(*found, start)
