"""Small gradient-boosted trees for a yes-or-no question about rows of numbers."""

from __future__ import annotations

import numpy as np

DEPTH, ROUNDS, RATE, BINS = 3, 40, 0.3, 16


def fit_trees(features: np.ndarray, truth: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Trees of equal depth as (feature, limit) of their inner nodes and values of their leaves; `counts` says how often each row occurs."""
    limits = []
    for column in features.T:
        order = np.argsort(column)
        upto = np.cumsum(counts[order])
        limits.append(np.unique(column[order][np.searchsorted(upto, upto[-1] * np.linspace(0, 1, BINS + 1)[1:-1])]))
    bins = np.stack([np.searchsorted(x, column) for x, column in zip(limits, features.T, strict=True)], axis=1)
    margin, trees = np.zeros(len(truth)), []
    for _ in range(ROUNDS):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = counts * (truth - chance), counts * chance * (1 - chance)
        inner = 2**DEPTH - 1
        column, limit, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(truth), np.int64)
        for at in range(inner):
            own = node == at
            best = 1e-6
            total = slope[own].sum() ** 2 / (curve[own].sum() + 1)
            for i, cuts in enumerate(limits):
                low, weight = (np.cumsum(np.bincount(bins[own, i], x[own], BINS + 1))[: len(cuts)] for x in (slope, curve))
                gain = low**2 / (weight + 1) + (slope[own].sum() - low) ** 2 / (curve[own].sum() - weight + 1) - total
                if len(gain) and gain.max() > best:
                    best, column[at], limit[at] = gain.max(), i, cuts[gain.argmax()]
            node[own] = 2 * at + 1 + (features[own, column[at]] > limit[at])
        leaf = node - inner
        value = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        margin += value[leaf]
        trees.append((column, limit, value))
    return trees


def chances(trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]], features: np.ndarray) -> np.ndarray:
    """The chance of a yes for each row."""
    margin = np.zeros(len(features))
    for column, limit, value in trees:
        node = np.zeros(len(features), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (features[np.arange(len(features)), column[node]] > limit[node])
        margin += value[node - len(column)]
    return 1 / (1 + np.exp(-margin))
