"""Gradient-boosted trees for small bounded training sets, kept as plain arrays that score inside tasks."""

from __future__ import annotations

import numpy as np


def boost(x: np.ndarray, y: np.ndarray, trees: int = 24, depth: int = 3, rate: float = 0.3, bins: int = 24) -> dict:
    """Fit logistic loss on features ``x`` and labels ``y`` (0 or 1). Every tree is complete, in heap order."""
    prior = np.clip(y.mean() if len(y) else 0.0, 1e-4, 1 - 1e-4)
    model = {"base": float(np.log(prior / (1 - prior))), "depth": depth, "feature": [], "cut": [], "leaf": []}
    if not len(y) or y.min() == y.max():
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)], axis=1)
    raw = np.full(len(y), model["base"])
    for _ in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), int)
        feature, cut = np.zeros(2**depth - 1, int), np.full(2**depth - 1, np.inf)
        for at in range(2**depth - 1):
            rows = np.flatnonzero(node == at)
            feature[at], cut[at] = _best_split(binned[rows], slope[rows], weight[rows], cuts)
            node[rows] = 2 * at + 1 + (x[rows, feature[at]] > cut[at])
        at = node - (2**depth - 1)
        leaf = rate * np.bincount(at, slope, 2**depth) / (np.bincount(at, weight, 2**depth) + 1.0)
        raw += leaf[at]
        for name, value in (("feature", feature), ("cut", cut), ("leaf", leaf)):
            model[name].append(value)
    return model


def _best_split(binned: np.ndarray, slope: np.ndarray, weight: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, float]:
    best = (1e-6, 0, np.inf)
    for f, edges in enumerate(cuts):
        if len(slope) < 4 or not len(edges):
            continue
        g = np.cumsum(np.bincount(binned[:, f], slope, len(edges) + 1))
        h = np.cumsum(np.bincount(binned[:, f], weight, len(edges) + 1))
        gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
        k = int(gain.argmax())
        best = max(best, (float(gain[k]), f, float(edges[k])))
    return best[1], best[2]


def probability(model: dict, x: np.ndarray) -> np.ndarray:
    raw = np.full(len(x), model["base"])
    for feature, cut, leaf in zip(model["feature"], model["cut"], model["leaf"], strict=True):
        at = np.zeros(len(x), int)
        for _ in range(model["depth"]):
            at = 2 * at + 1 + (x[np.arange(len(x)), feature[at]] > cut[at])
        raw += leaf[at - len(feature)]
    return 1 / (1 + np.exp(-raw))
