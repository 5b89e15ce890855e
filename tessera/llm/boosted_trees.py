"""Gradient-boosted trees with monotonic constraints, held as flat numpy node arrays.

Training runs on a bounded table of examples.  Scoring moves all rows down all levels of a tree at
once with array indexing, so it is cheap inside Arrow tasks, and a model is a few small arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``feature < 0`` marks a leaf; ``left`` and ``right`` are node positions, ``roots`` start trees."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    base: float
    depth: int

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` is (examples, features); a value at or below the threshold goes left."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(self.depth):
                f = self.feature[at]
                small = rows[every, np.maximum(f, 0)] <= self.threshold[at]
                at = np.where(f < 0, at, np.where(small, self.left[at], self.right[at]))
            total += self.value[at]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(rows), -40, 40)))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 4,
    rate: float = 0.2, bins: int = 64, least: int = 10, ridge: float = 1.0,
) -> Trees:
    """Fit the log-odds of label 1 by Newton steps on binned features.

    ``monotone`` has -1, 0 or 1 per feature: with 1 the score never falls as the feature grows,
    with -1 it never rises.  A split must keep its sides in that order, and each side's subtree is
    bounded by the middle of the two, so the order also holds across deeper splits.  With one class
    only, or no rows, the model is a constant.
    """
    n, width = rows.shape
    share = (labels.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    if n and 0 < labels.sum() < n:
        edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
        binned = np.stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)], axis=1)
        score = np.full(n, base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            grad, hess = labels - p, p * (1 - p)
            roots.append(len(nodes))
            nodes.append([-1, 0, 0, 0, 0])
            todo = [(roots[-1], np.arange(n), 0, -np.inf, np.inf)]
            while todo:
                node, members, level, low, high = todo.pop()
                g, h = grad[members].sum(), hess[members].sum()
                value = float(np.clip(g / (h + ridge), low, high))
                best = (1e-6, -1, 0, 0.0)
                if level < depth and len(members) >= 2 * least:
                    for f in range(width):
                        b, size = binned[members, f], len(edges[f]) + 1
                        if size == 1:
                            continue
                        gl = np.cumsum(np.bincount(b, grad[members], size))[:-1]
                        hl = np.cumsum(np.bincount(b, hess[members], size))[:-1]
                        nl = np.cumsum(np.bincount(b, minlength=size))[:-1]
                        vl, vr = gl / (hl + ridge), (g - gl) / (h - hl + ridge)
                        gain = gl * vl + (g - gl) * vr - g * g / (h + ridge)
                        bad = (nl < least) | (len(members) - nl < least) | (monotone[f] * (vr - vl) < 0)
                        gain[bad] = 0
                        if (k := int(np.argmax(gain))) >= 0 and gain[k] > best[0]:
                            best = (gain[k], f, k, (np.clip(vl[k], low, high) + np.clip(vr[k], low, high)) / 2)
                _, f, k, middle = best
                if f < 0:
                    nodes[node][4] = rate * value
                    score[members] += rate * value
                    continue
                down = binned[members, f] <= k
                nodes[node][:4] = [f, edges[f][k], len(nodes), len(nodes) + 1]
                bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
                for side, (lo, hi) in zip((down, ~down), bounds[int(monotone[f])]):
                    nodes.append([-1, 0, 0, 0, 0])
                    todo.append((len(nodes) - 1, members[side], level + 1, lo, hi))
    flat = np.array(nodes or [[-1, 0, 0, 0, 0]], dtype=np.float64)
    ints = flat[:, [0, 2, 3]].astype(np.int64)
    return Trees(ints[:, 0], flat[:, 1], ints[:, 1], ints[:, 2], flat[:, 4], np.array(roots, dtype=np.int64), base, depth)
