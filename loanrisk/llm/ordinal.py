"""Cumulative-link regression: ordered grades that share one set of weights."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """P(grade >= j) = sigmoid(x @ weights - cuts[j - 1]), cuts ascending."""

    weights: np.ndarray
    cuts: np.ndarray

    def at_least(self, x: np.ndarray) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2), ... of each row; their sum is the expected grade."""
        return _sigmoid((x @ self.weights)[:, None] - self.cuts)


def fit_ordinal(x: np.ndarray, grade: np.ndarray, penalty: float = 0.1, steps: int = 800) -> OrdinalModel:
    """Maximum likelihood with a quadratic penalty on the weights.

    Works on a bounded sample in memory.  Grades run from 0 to their maximum; if
    all are 0, one cut far above every row is returned.
    """
    n, grades = len(grade), int(grade.max(initial=0))
    if not n or not grades:
        return OrdinalModel(np.zeros(x.shape[1]), np.array([30.0]))
    share = np.clip([(grade >= j).mean() for j in range(1, grades + 1)], 1e-3, 1 - 1e-3)
    cuts = np.log((1 - share) / share)
    # the first cut, then logarithms of the distances between cuts
    value = np.concatenate([np.zeros(x.shape[1]), cuts[:1], np.log(np.maximum(np.diff(cuts), 0.05))])
    k = x.shape[1]
    first, second = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        gaps = np.exp(value[k + 1:])
        cuts = value[k] + np.concatenate([[0], np.cumsum(gaps)])
        above = np.column_stack([np.ones(n), _sigmoid((x @ value[:k])[:, None] - cuts), np.zeros(n)])
        row = np.arange(n)
        low, high = above[row, grade], above[row, grade + 1]
        chance = np.maximum(low - high, 1e-9)
        # derivatives of -log chance by the two boundaries of each row's grade
        by_low, by_high = -low * (1 - low) / chance, high * (1 - high) / chance
        by_cut = np.array([-(by_low[grade == j].sum() + by_high[grade == j - 1].sum()) for j in range(1, grades + 1)])
        slope = np.concatenate([x.T @ (by_low + by_high) + penalty * value[:k], [by_cut.sum()],
                                [gap * by_cut[j + 1:].sum() for j, gap in enumerate(gaps)]]) / n
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        value = value - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return OrdinalModel(value[:k], value[k] + np.concatenate([[0], np.cumsum(np.exp(value[k + 1:]))]))
