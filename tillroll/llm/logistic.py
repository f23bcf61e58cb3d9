"""Small logistic regressions, fitted on the driver to a bounded sample."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Logistic(NamedTuple):
    """Scales features, then weighs them; the last weight is the constant."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights[:-1] + self.weights[-1]


def fitted(rows: np.ndarray, labels: np.ndarray, share: np.ndarray | None = None, penalty: float = 1.0) -> Logistic:
    """Newton's method with a ridge penalty; ``share`` weighs the rows."""
    share = np.ones(len(rows)) if share is None else share
    mean, scale = rows.mean(axis=0), rows.std(axis=0)
    scale[scale < 1e-9] = 1
    values = np.column_stack([np.clip((rows - mean) / scale, -8, 8), np.ones(len(rows))])
    ridge = np.diag([penalty] * rows.shape[1] + [1e-3])
    weights = np.zeros(values.shape[1])
    for _ in range(25):
        chance = probability(values @ weights)
        slope = values.T @ (share * (labels - chance)) - ridge @ weights
        curve = (values * (share * chance * (1 - chance))[:, None]).T @ values + ridge
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return Logistic(mean, scale, weights)


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -35, 35)))
