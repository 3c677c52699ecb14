"""Ridge logistic regression in numpy."""

from __future__ import annotations

import numpy as np

BLOCK = 2048


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, penalty: float, scale: np.ndarray | float = 1.0,
                 counts: np.ndarray | None = None, rounds: int = 25) -> np.ndarray:
    """Weights and, last, the intercept of a ridge logistic regression, by Newton steps.

    Each input column is first multiplied by its ``scale``.  ``labels`` may be
    probabilities; ``counts`` says how often each row occurs.  The intercept is
    penalised only a little.  Inputs are widened to floats a block at a time.
    """
    counts = np.ones(len(inputs)) if counts is None else counts
    size = inputs.shape[1] + 1
    ridge = np.full(size, penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(size)
    block = np.ones((BLOCK, size), np.float32)
    for _ in range(rounds):
        gradient, curve = ridge * weights, np.diag(ridge)
        for low in range(0, len(inputs), BLOCK):
            part = slice(low, min(low + BLOCK, len(inputs)))
            rows = block[:part.stop - low]
            rows[:, :-1] = inputs[part] * np.float32(scale)
            chance = 1 / (1 + np.exp(-np.clip(rows @ weights.astype(np.float32), -30, 30)))
            spread = counts[part] * np.maximum(chance * (1 - chance), 1e-6)
            gradient += rows.T @ (counts[part] * (chance - labels[part])).astype(np.float32)
            curve += (rows * spread.astype(np.float32)[:, None]).T @ rows
        step = np.linalg.solve(curve, gradient)
        weights -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-3:
            break
    return weights
