"""Sparse multinomial logistic regression trained online.

Follow-the-regularised-leader with per-coordinate learning rates and an
elastic-net penalty: weights whose evidence stays below ``l1`` are exactly
zero. Examples are sparse rows; targets are class probabilities, so soft
labels work like hard ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Example = tuple[np.ndarray, np.ndarray]


def softmax(scores: np.ndarray) -> np.ndarray:
    shifted = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class FtrlSettings:
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.1
    epochs: int = 3


def train_ftrl(examples: list[Example], targets: np.ndarray, features: int, settings: FtrlSettings) -> np.ndarray:
    """Weights of shape (features, classes) for (indices, values) examples."""
    classes = targets.shape[1]
    leader = np.zeros((features, classes))
    squares = np.zeros((features, classes))

    def weights(rows) -> np.ndarray:
        z = leader[rows]
        shrunk = np.sign(z) * settings.l1 - z
        rate = (settings.beta + np.sqrt(squares[rows])) / settings.alpha + settings.l2
        return np.where(np.abs(z) <= settings.l1, 0.0, shrunk / rate)

    order = np.random.default_rng(7)
    for _ in range(settings.epochs):
        for i in order.permutation(len(examples)):
            rows, values = examples[i]
            current = weights(rows)
            error = softmax(values @ current) - targets[i]
            gradient = values[:, None] * error[None, :]
            grown = squares[rows] + gradient**2
            leader[rows] += gradient - (np.sqrt(grown) - np.sqrt(squares[rows])) / settings.alpha * current
            squares[rows] = grown
    return weights(slice(None)).astype(np.float32)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that minimises the log loss of held-back examples."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20, 121)
    rows = np.arange(len(labels))
    losses = [-np.log(softmax(scores / t)[rows, labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])
