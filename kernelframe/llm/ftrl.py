"""Multinomial logistic regression on sparse rows, trained by follow-the-regularised-leader."""

from __future__ import annotations

import numpy as np


class FtrlSoftmax:
    """Per-coordinate FTRL-proximal updates with elastic-net penalties.

    Weights whose accumulated gradient stays within ``l1`` are exactly zero,
    so that noise features drop out of the model.
    """

    def __init__(self, n_features: int, n_classes: int, alpha: float = 0.5, beta: float = 1.0,
                 l1: float = 1.0, l2: float = 0.01):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros((n_features, n_classes))
        self.n = np.zeros((n_features, n_classes))

    def weights(self, rows=slice(None)) -> np.ndarray:
        z, n = self.z[rows], self.n[rows]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0.0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def step(self, index: np.ndarray, value: np.ndarray, label: int) -> None:
        """Learn from one row: its feature numbers (each once), their values and its class."""
        w = self.weights(index)
        error = softmax(value @ w)
        error[label] -= 1.0
        g = value[:, None] * error
        n = self.n[index]
        grown = n + g * g
        self.z[index] += g - (np.sqrt(grown) - np.sqrt(n)) / self.alpha * w
        self.n[index] = grown

    def fit(self, rows: list, labels: np.ndarray, epochs: int = 3, seed: int = 7) -> np.ndarray:
        """Train on (index, value) rows in a shuffled order that reruns repeat; returns the weights."""
        order = np.random.default_rng(seed)
        for _ in range(epochs):
            for i in order.permutation(len(rows)):
                self.step(*rows[i], labels[i])
        return self.weights()


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which held-out labels are most likely."""
    if not len(labels):
        return 1.0
    scales = np.geomspace(0.05, 20.0, 121)
    rows = np.arange(len(labels))
    losses = [-np.log(np.maximum(softmax(logits / t)[rows, labels], 1e-12)).mean() for t in scales]
    return float(scales[int(np.argmin(losses))])
