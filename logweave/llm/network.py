"""A two-layer classifier in numpy with calibrated probabilities."""

from __future__ import annotations

import numpy as np


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


class TwoLayerNetwork:
    """Standardised inputs, one hidden layer of rectified units, softmax with a temperature."""

    def __init__(self, inputs: int, hidden: int, classes: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(inputs), np.ones(inputs)
        self.layers = [
            rng.normal(0, (2 / inputs) ** 0.5, (inputs, hidden)), np.zeros(hidden),
            rng.normal(0, (1 / hidden) ** 0.5, (hidden, classes)), np.zeros(classes),
        ]
        self.temperature = 1.0
        self.rng = rng

    def _hidden(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.layers[0] + self.layers[1], 0)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self._hidden((x - self.mean) / self.scale) @ self.layers[2] + self.layers[3]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return softmax(self.logits(x) / self.temperature)

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 40, rate: float = 0.004, decay: float = 1e-4) -> None:
        """Adam on minibatches; nine tenths of the rows fit the weights and the rest the temperature."""
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        order = self.rng.permutation(len(x))
        kept_out, rows = order[: len(x) // 10], order[len(x) // 10 :]
        z, target = (x - self.mean) / self.scale, np.eye(self.layers[3].size)[y]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.layers]
        step = 0
        for _ in range(epochs):
            self.rng.shuffle(rows)
            for i in range(0, len(rows), 128):
                at = rows[i : i + 128]
                h = self._hidden(z[at])
                d = (softmax(h @ self.layers[2] + self.layers[3]) - target[at]) / len(at)
                back = (d @ self.layers[2].T) * (h > 0)
                step += 1
                for k, g in enumerate((z[at].T @ back, back.sum(0), h.T @ d, d.sum(0))):
                    m, v = moments[k]
                    m += 0.1 * (g + decay * self.layers[k] - m)
                    v += 0.001 * (g * g - v)
                    self.layers[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if len(kept_out) >= 20:
            logits = self.logits(x[kept_out])
            self.temperature = min(
                np.geomspace(0.25, 8, 61),
                key=lambda t: -np.log(softmax(logits / t)[np.arange(len(kept_out)), y[kept_out]] + 1e-12).mean(),
            )
