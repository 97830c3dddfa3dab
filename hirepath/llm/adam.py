"""Adam updates for the small numpy networks of this package."""

from __future__ import annotations

import numpy as np


class Adam:
    """Updates a dictionary of parameter arrays in place from gradients under the same names."""

    def __init__(self, params: dict[str, np.ndarray], rate: float = 0.01):
        self.params, self.rate, self.steps = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for k, grad in grads.items():
            self.mean[k] += 0.1 * (grad - self.mean[k])
            self.square[k] += 0.001 * (grad * grad - self.square[k])
            self.params[k] -= rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5
