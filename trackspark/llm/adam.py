"""The Adam optimizer (Kingma and Ba, 2015) for the small networks in this package."""

from __future__ import annotations

import numpy as np

FIRST_MOMENT_DECAY = 0.9
SECOND_MOMENT_DECAY = 0.99
EPSILON = 1e-8


class Adam:
    """Optimizer that updates the arrays in ``weights`` in place on each call to ``step``."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights
        self.means = {name: np.zeros_like(param) for name, param in weights.items()}
        self.squares = {name: np.zeros_like(param) for name, param in weights.items()}
        self.steps = 0

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        for name, param in self.weights.items():
            self.means[name] += (1 - FIRST_MOMENT_DECAY) * (
                gradients[name] - self.means[name]
            )
            self.squares[name] += (1 - SECOND_MOMENT_DECAY) * (
                gradients[name] ** 2 - self.squares[name]
            )
            first_moment = self.means[name] / (1 - FIRST_MOMENT_DECAY**self.steps)
            second_moment = self.squares[name] / (1 - SECOND_MOMENT_DECAY**self.steps)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + EPSILON)
