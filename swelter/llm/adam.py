"""The Adam optimiser with decoupled weight decay (AdamW; Loshchilov and Hutter, 2019)."""

import numpy as np

Weights = dict[str, np.ndarray]

MEAN_MEMORY, SQUARE_MEMORY = 0.9, 0.99


class Adam:
    """AdamW optimiser that updates ``weights`` in place.

    The learning rate decays linearly to zero over the second half of the steps.
    """

    def __init__(self, weights: Weights, rate: float, steps: int, decay: float = 0.0):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._decay = decay
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._taken = 0

    def step(self, gradients: Weights) -> None:
        lr = self._rate * min(1.0, 2 * (1 - self._taken / self._steps))
        self._taken += 1
        for name, gradient in gradients.items():
            weight = self._weights[name]
            exp_avg = self._means[name]
            exp_avg_sq = self._squares[name]
            exp_avg += (1 - MEAN_MEMORY) * (gradient - exp_avg)
            exp_avg_sq += (1 - SQUARE_MEMORY) * (gradient**2 - exp_avg_sq)
            denom = np.sqrt(exp_avg_sq / (1 - SQUARE_MEMORY**self._taken)) + 1e-8
            weight -= lr * (
                exp_avg / (1 - MEAN_MEMORY**self._taken) / denom + self._decay * weight
            )
