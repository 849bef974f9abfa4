"""Activation function, weight initialization and optimizer shared by the GRU and the LSTM."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function in place. Using ``tanh`` is fast and avoids overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values


def init_random_weights(
    rng: np.random.Generator, scale: float, **shapes: tuple[int, ...]
) -> Weights:
    """Create normally distributed float32 arrays with the given names and shapes."""
    return {
        name: rng.normal(0, scale, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


def optimize_adam(
    weights: Weights, gradient_fn: Callable[[], Weights], n_steps: int, rate: float
) -> None:
    """Optimize ``weights`` in place using Adam, with gradient clipping and learning rate decay."""
    first_moment, second_moment = (
        {name: np.zeros_like(values) for name, values in weights.items()} for _ in "ms"
    )
    for step in range(1, n_steps + 1):
        gradients = gradient_fn()
        norm = np.sqrt(
            sum(np.square(gradient).sum() for gradient in gradients.values())
        )
        step_size = rate * min(1, 2 * (1 - (step - 1) / n_steps)) / (1 - 0.9**step)
        for name, gradient in gradients.items():
            gradient = gradient / max(1, norm)
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
            weights[name] -= (
                step_size
                * first_moment[name]
                / (np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-8)
            )
