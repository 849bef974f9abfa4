"""Logistic regression with FTRL-Proximal (McMahan et al., 2013).

Each coordinate has two accumulators: ``n`` sums its squared gradients and sets its learning rate,
and ``z`` sums its gradients minus the proximal term. The weight is derived from them in closed
form, and is exactly zero as long as ``|z|`` does not exceed the L1 penalty.
"""

from __future__ import annotations

import math

import numpy as np


def logistic(margin: float | np.ndarray) -> float | np.ndarray:
    """Convert log odds to a probability, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


class Ftrl:
    """An online learner with one coordinate for each L1 penalty in ``l1``."""

    def __init__(
        self, l1: np.ndarray, alpha: float, beta: float = 1.0, l2: float = 0.0
    ) -> None:
        self.l1 = l1
        self._alpha = alpha
        self._beta = beta
        self._l2 = l2
        self._z, self._n = np.zeros((2, len(l1)))

    def weights(self, coordinates: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the current weights of the given coordinates (all by default)."""
        z, l1 = self._z[coordinates], self.l1[coordinates]
        curvature = (
            self._beta + np.sqrt(self._n[coordinates])
        ) / self._alpha + self._l2
        return (np.clip(z, -l1, l1) - z) / curvature

    def learn(
        self,
        coordinates: np.ndarray,
        values: np.ndarray,
        label: float,
        sample_weight: float = 1.0,
    ) -> None:
        """Train on one sparse example, given as ``values`` at distinct ``coordinates``."""
        weights = self.weights(coordinates)
        old_n = self._n[coordinates]
        margin = math.fsum((weights * values)[weights != 0])
        gradient = sample_weight * (logistic(margin) - label) * values
        new_n = old_n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / self._alpha
        self._z[coordinates] += gradient - sigma * weights
        self._n[coordinates] = new_n
