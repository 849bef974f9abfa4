"""A bidirectional LSTM that assigns a binary label to every item of a sequence.

Sequences are concatenated in one ``features`` array and delimited by their ``lengths``. They are
processed as a packed batch, longest first, so each step covers only the sequences that are still
active and no padding is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from pageloom.llm.kernels.arrays import (
    lengths_to_offsets,
    expand_ranges,
    stable_argsort,
)
from pageloom.llm.kernels.learning import Weights, init_random_weights, sigmoid


@dataclass(frozen=True)
class _ForwardCache:
    """Forward-pass results. Activations are indexed by direction, then by item in packed order."""

    items: np.ndarray
    steps: list[tuple[int, int]]
    gates: np.ndarray
    cells_before: np.ndarray
    states_before: np.ndarray
    squashed: np.ndarray
    chances: np.ndarray


@dataclass(frozen=True)
class SequenceLstm:
    """An LSTM tagger. ``read`` and ``recur`` stack input, forget, output and candidate weights."""

    weights: Weights

    @classmethod
    def untrained(
        cls, n_features: int, hidden_size: int, rng: np.random.Generator
    ) -> SequenceLstm:
        """Create a randomly initialized network with ``hidden_size`` units in each direction."""
        weights = init_random_weights(
            rng,
            0.05,
            read=(2, n_features, 4 * hidden_size),
            recur=(2, hidden_size, 4 * hidden_size),
            bias=(2, 1, 4 * hidden_size),
            output=(2, hidden_size, 1),
            prior=(1,),
        )
        weights["output"] *= 10
        return cls(weights)

    def probabilities(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class probability of each item."""
        return self._forward(features, lengths).chances

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Backpropagate the mean cross-entropy of all items through time."""
        cache = self._forward(features, lengths)
        grad_logits = ((cache.chances - labels) / len(labels))[cache.items][..., None]
        input_gate, forget_gate, output_gate, candidate = np.split(
            cache.gates, 4, axis=2
        )
        grad_states = grad_logits * self.weights["output"].swapaxes(1, 2)
        grad_cells = np.zeros_like(grad_states)
        d_state_d_cell = output_gate * (1 - cache.squashed**2)
        gate_derivatives = [
            candidate * input_gate * (1 - input_gate),
            cache.cells_before * forget_gate * (1 - forget_gate),
            cache.squashed * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ]
        grad_preact = np.concatenate(gate_derivatives, axis=2)
        recur_transposed = self.weights["recur"].swapaxes(1, 2)

        grad_state_carry = grad_cell_carry = grad_cells[:, :0]
        for start, end in reversed(cache.steps):
            grad_state = grad_states[:, start:end]
            grad_cell = grad_cells[:, start:end]
            grad_state[:, : grad_state_carry.shape[1]] += grad_state_carry
            grad_cell[:, : grad_cell_carry.shape[1]] += grad_cell_carry
            grad_cell += grad_state * d_state_d_cell[:, start:end]
            grad_preact[:, start:end] *= np.concatenate(
                [grad_cell, grad_cell, grad_state, grad_cell], axis=2
            )
            grad_state_carry = grad_preact[:, start:end] @ recur_transposed
            grad_cell_carry = grad_cell * forget_gate[:, start:end]
        return {
            "read": features[cache.items].swapaxes(1, 2) @ grad_preact,
            "recur": cache.states_before.swapaxes(1, 2) @ grad_preact,
            "bias": grad_preact.sum(axis=1, keepdims=True),
            "output": (output_gate * cache.squashed).swapaxes(1, 2) @ grad_logits,
            "prior": grad_logits[0].sum(axis=0),
        }

    def _forward(self, features: np.ndarray, lengths: np.ndarray) -> _ForwardCache:
        indices, steps = _bidirectional_order(lengths)
        recur = self.weights["recur"]
        hidden_size = recur.shape[1]
        gates = features[indices] @ self.weights["read"] + self.weights["bias"]
        prev_cells, prev_states, tanh_cells = np.zeros(
            (3, *indices.shape, hidden_size), gates.dtype
        )
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)

        cell = state = np.zeros((2, len(lengths), hidden_size), gates.dtype)
        for start, end in steps:
            step = np.s_[:, start:end]
            active = np.s_[:, : end - start]
            prev_cells[step], prev_states[step] = cell[active], state[active]
            gates[step] += state[active] @ recur
            sigmoid(gates[step][..., : 3 * hidden_size])
            np.tanh(candidate[step], out=candidate[step])
            cell = forget_gate[step] * cell[active] + input_gate[step] * candidate[step]
            state = output_gate[step] * np.tanh(cell, out=tanh_cells[step])

        direction_logits = (output_gate * tanh_cells) @ self.weights["output"]
        logits = (
            np.bincount(indices.ravel(), direction_logits.ravel(), len(features))
            + self.weights["prior"]
        )
        probabilities = sigmoid(logits.astype(gates.dtype))
        return _ForwardCache(
            indices, steps, gates, prev_cells, prev_states, tanh_cells, probabilities
        )


def _bidirectional_order(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the item indices in packed order for each direction, and each time step's range."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[longest_first]
    lengths = lengths[longest_first]
    timesteps = expand_ranges(0, lengths)
    forward = np.repeat(starts, lengths) + timesteps
    backward = np.repeat(starts + lengths - 1, lengths) - timesteps
    steps = pairwise(lengths_to_offsets(np.bincount(timesteps)).tolist())
    return np.stack([forward, backward])[:, stable_argsort(timesteps)], list(steps)
