"""A bidirectional GRU that classifies every byte of a string.

Strings are the columns of a ``symbols`` array of shape (time, batch), padded with ``PAD``. Both
directions are computed together, stacked along the second axis of the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from pageloom.llm.kernels.arrays import find_runs, stable_argsort
from pageloom.llm.kernels.learning import Weights, init_random_weights, sigmoid

PAD = 256
_VOCAB_SIZE = PAD + 1


@dataclass(frozen=True)
class ByteGru:
    """A byte-level GRU. ``embed`` and ``recur`` stack the update, reset and candidate weights."""

    weights: Weights

    @classmethod
    def untrained(
        cls, n_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> ByteGru:
        """Create a randomly initialized network with ``hidden_size`` units in each direction."""
        weights = init_random_weights(
            rng,
            0.2,
            embed=(3, 2 * _VOCAB_SIZE, hidden_size),
            recur=(3, 2, hidden_size, hidden_size),
            output=(2, n_classes, hidden_size),
            bias=(n_classes, 1),
        )
        # Bias the update gate toward retaining state, so gradients propagate over long sequences.
        weights["embed"][0] += 2
        return cls(weights)

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (class, time, batch), zero at padded positions."""
        states = np.empty((2, *symbols.shape, self._width), self.weights["recur"].dtype)
        for t, (state, *_) in enumerate(self._steps(_bidirectional_indices(symbols))):
            states[0, t], states[1, -1 - t] = state
        return self._classify(states, symbols)

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> Weights:
        """Backpropagate the mean cross-entropy through time, given one label per sequence."""
        recur = self.weights["recur"]
        output = self.weights["output"]
        indices = _bidirectional_indices(symbols)
        new_states, gates, candidate, recur_proj = map(
            np.stack, zip(*self._steps(indices))
        )
        prev_states = np.concatenate([np.zeros_like(new_states[:1]), new_states[:-1]])
        states = np.stack([new_states[:, 0], new_states[::-1, 1]])

        grad_logits = self._classify(states, symbols)
        is_text = symbols != PAD
        grad_logits[labels, :, np.arange(len(labels))] -= is_text.T
        grad_logits = grad_logits.reshape(len(grad_logits), -1) / int(is_text.sum())
        grad_states = (grad_logits.T @ output).reshape(states.shape)
        grad_states = np.stack([grad_states[0], grad_states[1, ::-1]], axis=1)

        # Derivatives of each step's hidden state with respect to its three pre-activations.
        update, reset = gates[:, 0], gates[:, 1]
        d_candidate = (1 - update) * (1 - candidate**2)
        d_update = (prev_states - candidate) * update * (1 - update)
        d_reset = d_candidate * recur_proj * reset * (1 - reset)
        grad_recur_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=1)

        recur_transposed = recur.swapaxes(2, 3).copy()
        grad_carry = 0
        for t in reversed(range(len(symbols))):
            grad_states[t] += grad_carry
            grad_recur_proj[t] *= grad_states[t]
            grad_carry = grad_states[t] * update[t] + (
                grad_recur_proj[t] @ recur_transposed
            ).sum(axis=0)

        grad_preact = grad_recur_proj.transpose(1, 2, 0, 3, 4).reshape(
            3, 2, -1, self._width
        )
        grad_recur = (
            prev_states.swapaxes(0, 1).reshape(2, -1, self._width).swapaxes(1, 2)
            @ grad_preact
        )
        grad_preact[2] = (
            (grad_states * d_candidate).swapaxes(0, 1).reshape(grad_preact[2].shape)
        )
        indices = indices.swapaxes(0, 1).ravel()
        order = stable_argsort(indices)
        grad_preact = grad_preact.reshape(3, -1, self._width)[:, order]
        grad_embed = np.zeros_like(self.weights["embed"])
        for start, count in zip(*find_runs(indices[order])):
            grad_embed[:, indices[order[start]]] = grad_preact[
                :, start : start + count
            ].sum(axis=1)
        return {
            "embed": grad_embed,
            "recur": grad_recur,
            "output": grad_logits @ states.reshape(2, -1, self._width),
            "bias": grad_logits.sum(axis=1, keepdims=True),
        }

    @property
    def _width(self) -> int:
        return self.weights["recur"].shape[-1]

    def _steps(self, indices: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's new state, gates, candidate, and candidate recurrent projection."""
        embed = self.weights["embed"]
        recur = self.weights["recur"]
        state = np.zeros((*indices.shape[1:], self._width), recur.dtype)
        for step_indices in indices:
            input_proj = embed.take(step_indices, axis=1)
            recur_proj = state @ recur
            gates, candidate = input_proj[:2], input_proj[2]
            gates += recur_proj[:2]
            update, reset = sigmoid(gates)
            candidate += reset * recur_proj[2]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= update
            state += candidate
            yield state, gates, candidate, recur_proj[2]

    def _classify(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        flat_states = states.reshape(2, -1, self._width).swapaxes(1, 2)
        forward, backward = self.weights["output"] @ flat_states
        scores = forward + backward + self.weights["bias"]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores *= (symbols != PAD).ravel() / scores.sum(axis=0)
        return scores.reshape(-1, *symbols.shape)


def _bidirectional_indices(symbols: np.ndarray) -> np.ndarray:
    """Return the embedding indices for each step, with shape (time, direction, batch)."""
    return np.stack([symbols, symbols[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)
