"""Forward and backward passes of a character-level bidirectional LSTM.

Windows are processed in batches, with time as the first array axis and the window as the last.
The gates are piecewise linear and the cell state is clipped, which is several times cheaper than
``tanh`` and keeps the state bounded on windows longer than those seen in training.
"""

import numpy as np

from swelter.llm.adam import Weights

BEYOND_ASCII, PADDING = 128, 129
EMBEDDING_SIZE, STATE_SIZE = 7, 12
# Epsilon added to the cell state so it never decays into subnormal floats, which are slow.
RESIDUE = 1e-12

_INPUT, _FORGET, _OUTPUT, _CANDIDATE = (
    np.s_[..., gate * STATE_SIZE : (gate + 1) * STATE_SIZE, :] for gate in range(4)
)
_GATES = np.s_[..., : 3 * STATE_SIZE, :]


def encode_text(text: str) -> np.ndarray:
    """Map each code point to an ID. All digits share one ID, as do all non-ASCII characters."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    char_ids = np.minimum(code_points, BEYOND_ASCII).astype(np.uint8)
    char_ids[char_ids - ord("0") < 10] = ord("0")
    return char_ids


def init_weights(num_tags: int, rng: np.random.Generator) -> Weights:
    embedding = rng.normal(0, 0.7, (EMBEDDING_SIZE, PADDING + 1))
    # Each character class shares an initial embedding, so rare characters behave like their class.
    for in_class in (str.isalpha, lambda character: character <= " "):
        members = [code for code in range(BEYOND_ASCII) if in_class(chr(code))]
        embedding[:, members] = embedding[:, members[:1]]
    embedding[:, BEYOND_ASCII], embedding[:, PADDING] = (
        embedding[:, ord("a")],
        embedding[:, 0],
    )
    # Inputs per direction: previous hidden state, character embedding and a constant 1 for bias.
    cell_weights = rng.normal(
        0, 0.08, (2, 4 * STATE_SIZE, STATE_SIZE + EMBEDDING_SIZE + 1)
    )
    cell_weights[_CANDIDATE] *= 3
    cell_weights[_GATES][..., -1] = 0.6
    weights = {
        "embedding": embedding,
        "cells": cell_weights,
        "readout": rng.normal(0, 0.2, (2, num_tags, STATE_SIZE)),
        "readout_bias": np.zeros((num_tags, 1)),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


class LstmPass:
    """Forward pass from ``char_ids[time, window]`` to scores ``emissions[time, tag, window]``."""

    def __init__(
        self, weights: Weights, char_ids: np.ndarray, *, for_training: bool = False
    ):
        self._weights = weights
        self._symbols = char_ids
        self._steps = []
        cell_weights, (seq_len, batch_size) = weights["cells"], char_ids.shape
        self._inputs = inputs = np.empty(
            (seq_len + 1, 2, cell_weights.shape[-1], batch_size), cell_weights.dtype
        )
        embedded = weights["embedding"].take(char_ids, axis=1).swapaxes(0, 1)
        inputs[:-1, 0, STATE_SIZE:-1], inputs[:-1, 1, STATE_SIZE:-1] = (
            embedded,
            embedded[::-1],
        )
        inputs[0, :, :STATE_SIZE], inputs[:, :, -1] = 0, 1
        cell = np.zeros((2, STATE_SIZE, batch_size), cell_weights.dtype)
        for time in range(seq_len):
            gates = cell_weights @ inputs[time]
            prev_cell = cell
            gates[_GATES].clip(0, 1, out=gates[_GATES])
            gates[_CANDIDATE].clip(-1, 1, out=gates[_CANDIDATE])
            cell = gates[_FORGET] * prev_cell
            cell += gates[_INPUT] * gates[_CANDIDATE]
            cell += RESIDUE
            cell.clip(-1, 1, out=cell)
            np.multiply(gates[_OUTPUT], cell, out=inputs[time + 1, :, :STATE_SIZE])
            if for_training:
                self._steps.append((gates, prev_cell, cell))
        self._states = inputs[1:, :, :STATE_SIZE]
        self.emissions = weights["readout"][0] @ self._states[:, 0]
        self.emissions += weights["readout"][1] @ self._states[::-1, 1]
        self.emissions += weights["readout_bias"]

    def gradients(self, d_emissions: np.ndarray) -> Weights:
        """Compute weight gradients by backpropagation through time."""
        d_scores = np.stack([d_emissions, d_emissions[::-1]], axis=1)
        d_states = self._weights["readout"].mT @ d_scores
        d_inputs = np.zeros_like(self._inputs)
        d_cell_weights = 0
        d_cell = 0
        for time, (gates, prev_cell, cell) in reversed(list(enumerate(self._steps))):
            d_state = d_states[time] + d_inputs[time + 1, :, :STATE_SIZE]
            d_cell = (d_cell + d_state * gates[_OUTPUT]) * (np.abs(cell) < 1)
            d_gates = np.empty_like(gates)
            d_gates[_INPUT], d_gates[_FORGET] = (
                d_cell * gates[_CANDIDATE],
                d_cell * prev_cell,
            )
            d_gates[_OUTPUT], d_gates[_CANDIDATE] = (
                d_state * cell,
                d_cell * gates[_INPUT],
            )
            d_gates *= (gates != 0) & (np.abs(gates) < 1)
            d_cell_weights += d_gates @ self._inputs[time].mT
            d_inputs[time] = self._weights["cells"].mT @ d_gates
            d_cell *= gates[_FORGET]
        d_char_inputs = d_inputs[:-1, :, STATE_SIZE:-1]
        d_embedded = (d_char_inputs[:, 0] + d_char_inputs[::-1, 1]).swapaxes(0, 1)
        return {
            "embedding": np.stack(
                [
                    np.bincount(self._symbols.ravel(), row.ravel(), PADDING + 1)
                    for row in d_embedded
                ]
            ),
            "cells": d_cell_weights,
            "readout": (d_scores @ self._states.mT).sum(axis=0),
            "readout_bias": d_emissions.sum(axis=(0, 2))[:, None],
        }
