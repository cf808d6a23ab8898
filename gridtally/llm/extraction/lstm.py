"""A bidirectional LSTM in NumPy that outputs one logit per sequence element."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from gridtally.llm.arrays import lengths_to_offsets, ragged_indices


class _ForwardCache(NamedTuple):
    """Forward pass values. A leading axis of size 2 holds both directions, ordered by time step."""

    logits: np.ndarray
    dense: np.ndarray
    rows: np.ndarray
    running: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray


class SequenceLabeller:
    """A dense layer, forward and backward LSTMs, and a logistic output over all three.

    Sequences are passed concatenated, with their `lengths`, and are batched without padding.
    """

    def __init__(
        self, inputs: int, rng: np.random.Generator, dense: int = 32, hidden: int = 16
    ):
        def init_weights(*shape: int, fan_in: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

        # Gate order: input, forget, output, candidate. A bias of 1 starts the forget gate open.
        gate_bias = np.repeat(np.float32([0, 1, 0, 0]), hidden)
        self.weights = {
            "dense": init_weights(inputs, dense, fan_in=inputs),
            "dense_bias": np.zeros(dense, np.float32),
            "gates": init_weights(2, dense, 4 * hidden, fan_in=dense),
            "gate_bias": np.tile(gate_bias, (2, 1, 1)),
            "recurrent": init_weights(2, hidden, 4 * hidden, fan_in=hidden),
            "from_states": init_weights(2, hidden, 1, fan_in=hidden),
            "from_dense": init_weights(dense, fan_in=dense),
            "bias": np.zeros(1, np.float32),
        }

    def logits(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._forward(features, lengths).logits

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Backpropagate the mean cross-entropy through time. NaN labels contribute no gradient."""
        weights = self.weights
        logits, dense, rows, batch_sizes, gates, cells, states = self._forward(
            features, lengths
        )
        d_logits = np.nan_to_num(_sigmoid(logits) - labels) / len(labels)
        d_outputs = d_logits[rows][..., None]
        d_states = d_outputs * weights["from_states"].mT
        d_cells = np.zeros_like(cells)

        next_indices = np.arange(batch_sizes[0], len(labels))
        prev_indices = next_indices - np.repeat(batch_sizes[:-1], batch_sizes[1:])
        prev_cells = np.zeros_like(cells)
        prev_cells[:, next_indices] = cells[:, prev_indices]
        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
        tanh_cells = np.tanh(cells)
        d_state_d_cell = out_gate * (1 - tanh_cells**2)
        gate_derivatives = [
            candidate * in_gate * (1 - in_gate),
            prev_cells * forget_gate * (1 - forget_gate),
            tanh_cells * out_gate * (1 - out_gate),
            in_gate * (1 - candidate**2),
        ]
        d_gates = np.concatenate(gate_derivatives, axis=2)

        step_offsets = lengths_to_offsets(batch_sizes).tolist()
        for step in reversed(range(len(batch_sizes))):
            curr = slice(step_offsets[step], step_offsets[step + 1])
            d_cell = d_cells[:, curr] + d_states[:, curr] * d_state_d_cell[:, curr]
            d_gates[:, curr] *= np.concatenate(
                [d_cell, d_cell, d_states[:, curr], d_cell], axis=2
            )
            if step:
                prev = slice(
                    step_offsets[step - 1], step_offsets[step - 1] + batch_sizes[step]
                )
                d_cells[:, prev] = d_cell * forget_gate[:, curr]
                d_states[:, prev] += d_gates[:, curr] @ weights["recurrent"].mT

        d_dense = np.outer(d_logits, weights["from_dense"])
        for indices, d_inputs in zip(rows, d_gates @ weights["gates"].mT):
            d_dense[indices] += d_inputs
        d_dense *= dense > 0
        return {
            "dense": features.T @ d_dense,
            "dense_bias": d_dense.sum(axis=0),
            "gates": dense[rows].mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "recurrent": states[:, prev_indices].mT @ d_gates[:, next_indices],
            "from_states": states.mT @ d_outputs,
            "from_dense": dense.T @ d_logits,
            "bias": d_logits.sum(keepdims=True),
        }

    def _forward(self, features: np.ndarray, lengths: np.ndarray) -> _ForwardCache:
        weights = self.weights
        hidden = self.weights["recurrent"].shape[1]
        # Sort by descending length so the active sequences at each time step form a prefix.
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        steps, ranks = ragged_indices(batch_sizes)
        seq_ids = np.argsort(-lengths, kind="stable")[ranks]
        offsets = lengths_to_offsets(lengths)
        rows = np.stack([offsets[seq_ids] + steps, offsets[seq_ids + 1] - 1 - steps])

        dense = np.maximum(features @ weights["dense"] + weights["dense_bias"], 0)
        gates = dense[rows] @ weights["gates"] + weights["gate_bias"]
        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
        cells, states = np.zeros((2, *in_gate.shape), gates.dtype)
        cell = state = np.zeros((2, len(lengths), hidden), gates.dtype)
        for start, stop in pairwise(lengths_to_offsets(batch_sizes).tolist()):
            curr, count = slice(start, stop), stop - start
            gates[:, curr] += state[:, :count] @ weights["recurrent"]
            gates[:, curr, :-hidden] = _sigmoid(gates[:, curr, :-hidden])
            candidate[:, curr] = np.tanh(candidate[:, curr])
            cell = (
                forget_gate[:, curr] * cell[:, :count]
                + in_gate[:, curr] * candidate[:, curr]
            )
            state = out_gate[:, curr] * np.tanh(cell)
            cells[:, curr], states[:, curr] = cell, state

        logits = dense @ weights["from_dense"] + weights["bias"]
        for indices, outputs in zip(rows, states @ weights["from_states"]):
            logits[indices] += outputs[:, 0]
        return _ForwardCache(logits, dense, rows, batch_sizes, gates, cells, states)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
