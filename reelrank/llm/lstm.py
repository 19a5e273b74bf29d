"""A NumPy bidirectional LSTM for binary sequence labelling.

Variable-length sequences are concatenated, one row per time step. They are processed as a packed
batch without padding, and both directions are computed in one stacked matrix multiplication.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from reelrank.llm.batches import offsets, positions_in_groups

Weights = dict[str, np.ndarray]
# Concatenated feature rows, sequence lengths, and one label per row.
Batch = tuple[np.ndarray, np.ndarray, np.ndarray]


def init_weights(n_inputs: int, n_dense: int, n_hidden: int, seed: int = 0) -> Weights:
    """Initialize a dense layer, a bidirectional LSTM on top, and an output layer fed by both."""
    rng = np.random.default_rng(seed)

    def lecun_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

    gate_bias = np.zeros((2, 1, 4 * n_hidden), np.float32)
    _gates(gate_bias)[2][:] = 1
    return {
        "dense": lecun_normal(n_inputs, n_dense),
        "dense_bias": np.zeros(n_dense, np.float32),
        "gates": lecun_normal(2, n_dense, 4 * n_hidden) / 2,
        "recurrent": lecun_normal(2, n_hidden, 4 * n_hidden) / 2,
        "gate_bias": gate_bias,
        "output": lecun_normal(n_dense + 2 * n_hidden, 1)[:, 0],
        "output_bias": np.zeros(1, np.float32),
    }


def log_odds(weights: Weights, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the positive-class logit for each row, conditioned on its whole sequence."""
    return ForwardPass(weights, rows, lengths).log_odds


def trained(
    weights: Weights, batches: Sequence[Batch], epochs: int, learning_rate: float = 0.01
) -> Weights:
    """Train a copy of the weights using cross-entropy loss, Adam and linear learning rate decay."""
    weights = {name: values.copy() for name, values in weights.items()}
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    n_steps = epochs * len(batches)
    for step in range(1, n_steps + 1):
        rows, lengths, labels = batches[step % len(batches)]
        step_size = (
            learning_rate
            * (1 - step / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in ForwardPass(weights, rows, lengths).gradients(labels).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * grad**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
    return weights


class ForwardPass:
    """A forward pass of the network that caches the activations needed for backpropagation."""

    def __init__(self, weights: Weights, rows: np.ndarray, lengths: np.ndarray):
        self._weights, self._rows = weights, rows
        self._order, self._steps = _build_step_schedule(lengths)
        self._dense = np.maximum(rows @ weights["dense"] + weights["dense_bias"], 0)
        self._gates = self._dense[self._order] @ weights["gates"] + weights["gate_bias"]

        n_hidden = weights["recurrent"].shape[1]
        buffers = np.zeros((4, 2, len(rows), n_hidden), self._dense.dtype)
        self._hidden_before, self._cell_before, self._squashed, outputs = buffers
        hidden = cell = np.zeros((2, len(lengths), n_hidden), self._dense.dtype)
        for step in self._steps:
            n_active = step.stop - step.start
            hidden = self._hidden_before[:, step] = hidden[:, :n_active]
            cell = self._cell_before[:, step] = cell[:, :n_active]
            gates = self._gates[:, step]
            np.tanh(gates + hidden @ weights["recurrent"], out=gates)
            gates[..., n_hidden:] = (gates[..., n_hidden:] + 1) / 2
            candidate, input_gate, forget_gate, output_gate = _gates(gates)
            cell = forget_gate * cell + input_gate * candidate
            tanh_cell = self._squashed[:, step] = np.tanh(cell)
            hidden = outputs[:, step] = output_gate * tanh_cell
        self._seen = np.hstack([self._dense, *self._in_row_order(outputs)])
        self.log_odds = self._seen @ weights["output"] + weights["output_bias"]

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        weights = self._weights
        n_dense = self._dense.shape[1]
        d_logits = ((np.tanh(self.log_odds / 2) + 1) / 2 - labels) / len(labels)
        d_hidden = d_logits[self._order, None] * weights["output"][n_dense:].reshape(
            2, 1, -1
        )
        d_cell = np.zeros_like(d_hidden)
        d_gates = np.empty_like(self._gates)
        for t, step in reversed(list(enumerate(self._steps))):
            candidate, input_gate, forget_gate, output_gate = _gates(
                self._gates[:, step]
            )
            d_hidden_t = d_hidden[:, step]
            tanh_cell = self._squashed[:, step]
            d_cell_t = d_cell[:, step] + d_hidden_t * output_gate * (1 - tanh_cell**2)
            gate_grads = (
                d_cell_t * input_gate * (1 - candidate**2),
                d_cell_t * candidate * 2 * input_gate * (1 - input_gate),
                d_cell_t
                * self._cell_before[:, step]
                * 2
                * forget_gate
                * (1 - forget_gate),
                d_hidden_t * tanh_cell * 2 * output_gate * (1 - output_gate),
            )
            d_gates_t = np.concatenate(gate_grads, axis=2, out=d_gates[:, step])
            if t:
                start = self._steps[t - 1].start
                prev_step = slice(start, start + step.stop - step.start)
                d_hidden[:, prev_step] += d_gates_t @ weights["recurrent"].mT
                d_cell[:, prev_step] = d_cell_t * forget_gate
        d_dense = sum(self._in_row_order(d_gates @ weights["gates"].mT))
        d_dense = (d_dense + np.outer(d_logits, weights["output"][:n_dense])) * (
            self._dense > 0
        )
        return {
            "dense": self._rows.T @ d_dense,
            "dense_bias": d_dense.sum(axis=0),
            "gates": self._dense[self._order].mT @ d_gates,
            "recurrent": self._hidden_before.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "output": d_logits @ self._seen,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _in_row_order(self, packed: np.ndarray) -> np.ndarray:
        unpacked = np.empty_like(packed)
        unpacked[np.arange(2)[:, None], self._order] = packed
        return unpacked


def _build_step_schedule(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the packed row order for each direction and the slice of it for each time step.

    Each step is sorted by descending sequence length, so the active sequences are always a prefix.
    """
    positions = positions_in_groups(lengths)
    seq_lengths = np.repeat(lengths, lengths)
    forward_order = np.lexsort((-seq_lengths, positions))
    backward_order = forward_order + (seq_lengths - 1 - 2 * positions)[forward_order]
    steps = [
        slice(*bounds) for bounds in pairwise(offsets(np.bincount(positions)).tolist())
    ]
    return np.stack([forward_order, backward_order]), steps


def _gates(values: np.ndarray) -> list[np.ndarray]:
    """Split the last axis into views of the cell candidate and input, forget and output gates."""
    n_hidden = values.shape[-1] // 4
    return [values[..., i * n_hidden : (i + 1) * n_hidden] for i in range(4)]
