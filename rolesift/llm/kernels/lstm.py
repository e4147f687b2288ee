"""A bidirectional LSTM that outputs one logit per sequence item, with backpropagation and an Adam optimiser.

Sequences are concatenated without padding. Each time step processes both directions of all active sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rolesift.llm.kernels.batches import offsets
from rolesift.llm.kernels.fitting import sigmoid

WORD_HASH_BITS = 14
EMBEDDING_SIZE = 4
# Smoothing term in the denominator of the mean word embedding, so one outlier word cannot dominate its block.
PRIOR_WORDS = 3
INPUT_SIZE = 48
HIDDEN_SIZE = 24
DIRECTIONS = np.arange(2)[:, None]


class SequenceBatch(NamedTuple):
    """Sequence lengths (``sizes``), per-item ``features`` and ``word_counts``, and flattened hashed ``words``."""

    sizes: np.ndarray
    features: np.ndarray
    word_counts: np.ndarray
    words: np.ndarray


class BiLstmNetwork:
    """A dense layer over features and mean word embeddings, then a BiLSTM, with a linear head over both outputs."""

    def __init__(self, feature_count: int, rng: np.random.Generator):
        def init_normal(scale: float, *shape: int) -> np.ndarray:
            return scale * rng.standard_normal(shape, np.float32)

        self.weights = {
            "words": init_normal(0, EMBEDDING_SIZE, 1 << WORD_HASH_BITS),
            "input": init_normal(0.1, feature_count + EMBEDDING_SIZE, INPUT_SIZE),
            "gates": init_normal(INPUT_SIZE**-0.5, 2, INPUT_SIZE, 4 * HIDDEN_SIZE),
            "recurrent": init_normal(
                0.5 * HIDDEN_SIZE**-0.5, 2, HIDDEN_SIZE, 4 * HIDDEN_SIZE
            ),
            "gate_bias": init_normal(0, 2, 1, 4 * HIDDEN_SIZE),
            "output": init_normal(0.1, INPUT_SIZE + 2 * HIDDEN_SIZE),
        }
        self.weights["gate_bias"][..., :HIDDEN_SIZE] = 1

    def logits(self, batch: SequenceBatch, cache: dict | None = None) -> np.ndarray:
        """Run the forward pass. If ``cache`` is given, fill it with the activations needed for backpropagation."""
        weights = self.weights
        word_to_item = np.repeat(np.arange(len(batch.features)), batch.word_counts)
        sums = [
            np.bincount(word_to_item, row.take(batch.words), len(batch.features))
            for row in weights["words"]
        ]
        inputs = np.hstack(
            [batch.features, (sums / (batch.word_counts + PRIOR_WORDS)).T],
            dtype=np.float32,
        )
        embedded = np.maximum(inputs @ weights["input"], 0)
        gate_inputs = embedded @ weights["gates"] + weights["gate_bias"]

        states = np.zeros((2, len(inputs), HIDDEN_SIZE), np.float32)
        steps = []
        state = cell = np.zeros((2, len(batch.sizes), HIDDEN_SIZE), np.float32)
        for indices in _iter_time_steps(batch.sizes):
            prev_state = state[:, : indices.shape[1]]
            prev_cell = cell[:, : indices.shape[1]]
            gates = sigmoid(
                gate_inputs[DIRECTIONS, indices] + prev_state @ weights["recurrent"]
            )
            forget_gate, in_gate, out_gate, candidate = _split_gates(gates)
            cell = forget_gate * prev_cell + in_gate * (2 * candidate - 1)
            tanh_cell = np.tanh(cell)
            states[DIRECTIONS, indices] = state = out_gate * tanh_cell
            if cache is not None:
                steps.append((indices, prev_state, prev_cell, gates, tanh_cell))
        hidden = np.concatenate([embedded, *states], axis=1)
        if cache is not None:
            cache.update(owners=word_to_item, inputs=inputs, hidden=hidden, steps=steps)
        return hidden @ weights["output"]

    def gradients(
        self, batch: SequenceBatch, labels: np.ndarray, item_weights: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the weighted logistic loss using backpropagation through time."""
        weights, cache = self.weights, {}
        d_logits = (
            (sigmoid(self.logits(batch, cache)) - labels) * item_weights
        ).astype(np.float32)
        d_hidden = np.outer(d_logits, weights["output"])
        embedded = cache["hidden"][:, :INPUT_SIZE]
        d_states = np.stack(np.split(d_hidden[:, INPUT_SIZE:], 2, axis=1))

        d_gate_inputs = np.zeros((2, len(labels), 4 * HIDDEN_SIZE), np.float32)
        prev_states = np.zeros_like(d_states)
        d_state_next, d_cell_next = np.zeros(
            (2, 2, len(batch.sizes), HIDDEN_SIZE), np.float32
        )
        for indices, prev_state, prev_cell, gates, tanh_cell in reversed(
            cache["steps"]
        ):
            num_active, (forget_gate, in_gate, out_gate, candidate) = indices.shape[
                1
            ], _split_gates(gates)
            d_state = d_states[DIRECTIONS, indices] + d_state_next[:, :num_active]
            d_cell = (
                d_state * out_gate * (1 - tanh_cell**2) + d_cell_next[:, :num_active]
            )
            d_gates = [
                d_cell * prev_cell,
                d_cell * (2 * candidate - 1),
                d_state * tanh_cell,
                2 * d_cell * in_gate,
            ]
            d_gate_inputs[DIRECTIONS, indices] = d_preact = (
                np.concatenate(d_gates, axis=2) * gates * (1 - gates)
            )
            prev_states[DIRECTIONS, indices] = prev_state
            d_state_next[:, :num_active], d_cell_next[:, :num_active] = (
                d_preact @ weights["recurrent"].mT,
                d_cell * forget_gate,
            )

        d_embedded = (
            d_hidden[:, :INPUT_SIZE] + (d_gate_inputs @ weights["gates"].mT).sum(axis=0)
        ) * (embedded > 0)
        d_sums = (
            weights["input"][-EMBEDDING_SIZE:]
            @ d_embedded.T
            / (batch.word_counts + PRIOR_WORDS)
        )
        return {
            "words": np.array(
                [
                    np.bincount(batch.words, row[cache["owners"]], 1 << WORD_HASH_BITS)
                    for row in d_sums
                ]
            ),
            "input": cache["inputs"].T @ d_embedded,
            "gates": embedded.T @ d_gate_inputs,
            "recurrent": prev_states.mT @ d_gate_inputs,
            "gate_bias": d_gate_inputs.sum(axis=1, keepdims=True),
            "output": d_logits @ cache["hidden"],
        }

    def fit(
        self,
        batches: list[tuple],
        steps: int,
        rng: np.random.Generator,
        learning_rate: float = 0.01,
    ) -> None:
        """Train on (sequences, labels, item weights) batches using Adam with weight decay and learning rate decay."""
        moments = {
            name: np.zeros((2, *values.shape), np.float32)
            for name, values in self.weights.items()
        }
        order = np.concatenate(
            [rng.permutation(len(batches)) for _ in range(steps // len(batches) + 1)]
        )
        for step, batch_idx in enumerate(order[:steps].tolist(), 1):
            step_size = learning_rate * min(1, 2 * (1 - step / steps))
            for name, gradient in self.gradients(*batches[batch_idx]).items():
                first_moment, second_moment = moments[name]
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
                )
                self.weights[name] -= step_size * (update + 0.05 * self.weights[name])


def _iter_time_steps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward item indices for each time step, longest sequences first."""
    order = np.argsort(-lengths, kind="stable")
    bounds = offsets(lengths)
    endpoints = np.stack([bounds[order], bounds[order + 1] - 1])
    strides = np.array([[1], [-1]])
    for step, num_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    ):
        yield endpoints[:, :num_active] + step * strides


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [
        gates[..., start : start + HIDDEN_SIZE]
        for start in range(0, 4 * HIDDEN_SIZE, HIDDEN_SIZE)
    ]
