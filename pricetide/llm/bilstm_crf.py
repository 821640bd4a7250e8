"""A bidirectional LSTM with a linear-chain CRF output layer (Lample et al., 2016), implemented in numpy.

Arrays hold batches of equal-length sequences. Time is the first axis and batch the last, so that each step takes
one matrix product and a few passes over contiguous memory. An axis of length 2 indexes the LSTM direction.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

OUTSIDE = 0


class _StepCache(NamedTuple):
    """Inputs and activations of both LSTMs at one step. ``gates`` holds input, forget, output and candidate."""

    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


class BiLstmCrf:
    """Sequence tagger that assigns one tag per symbol. An untrained model always predicts ``OUTSIDE``."""

    def __init__(
        self,
        symbols: int,
        tags: int,
        hidden: int = 16,
        embedding: int = 8,
        seed: int = 0,
    ):
        rng = np.random.default_rng(seed)
        weights = {
            "embedding": rng.normal(0, 1, (embedding, symbols)),
            "gates": rng.normal(
                0,
                0.5 / np.sqrt(hidden + embedding),
                (2, 4 * hidden, hidden + embedding + 1),
            ),
            "output": np.zeros((2, tags, hidden)),
            "bias": 3.0 * (np.arange(tags) == OUTSIDE)[:, None],
            "transitions": np.zeros((tags, tags)),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }
        self.hidden, self.tags = hidden, tags

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the most probable tag sequences using Viterbi decoding."""
        transitions = self.weights["transitions"]
        best_scores = self._emissions(symbols, self._steps(symbols))
        batch_transitions = np.repeat(transitions[:, :, None], symbols.shape[1], axis=2)
        path_scores = _aligned_zeros(batch_transitions.shape, batch_transitions.dtype)
        outside_scores = best_scores[0, OUTSIDE].copy()
        for t in range(1, len(best_scores)):
            outside_scores = best_scores[t, OUTSIDE] + (
                outside_scores + transitions[OUTSIDE, OUTSIDE]
            )
            best_scores[t] += np.add(
                best_scores[t - 1][:, None], batch_transitions, out=path_scores
            ).max(axis=0)

        # Skip backtracking for sequences where the all-OUTSIDE path is already optimal.
        tagged_indices = np.flatnonzero(best_scores[-1].max(axis=0) > outside_scores)
        best_scores = best_scores[:, :, tagged_indices]
        tags = np.full(symbols.shape, OUTSIDE, np.int16)
        tags[-1, tagged_indices] = next_tags = best_scores[-1].argmax(axis=0)
        for t in range(len(best_scores) - 2, -1, -1):
            tags[t, tagged_indices] = next_tags = (
                best_scores[t] + transitions[:, next_tags]
            ).argmax(axis=0)
        return tags

    def fit(
        self,
        batches: Sequence[tuple[np.ndarray, np.ndarray]],
        learning_rate: float = 0.03,
    ) -> None:
        """Run one Adam step per ``(symbols, tags)`` batch, decaying the learning rate towards zero."""
        first_moment = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        second_moment = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        for step, (symbols, tags) in enumerate(batches, 1):
            step_size = learning_rate * min(1, 3 * (1 - (step - 1) / len(batches)))
            for name, gradient in self.loss_and_gradients(symbols, tags)[1].items():
                first_moment[name] += 0.1 * (gradient - first_moment[name])
                second_moment[name] += 0.02 * (gradient**2 - second_moment[name])
                denominator = np.sqrt(second_moment[name] / (1 - 0.98**step)) + 1e-6
                self.weights[name] -= (
                    step_size * first_moment[name] / (1 - 0.9**step) / denominator
                )

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the negative log-likelihood of the tags and its gradient with respect to each weight."""
        steps = [_StepCache(*map(np.copy, step)) for step in self._steps(symbols)]
        loss, grad_emissions, grad_transitions = self._chain_loss(
            self._emissions(symbols, iter(steps)), tags
        )
        grad_output = _stack_bidirectional(grad_emissions)
        hidden = np.stack([step.hidden for step in steps])
        return loss, {
            **self._through_time(
                symbols, steps, self.weights["output"].mT @ grad_output
            ),
            "output": (grad_output @ hidden.mT).sum(axis=0),
            "bias": grad_emissions.sum(axis=(0, 2))[:, None],
            "transitions": grad_transitions,
        }

    def _steps(self, symbols: np.ndarray) -> Iterator[_StepCache]:
        """Yield each step of the LSTM forward pass. Buffers are reused, so consume or copy a step before advancing."""
        embedding = self.weights["embedding"]
        weights = self.weights["gates"]
        batch_size = symbols.shape[1]
        buffer_dims = (
            weights.shape[2],
            4 * self.hidden,
            self.hidden,
            self.hidden,
            self.hidden,
        )
        inputs, gate_buffer, cell, prev_cell, tanh_cell = (
            _aligned_zeros((2, dim, batch_size), weights.dtype) for dim in buffer_dims
        )
        gates = gate_buffer.reshape(2, 4, self.hidden, batch_size)
        hidden = inputs[:, : self.hidden]
        sigmoid_gates, (input_gate, forget_gate, output_gate, candidate) = gates[
            :, :3
        ], gates.swapaxes(0, 1)
        inputs[:, -1] = 1
        for step_symbols in _stack_bidirectional(symbols):
            for direction in range(2):
                embedding.take(
                    step_symbols[direction],
                    axis=1,
                    out=inputs[direction, self.hidden : -1],
                    mode="clip",
                )
            np.tanh(np.matmul(weights, inputs, out=gate_buffer), out=gate_buffer)
            # A sigmoid is a scaled and shifted tanh, so one tanh pass covers all four gates.
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            cell, prev_cell = prev_cell, cell
            np.multiply(forget_gate, prev_cell, out=cell)
            cell += np.multiply(input_gate, candidate, out=tanh_cell)
            np.multiply(output_gate, np.tanh(cell, out=tanh_cell), out=hidden)
            yield _StepCache(inputs, gates, prev_cell, tanh_cell, hidden)

    def _emissions(
        self, symbols: np.ndarray, steps: Iterator[_StepCache]
    ) -> np.ndarray:
        scores = np.tile(self.weights["bias"], (symbols.shape[0], 1, symbols.shape[1]))
        for t, step in enumerate(steps):
            forward, backward = self.weights["output"] @ step.hidden
            scores[t] += forward
            scores[-1 - t] += backward
        return scores

    def _chain_loss(
        self, emissions: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the CRF loss and gradients (expected minus observed counts) with the forward-backward algorithm."""
        transitions = self.weights["transitions"]
        exp_transitions = np.exp(transitions, dtype=np.float64)
        exp_emissions = np.exp(emissions, dtype=np.float64)
        forward = exp_emissions.copy()
        backward = np.ones_like(exp_emissions)
        normalizers = np.empty_like(exp_emissions[:, :1])
        for t in range(len(exp_emissions)):
            if t:
                forward[t] *= exp_transitions.T @ forward[t - 1]
            normalizers[t] = forward[t].sum(axis=0)
            forward[t] /= normalizers[t]
        exp_emissions /= normalizers
        for t in range(len(exp_emissions) - 1, 0, -1):
            backward[t - 1] = exp_transitions @ (exp_emissions[t] * backward[t])

        one_hot_tags = (tags[:, None] == np.arange(self.tags)[:, None]).astype(
            np.float64
        )
        observed_transitions = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
        expected_transitions = exp_transitions * (
            forward[:-1] @ (exp_emissions * backward)[1:].mT
        ).sum(axis=0)
        loss = (
            np.log(normalizers).sum()
            - (one_hot_tags * emissions).sum()
            - (observed_transitions * transitions).sum()
        )
        return (
            loss,
            (forward * backward - one_hot_tags).astype(emissions.dtype),
            expected_transitions - observed_transitions,
        )

    def _through_time(
        self, symbols: np.ndarray, steps: list[_StepCache], grad_hidden: np.ndarray
    ) -> dict[str, np.ndarray]:
        weights = self.weights["gates"]
        grad_weights = np.zeros_like(weights)
        grad_embedded_inputs = []
        grad_from_next = 0
        grad_cell = 0
        for step, grad_from_output in zip(reversed(steps), grad_hidden[::-1]):
            input_gate, forget_gate, output_gate, candidate = step.gates.swapaxes(0, 1)
            grad_state = grad_from_output + grad_from_next
            grad_cell = grad_cell + grad_state * output_gate * (
                1 - step.squashed_cell**2
            )
            grad_gates = [
                grad_cell * candidate * 2 * input_gate * (1 - input_gate),
                grad_cell * step.cell_before * 2 * forget_gate * (1 - forget_gate),
                grad_state * step.squashed_cell * 2 * output_gate * (1 - output_gate),
                grad_cell * input_gate * (1 - candidate**2),
            ]
            grad_preactivations = np.concatenate(grad_gates, axis=1)
            grad_weights += grad_preactivations @ step.inputs.mT
            grad_inputs = weights.mT @ grad_preactivations
            grad_from_next = grad_inputs[:, : self.hidden]
            grad_cell = grad_cell * forget_gate
            grad_embedded_inputs.append(grad_inputs[:, self.hidden : -1])

        symbol_ids = _stack_bidirectional(symbols)[::-1].ravel()
        vocab_size = self.weights["embedding"].shape[1]
        grad_embedding = [
            np.bincount(symbol_ids, row.ravel(), vocab_size)
            for row in np.moveaxis(np.stack(grad_embedded_inputs), 2, 0)
        ]
        return {"gates": grad_weights, "embedding": np.stack(grad_embedding)}


def _stack_bidirectional(sequences: np.ndarray) -> np.ndarray:
    return np.stack([sequences, sequences[::-1]], axis=1)


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed array aligned to a cache line, which speeds up wide SIMD instructions."""
    num_bytes = np.prod(shape) * dtype.itemsize
    buffer = np.zeros(num_bytes + 64, np.uint8)
    return buffer[-buffer.ctypes.data % 64 :][:num_bytes].view(dtype).reshape(shape)
