"""A small bidirectional gated recurrent unit (GRU) network that classifies every byte of a window.

Gates use a hard sigmoid and the candidate state uses softsign, both much cheaper than the usual
exponential activations. Each time step is vectorized over both directions and all windows in a batch.
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

PADDING = 256
"""The token used to right-pad a window. It leaves the hidden state unchanged."""

_VOCAB_SIZE = 257
_UPDATE, _RESET, _CANDIDATE = range(3)


class BidirectionalGRU(NamedTuple):
    """Network weights. In the shapes below, the gate axis is ordered as update, reset, candidate."""

    inputs: np.ndarray  # (gate, direction * token, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    outputs: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class, 1)

    @classmethod
    def random(cls, units: int, num_classes: int, rng: np.random.Generator) -> Self:
        """Randomly initialize a network, biasing the update gates to give each unit a different memory timescale."""
        inputs = rng.normal(
            0, [[[0.02]], [[0.02]], [[0.5]]], (3, 2 * _VOCAB_SIZE, units)
        )
        inputs[_UPDATE] += np.geomspace(0.08, 0.9, units)
        inputs[_RESET] += 0.7
        inputs[_UPDATE, PADDING::_VOCAB_SIZE] = -1e4
        recurrent = rng.normal(0, units**-0.5, (3, 2, units, units)) * np.reshape(
            [0.1, 0.1, 1], (3, 1, 1, 1)
        )
        outputs = rng.normal(0, units**-0.5, (2, num_classes, units))
        return cls(
            *(
                array.astype(np.float32)
                for array in (inputs, recurrent, outputs, np.zeros((num_classes, 1)))
            )
        )

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (class, position, window), given one window of tokens per row."""
        return self._classify(self._run(_bidirectional_indices(windows)))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Self:
        """Compute the gradients of the mean per-byte cross-entropy loss using backpropagation through time."""
        token_ids = _bidirectional_indices(windows)
        tape = []
        states = self._run(token_ids, tape)
        units = states.shape[-1]

        grad_logits = self._classify(states)
        mask = windows.T != PADDING
        grad_logits[labels, :, np.arange(len(windows))] -= 1
        grad_logits *= mask / mask.sum()
        grad_by_direction = np.stack([grad_logits, grad_logits[:, ::-1]]).reshape(
            2, len(grad_logits), -1
        )
        grad_from_outputs = (grad_by_direction.mT @ self.outputs).reshape(
            states[:, 1:].shape
        )

        grad_inputs = np.empty((3, *token_ids.shape, units), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = np.zeros_like(states[:, 0])
        for step, (gates, hidden_proj, candidate) in reversed(list(enumerate(tape))):
            grad_state += grad_from_outputs[:, step]
            prev_state = states[:, step]
            grad_gates = np.empty_like(grad_inputs[:, step])
            grad_gates[_CANDIDATE] = (
                grad_state * gates[_UPDATE] * (1 - np.abs(candidate)) ** 2
            )
            grad_gates[_UPDATE] = grad_state * (candidate - prev_state)
            grad_gates[_RESET] = grad_gates[_CANDIDATE] * hidden_proj
            grad_gates[:_CANDIDATE] *= (gates > 0) & (gates < 1)
            grad_inputs[:, step] = grad_gates
            grad_gates[_CANDIDATE] *= gates[_RESET]
            grad_recurrent += prev_state.mT @ grad_gates
            grad_state = grad_state * (1 - gates[_UPDATE]) + (
                grad_gates @ self.recurrent.mT
            ).sum(axis=0)

        flat_indices = (token_ids.reshape(-1, 1) * units + np.arange(units)).ravel()
        grad_by_token = [
            np.bincount(flat_indices, grad.ravel(), self.inputs[0].size)
            for grad in grad_inputs
        ]
        return type(self)(
            np.reshape(grad_by_token, self.inputs.shape),
            grad_recurrent,
            grad_by_direction @ states[:, 1:].reshape(2, -1, units),
            grad_by_direction[0].sum(axis=1, keepdims=True),
        )

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Update the weights in place, taking one Adam step per learning rate and ``(windows, labels)`` batch."""
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self] for _ in range(2)
        )
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
            gradients = self.gradients(*batch)
            clip_scale = 1 / max(
                1.0,
                sum(float(np.square(gradient).sum()) for gradient in gradients) ** 0.5,
            )
            for weights, gradient, m, v in zip(
                self, gradients, first_moments, second_moments
            ):
                m += 0.1 * (clip_scale * gradient - m)
                v += 0.01 * (np.square(clip_scale * gradient) - v)
                weights -= (
                    lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                )

    def _run(self, token_ids: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Run the forward pass and return hidden states of shape (direction, step, window, unit).

        The initial zero state is included. If given, ``tape`` records each step's activations for backpropagation.
        """
        steps, _, batch_size = token_ids.shape
        states = np.zeros(
            (2, steps + 1, batch_size, self.inputs.shape[-1]), self.inputs.dtype
        )
        state = states[:, 0].copy()
        for step in range(steps):
            input_proj = self.inputs.take(token_ids[step], axis=1)
            hidden_proj = state @ self.recurrent
            gates = input_proj[:_CANDIDATE]
            candidate = input_proj[_CANDIDATE]
            gates += hidden_proj[:_CANDIDATE]
            gates.clip(0, 1, out=gates)
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            candidate /= 1 + np.abs(candidate)
            state += gates[_UPDATE] * (candidate - state)
            states[:, step + 1] = state
            if tape is not None:
                tape.append((gates, hidden_proj[_CANDIDATE], candidate))
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        _, steps, batch_size, units = states[:, 1:].shape
        forward, backward = (
            self.outputs @ states[:, 1:].reshape(2, -1, units).mT
        ).reshape(2, -1, steps, batch_size)
        logits = forward + backward[:, ::-1] + self.bias[:, :, None]
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (step, direction, window)."""
    return np.stack([windows.T, windows.T[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )
