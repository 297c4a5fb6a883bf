"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a window.

Windows are arrays of shape (position, window), padded with ``PADDING``.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PADDING = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """GRU weights or their gradients. The gate order is update, reset, candidate."""

    inputs: np.ndarray  # shape: (direction, gate, symbol, unit)
    recurrent: np.ndarray  # shape: (direction, gate, unit, unit)
    readout: np.ndarray  # shape: (direction, label, unit)
    bias: np.ndarray  # shape: (label, 1)


def init_network(
    hidden_size: int, num_labels: int, rng: np.random.Generator
) -> Network:
    """Initialise random weights. Padding zeroes the update gate, leaving the state unchanged."""
    inputs = rng.normal(0, 0.3, (2, 3, PADDING + 1, hidden_size))
    inputs[:, 0] -= np.linspace(
        0, 3, hidden_size
    )  # give each unit a different initial timescale
    inputs[:, 0, PADDING] = -1e4
    recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
    readout = rng.normal(0, hidden_size**-0.5, (2, num_labels, hidden_size))
    weights = inputs, recurrent, readout, np.zeros((num_labels, 1))
    return Network(*(param.astype(np.float32) for param in weights))


def label_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return per-byte label probabilities of shape (label, position, window), 0 at padding."""
    states = [
        _forward_pass(network, direction, windows[time_slice])
        for direction, time_slice in enumerate(_DIRECTIONS)
    ]
    return _softmax(network, states) * (windows != PADDING)


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
    gates = [], []
    states = [
        _forward_pass(network, d, windows[time_slice], gates[d])
        for d, time_slice in enumerate(_DIRECTIONS)
    ]
    grad_logits = _softmax(network, states)
    valid_mask = windows != PADDING
    grad_logits[labels, :, np.arange(len(labels))] -= 1
    grad_logits *= valid_mask / valid_mask.sum()

    grads = Network(*map(np.zeros_like, network))
    grads.bias[:, 0] = grad_logits.sum((1, 2))
    for direction, time_slice in enumerate(_DIRECTIONS):
        grads.readout[direction] = np.tensordot(
            grad_logits[:, time_slice], states[direction][1:], 2
        )
        grad_output = np.tensordot(
            grad_logits[:, time_slice], network.readout[direction], (0, 0)
        )
        grad_input_proj, grad_hidden_proj = _backward_pass(
            network.recurrent[direction],
            states[direction],
            gates[direction],
            grad_output,
        )
        prev_states = states[direction][:-1].reshape(windows.size, -1)
        grads.recurrent[direction] = prev_states.T @ grad_hidden_proj.reshape(
            3, windows.size, -1
        )
        symbols, symbol_indices = np.unique(
            windows[time_slice].ravel(), return_inverse=True
        )
        one_hot = (symbol_indices == np.arange(len(symbols))[:, None]).astype(
            grad_input_proj.dtype
        )
        grads.inputs[direction][:, symbols] = one_hot @ grad_input_proj.reshape(
            3, windows.size, -1
        )
    return grads


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Take one Adam step per batch of windows and labels, with gradient norm clipping."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, (learning_rate, (windows, labels)) in enumerate(
        zip(learning_rates, batches), 1
    ):
        grads = compute_gradients(network, windows, labels)
        clip_divisor = max(1.0, sum(float((g**2).sum()) for g in grads) ** 0.5)
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / clip_divisor - first_moment)
            second_moment += 0.01 * ((grad / clip_divisor) ** 2 - second_moment)
            weights -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )


def _forward_pass(
    network: Network, direction: int, windows: np.ndarray, gates: list | None = None
) -> np.ndarray:
    """Return the initial zero state followed by the hidden state after each byte.

    If ``gates`` is given, each step's activations are appended to it for backpropagation.
    """
    inputs = network.inputs[direction]
    recurrent = network.recurrent[direction]
    states = np.zeros(
        (len(windows) + 1, windows.shape[1], inputs.shape[-1]), inputs.dtype
    )
    for symbols, state, next_state in zip(windows, states, states[1:]):
        input_proj = inputs.take(symbols, axis=1)
        hidden_proj = state @ recurrent
        update, reset = 0.5 + 0.5 * np.tanh(0.5 * (input_proj[:2] + hidden_proj[:2]))
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        np.add(state, update * (candidate - state), out=next_state)
        if gates is not None:
            gates.append((update, reset, candidate, hidden_proj[2]))
    return states


def _backward_pass(
    recurrent: np.ndarray, states: np.ndarray, gates: list, grad_output: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate to ``input_proj`` and ``hidden_proj`` at every step of ``_forward_pass``."""
    grad_input_proj, grad_hidden_proj = np.empty(
        (2, 3, *grad_output.shape), grad_output.dtype
    )
    grad_state = np.zeros_like(states[0])
    for step, (update, reset, candidate, candidate_hidden_proj) in reversed(
        list(enumerate(gates))
    ):
        grad_state += grad_output[step]
        grad_candidate = grad_state * update * (1 - candidate**2)
        grad_input_proj[0, step] = (
            grad_state * (candidate - states[step]) * update * (1 - update)
        )
        grad_input_proj[1, step] = (
            grad_candidate * candidate_hidden_proj * reset * (1 - reset)
        )
        grad_input_proj[2, step] = grad_candidate
        grad_hidden_proj[:2, step], grad_hidden_proj[2, step] = (
            grad_input_proj[:2, step],
            grad_candidate * reset,
        )
        grad_state = grad_state * (1 - update) + (
            grad_hidden_proj[:, step] @ recurrent.swapaxes(1, 2)
        ).sum(0)
    return grad_input_proj, grad_hidden_proj


def _softmax(network: Network, states: list[np.ndarray]) -> np.ndarray:
    logits = network.bias[:, :, None]
    for readout, hidden_states, time_slice in zip(network.readout, states, _DIRECTIONS):
        flat_logits = readout @ hidden_states[1:].reshape(-1, hidden_states.shape[-1]).T
        logits = (
            logits
            + flat_logits.reshape(len(readout), len(hidden_states) - 1, -1)[
                :, time_slice
            ]
        )
    exp_logits = np.exp(logits - logits.max(0))
    return exp_logits / exp_logits.sum(0)
