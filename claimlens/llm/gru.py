"""A bidirectional GRU (Cho et al., 2014) that classifies every byte in a window.

The gates use hard sigmoid activations and the candidate state uses softsign. Neither needs exponentials, which makes a
pass over a corpus about twice as fast.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Padding byte for short windows; never occurs in UTF-8. Its update gate is 0, so it leaves the hidden state unchanged.
PAD = 0xFF

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02
_MAX_GRADIENT_NORM = 1.0


class Network(NamedTuple):
    """Network parameters, or their gradients."""

    inputs: np.ndarray  # (direction, gate, byte, unit)
    recurrent: np.ndarray  # (direction, gate, unit, unit)
    outputs: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label, 1)


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_network(
    units: int, labels: int, rng: np.random.Generator, dtype: type = np.float32
) -> Network:
    """Initialize a network with small random weights and gate activations centered on 0.5."""
    inputs = rng.normal(0, 0.1, (2, 3, 256, units))
    inputs[:, _UPDATE] += np.linspace(0.15, 0.85, units)
    inputs[:, _RESET] += 0.5
    inputs[:, _UPDATE, PAD] = -1e4
    other_weights = rng.normal(0, 0.1, (2, 3, units, units)), rng.normal(
        0, 0.3, (2, labels, units)
    )
    return Network(
        *(
            param.astype(dtype)
            for param in (inputs, *other_weights, np.zeros((labels, 1)))
        )
    )


def predict_positions(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (label, position, window), given one byte window per row. Padding gets 0."""
    columns = np.ascontiguousarray(windows.T)
    states = np.empty(
        (2, *columns.shape, network.recurrent.shape[-1]), network.bias.dtype
    )
    for direction, order in enumerate(_DIRECTIONS):
        for state_view, step in zip(
            states[direction, order], _forward_steps(network, direction, columns[order])
        ):
            state_view[...] = step.state
    return _compute_probabilities(network, states).reshape(-1, *columns.shape) * (
        columns != PAD
    )


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean cross-entropy over non-padding bytes, using backpropagation through time."""
    columns = np.ascontiguousarray(windows.T)
    units = network.recurrent.shape[-1]
    traces = [
        list(_forward_steps(network, direction, columns[order]))
        for direction, order in enumerate(_DIRECTIONS)
    ]
    states = np.array(
        [
            [step.state for step in trace[order]]
            for trace, order in zip(traces, _DIRECTIONS)
        ]
    )

    d_logits = _compute_probabilities(network, states)
    valid_mask = columns.ravel() != PAD
    d_logits[np.tile(labels, len(columns)), np.arange(columns.size)] -= 1
    d_logits *= valid_mask / max(valid_mask.sum(), 1)

    grads = Network(*map(np.zeros_like, network))
    grads.bias[:] = d_logits.sum(axis=1, keepdims=True)
    grads.outputs[:] = d_logits @ states.reshape(2, -1, units)
    for direction, (trace, order) in enumerate(zip(traces, _DIRECTIONS)):
        d_states = (d_logits.T @ network.outputs[direction]).reshape(
            *columns.shape, units
        )[order]
        d_inputs, d_recurrent = _backprop_through_time(
            network.recurrent[direction], trace, d_states
        )
        prev_states = np.concatenate([step.before for step in trace])
        grads.recurrent[direction] = prev_states.T @ d_recurrent.reshape(3, -1, units)
        flat_indices = (
            columns[order].reshape(-1, 1).astype(np.intp) * units + np.arange(units)
        ).ravel()
        for gate in range(3):
            grads.inputs[direction, gate].flat = np.bincount(
                flat_indices, d_inputs[gate].ravel(), 256 * units
            )
    return grads


def train(
    windows: np.ndarray, labels: np.ndarray, units: int, steps: int, seed: int
) -> Network:
    """Train a network with Adam on random mini-batches of windows. Labels must be zero-based."""
    rng = np.random.default_rng(seed)
    network = init_network(units, labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(windows), size=_BATCH_WINDOWS)
        grads = compute_gradients(network, windows[batch], labels[batch])
        clip_divisor = max(
            1.0,
            np.sqrt(sum(np.square(grad).sum() for grad in grads)) / _MAX_GRADIENT_NORM,
        )
        step_size = (
            _LEARNING_RATE
            * min(1.0, 2 - 2 * (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / clip_divisor - first_moment)
            second_moment += 0.01 * (np.square(grad / clip_divisor) - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-5)
    return network


def _forward_steps(
    network: Network, direction: int, columns: np.ndarray
) -> Iterator[_Step]:
    """Run the forward pass in one direction, vectorized over all windows, yielding one step per byte position."""
    inputs = network.inputs[direction]
    recurrent = network.recurrent[direction]
    state = np.zeros((columns.shape[1], recurrent.shape[-1]), recurrent.dtype)
    for column in columns:
        input_proj = inputs.take(column, axis=1)
        hidden_proj = state @ recurrent
        gates = input_proj[:_CANDIDATE]
        candidate = input_proj[_CANDIDATE]
        gates += hidden_proj[:_CANDIDATE]
        gates.clip(0, 1, out=gates)
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        candidate /= 1 + np.abs(candidate)
        prev_state = state
        state = state + gates[_UPDATE] * (candidate - state)
        yield _Step(prev_state, gates, hidden_proj[_CANDIDATE], candidate, state)


def _backprop_through_time(
    recurrent: np.ndarray, trace: list[_Step], d_states: np.ndarray
) -> np.ndarray:
    """Return gradients for the input and recurrent projections, each of shape (gate, position, window, unit)."""
    grads = np.empty((2, 3, *d_states.shape), d_states.dtype)
    recurrent_t = np.ascontiguousarray(recurrent.transpose(0, 2, 1))
    d_prev_state = 0
    for position, (prev_state, gates, hidden_proj, candidate, _) in reversed(
        list(enumerate(trace))
    ):
        d_input, d_recurrent = grads[:, :, position]
        d_state = d_states[position] + d_prev_state
        d_input[_CANDIDATE] = (
            d_state * gates[_UPDATE] * np.square(1 - np.abs(candidate))
        )
        d_input[_UPDATE] = d_state * (candidate - prev_state)
        d_input[_RESET] = d_input[_CANDIDATE] * hidden_proj
        d_input[:_CANDIDATE] *= (gates > 0) & (gates < 1)
        d_recurrent[:] = d_input
        d_recurrent[_CANDIDATE] *= gates[_RESET]
        d_prev_state = d_state * (1 - gates[_UPDATE]) + (d_recurrent @ recurrent_t).sum(
            axis=0
        )
    return grads


def _compute_probabilities(network: Network, states: np.ndarray) -> np.ndarray:
    forward_states, backward_states = states.reshape(2, -1, states.shape[-1])
    logits = (
        network.outputs[0] @ forward_states.T
        + network.outputs[1] @ backward_states.T
        + network.bias
    )
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
