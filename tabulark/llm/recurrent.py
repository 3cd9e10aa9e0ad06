"""A bidirectional GRU that labels every byte of a window, with backpropagation through time.

Windows are the columns of a (step, window) matrix of symbols. Both directions are computed in the same array
operations, so arrays have axes (gate, direction, window, unit), with gates ordered as update, reset, candidate.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256
N_SYMBOLS = 257


class Weights(NamedTuple):
    """GRU parameters. `symbols` holds the forward then the backward input embeddings, including the gate biases."""

    symbols: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    carried: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def initial_weights(n_units: int, n_labels: int, rng: np.random.Generator) -> Weights:
    """Return small random weights. Padding saturates the update gate at 0, so it keeps the state and has no gradient."""
    embeddings = rng.normal(0, 0.3, (3, 2 * N_SYMBOLS, n_units))
    embeddings[0, PADDING::N_SYMBOLS] = -1e4
    recurrent = rng.normal(0, 0.5 / np.sqrt(n_units), (3, 2, n_units, n_units))
    output = rng.normal(0, 0.1, (2, n_labels, n_units))
    return Weights(
        *(
            param.astype(np.float32)
            for param in (embeddings, recurrent, output, np.zeros((n_labels, 1)))
        )
    )


def predict_position_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return label probabilities with axes (step, label, window)."""
    return _probabilities(
        weights, _forward_pass(weights, _to_bidirectional_symbols(windows))
    )


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy over non-padding positions, each using its window's label."""
    symbols = _to_bidirectional_symbols(windows)
    valid_mask = windows != PADDING
    steps = list(_forward_pass(weights, symbols))
    d_logits = _probabilities(weights, steps)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= valid_mask[:, None] / valid_mask.sum()
    d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)

    grads = Weights(*map(np.zeros_like, weights))
    d_input_proj = np.empty((len(steps), 3, *steps[0].state.shape), d_logits.dtype)
    d_state = np.zeros_like(steps[0].state)
    for t in reversed(range(len(steps))):
        prev_state, (update, reset), hidden_proj, candidate, state = steps[t]
        grads.output[...] += d_logits[t] @ state
        d_state += d_logits[t].mT @ weights.output
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * 2 * update * (1 - update)
        d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
        d_input_proj[t] = d_hidden_proj = np.stack([d_update, d_reset, d_candidate])
        d_hidden_proj[2] *= reset
        grads.recurrent[...] += prev_state.mT @ d_hidden_proj
        d_state = d_state * (1 - update) + (d_hidden_proj @ weights.recurrent.mT).sum(
            axis=0
        )
    for gate, unit in np.ndindex(3, d_state.shape[-1]):
        grads.symbols[gate, :, unit] = np.bincount(
            symbols.ravel(), d_input_proj[:, gate, ..., unit].ravel(), 2 * N_SYMBOLS
        )
    grads.bias[:, 0] = d_logits[:, 0].sum(axis=(0, 2))
    return grads


def _to_bidirectional_symbols(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1] + N_SYMBOLS], axis=1).astype(np.intp)


def _forward_pass(weights: Weights, symbols: np.ndarray) -> Iterator[_Step]:
    state = np.zeros(
        (*symbols.shape[1:], weights.symbols.shape[-1]), weights.symbols.dtype
    )
    for step_symbols in symbols:
        input_proj = weights.symbols.take(step_symbols, axis=1)
        hidden_proj = state @ weights.recurrent
        gates, candidate = input_proj[:2], input_proj[2]
        # Update in place because this is the hot loop. (1 + tanh(x)) / 2 equals sigmoid(2x).
        gates += hidden_proj[:2]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[1] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, candidate - state
        state *= gates[0]
        state += prev_state
        yield _Step(prev_state, gates, hidden_proj[2], candidate, state)


def _probabilities(
    weights: Weights, steps: Iterator[_Step] | list[_Step]
) -> np.ndarray:
    direction_logits = np.stack([weights.output @ step.state.mT for step in steps])
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + weights.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
