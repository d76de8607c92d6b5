"""A small bidirectional GRU that labels every position of a byte sequence.

Sequences are batched as the columns of a ``(seq_len, batch_size)`` array, so each time step takes
only a few matrix operations. The cell follows Cho et al., "Learning phrase representations
using RNN encoder-decoder for statistical machine translation" (2014).
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Padding token for short sequences. Its update gate is zero, so the hidden state is unchanged.
PADDING = 256

_UPDATE, _RESET, _CANDIDATE = range(3)


class Network(NamedTuple):
    """GRU weights or their gradients. The first axis is the direction: forward, then backward.

    Attributes:
        inputs: ``(2, gate, token, hidden)``, each token's contribution to each gate.
        recurrent: ``(2, gate, hidden, hidden)``.
        outputs: ``(2, label, hidden)``.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray


def init_network(n_labels: int, hidden_size: int, rng: np.random.Generator) -> Network:
    """Initialize random weights, biasing the update gates to retain state over several bytes."""
    scale = hidden_size**-0.5
    inputs = rng.normal(0, 0.3, (2, 3, PADDING + 1, hidden_size))
    inputs[:, _UPDATE] += np.linspace(-3, 1, hidden_size)
    inputs[:, _UPDATE, PADDING] = -1e4
    recurrent = rng.normal(0, scale, (2, 3, hidden_size, hidden_size))
    outputs = rng.normal(0, scale, (2, n_labels, hidden_size))
    return Network(
        *(weights.astype(np.float32) for weights in (inputs, recurrent, outputs))
    )


def predict_position_probabilities(
    network: Network, tokens: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return per-position label probabilities with shape ``(seq_len, n_labels, batch_size)``.

    If ``cache`` is given, each step's activations are appended to it for ``compute_gradients``.
    """
    seq_len, batch_size = tokens.shape
    _, n_labels, hidden_size = network.outputs.shape
    scores = np.zeros((seq_len, n_labels, batch_size), network.outputs.dtype)
    for direction, (inputs, recurrent, outputs) in enumerate(zip(*network)):
        state = np.zeros((batch_size, hidden_size), scores.dtype)
        for t in reversed(range(seq_len)) if direction else range(seq_len):
            state_proj = state @ recurrent
            gates = inputs.take(tokens[t], axis=1)
            gates[:_CANDIDATE] += state_proj[:_CANDIDATE]
            _sigmoid_in_place(gates[:_CANDIDATE])
            update, reset, candidate = gates
            candidate += reset * state_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            prev_state = state
            state = state + update * (candidate - state)
            scores[t] += outputs @ state.T
            if cache is not None:
                cache.append(
                    (direction, t, prev_state, state_proj[_CANDIDATE], gates, state)
                )
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def compute_gradients(
    network: Network, tokens: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Return the mean cross-entropy loss over non-padding positions and its gradients.

    Uses backpropagation through time. ``labels`` has one label per sequence.
    """
    cache: list = []
    d_logits = predict_position_probabilities(network, tokens, cache)
    mask = tokens != PADDING
    loss_weights = (mask / mask.sum()).astype(d_logits.dtype)
    target_index = (slice(None), labels, np.arange(len(labels)))
    loss = -float((np.log(d_logits[target_index] + 1e-30) * loss_weights).sum())
    d_logits[target_index] -= 1
    d_logits *= loss_weights[:, None, :]

    grads = Network(*map(np.zeros_like, network))
    one_hot = np.eye(PADDING + 1, dtype=d_logits.dtype)
    d_state_next = [0.0, 0.0]
    for direction, t, prev_state, state_proj, gates, state in reversed(cache):
        update, reset, candidate = gates
        grads.outputs[direction] += d_logits[t] @ state
        d_state = d_state_next[direction] + d_logits[t].T @ network.outputs[direction]

        d_gates = np.empty_like(gates)
        d_gates[_UPDATE] = d_state * (candidate - prev_state) * update * (1 - update)
        d_gates[_CANDIDATE] = d_state * update * (1 - candidate * candidate)
        d_gates[_RESET] = d_gates[_CANDIDATE] * state_proj * reset * (1 - reset)
        grads.inputs[direction] += one_hot[tokens[t]].T @ d_gates

        d_gates[_CANDIDATE] *= reset
        grads.recurrent[direction] += prev_state.T @ d_gates
        d_prev_by_gate = d_gates @ network.recurrent[direction].transpose(0, 2, 1)
        d_state_next[direction] = d_state * (1 - update) + d_prev_by_gate.sum(axis=0)
    return loss, grads


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    lr_schedule: Iterable[float],
) -> None:
    """Train ``network`` in place with Adam, on one batch of tokens and labels per learning rate."""
    first_moments, second_moments = (
        list(map(np.zeros_like, network)) for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(lr_schedule, batches), start=1):
        _, grads = compute_gradients(network, *batch)
        clip_divisor = max(
            1.0, float(sum(np.square(grad).sum() for grad in grads)) ** 0.5
        )
        bias_corrected_lr = lr * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for weight, grad, m, v in zip(network, grads, first_moments, second_moments):
            grad /= clip_divisor
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            weight -= bias_corrected_lr * m / (np.sqrt(v) + 1e-6)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
