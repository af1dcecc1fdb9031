"""Training and inference for a bidirectional GRU that classifies every byte in a window.

Windows are byte arrays of shape (time, window). Both directions are computed together along the first axis of the
hidden state, which has shape (direction, unit, window). The second direction processes each window in reverse.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

_EMBEDDING_DIM = 16
# Adam decay rates (beta1, beta2) and the maximum norm for gradient clipping.
_MOMENTUM, _SMOOTHING, _MAX_NORM = 0.9, 0.99, 1.0


class GRUWeights(NamedTuple):
    """GRU parameters. Gate rows are stacked as reset, update and candidate; the embedding supplies their biases."""

    embedding: np.ndarray
    from_byte: np.ndarray
    from_state: np.ndarray
    to_label: np.ndarray
    label_bias: np.ndarray


class _StepActivations(NamedTuple):
    embedded: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    after: np.ndarray


def init_weights(n_labels: int, units: int, rng: np.random.Generator) -> GRUWeights:
    shapes = [
        (256, _EMBEDDING_DIM),
        (2, 3 * units, _EMBEDDING_DIM),
        (2, 3 * units, units),
        (2, n_labels, units),
    ]
    weights = [
        rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32) for shape in shapes
    ]
    network = GRUWeights(*weights, np.zeros((n_labels, 1), np.float32))
    # Initialize the update gate biases to cover timescales from one byte to dozens.
    network.embedding[:, 0], network.from_byte[:, units : 2 * units, 0] = (
        1,
        np.linspace(-1, 2, units),
    )
    return network


def predict_probabilities(network: GRUWeights, windows: np.ndarray) -> np.ndarray:
    """Return the label probabilities at every position, with shape (time, label, window)."""
    return _output_probabilities(network, _unroll(network, windows))


def compute_gradients(
    network: GRUWeights, windows: np.ndarray, labels: np.ndarray
) -> GRUWeights:
    """Compute gradients of the mean per-byte cross-entropy against window labels by backpropagation through time."""
    steps = list(_unroll(network, windows))
    d_logits = _output_probabilities(network, steps)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits /= windows.size

    grads = GRUWeights(*map(np.zeros_like, network))
    units = network.from_state.shape[-1]
    grads.label_bias[:, 0] = d_logits.sum(axis=(0, 2))
    d_state, d_embedded = 0, []
    for step, d_step_logits in zip(
        reversed(steps), _stack_bidirectional(d_logits)[::-1]
    ):
        reset, update = step.gates[:, :units], step.gates[:, units:]
        d_state = d_state + network.to_label.mT @ d_step_logits
        d_candidate = d_state * (1 - update) * (1 - step.proposal**2)
        d_gates = np.concatenate(
            [d_candidate * step.recalled, d_state * (step.before - step.proposal)],
            axis=1,
        )
        d_gates *= 2 * step.gates * (1 - step.gates)
        d_input_proj, d_state_proj = (
            np.concatenate([d_gates, grad], axis=1)
            for grad in (d_candidate, d_candidate * reset)
        )
        grads.to_label[:] += d_step_logits @ step.after.mT
        grads.from_byte[:] += d_input_proj @ step.embedded
        grads.from_state[:] += d_state_proj @ step.before.mT
        d_embedded.append(d_input_proj.mT @ network.from_byte)
        d_state = d_state * update + network.from_state.mT @ d_state_proj
    input_bytes = _stack_bidirectional(windows)[::-1].ravel()
    for column, values in zip(
        grads.embedding.T, np.reshape(d_embedded, (len(input_bytes), -1)).T
    ):
        column[:] = np.bincount(input_bytes, values, 256)
    return grads


def train(
    network: GRUWeights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    lr: float,
) -> None:
    """Train `network` in place with Adam on (windows, labels) batches, decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (windows, labels) in zip(range(1, n_steps + 1), batches):
        grads = compute_gradients(network, windows, labels)
        clip_scale = _MAX_NORM / max(
            np.sqrt(sum(np.sum(grad**2) for grad in grads)), _MAX_NORM
        )
        step_size = (
            lr
            * (1 - (step - 1) / n_steps)
            * (1 - _SMOOTHING**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += (1 - _MOMENTUM) * (clip_scale * grad - first_moment)
            second_moment += (1 - _SMOOTHING) * (
                (clip_scale * grad) ** 2 - second_moment
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _unroll(network: GRUWeights, windows: np.ndarray) -> Iterator[_StepActivations]:
    units = network.from_state.shape[-1]
    state = np.zeros((2, units, windows.shape[1]), network.embedding.dtype)
    for input_bytes in _stack_bidirectional(windows):
        embedded = network.embedding.take(input_bytes, axis=0)
        input_proj = network.from_byte @ embedded.mT
        state_proj = network.from_state @ state
        # Compute the sigmoid via tanh, which is faster in NumPy. Operate in place because this is the hot loop.
        gates = input_proj[:, : 2 * units]
        gates += state_proj[:, : 2 * units]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        recurrent_term = state_proj[:, 2 * units :]
        candidate = gates[:, :units] * recurrent_term
        candidate += input_proj[:, 2 * units :]
        np.tanh(candidate, out=candidate)
        next_state = state - candidate
        next_state *= gates[:, units:]
        next_state += candidate
        yield _StepActivations(
            embedded, state, gates, recurrent_term, candidate, next_state
        )
        state = next_state


def _output_probabilities(
    network: GRUWeights, steps: Iterable[_StepActivations]
) -> np.ndarray:
    direction_logits = np.array([network.to_label @ step.after for step in steps])
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + network.label_bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
