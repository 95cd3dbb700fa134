"""NumPy forward and backward passes for a bidirectional GRU with attention pooling."""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


def initial_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights, with signs chosen so that every input initially increases the logit.

    The first axis of the recurrent weights is the direction; the second stacks update, reset and candidate.
    """
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "state": (2, 3 * n_hidden, n_hidden),
        "key": (n_hidden, 2 * n_hidden),
        "attention": (n_hidden,),
        "output": (2 * n_hidden,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3 * n_hidden, 1)), "bias": np.full(1, -2.0)}
    candidate_weights = weights["input"][:, 2 * n_hidden :]
    candidate_weights[:] = np.copysign(
        candidate_weights, weights["output"].reshape(2, n_hidden, 1)
    )
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass(NamedTuple):
    """One logit per window, plus the activations cached for the backward pass. The last axis is the window."""

    logits: np.ndarray
    gates: np.ndarray
    states: np.ndarray
    outputs: np.ndarray
    keys: np.ndarray
    attention: np.ndarray


def forward(weights: Weights, inputs: np.ndarray, word_mask: np.ndarray) -> ForwardPass:
    """Run the bidirectional GRU on `inputs` of shape (step, window, feature) and pool the steps in `word_mask`."""
    n_steps, n_windows, _ = inputs.shape
    n_hidden = weights["state"].shape[-1]
    gates = np.empty((n_steps, 2, 3 * n_hidden, n_windows), inputs.dtype)
    for direction, steps in enumerate((inputs, inputs[::-1])):
        np.matmul(
            weights["input"][direction], steps.swapaxes(1, 2), out=gates[:, direction]
        )

    states = np.zeros((n_steps + 1, 2, n_hidden, n_windows), inputs.dtype)
    for gate, state, next_state in zip(gates, states, states[1:]):
        state_proj = weights["state"] @ state
        gate += weights["gate_bias"]
        update_reset = gate[:, : 2 * n_hidden]
        candidate = gate[:, 2 * n_hidden :]
        update_reset[:] = 0.5 + 0.5 * np.tanh(
            update_reset + state_proj[:, : 2 * n_hidden]
        )
        np.tanh(
            candidate + update_reset[:, n_hidden:] * state_proj[:, 2 * n_hidden :],
            out=candidate,
        )
        np.add(
            candidate, update_reset[:, :n_hidden] * (state - candidate), out=next_state
        )

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    keys = np.tanh(weights["key"] @ outputs)
    scores = np.where(word_mask, weights["attention"] @ keys, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (weights["output"] @ outputs)).sum(axis=0) + weights["bias"]
    return ForwardPass(logits, gates, states, outputs, keys, attention)


def backward(
    weights: Weights, inputs: np.ndarray, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate `d_logits` and return the loss gradients with respect to the weights and the inputs."""
    n_hidden = weights["state"].shape[-1]
    d_values = cache.attention * d_logits
    d_scores = d_values * (
        weights["output"] @ cache.outputs - cache.logits + weights["bias"]
    )
    d_keys = weights["attention"][:, None] * d_scores[:, None] * (1 - cache.keys**2)
    d_outputs = (
        weights["output"][:, None] * d_values[:, None] + weights["key"].T @ d_keys
    )
    d_states = np.stack([d_outputs[:, :n_hidden], d_outputs[::-1, n_hidden:]], axis=1)

    d_gates = np.empty_like(cache.gates)
    d_state_proj = np.empty_like(cache.gates)
    d_state = 0
    for step in reversed(range(len(inputs))):
        (update, reset, candidate), state = (
            np.split(cache.gates[step], 3, axis=1),
            cache.states[step],
        )
        d_state = d_state + d_states[step]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (state - candidate) * 2 * update * (1 - update)
        d_reset = (
            d_candidate
            * (weights["state"][:, 2 * n_hidden :] @ state)
            * 2
            * reset
            * (1 - reset)
        )
        d_gates[step] = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_state_proj[step] = np.concatenate(
            [d_update, d_reset, d_candidate * reset], axis=1
        )
        d_state = d_state * update + weights["state"].mT @ d_state_proj[step]

    gradients = {
        "input": (d_gates @ np.stack([inputs, inputs[::-1]], axis=1)).sum(axis=0),
        "state": (d_state_proj @ cache.states[:-1].mT).sum(axis=0),
        "key": (d_keys @ cache.outputs.mT).sum(axis=0),
        "attention": np.einsum("skw,sw->k", cache.keys, d_scores),
        "output": np.einsum("sow,sw->o", cache.outputs, d_values),
        "gate_bias": d_gates.sum(axis=(0, 3))[..., None],
        "bias": d_logits.sum(keepdims=True),
    }
    d_steps = d_gates.mT @ weights["input"]
    return gradients, d_steps[:, 0] + d_steps[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba). Updates weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._n_steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, rate: float) -> None:
        self._n_steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.99**self._n_steps)) + 1e-8
            self._weights[name] -= (
                rate * first_moment / (1 - 0.9**self._n_steps) / scale
            )


class DualAveraging:
    """Updates sparse, non-negative `vectors` in place from their accumulated gradients (Xiao; Duchi et al.).

    Each batch contributes one term, clipped to `max_gradient`, however often it is seen. Each sum is
    normalized by the L2 norm of its terms: terms with random signs give about 1, and n that agree
    give sqrt(n). A weight stays zero until more than `min_support` batches agree.
    """

    def __init__(
        self, vectors: np.ndarray, rate: float, min_support: float, max_gradient: float
    ):
        self._vectors = vectors
        self._rate = rate
        self._threshold = min_support**0.5
        self._limit = max_gradient
        self._sums = np.zeros_like(vectors)
        self._squares = np.zeros_like(vectors)
        self._given: dict[int, np.ndarray] = {}

    def leave_out(self, batch_id: int, rows: np.ndarray) -> None:
        """Recompute a batch's distinct rows from the other batches only, so that its texts act as unseen data."""
        self._count(rows, self._given.get(batch_id, 0), -1)
        self.set_rows(rows)

    def put_back(self, batch_id: int, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Restore the batch's contribution, adding its new gradients to its earlier ones."""
        accumulated = self._given.get(batch_id, 0) + gradients / self._limit
        self._given[batch_id] = accumulated.clip(-1, 1).astype(self._vectors.dtype)
        self._count(rows, self._given[batch_id], 1)

    def set_rows(self, rows: np.ndarray | slice) -> None:
        normalized_sums = -self._sums[rows] / np.sqrt(self._squares[rows] + 0.25)
        self._vectors[rows] = self._rate * np.maximum(
            normalized_sums - self._threshold, 0
        )

    def _count(self, rows: np.ndarray, gradients: np.ndarray | int, sign: int) -> None:
        self._sums[rows] += sign * gradients
        self._squares[rows] += sign * gradients**2
