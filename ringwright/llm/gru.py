"""A bidirectional GRU with attention pooling and backpropagation, implemented in NumPy.

See Cho et al. (2014) for the cell and Yang et al. (2016) for the pooling. The batch dimension
is the last axis, and both directions are computed in the same operations.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initialize_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int, attention_size: int
) -> Weights:
    """Return randomly initialized weights. Gate rows are ordered update, reset, candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "key": (attention_size, 2 * hidden_size),
        "query": (attention_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum outer products over all time steps and sequences."""
    return (left @ right.mT).sum(axis=0)


class ForwardPass:
    """A forward pass over ``inputs`` of shape (steps, features, batch). ``logits`` holds one value per sequence."""

    def __init__(self, weights: Weights, inputs: np.ndarray):
        self._weights = weights
        hidden_size = weights["recurrent"].shape[-1]
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._hidden = np.zeros(
            (len(inputs) + 1, 2, hidden_size, inputs.shape[-1]), inputs.dtype
        )
        self._steps = []
        for step, h_prev in enumerate(self._hidden[:-1]):
            x_proj = weights["input"] @ self._inputs[step] + weights["gate_bias"]
            h_proj = weights["recurrent"] @ h_prev
            gates = sigmoid(x_proj[:, :-hidden_size] + h_proj[:, :-hidden_size])
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            h_proj = h_proj[:, -hidden_size:]
            candidate = np.tanh(x_proj[:, -hidden_size:] + reset * h_proj)
            self._hidden[step + 1] = candidate + update * (h_prev - candidate)
            self._steps.append((update, reset, h_proj, candidate))

        self._states = np.concatenate(
            [self._hidden[1:, 0], self._hidden[:0:-1, 1]], axis=1
        )
        self._keys = np.tanh(weights["key"] @ self._states)
        scores = weights["query"] @ self._keys
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._votes = weights["output"] @ self._states
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and inputs."""
        weights = self._weights
        d_values = (self._attention * d_logits)[:, None]
        d_scores = d_values * (self._votes - self._pooled)[:, None]
        d_keys = weights["query"][:, None] * d_scores * (1 - self._keys**2)
        d_forward, d_backward = np.split(
            weights["output"][:, None] * d_values + weights["key"].T @ d_keys, 2, axis=1
        )
        d_states = np.stack([d_forward, d_backward[::-1]], axis=1)

        d_x_proj, d_h_proj, d_h_prev = [], [], 0
        for step, (update, reset, h_proj, candidate) in reversed(
            list(enumerate(self._steps))
        ):
            d_hidden = d_states[step] + d_h_prev
            d_candidate = d_hidden * (1 - update) * (1 - candidate**2)
            d_update = (
                d_hidden * (self._hidden[step] - candidate) * update * (1 - update)
            )
            d_reset = d_candidate * h_proj * reset * (1 - reset)
            d_x_proj.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
            d_h_proj.append(
                np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            )
            d_h_prev = d_hidden * update + weights["recurrent"].mT @ d_h_proj[-1]

        d_x_proj = np.stack(d_x_proj[::-1])
        d_h_proj = np.stack(d_h_proj[::-1])
        d_inputs = weights["input"].mT @ d_x_proj
        return {
            "input": _sum_outer_products(d_x_proj, self._inputs),
            "recurrent": _sum_outer_products(d_h_proj, self._hidden[:-1]),
            "gate_bias": d_x_proj.sum(axis=(0, 3))[..., None],
            "key": _sum_outer_products(d_keys, self._states),
            "query": _sum_outer_products(d_scores, self._keys)[0],
            "output": _sum_outer_products(d_values, self._states)[0],
            "output_bias": d_logits.sum(keepdims=True),
        }, d_inputs[:, 0] + d_inputs[::-1, 1]


@dataclass
class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    weights: Weights

    def __post_init__(self):
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in self.weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-6
            self.weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
