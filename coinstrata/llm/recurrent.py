"""NumPy implementation of a bidirectional GRU with attention pooling, including training.

Activations have shape (step, direction, unit, window), so a single matrix multiplication advances
both directions and all windows, and each gate is a contiguous block.
"""

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights. Recurrent rows are ordered reset gate, update gate, candidate."""
    shapes = {
        "input": (2, 3 * units, input_size),
        "recurrent": (2, 3 * units, units),
        "attention": (2 * units,),
        "output": (2 * units,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3 * units, 1)), "output_bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over ``inputs`` (step, input, window); ``logits`` has one value per window.

    ``mask`` (step, window) is false for padding, which is excluded from attention.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        training: bool = False,
    ) -> None:
        num_steps, _, num_windows = inputs.shape
        units = weights["recurrent"].shape[2]
        self._weights, self._gates = weights, []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._states = states = np.zeros(
            (num_steps + 1, 2, units, num_windows), inputs.dtype
        )
        for step in range(num_steps):
            input_proj = weights["input"] @ self._inputs[step] + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ states[step]
            gates = sigmoid(input_proj[:, :-units] + hidden_proj[:, :-units])
            reset, update = gates[:, :units], gates[:, units:]
            candidate = np.tanh(
                input_proj[:, -units:] + reset * hidden_proj[:, -units:]
            )
            np.add(candidate, update * (states[step] - candidate), out=states[step + 1])
            if training:
                self._gates.append((reset, update, candidate, hidden_proj[:, -units:]))

        self._outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
        attn_scores = np.where(mask, weights["attention"] @ self._outputs, -np.inf)
        self._attention = np.exp(attn_scores - attn_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._votes = weights["output"] @ self._outputs + weights["output_bias"]
        self.logits = (self._attention * self._votes).sum(axis=0)

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Compute the weight and input gradients by backpropagation through time."""
        weights, states = self._weights, self._states[:-1]
        grad_step_logits = self._attention * grad_logits
        grad_attn_scores = grad_step_logits * (self._votes - self.logits)
        grad_outputs = (
            weights["output"][:, None] * grad_step_logits[:, None]
            + weights["attention"][:, None] * grad_attn_scores[:, None]
        )
        grad_forward, grad_backward = np.split(grad_outputs, 2, axis=1)
        grad_states = np.stack([grad_forward, grad_backward[::-1]], axis=1)

        grad_input_proj = []
        grad_hidden_proj = []
        grad_carry = 0
        for step, (reset, update, candidate, hidden_proj) in reversed(
            list(enumerate(self._gates))
        ):
            grad_state = grad_states[step] + grad_carry
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_update = (
                grad_state * (states[step] - candidate) * update * (1 - update)
            )
            grad_input_proj.append(
                np.concatenate([grad_reset, grad_update, grad_candidate], axis=1)
            )
            grad_hidden_proj.append(
                np.concatenate(
                    [grad_reset, grad_update, grad_candidate * reset], axis=1
                )
            )
            grad_carry = (
                grad_state * update + weights["recurrent"].mT @ grad_hidden_proj[-1]
            )

        grad_input_proj = np.stack(grad_input_proj[::-1])
        grad_hidden_proj = np.stack(grad_hidden_proj[::-1])
        grad_weights = {
            "input": (grad_input_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": (grad_hidden_proj @ states.mT).sum(axis=0),
            "attention": np.einsum("suw,sw->u", self._outputs, grad_attn_scores),
            "output": np.einsum("suw,sw->u", self._outputs, grad_step_logits),
            "gate_bias": grad_input_proj.sum(axis=0).sum(axis=2, keepdims=True),
            "output_bias": grad_logits.sum(keepdims=True),
        }
        grad_inputs = weights["input"].mT @ grad_input_proj
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]


@dataclass
class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), which updates ``weights`` in place."""

    weights: Weights
    _steps: int = 0
    _moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Update each weight that has a gradient."""
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            exp_avg, exp_avg_sq = self._moments.get(name, (0, 0))
            exp_avg = 0.9 * exp_avg + 0.1 * gradient
            exp_avg_sq = 0.999 * exp_avg_sq + 0.001 * gradient**2
            self._moments[name] = exp_avg, exp_avg_sq
            self.weights[name] -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
