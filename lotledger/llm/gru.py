"""NumPy forward and backward passes for a single-output bidirectional GRU with attention pooling.

Inputs have shape (step, window, feature). Internal arrays have shape (step, direction, unit,
window), so one matrix multiplication advances both directions and all windows in the batch.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. The row blocks are the update gate, reset gate and candidate."""
    shapes = {
        "input": (2, 3 * units, input_size),
        "recurrent": (2, 3 * units, units),
        "attention": (2 * units,),
        "output": (2 * units,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"bias": np.zeros((2, 3 * units, 1)), "offset": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, inputs: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return each window's logit, appending the activations for :func:`backward` to ``tape``."""
    num_steps, batch_size, _ = inputs.shape
    units = weights["recurrent"].shape[2]
    state = np.zeros((2, units, batch_size), inputs.dtype)
    states = np.empty((num_steps, 2 * units, batch_size), inputs.dtype)
    for step in range(num_steps):
        x = inputs[[step, -1 - step]]
        x_proj = weights["input"] @ x.swapaxes(1, 2)
        x_proj += weights["bias"]
        h_proj = weights["recurrent"] @ state
        gates = sigmoid(x_proj[:, : 2 * units] + h_proj[:, : 2 * units])
        candidate = np.tanh(
            x_proj[:, 2 * units :] + gates[:, units:] * h_proj[:, 2 * units :]
        )
        if tape is not None:
            tape.append((x, state, h_proj[:, 2 * units :], gates, candidate))
        state = state + gates[:, :units] * (candidate - state)
        states[step, :units], states[-1 - step, units:] = state
    scores = weights["attention"] @ states
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    # The output layer is linear, so applying it before or after pooling gives the same result.
    outputs = weights["output"] @ states
    pooled = (attention * outputs).sum(axis=0)
    if tape is not None:
        tape.append((states, attention, outputs - pooled))
    return pooled + weights["offset"]


def backward(
    weights: Weights, tape: list, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the weight and input gradients."""
    *steps, (states, attention, centered_outputs) = tape
    units = weights["recurrent"].shape[2]
    d_outputs = attention * d_logits
    d_scores = d_outputs * centered_outputs
    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    gradients["offset"] += d_logits.sum()
    gradients["output"] += np.einsum("suw,sw->u", states, d_outputs)
    gradients["attention"] += np.einsum("suw,sw->u", states, d_scores)
    d_states = d_outputs[:, None] * weights["output"][:, None]
    d_states += d_scores[:, None] * weights["attention"][:, None]

    d_inputs = np.zeros((len(steps), *steps[0][0].shape[1:]), states.dtype)
    d_state = np.zeros_like(steps[0][1])
    for step, (x, prev_state, h_proj, gates, candidate) in reversed(
        list(enumerate(steps))
    ):
        d_state += np.stack([d_states[step, :units], d_states[-1 - step, units:]])
        update, reset = gates[:, :units], gates[:, units:]
        d_candidate = d_state * update * (1 - candidate * candidate)
        d_gates = np.concatenate(
            [d_state * (candidate - prev_state), d_candidate * h_proj], axis=1
        )
        d_gates *= gates * (1 - gates)
        d_x_proj = np.concatenate([d_gates, d_candidate], axis=1)
        d_h_proj = np.concatenate([d_gates, d_candidate * reset], axis=1)
        gradients["input"] += d_x_proj @ x
        gradients["bias"] += d_x_proj.sum(axis=2, keepdims=True)
        gradients["recurrent"] += d_h_proj @ prev_state.swapaxes(1, 2)
        d_x_forward, d_x_reverse = d_x_proj.swapaxes(1, 2) @ weights["input"]
        d_inputs[step] += d_x_forward
        d_inputs[-1 - step] += d_x_reverse
        d_state = (
            d_state * (1 - update) + weights["recurrent"].swapaxes(1, 2) @ d_h_proj
        )
    return gradients, d_inputs


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with the standard decay rates."""

    def __init__(self, weights: Weights):
        self.weights, self.steps = weights, 0
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights, lr: float) -> None:
        self.steps += 1
        lr *= (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.001 * (gradient * gradient - self.squares[name])
            self.weights[name] -= (
                lr * self.means[name] / (np.sqrt(self.squares[name]) + 1e-8)
            )
