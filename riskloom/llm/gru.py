"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Arrays have shape (step, direction, feature, sequence), so one matrix multiplication advances both directions.
"""

from collections.abc import Callable

import numpy as np

Parameters = dict[str, np.ndarray]


def init_parameters(
    n_inputs: int, n_hidden: int, rng: np.random.Generator
) -> Parameters:
    """Initialise small random weights and zero biases. Gate matrix rows are ordered reset, update, candidate."""
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "state": (2, 3 * n_hidden, n_hidden),
        "heads": (2, 2 * n_hidden),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    biases = {"bias": np.zeros((2, 3 * n_hidden, 1)), "offset": np.zeros(1)}
    return {
        name: values.astype(np.float32) for name, values in (weights | biases).items()
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def compute_logits(
    parameters: Parameters, inputs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return one logit per sequence of ``inputs`` (step, feature, sequence), attending only where ``mask`` is true."""
    return _attention_pool(
        parameters,
        _run_bidirectional_gru(
            parameters, _stack_bidirectional(inputs), lambda _: None
        ),
        mask,
    )[0]


def compute_gradients(
    parameters: Parameters, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[Parameters, np.ndarray]:
    """Return the gradients of the mean cross-entropy loss with respect to the parameters and the inputs."""
    stacked_inputs = _stack_bidirectional(inputs)
    cache = []
    states = _run_bidirectional_gru(parameters, stacked_inputs, cache.append)
    logits, attention, values = _attention_pool(parameters, states, mask)
    d_logits = (sigmoid(logits) - labels).astype(logits.dtype) / len(labels)
    d_values = attention * d_logits
    d_heads = np.stack(
        [d_values * (values - (attention * values).sum(axis=0)), d_values], axis=1
    )
    d_forward, d_backward = np.split(parameters["heads"].T @ d_heads, 2, axis=1)
    d_states = np.stack([d_forward, d_backward[::-1]], axis=1)
    n_hidden = d_forward.shape[1]

    d_input_proj = []
    d_state_proj = []
    d_recurrent = 0
    for d_state, (prev_state, reset, update, candidate, candidate_proj) in zip(
        d_states[::-1], reversed(cache)
    ):
        d_state = d_state + d_recurrent
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_input_proj.append(np.concatenate([d_reset, d_update, d_candidate], axis=1))
        d_state_proj.append(
            np.concatenate(
                [d_input_proj[-1][:, : 2 * n_hidden], d_candidate * reset], axis=1
            )
        )
        d_recurrent = d_state * update + parameters["state"].mT @ d_state_proj[-1]
    d_input_proj = np.stack(d_input_proj[::-1])
    d_state_proj = np.stack(d_state_proj[::-1])
    d_stacked_inputs = parameters["input"].mT @ d_input_proj
    gradients = {
        "input": (d_input_proj @ stacked_inputs.mT).sum(axis=0),
        "state": (d_state_proj @ np.stack([step[0] for step in cache]).mT).sum(axis=0),
        "bias": d_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
        "heads": (d_heads @ states.mT).sum(axis=0),
        "offset": d_logits.sum(keepdims=True),
    }
    return gradients, d_stacked_inputs[:, 0] + d_stacked_inputs[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba). Updates the parameters in place."""

    def __init__(self, parameters: Parameters):
        self.parameters, self.steps = parameters, 0
        self.means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self.squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.001 * (gradient**2 - self.squares[name])
            self.parameters[name] -= (
                learning_rate * self.means[name] / (np.sqrt(self.squares[name]) + 1e-8)
            )


def _stack_bidirectional(inputs: np.ndarray) -> np.ndarray:
    return np.stack([inputs, inputs[::-1]], axis=1)


def _run_bidirectional_gru(
    parameters: Parameters, stacked_inputs: np.ndarray, on_step: Callable[[tuple], None]
) -> np.ndarray:
    """Return the concatenated forward and backward hidden states, in input order."""
    n_hidden = parameters["state"].shape[-1]
    state = np.zeros((2, n_hidden, stacked_inputs.shape[-1]), stacked_inputs.dtype)
    states = np.empty(
        (len(stacked_inputs), 2 * n_hidden, stacked_inputs.shape[-1]),
        stacked_inputs.dtype,
    )
    for step, inputs in enumerate(stacked_inputs):
        input_proj = parameters["input"] @ inputs + parameters["bias"]
        state_proj = parameters["state"] @ state
        gates = sigmoid(input_proj[:, : 2 * n_hidden] + state_proj[:, : 2 * n_hidden])
        reset = gates[:, :n_hidden]
        update = gates[:, n_hidden:]
        candidate = np.tanh(
            input_proj[:, 2 * n_hidden :] + reset * state_proj[:, 2 * n_hidden :]
        )
        on_step((state, reset, update, candidate, state_proj[:, 2 * n_hidden :]))
        state = candidate + update * (state - candidate)
        states[step, :n_hidden], states[-1 - step, n_hidden:] = state
    return states


def _attention_pool(
    parameters: Parameters, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the logits and the per-step attention weights and values.

    One head computes the attention scores and the other computes the values to pool.
    """
    scores, values = (parameters["heads"] @ states).transpose(1, 0, 2)
    scores = np.where(mask, scores, -1e4)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return (attention * values).sum(axis=0) + parameters["offset"], attention, values
