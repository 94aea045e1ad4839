"""Forward and backward passes for a bidirectional GRU with attention pooling, in NumPy.

The batch dimension (one entry per window) is the last axis, so each time step takes only a few
large vectorized operations. Both directions are stacked on one axis and computed together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from starledger.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights for ``input_size`` features and ``hidden_size`` units per direction."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Compute one logit per window from ``inputs[step, feature, window]``.

    ``mask[step, window]`` is false for padding; each window must have at least one unpadded step.
    If given, ``cache`` collects the activations needed by :func:`compute_gradients`.
    """
    hidden_size = weights["recurrent"].shape[-1]
    stacked_inputs = _stack_bidirectional(inputs)
    stacked_mask = _stack_bidirectional(mask.astype(inputs.dtype))[:, :, None]
    states = np.zeros(
        (len(stacked_inputs) + 1, 2, hidden_size, inputs.shape[-1]), inputs.dtype
    )
    for step, (step_inputs, state) in enumerate(zip(stacked_inputs, states)):
        input_proj = weights["input"] @ step_inputs + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:] * stacked_mask[step]
        candidate = np.tanh(
            input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
        )
        np.add(state, update * (candidate - state), out=states[step + 1])
        if cache is not None:
            cache.append(
                (
                    step_inputs,
                    state,
                    reset,
                    update,
                    candidate,
                    hidden_proj[:, -hidden_size:],
                )
            )

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attention_scores = np.where(mask, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ outputs
    if cache is not None:
        cache.append((outputs, attention, step_logits))
    return (attention * step_logits).sum(axis=0) + weights["output_bias"]


def compute_gradients(
    weights: Weights,
    inputs: np.ndarray,
    mask: np.ndarray,
    loss_grad_fn: Callable[[np.ndarray], np.ndarray],
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``loss_grad_fn(logits)`` and return the weight and input gradients."""
    cache: list = []
    grad_logits = loss_grad_fn(forward(weights, inputs, mask, cache)).astype(
        inputs.dtype
    )
    outputs, attention, step_logits = cache.pop()
    grad_step_logits = grad_logits * attention
    grad_attention_scores = grad_step_logits * (
        step_logits - (attention * step_logits).sum(axis=0)
    )

    grads = {name: np.zeros_like(param) for name, param in weights.items()}
    grads["output_bias"] += grad_logits.sum()
    grads["output"] += np.einsum("thw,tw->h", outputs, grad_step_logits)
    grads["attention"] += np.einsum("thw,tw->h", outputs, grad_attention_scores)
    grad_outputs = np.einsum("h,tw->thw", weights["output"], grad_step_logits)
    grad_outputs += np.einsum("h,tw->thw", weights["attention"], grad_attention_scores)
    grad_forward, grad_reverse = np.split(grad_outputs, 2, axis=1)
    grad_stacked_outputs = np.stack([grad_forward, grad_reverse[::-1]], axis=1)

    grad_stacked_inputs = np.empty((len(cache), 2, *inputs.shape[1:]), inputs.dtype)
    grad_state = np.zeros_like(grad_stacked_outputs[0])
    for step in reversed(range(len(cache))):
        step_inputs, state, reset, update, candidate, candidate_hidden_proj = cache[
            step
        ]
        grad_state += grad_stacked_outputs[step]
        grad_candidate = grad_state * update * (1 - candidate**2)
        grad_update = grad_state * (candidate - state) * update * (1 - update)
        grad_reset = grad_candidate * candidate_hidden_proj * reset * (1 - reset)
        grad_input_proj = np.concatenate(
            [grad_reset, grad_update, grad_candidate], axis=1
        )
        grad_hidden_proj = np.concatenate(
            [grad_reset, grad_update, grad_candidate * reset], axis=1
        )
        grads["input"] += grad_input_proj @ step_inputs.swapaxes(1, 2)
        grads["recurrent"] += grad_hidden_proj @ state.swapaxes(1, 2)
        grads["gate_bias"] += grad_input_proj.sum(axis=2, keepdims=True)
        grad_stacked_inputs[step] = weights["input"].swapaxes(1, 2) @ grad_input_proj
        grad_state = (
            grad_state * (1 - update)
            + weights["recurrent"].swapaxes(1, 2) @ grad_hidden_proj
        )
    return grads, grad_stacked_inputs[:, 0] + grad_stacked_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments = {
            name: np.zeros((2, *param.shape)) for name, param in weights.items()
        }
        self._steps = 0

    def step(self, grads: Weights, learning_rate: float) -> None:
        """Apply one Adam update using ``grads``."""
        self._steps += 1
        for name, grad in grads.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
