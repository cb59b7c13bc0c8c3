"""A multiple-instance classifier with gated attention pooling (Ilse, Tomczak and Welling, 2018).

hidden    = tanh(instance @ encoder + encoder_bias)
attention = per-bag softmax of (tanh(hidden @ content) * sigmoid(hidden @ gate)) @ focus
logit     = (sum of attention * hidden) @ output + output_bias
"""

from typing import NamedTuple

import numpy as np

from backhaul.llm import arrays


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def init_weights(input_dim: int, hidden_dim: int, rng: np.random.Generator) -> Weights:
    def sample(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    attn_dim = hidden_dim // 2
    return Weights(
        sample(input_dim, hidden_dim),
        np.zeros(hidden_dim),
        sample(hidden_dim, attn_dim),
        sample(hidden_dim, attn_dim),
        sample(attn_dim),
        sample(hidden_dim),
        np.zeros(1),
    )


def forward(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray
) -> Activations:
    """Run the forward pass over non-empty bags, whose instances are the rows between consecutive `offsets`."""
    starts = offsets[:-1]
    bag_ids = arrays.get_sequence_indices(offsets)
    hidden = np.tanh(instances @ weights.encoder + weights.encoder_bias)
    content = np.tanh(hidden @ weights.content)
    gate = arrays.sigmoid(hidden @ weights.gate)
    scores = (content * gate) @ weights.focus
    attention = np.exp(scores - np.maximum.reduceat(scores, starts)[bag_ids])
    attention /= np.add.reduceat(attention, starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * hidden, starts)
    probability = arrays.sigmoid(pooled @ weights.output + weights.output_bias)
    return Activations(hidden, content, gate, attention, pooled, probability)


def compute_gradients(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Return the gradients of the mean cross-entropy loss over the bags."""
    hidden, content, gate, attention, pooled, probability = forward(
        weights, instances, offsets
    )
    bag_ids = arrays.get_sequence_indices(offsets)
    grad_logits = (probability - labels) / len(labels)
    weighted_grad = grad_logits[bag_ids] * attention
    grad_scores = weighted_grad * ((hidden - pooled[bag_ids]) @ weights.output)
    grad_gated = np.outer(grad_scores, weights.focus)
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_hidden = (
        np.outer(weighted_grad, weights.output)
        + grad_content @ weights.content.T
        + grad_gate @ weights.gate.T
    )
    grad_encoded = grad_hidden * (1 - hidden**2)
    return Weights(
        encoder=instances.T @ grad_encoded,
        encoder_bias=grad_encoded.sum(axis=0),
        content=hidden.T @ grad_content,
        gate=hidden.T @ grad_gate,
        focus=grad_scores @ (content * gate),
        output=grad_logits @ pooled,
        output_bias=grad_logits.sum(keepdims=True),
    )


def train(
    instances: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    *,
    hidden_dim: int = 32,
    steps: int = 800,
    batch_size: int = 64,
    learning_rate: float = 0.02,
    weight_decay: float = 3e-4,
    seed: int = 0,
) -> Weights:
    """Train all weights with Adam, using only bag-level labels. Deterministic for a given input and seed."""
    rng = np.random.default_rng(seed)
    weights = init_weights(instances.shape[1], hidden_dim, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        bag_ids = rng.integers(len(labels), size=batch_size)
        row_indices, batch_offsets = arrays.gather(offsets, bag_ids)
        grads = compute_gradients(
            weights,
            instances[row_indices].astype(np.float64),
            batch_offsets,
            labels[bag_ids],
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            grad += weight_decay * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights
