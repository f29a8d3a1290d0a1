"""Gated attention pooling for multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Instances ``x`` are encoded as ``h = tanh(x W + b)``. The attention weights within a bag are
``a = softmax((tanh(h V) * sigmoid(h U)) w)``, and the bag's score is ``sigmoid(sum(a h) c + d)``.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class ForwardActivations:
    """Forward-pass activations for a batch of bags; ``pooled`` and ``scores`` are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def init_weights(n_features: int, hidden_dim: int, rng: np.random.Generator) -> Weights:
    """Initialize hidden layers randomly and the output layer to zero, so every bag initially scores 0.5."""
    shapes = {
        "encoder": (n_features, hidden_dim),
        "content": (hidden_dim, hidden_dim),
        "gate": (hidden_dim, hidden_dim),
    }
    hidden_weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    zero_init_sizes = {
        "encoder_bias": hidden_dim,
        "attention": hidden_dim,
        "output": hidden_dim,
        "output_bias": 1,
    }
    return hidden_weights | {
        name: np.zeros(size) for name, size in zero_init_sizes.items()
    }


def forward(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray
) -> ForwardActivations:
    """Run the forward pass on concatenated bags. Every bag must be non-empty."""
    bag_offsets = np.cumsum(bag_sizes) - bag_sizes
    encoded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    logits = (content * gate) @ weights["attention"]
    exp_logits = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, bag_offsets), bag_sizes)
    )
    attention = exp_logits / np.repeat(
        np.add.reduceat(exp_logits, bag_offsets), bag_sizes
    )
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_offsets)
    scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return ForwardActivations(encoded, content, gate, attention, pooled, scores)


def compute_gradients(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    acts = forward(weights, instances, bag_sizes)
    d_score = (acts.scores - labels) / len(labels)
    d_weighted = np.repeat(d_score, bag_sizes) * acts.attention
    centered_outputs = acts.encoded @ weights["output"] - np.repeat(
        acts.pooled @ weights["output"], bag_sizes
    )
    d_logit = d_weighted * centered_outputs
    d_gated = np.outer(d_logit, weights["attention"])
    d_content = d_gated * acts.gate * (1 - acts.content**2)
    d_gate = d_gated * acts.content * acts.gate * (1 - acts.gate)
    d_via_attention = d_content @ weights["content"].T + d_gate @ weights["gate"].T
    d_encoded = (np.outer(d_weighted, weights["output"]) + d_via_attention) * (
        1 - acts.encoded**2
    )
    return {
        "encoder": instances.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": acts.encoded.T @ d_content,
        "gate": acts.encoded.T @ d_gate,
        "attention": (acts.content * acts.gate).T @ d_logit,
        "output": acts.pooled.T @ d_score,
        "output_bias": d_score.sum(keepdims=True),
    }


def train(
    weights: Weights,
    bags: list[np.ndarray],
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
    batch_size: int = 48,
    learning_rate: float = 0.01,
    l2: float = 2e-4,
) -> Weights:
    """Train with Adam on random mini-batches of bags, decaying the learning rate linearly to zero."""
    weights = dict(weights)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    bag_sizes = np.array([len(bag) for bag in bags])
    for step in range(1, steps + 1):
        batch = rng.integers(len(bags), size=batch_size)
        instances = np.concatenate([bags[i] for i in batch], dtype=np.float64)
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(
            weights, instances, bag_sizes[batch], labels[batch]
        ).items():
            gradient += l2 * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
            weights[name] = weights[name] - step_size * first_moment[name] / (
                np.sqrt(second_moment[name]) + 1e-8
            )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
