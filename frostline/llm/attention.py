"""Gated-attention multiple-instance learning (Ilse, Tomczak and Welling, 2018) in NumPy.

Each bag of instances has one label. Instances are embedded, a gated attention layer weights them
within their bag, and a logistic output unit scores the weighted mean.
"""

from dataclasses import dataclass

import numpy as np

from frostline.llm.arrays import sizes_to_offsets, expand_groups

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and hyperparameters for Adam with decoupled weight decay (AdamW)."""

    embedding: int = 32
    attention: int = 16
    steps: int = 600
    bags_per_step: int = 96
    learning_rate: float = 0.01
    weight_decay: float = 0.1
    seed: int = 0


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(num_features: int, config: TrainingConfig) -> Weights:
    """Initialize the weights so that every bag scores exactly 0.5."""
    rng = np.random.default_rng(config.seed)
    gate_shape = (config.embedding, config.attention)
    weights = {
        "embed": rng.normal(0, 0.1, (num_features, config.embedding)),
        "embed_bias": np.zeros(config.embedding),
        "content": rng.normal(0, config.embedding**-0.5, gate_shape),
        "gate": rng.normal(0, config.embedding**-0.5, gate_shape),
        "attend": rng.normal(0, 0.1, config.attention),
        "score": np.zeros(config.embedding),
        "score_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray) -> Weights:
    """Run the forward pass over contiguous, non-empty bags of the given sizes. Return the
    activations, including each bag's ``score`` and each instance's ``attention``."""
    bag_ids = expand_groups(bag_sizes)[0]
    bag_starts = sizes_to_offsets(bag_sizes)[:-1]
    embedded = np.tanh(instances @ weights["embed"] + weights["embed_bias"])
    content = np.tanh(embedded @ weights["content"])
    gate = sigmoid(embedded @ weights["gate"])
    attn_logits = (content * gate) @ weights["attend"]
    attention = np.exp(
        attn_logits - np.maximum.reduceat(attn_logits, bag_starts)[bag_ids]
    )
    attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * embedded, bag_starts)
    score = sigmoid(
        (pooled @ weights["score"] + weights["score_bias"]).astype(np.float64)
    )
    return {
        "bag": bag_ids,
        "embedded": embedded,
        "content": content,
        "gate": gate,
        "attention": attention,
        "pooled": pooled,
        "score": score,
    }


def compute_gradients(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    cache = forward(weights, instances, bag_sizes)
    bag_ids, embedded, content, gate = (
        cache[k] for k in ("bag", "embedded", "content", "gate")
    )
    grad_logits = ((cache["score"] - labels) / len(labels)).astype(instances.dtype)
    weighted_grad = grad_logits[bag_ids] * cache["attention"]
    grad_attn_logits = weighted_grad * (
        (embedded - cache["pooled"][bag_ids]) @ weights["score"]
    )
    grad_product = np.outer(grad_attn_logits, weights["attend"])
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_embedded = (1 - embedded**2) * (
        np.outer(weighted_grad, weights["score"])
        + grad_content @ weights["content"].T
        + grad_gate @ weights["gate"].T
    )
    return {
        "embed": instances.T @ grad_embedded,
        "embed_bias": grad_embedded.sum(axis=0),
        "content": embedded.T @ grad_content,
        "gate": embedded.T @ grad_gate,
        "attend": grad_attn_logits @ (content * gate),
        "score": grad_logits @ cache["pooled"],
        "score_bias": grad_logits.sum(keepdims=True),
    }


def train(
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> Weights:
    """Fit the network to bags with labels in [0, 1]. With no bags, return the initial weights."""
    weights = init_weights(instances.shape[1], config)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2)
    )
    rng = np.random.default_rng(config.seed)
    bag_offsets = sizes_to_offsets(bag_sizes)
    for step in range(1, config.steps + 1 if len(bag_sizes) else 0):
        bags = rng.integers(len(bag_sizes), size=config.bags_per_step)
        bag_ids, positions = expand_groups(bag_sizes[bags])
        batch = instances[bag_offsets[bags][bag_ids] + positions]
        lr = config.learning_rate * (1 - (step - 1) / config.steps)
        for name, grad in compute_gradients(
            weights, batch, bag_sizes[bags], labels[bags]
        ).items():
            exp_avg[name] += 0.1 * (grad - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (grad**2 - exp_avg_sq[name])
            denom = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-4
            weights[name] *= 1 - lr * config.weight_decay
            weights[name] -= lr * exp_avg[name] / (1 - 0.9**step) / denom
    return weights
