"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018).

Only bags have labels. Each instance is embedded as `h = tanh(x E + e)` and gets the attention weight
`softmax((tanh(h V) * sigmoid(h U)) w)` within its bag; the bag's score is a logistic function of its
attention-weighted embedding. A bag is a contiguous range of rows, and `offsets` holds the bag boundaries.
"""

from dataclasses import dataclass

import numpy as np

from flatledger.llm.batches import concat_ranges, lengths_to_offsets

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    embedding: int = 32
    attention: int = 16
    steps: int = 1500
    bags_per_step: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 0.05
    seed: int = 42


@dataclass(frozen=True)
class GatedAttention:
    center: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig,
    ) -> "GatedAttention":
        """Minimise the bag-level log loss with AdamW. With no training bags, the model scores everything 0.5."""
        rng = np.random.default_rng(config.seed)
        bag_sizes = np.diff(offsets)
        weights = init_weights(instances.shape[1], config, rng)
        center = instances.sum(axis=0, dtype=np.float32) / max(len(instances), 1)
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(values) for name, values in weights.items()}
            for _ in range(2)
        )
        for step in range(1, config.steps + 1 if len(labels) else 0):
            bag_ids = rng.integers(len(labels), size=config.bags_per_step)
            batch = (
                instances[concat_ranges(offsets[bag_ids], bag_sizes[bag_ids])] - center
            )
            lr = config.learning_rate * (1 - (step - 1) / config.steps)
            for name, grad in compute_gradients(
                weights, batch, lengths_to_offsets(bag_sizes[bag_ids]), labels[bag_ids]
            ).items():
                exp_avg[name] += 0.1 * (grad - exp_avg[name])
                exp_avg_sq[name] += 0.001 * (grad**2 - exp_avg_sq[name])
                update = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-8)
                )
                weights[name] -= lr * (update + config.weight_decay * weights[name])
        return cls(center, weights)

    def judge(self, instances: np.ndarray) -> np.ndarray:
        """Return each instance's attention score and logit, the only per-instance inputs `attention_pool` needs."""
        return np.stack(forward(self.weights, instances - self.center)[-2:])


def init_weights(
    num_features: int, config: TrainingConfig, rng: np.random.Generator
) -> Weights:
    embed_dim = config.embedding
    attn_dim = config.attention
    shapes = {
        "embed": (num_features, embed_dim),
        "content": (embed_dim, attn_dim),
        "gate": (embed_dim, attn_dim),
        "claim": (attn_dim,),
    }
    weights = {
        name: rng.standard_normal(shape, np.float32) / shape[0] ** 0.5
        for name, shape in shapes.items()
    }
    return weights | {
        name: np.zeros(size, np.float32)
        for name, size in (("shift", embed_dim), ("vote", embed_dim), ("bias", 1))
    }


def forward(weights: Weights, instances: np.ndarray) -> tuple[np.ndarray, ...]:
    embeddings = np.tanh(instances @ weights["embed"] + weights["shift"])
    content = np.tanh(embeddings @ weights["content"])
    gate = sigmoid(embeddings @ weights["gate"])
    return (
        embeddings,
        content,
        gate,
        (content * gate) @ weights["claim"],
        embeddings @ weights["vote"] + weights["bias"],
    )


def attention_pool(
    attn_scores: np.ndarray, logits: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return instance attention weights and bag logits. The output layer is linear, so it can run before pooling."""
    bag_starts = offsets[:-1]
    bag_sizes = np.diff(offsets)
    attention = np.exp(
        attn_scores - np.repeat(np.maximum.reduceat(attn_scores, bag_starts), bag_sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, bag_starts), bag_sizes)
    return attention, np.add.reduceat(attention * logits, bag_starts)


def compute_gradients(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean bag-level log loss with respect to each weight."""
    embeddings, content, gate, attn_scores, logits = forward(weights, instances)
    (attention, bag_logits), bag_sizes = attention_pool(
        attn_scores, logits, offsets
    ), np.diff(offsets)
    grad_logits = attention * np.repeat(
        (sigmoid(bag_logits) - labels) / len(labels), bag_sizes
    ).astype(attention.dtype)
    grad_attn_scores = grad_logits * (logits - np.repeat(bag_logits, bag_sizes))
    grad_product = np.outer(grad_attn_scores, weights["claim"])
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_embeddings = (
        np.outer(grad_logits, weights["vote"])
        + grad_content @ weights["content"].T
        + grad_gate @ weights["gate"].T
    )
    grad_preactivation = grad_embeddings * (1 - embeddings**2)
    return {
        "embed": instances.T @ grad_preactivation,
        "shift": grad_preactivation.sum(axis=0),
        "content": embeddings.T @ grad_content,
        "gate": embeddings.T @ grad_gate,
        "claim": grad_attn_scores @ (content * gate),
        "vote": grad_logits @ embeddings,
        "bias": grad_logits.sum(keepdims=True),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
