"""Gated-attention multiple instance classifier that learns passage weights from bag labels.

Each passage is encoded as h = relu(x E + e). Its attention weight is the per-bag softmax of
w (tanh(h V) * sigmoid(h U)). The weighted sum of the encodings is scored by logistic regression.
See Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning" (2018).
"""

from typing import NamedTuple

import numpy as np

from tillmark.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

ENCODING_SIZE = 32
ATTENTION_SIZE = 16
STEPS = 1000
BAGS_PER_STEP = 64
LEARNING_RATE = 0.02
WEIGHT_DECAY = 1e-4


class Weights(NamedTuple):
    """Network parameters, or the loss gradients with respect to them."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray


class ForwardActivations(NamedTuple):
    """Forward pass activations. The first four fields are per passage, the last two per bag."""

    encoding: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def initial_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights so that every bag has a predicted probability of 0.5."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return Weights(
        encoder=sample_normal(num_features, ENCODING_SIZE),
        encoder_bias=np.full(ENCODING_SIZE, 0.1),
        content=sample_normal(ENCODING_SIZE, ATTENTION_SIZE),
        gate=sample_normal(ENCODING_SIZE, ATTENTION_SIZE),
        attention=sample_normal(ATTENTION_SIZE),
        classifier=np.zeros(ENCODING_SIZE),
        classifier_bias=np.zeros(1),
    )


def forward(
    weights: Weights, passages: np.ndarray, offsets: np.ndarray
) -> ForwardActivations:
    """Run the forward pass. Bag `b` is `passages[offsets[b]:offsets[b + 1]]` and can't be empty."""
    bag_idx = parent_indices(offsets)
    bag_starts = offsets[:-1]
    encoding = np.maximum(0, passages @ weights.encoder + weights.encoder_bias)
    content = np.tanh(encoding @ weights.content)
    gate = _sigmoid(encoding @ weights.gate)
    scores = (content * gate) @ weights.attention
    attention = np.exp(scores - np.maximum.reduceat(scores, bag_starts)[bag_idx])
    attention /= np.add.reduceat(attention, bag_starts)[bag_idx]
    pooled = np.add.reduceat(attention[:, None] * encoding, bag_starts)
    probability = _sigmoid(pooled @ weights.classifier + weights.classifier_bias)
    return ForwardActivations(encoding, content, gate, attention, pooled, probability)


def gradient(
    weights: Weights, passages: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss over bags. `d_x` denotes dLoss/dx."""
    bag_idx = parent_indices(offsets)
    encoding, content, gate, attention, pooled, probability = forward(
        weights, passages, offsets
    )
    d_logit = (probability - labels) / len(labels)
    d_scores = (
        d_logit[bag_idx]
        * attention
        * ((encoding - pooled[bag_idx]) @ weights.classifier)
    )
    d_gated = np.outer(d_scores, weights.attention)
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoding = (encoding > 0) * (
        np.outer(d_logit[bag_idx] * attention, weights.classifier)
        + d_content @ weights.content.T
        + d_gate @ weights.gate.T
    )
    return Weights(
        encoder=passages.T @ d_encoding,
        encoder_bias=d_encoding.sum(axis=0),
        content=encoding.T @ d_content,
        gate=encoding.T @ d_gate,
        attention=d_scores @ (content * gate),
        classifier=d_logit @ pooled,
        classifier_bias=d_logit.sum(keepdims=True),
    )


def train(
    passages: np.ndarray, offsets: np.ndarray, labels: np.ndarray, seed: int
) -> Weights:
    """Train all weights jointly with Adam on random mini-batches of bags."""
    rng = np.random.default_rng(seed)
    weights = initial_weights(passages.shape[1], rng)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step in range(1, STEPS + 1 if len(labels) else 0):
        bag_idx = rng.choice(
            len(labels), min(len(labels), BAGS_PER_STEP), replace=False
        )
        bag_sizes = offsets[bag_idx + 1] - offsets[bag_idx]
        batch = passages[concat_ranges(offsets[bag_idx], bag_sizes)].astype(float)
        grads = gradient(weights, batch, lengths_to_offsets(bag_sizes), labels[bag_idx])
        lr = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(weights, grads, moments):
            grad += WEIGHT_DECAY * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
