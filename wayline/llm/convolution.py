"""A convolutional text classifier over hashed word embeddings (based on Kim, 2014).

Each word and its stems are hashed into one embedding table, so no vocabulary is needed and unseen forms
of a known word still contribute. Filters of several widths are convolved over the whole text, followed by
global max pooling and a logistic output layer. A single indicative phrase is therefore enough, regardless
of text length. The model is trained from scratch by gradient descent, with no pretrained weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wayline.llm.learning import Adam, sigmoid
from wayline.llm.words import ALPHANUMERIC, TokenizedTexts

STEM_BYTES = (4, 5, 6, 7)
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
EMBEDDING_DIM = 4
TABLE_BITS = 20

_PADDING = max(FILTER_WIDTHS) - 1
_BLOCK_WORDS = 1 << 15
_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.5
# Initial AdaGrad accumulator. Until an embedding's squared gradients sum to this, its updates scale with the gradient.
# Otherwise the model would overfit rare words, and a long text contains enough of them to cause a false positive.
_DAMPING = 1e-4
_INITIAL_TEMPERATURE = 0.3
_MIN_OUTPUT = 0.02


def get_embedding_indices(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding indices of each word and its stems, and the text offsets. Index 0 pads every text."""
    words = TokenizedTexts.of(texts, ALPHANUMERIC)
    offsets = words.bounds + _PADDING * np.arange(len(texts) + 1)
    positions = np.arange(len(words.starts)) + _PADDING * (words.owners + 1)
    indices = np.zeros((1 + len(STEM_BYTES), offsets[-1] + _PADDING), np.int32)
    for feature_indices, hashes in zip(
        indices, [words.hashes, *map(words.stem_hashes, STEM_BYTES)]
    ):
        feature_indices[positions] = (hashes >> (64 - TABLE_BITS)) + 1
    return indices, offsets


@dataclass(frozen=True)
class ConvolutionalClassifier:
    weights: dict[str, np.ndarray]

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        indices, offsets = get_embedding_indices(texts)
        pooled = np.zeros((len(texts), len(self.weights["output"])), np.float32)
        for start in range(0, offsets[-1], _BLOCK_WORDS):
            stop = min(start + _BLOCK_WORDS, offsets[-1])
            first = np.searchsorted(offsets, start, side="right") - 1
            last = np.searchsorted(offsets, stop)
            activations = self._responses(
                self._embed(indices[:, start : stop + _PADDING])
            )
            block_max = np.maximum.reduceat(
                activations, np.maximum(offsets[first:last] - start, 0), axis=1
            )
            np.maximum(pooled[first:last], block_max.T, out=pooled[first:last])
        return self._head(pooled)[1]

    def _embed(self, indices: np.ndarray) -> np.ndarray:
        return sum(
            self.weights["embeddings"].take(feature_indices, axis=0)
            for feature_indices in indices
        )

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        """Return the convolution activations, with one row per filter and one column per position."""
        n_positions = len(vectors) - _PADDING
        return sum(
            taps @ vectors[shift : shift + n_positions].T
            for shift, taps in enumerate(self.weights["filters"])
        )

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled.astype(np.float64) + self.weights["biases"], 0)
        return hidden, sigmoid(
            hidden @ self.weights["output"] + self.weights["intercept"]
        )

    def gradients(
        self, texts: Sequence[bytes], labels: np.ndarray, temperature: float = 0.0
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the gradients of the mean log loss, and the table indices for the `embeddings` gradient.

        By default the gradient flows only through each filter's maximum activation. A positive `temperature`
        distributes it by softmax, mostly over positions within about `temperature` of the maximum.
        """
        indices, offsets = get_embedding_indices(texts)
        vectors = self._embed(indices)
        lengths = np.diff(offsets)
        activations = self._responses(vectors)
        pooled = np.maximum.reduceat(activations, offsets[:-1], axis=1)
        hidden, probabilities = self._head(pooled.T)
        grad_logits = (probabilities - labels) / len(labels)
        grad_pooled = (
            grad_logits[:, None] * self.weights["output"] * (hidden > 0)
        ).astype(np.float32)

        shifted = activations - np.repeat(pooled, lengths, axis=1)
        scores = (
            np.exp(np.maximum(shifted / temperature, -30))
            if temperature
            else (shifted == 0).astype(np.float32)
        )
        grad_conv = scores * np.repeat(
            grad_pooled.T / np.add.reduceat(scores, offsets[:-1], axis=1),
            lengths,
            axis=1,
        )
        grad_vectors = np.zeros_like(vectors.T, order="C")
        grad_filters = np.zeros_like(self.weights["filters"])
        for shift, taps in enumerate(self.weights["filters"]):
            grad_vectors[:, shift : shift + offsets[-1]] += taps.T @ grad_conv
            grad_filters[shift] = grad_conv @ vectors[shift : shift + offsets[-1]]
        unique_indices, inverse = np.unique(indices.ravel(), return_inverse=True)
        grad_embeddings = np.stack(
            [
                np.bincount(inverse, np.tile(grad, len(indices)))
                for grad in grad_vectors
            ],
            axis=1,
        )
        return {
            "embeddings": grad_embeddings[1:],
            "filters": grad_filters * _reach(),
            "biases": grad_pooled.sum(axis=0),
            "output": grad_logits @ hidden,
            "intercept": grad_logits.sum(keepdims=True),
        }, unique_indices[1:]


def _reach() -> np.ndarray:
    """Return a mask that is 1 for taps within each filter's width and 0 beyond it."""
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return (np.arange(_PADDING + 1)[:, None] < widths)[:, :, None].astype(np.float32)


def train(
    texts: Sequence[bytes], labels: np.ndarray, *, n_steps: int = 300, seed: int = 0
) -> ConvolutionalClassifier:
    """Fit a classifier by mini-batch gradient descent. With no positive examples, it scores every text near 0.

    A randomly initialized filter rarely has its maximum at the informative position. The gradient is therefore
    spread over all positions at first, and concentrates on the maxima as the temperature is annealed. Each step
    updates only the embeddings in its batch, each with its own learning rate (Duchi, Hazan and Singer,
    "AdaGrad", 2011).
    """
    rng = np.random.default_rng(seed)
    n_filters = len(FILTER_WIDTHS) * FILTERS_PER_WIDTH
    embeddings = 0.001 * rng.standard_normal(
        (2**TABLE_BITS + 1, EMBEDDING_DIM), np.float32
    )
    embeddings[0] = 0
    filters = 0.5 * rng.standard_normal(
        (_PADDING + 1, n_filters, EMBEDDING_DIM), np.float32
    )
    dense_weights = {
        "filters": filters * _reach() / _reach().sum(axis=0),
        # Activations start near zero, so with zero biases the first step could leave every ReLU permanently dead.
        "biases": np.ones(n_filters),
        "output": np.full(n_filters, 1 / n_filters),
        "intercept": np.log([(labels.sum() + 0.01) / (len(labels) - labels.sum() + 1)])
        - 1,
    }
    model = ConvolutionalClassifier({"embeddings": embeddings, **dense_weights})
    optimizer = Adam(dense_weights, dict.fromkeys(dense_weights, _LEARNING_RATE))
    grad_sq_sums = np.full(len(embeddings), _DAMPING)
    for step in range(n_steps if len(texts) else 0):
        batch, decay = rng.integers(len(texts), size=_BATCH_SIZE), 1 - step / n_steps
        gradients, indices = model.gradients(
            [texts[i] for i in batch], labels[batch], _INITIAL_TEMPERATURE * decay
        )
        grad_embeddings = gradients.pop("embeddings")
        grad_sq_sums[indices] += np.einsum("rd,rd->r", grad_embeddings, grad_embeddings)
        embeddings[indices] -= (
            _EMBEDDING_LEARNING_RATE
            * grad_embeddings
            / np.sqrt(grad_sq_sums[indices, None])
        )
        optimizer.step(gradients, decay)
        # Keep output weights positive so that filters only detect label 1 and other text cannot cancel out a match.
        np.maximum(dense_weights["output"], _MIN_OUTPUT, out=dense_weights["output"])
    return model
