"""A small convolutional network over hashed words, based on Kim (2014) and trained with Adam.

A word's vector is the sum of the embeddings of its features: hashes of the word and of its stems.
Filters of several widths are convolved over the whole text, followed by global max pooling and a
logistic output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from salescurve.llm.logistic import sigmoid
from salescurve.llm.words import Ragged, splitmix64, pad, split_alphanumeric

# Prefix lengths to hash, in bytes (None is the whole word), so inflected forms share features.
STEMS = (None, 4, 6)

# Longer word sequences are convolved in chunks of this size to bound memory use per text.
_WORDS_PER_TURN = 8192


@dataclass(frozen=True)
class NetworkConfig:
    """Network architecture and training hyperparameters.

    Features hash into 2**32 buckets. Only the `embedding_rows` most informative buckets that occur
    in at least `min_examples` examples get an embedding. The rest map to the zero vector, so rare
    words do not collide with another word's embedding.
    """

    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    dimensions: int = 8
    embedding_rows: int = 1 << 16
    min_examples: int = 2
    steps: int = 400
    batch: int = 32
    learning_rate: float = 0.02
    seed: int = 1


def hash_word_buckets(texts: pa.Array) -> Ragged:
    """Hash each word of each text into a row of buckets, one per entry in `STEMS`."""
    words = split_alphanumeric(texts)
    hashes = [
        splitmix64(words.hashes(stem).values + np.uint64(stem or 0)) for stem in STEMS
    ]
    return Ragged(np.stack(hashes, axis=1).astype(np.int32), words.bounds)


@dataclass(frozen=True)
class Network:
    """Network weights. `embeddings` has one row per bucket, plus a final all-zero padding row."""

    buckets: pd.Index
    embeddings: np.ndarray
    kernels: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    intercept: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        pooled, _ = self._pool(
            self.embedding_rows(hash_word_buckets(texts)), locate=False
        )
        return sigmoid(pooled.astype(np.float64) @ self.output + self.intercept)

    def embedding_rows(self, words: Ragged) -> Ragged:
        """Look up each word's embedding indices, right-padding texts by the widest kernel."""
        rows = self.buckets.get_indexer(words.values.ravel()).astype(np.int32)
        rows = Ragged(rows.reshape(-1, len(STEMS)), words.bounds)
        return pad(rows, 0, max(map(len, self.kernels)), filler=-1)

    def gradients(self, rows: Ragged, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean log loss for each array in `weights`.

        Gradients flow only through the positions selected by max pooling.
        """
        pooled, positions = self._pool(rows, locate=True)
        errors = (sigmoid(pooled @ self.output + self.intercept) - labels) / len(labels)
        pooled_grad = errors[:, None] * self.output * (pooled > 0)
        embedding_grad = np.zeros_like(self.embeddings)
        kernel_grads = []
        splits = (
            np.split(array, len(self.kernels), axis=1)
            for array in (pooled_grad, positions)
        )
        for kernel, grad, starts in zip(self.kernels, *splits):
            indices = rows.values[starts + np.arange(len(kernel))[:, None, None]]
            kernel_grads.append(
                np.einsum("tf,wtfd->wfd", grad, self.embeddings[indices].sum(axis=3))
            )
            np.add.at(
                embedding_grad,
                indices,
                np.einsum("tf,wfd->wtfd", grad, kernel)[:, :, :, None],
            )
        embedding_grad[-1] = 0
        return [
            embedding_grad,
            *kernel_grads,
            pooled_grad.sum(axis=0),
            errors @ pooled,
            errors.sum(),
        ]

    @property
    def weights(self) -> list[np.ndarray]:
        """All trainable parameters."""
        return [
            self.embeddings,
            *self.kernels,
            self.biases,
            self.output,
            self.intercept,
        ]

    def _pool(self, rows: Ragged, locate: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum ReLU activation per text and filter, and its position if `locate`."""
        max_width = max(map(len, self.kernels))
        pooled = np.zeros((len(rows), len(self.biases)), self.biases.dtype)
        positions = np.zeros(pooled.shape, np.int64)
        for offset in range(0, len(rows.values) - max_width, _WORDS_PER_TURN):
            activations = self._convolve(
                rows.values[offset : offset + _WORDS_PER_TURN + max_width], max_width
            )
            starts = np.maximum(rows.bounds[:-1] - offset, 0)
            ends = np.minimum(
                rows.bounds[1:] - max_width - offset, activations.shape[1]
            )
            for text_idx in np.flatnonzero(starts < ends):
                text_activations = activations[:, starts[text_idx] : ends[text_idx]]
                chunk_max = text_activations.max(axis=1) + self.biases
                if locate:
                    chunk_argmax = (
                        offset + starts[text_idx] + text_activations.argmax(axis=1)
                    )
                    positions[text_idx] = np.where(
                        chunk_max > pooled[text_idx], chunk_argmax, positions[text_idx]
                    )
                np.maximum(pooled[text_idx], chunk_max, out=pooled[text_idx])
        return pooled, positions

    def _convolve(self, rows: np.ndarray, max_width: int) -> np.ndarray:
        vectors = sum(self.embeddings.take(feature, axis=0) for feature in rows.T)
        n_windows = len(rows) - max_width
        return np.concatenate(
            [
                sum(
                    taps @ vectors[shift : shift + n_windows].T
                    for shift, taps in enumerate(kernel)
                )
                for kernel in self.kernels
            ]
        )


def fit_network(
    texts: Sequence[np.ndarray], labels: np.ndarray, shape: NetworkConfig
) -> Network:
    """Train on the output of `hash_word_buckets`. Without examples, every text scores near 0."""
    rng = np.random.default_rng(shape.seed)
    network = _init_network(
        *_compute_bucket_log_ratios(texts, labels, shape), shape, rng
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network.weights] for _ in range(2)
    )
    # Embeddings use a lower learning rate because they have enough parameters to overfit.
    learning_rates = [shape.learning_rate / 10] + [shape.learning_rate] * (
        len(first_moments) - 1
    )
    for step in range(1, shape.steps + 1 if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=shape.batch)
        batch_texts = [texts[idx] for idx in batch_indices]
        words = Ragged.of_sizes(
            np.concatenate(batch_texts), [len(text) for text in batch_texts]
        )
        gradients = network.gradients(
            network.embedding_rows(words), labels[batch_indices]
        )
        lr_scale = (
            (1 - (step - 1) / shape.steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment, lr in zip(
            network.weights, gradients, first_moments, second_moments, learning_rates
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= lr * lr_scale * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network


def _init_network(
    buckets: np.ndarray,
    log_ratios: np.ndarray,
    shape: NetworkConfig,
    rng: np.random.Generator,
) -> Network:
    """Initialize the first embedding dimension from `log_ratios`, with filters that respond to it.

    With purely random weights, max pooling would rarely pick the one informative word among
    thousands.
    """

    def sample_noise(*size: int) -> np.ndarray:
        return rng.normal(0, 0.05, size).astype(np.float32)

    embeddings = sample_noise(len(buckets) + 1, shape.dimensions) / 5
    embeddings[:-1, 0], embeddings[-1] = log_ratios / len(STEMS), 0
    kernels = [
        sample_noise(width, shape.filters, shape.dimensions) for width in shape.widths
    ]
    for kernel in kernels:
        kernel[:, :, 0] += 1 / len(kernel)
    biases = np.tile(np.linspace(0, -2, shape.filters, dtype=np.float32), len(kernels))
    output = np.full(len(biases), 0.2, np.float32)
    return Network(
        pd.Index(buckets), embeddings, kernels, biases, output, np.array(-4.0)
    )


def _compute_bucket_log_ratios(
    texts: Sequence[np.ndarray], labels: np.ndarray, shape: NetworkConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets to embed and their conservative log-likelihood ratios for label 1."""

    def count_doc_frequencies(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        doc_buckets = [np.unique(texts[idx]) for idx in np.flatnonzero(mask)]
        return np.unique(
            np.concatenate([np.empty(0, np.int32), *doc_buckets]), return_counts=True
        )

    (buckets, doc_freqs), (pos_buckets, counts) = count_doc_frequencies(
        labels >= 0
    ), count_doc_frequencies(labels == 1)
    pos_freqs = np.zeros(len(buckets))
    pos_freqs[np.searchsorted(buckets, pos_buckets)] = counts
    neg_freqs = doc_freqs - pos_freqs
    pos_rate = (pos_freqs.sum() + 1) / (doc_freqs.sum() + 2)
    log_ratios = np.log((pos_freqs / pos_rate + 2) / (neg_freqs / (1 - pos_rate) + 2))
    adjusted_ratios = np.maximum(log_ratios - 3 / np.sqrt(pos_freqs + 1), 0)
    order = np.lexsort((-doc_freqs, -adjusted_ratios))
    selected = order[doc_freqs[order] >= shape.min_examples][: shape.embedding_rows]
    return buckets[selected], adjusted_ratios[selected]
