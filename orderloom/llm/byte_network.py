"""A small convolutional classifier over byte windows, implemented in NumPy."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orderloom.llm.arrays import RaggedArray, bounds_from_lengths

WINDOW_BYTES = 128

_EMBEDDING_SIZE = 8
_WINDOWS_PER_BATCH = 32
_LEARNING_RATE = 0.02


def split_into_windows(data: RaggedArray) -> RaggedArray:
    """Split each row's bytes into consecutive fixed-size windows, zero-padding the last one."""
    window_counts = -(-data.lengths // WINDOW_BYTES)
    run_lengths = np.column_stack(
        [data.lengths, window_counts * WINDOW_BYTES - data.lengths]
    )
    is_text = np.repeat(np.tile([True, False], len(window_counts)), run_lengths.ravel())
    padded = np.zeros(len(is_text), np.uint8)
    padded[is_text] = data.values
    return RaggedArray(
        padded.reshape(-1, WINDOW_BYTES), bounds_from_lengths(window_counts)
    )


class ByteNetwork(NamedTuple):
    """A CNN with byte embeddings, filters of several widths, max pooling, ReLU and softmax.

    Filters are zero-padded to the maximum width so that one matrix product applies them all.
    """

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            pooled[batch] = self._convolve(windows[batch])[1].max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute mean cross-entropy gradients, which flow only through each filter's argmax."""
        patches, activations = self._convolve(windows)
        max_idx = activations.argmax(axis=0)
        window_idx = np.arange(len(windows))[:, None]
        features, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[window_idx[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (features > 0)

        positions = max_idx[:, :, None] + np.arange(self._span)
        patch_bytes = self._padded(windows)[window_idx[:, :, None], positions]
        grad_patches = grad_pooled[:, :, None] * self.filters.T
        grad_embedding = np.zeros_like(self.embedding)
        np.add.at(
            grad_embedding,
            patch_bytes.ravel(),
            grad_patches.reshape(-1, _EMBEDDING_SIZE),
        )
        grad_filters = np.einsum(
            "wfp,wf->pf", patches[max_idx, window_idx], grad_pooled
        )
        return ByteNetwork(
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    @property
    def _span(self) -> int:
        return len(self.filters) // _EMBEDDING_SIZE

    def _padded(self, windows: np.ndarray) -> np.ndarray:
        return np.hstack([windows, np.zeros((len(windows), self._span - 1), np.uint8)])

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and filter activations, both indexed by position, then window."""
        embedded = self.embedding.take(self._padded(windows), axis=0).reshape(
            len(windows), -1
        )
        view = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING_SIZE
        ]
        patches = np.ascontiguousarray(view.swapaxes(0, 1))
        activations = patches.reshape(-1, len(self.filters)) @ self.filters
        return patches, activations.reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    widths: tuple[int, ...],
    filters_per_width: int,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Train a network with Adam on windows with zero-based class labels.

    Sampling is class-balanced, and a quarter of the sampled windows are truncated, so that the
    network also learns rare classes and short texts.
    """
    rng = np.random.default_rng(seed)
    class_sizes = np.bincount(labels)
    fan_in = np.repeat(widths, filters_per_width) * _EMBEDDING_SIZE
    filter_mask = np.arange(fan_in.max())[:, None] < fan_in
    initial_weights = (
        rng.normal(size=(256, _EMBEDDING_SIZE)),
        rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in),
        np.zeros(len(fan_in)),
        rng.normal(size=(len(fan_in), len(class_sizes))) / len(fan_in),
        np.zeros(len(class_sizes)),
    )
    network = ByteNetwork(*(weights.astype(np.float32) for weights in initial_weights))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )

    sample_probs = 1 / (class_sizes[labels] * len(class_sizes))
    batches = rng.choice(len(labels), (steps, _WINDOWS_PER_BATCH), p=sample_probs)
    for step, batch in enumerate(batches, start=1):
        lengths = rng.integers(8, 4 * WINDOW_BYTES, (len(batch), 1))
        truncated = windows[batch] * (np.arange(WINDOW_BYTES) < lengths)
        gradients = network.gradients(truncated, labels[batch])
        gradients.filters[~filter_mask] = 0
        lr = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= lr * m / (np.sqrt(v) + 1e-8)
    return network
