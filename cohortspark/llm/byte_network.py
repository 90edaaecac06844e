"""A byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. Every chunk passes through a convolution, max pooling and a hidden
layer. The hidden activations are then averaged across chunks to produce one probability per text.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from cohortspark.llm.batches import buffers, sizes_to_offsets, owners

PADDING = 256
CHUNKS_PER_MICROBATCH = 32


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. Chunks must overlap enough that every window of `width` bytes fits within one chunk."""

    chunk_bytes: int = 128
    overlap: int = 8
    width: int = 4
    filters: int = 32
    hidden: int = 32

    def __post_init__(self):
        if not 0 <= self.width - 1 <= self.overlap < self.chunk_bytes:
            raise ValueError(
                "Chunks must overlap by at least the filter width less one, and by less than a chunk."
            )


class Weights(NamedTuple):
    """Trainable parameters. `filters[k, b]` holds each filter's weight for byte `b` at window position `k`."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level text classifier, defined by its architecture and weights."""

    shape: Architecture
    weights: Weights

    @classmethod
    def untrained(cls, shape: Architecture, rng: np.random.Generator) -> Self:
        """Initialize a network with random filters and a zero output layer, so every text scores 0.5."""
        params = (
            rng.normal(0, 0.1, (shape.width, PADDING + 1, shape.filters)),
            rng.normal(0, np.sqrt(2 / shape.filters), (shape.filters, shape.hidden)),
            np.full(shape.hidden, 0.1),
            np.zeros(shape.hidden),
            np.zeros(1),
        )
        return cls(shape, Weights(*(param.astype(np.float32) for param in params)))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        chunks, offsets = self.chunks(texts)
        pooled = np.concatenate(
            [self._convolve(batch).max(axis=0) for batch in _split_microbatches(chunks)]
        )
        return self._combine(pooled.astype(np.float64), offsets)[-1]

    def gradient(
        self, texts: pa.Array, labels: np.ndarray, sample_weights: np.ndarray
    ) -> Weights:
        """Compute the gradient of the cross-entropy loss, summed over texts and weighted by `sample_weights`."""
        chunks, offsets = self.chunks(texts)
        argmax_idx = np.concatenate(
            [
                self._convolve(batch).argmax(axis=0)
                for batch in _split_microbatches(chunks)
            ]
        )
        # Max pooling backpropagates only through each filter's argmax window, so index the weights that window used.
        kernel_idx = np.arange(self.shape.width)[:, None, None]
        filter_idx = np.arange(self.shape.filters)
        argmax_bytes = chunks[np.arange(len(chunks))[:, None], argmax_idx + kernel_idx]
        weight_idx = np.ravel_multi_index(
            (kernel_idx, argmax_bytes, filter_idx), self.weights.filters.shape
        )
        pooled = self.weights.filters.take(weight_idx).sum(axis=0)
        hidden, means, probabilities = self._combine(pooled, offsets)

        grad_logits = (probabilities - labels) * sample_weights
        grad_hidden = np.outer(
            (grad_logits / np.diff(offsets))[owners(offsets)], self.weights.output
        ) * (hidden > 0)
        grad_pooled = np.broadcast_to(
            grad_hidden @ self.weights.hidden.T, weight_idx.shape
        )
        grad_filters = np.bincount(
            weight_idx.ravel(), grad_pooled.ravel(), self.weights.filters.size
        )
        return Weights(
            grad_filters.reshape(self.weights.filters.shape),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ means,
            grad_logits.sum(keepdims=True),
        )

    def chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into chunks. Return one row of bytes per chunk and each text's row offsets.

        The last chunk is aligned to the end of its text. Only texts shorter than one chunk are padded.
        """
        data, offsets = buffers(texts)
        size = self.shape.chunk_bytes
        stride = self.shape.chunk_bytes - self.shape.overlap
        lengths = np.diff(offsets)
        last_start = np.maximum(lengths - size, 0)
        row_offsets = sizes_to_offsets(-(-last_start // stride) + 1)
        text_idx = owners(row_offsets)
        starts = offsets[text_idx] + np.minimum(
            (np.arange(len(text_idx)) - row_offsets[text_idx]) * stride,
            last_start[text_idx],
        )
        chunks = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, size)), size
        )[starts].astype(np.int16)
        padded_rows = np.flatnonzero(lengths[text_idx] < size)
        chunks[padded_rows] = np.where(
            np.arange(size) < lengths[text_idx[padded_rows], None],
            chunks[padded_rows],
            PADDING,
        )
        return chunks, row_offsets

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the filter responses with shape (position, chunk, filter)."""
        by_position = chunks.T.astype(np.intp, order="C")
        num_windows = self.shape.chunk_bytes - self.shape.width + 1
        responses = self.weights.filters[0].take(by_position[:num_windows], axis=0)
        for offset in range(1, self.shape.width):
            responses += self.weights.filters[offset].take(
                by_position[offset : offset + num_windows], axis=0
            )
        return responses

    def _combine(
        self, pooled: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled @ self.weights.hidden + self.weights.hidden_bias, 0)
        means = np.add.reduceat(hidden, offsets[:-1]) / np.diff(offsets)[:, None]
        return (
            hidden,
            means,
            0.5
            + 0.5
            * np.tanh((means @ self.weights.output + self.weights.output_bias) / 2),
        )


def _split_microbatches(chunks: np.ndarray) -> list[np.ndarray]:
    """Split chunks into microbatches small enough for their filter responses to fit in the CPU cache."""
    return [
        chunks[start : start + CHUNKS_PER_MICROBATCH]
        for start in range(0, len(chunks), CHUNKS_PER_MICROBATCH)
    ]
