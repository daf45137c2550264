"""A small byte-level convolutional text classifier implemented in numpy.

Each text is split into overlapping chunks. Convolution followed by max pooling produces a feature vector indicating
which byte patterns occur in each chunk. A hidden layer is applied per chunk, and its activations are mean- and
max-pooled across chunks to compute the document's probability.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillwright.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets

CHUNK_BYTES = 128
CHUNK_STRIDE = 112
_PADDING_ID = 256
_CHUNKS_PER_BATCH = 1024


class Weights(NamedTuple):
    """Network parameters. ``filters[k, b]`` holds each filter's weight for byte ``b`` at kernel offset ``k``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        kernel_size: int,
        num_filters: int,
        hidden_size: int,
        rng: np.random.Generator,
    ) -> "Weights":
        """Initialize random weights with a zero output layer, so every text has an initial probability of 0.5."""
        params = [
            rng.normal(0, 0.1, (kernel_size, _PADDING_ID + 1, num_filters)),
            rng.normal(0, num_filters**-0.5, (num_filters, hidden_size)),
            np.zeros(hidden_size),
            np.zeros(2 * hidden_size),
            np.zeros(1),
        ]
        return cls(*(param.astype(np.float32) for param in params))


def compute_chunk_spans(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start offset and end offset of every chunk.

    The last chunk of each text is aligned to the end of that text. An empty text produces one chunk.
    """
    last_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
    counts = -(-last_starts // CHUNK_STRIDE) + 1
    text_ids = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[text_ids] + np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * CHUNK_STRIDE,
        last_starts[text_ids],
    )
    return text_ids, starts, np.minimum(starts + CHUNK_BYTES, offsets[text_ids + 1])


def predict(weights: Weights, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the probability of label 1 for each text in ``content``, as delimited by ``offsets``."""
    text_ids, starts, ends = compute_chunk_spans(offsets)
    byte_ids = _append_padding(content)
    shape = (len(offsets) - 1, len(weights.hidden_bias))
    hidden_sum = np.zeros(shape)
    hidden_max = np.full(shape, -1.0)
    for batch_start in range(0, len(text_ids), _CHUNKS_PER_BATCH):
        batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
        hidden = _judge(
            weights,
            _convolve_and_pool(
                weights.filters,
                _build_chunk_matrix(byte_ids, starts[batch], ends[batch]),
            ),
        )
        run_starts = find_run_offsets(text_ids[batch])[:-1]
        batch_text_ids = text_ids[batch][run_starts]
        hidden_sum[batch_text_ids] += np.add.reduceat(hidden, run_starts)
        hidden_max[batch_text_ids] = np.maximum(
            hidden_max[batch_text_ids], np.maximum.reduceat(hidden, run_starts)
        )
    return _output_probability(
        weights, np.hstack([hidden_sum / np.bincount(text_ids)[:, None], hidden_max])
    )


def compute_gradient(
    weights: Weights, texts: Sequence[bytes], labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss over a batch of labelled texts."""
    text_ids, starts, ends = compute_chunk_spans(
        lengths_to_offsets([len(text) for text in texts])
    )
    chunks = _build_chunk_matrix(
        _append_padding(np.frombuffer(b"".join(texts), np.uint8)), starts, ends
    )
    kernel_size, vocab_size, num_filters = weights.filters.shape
    max_positions = np.zeros((len(text_ids), num_filters), np.uint8)
    pooled = _convolve_and_pool(weights.filters, chunks, max_positions)
    hidden = _judge(weights, pooled)
    run_starts = find_run_offsets(text_ids)[:-1]
    counts = np.bincount(text_ids)[:, None]
    hidden_max = np.maximum.reduceat(hidden, run_starts)
    doc_features = np.hstack([np.add.reduceat(hidden, run_starts) / counts, hidden_max])

    grad_logits = (_output_probability(weights, doc_features) - labels) / len(labels)
    grad_mean, grad_max = np.hsplit(np.outer(grad_logits, weights.output), 2)
    is_max = hidden == hidden_max[text_ids]
    tie_counts = np.add.reduceat(is_max, run_starts, dtype=int)
    grad_preactivation = (
        (grad_mean / counts)[text_ids] + is_max * (grad_max / tie_counts)[text_ids]
    ) * (1 - hidden**2)
    grad_pooled = (grad_preactivation @ weights.hidden.T).ravel()
    window_indices = (
        max_positions.astype(np.int64) * len(text_ids)
        + np.arange(len(text_ids))[:, None]
    )
    weight_indices = (
        chunks[k:].take(window_indices) * num_filters + np.arange(num_filters)
        for k in range(kernel_size)
    )
    grad_filters = [
        np.bincount(indices.ravel(), grad_pooled, vocab_size * num_filters)
        for indices in weight_indices
    ]
    return Weights(
        np.reshape(grad_filters, weights.filters.shape),
        pooled.T @ grad_preactivation,
        grad_preactivation.sum(axis=0),
        grad_logits @ doc_features,
        grad_logits.sum(keepdims=True),
    )


def train(
    weights: Weights,
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
    batch_size: int = 24,
    learning_rate: float = 0.02,
) -> Weights:
    """Train with Adam on ``steps`` random mini-batches, decaying the learning rate linearly towards zero."""
    weights = Weights(*(param.copy() for param in weights))
    first_moments, second_moments = (
        [np.zeros(param.shape) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.choice(
            len(texts), min(batch_size, len(texts)), replace=False
        )
        grads = compute_gradient(
            weights, [texts[i] for i in batch_indices], labels[batch_indices]
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return weights


def _append_padding(content: np.ndarray) -> np.ndarray:
    return np.append(content, np.uint16(_PADDING_ID))


def _build_chunk_matrix(
    byte_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Build a (position, chunk) matrix of byte IDs, so each convolution step reads one row."""
    positions = starts + np.arange(CHUNK_BYTES)[:, None]
    return byte_ids.take(np.where(positions < ends, positions, -1)).astype(np.int64)


def _convolve_and_pool(
    filters: np.ndarray, chunks: np.ndarray, max_positions: np.ndarray | None = None
) -> np.ndarray:
    """Return each filter's maximum response per chunk, writing the argmax to ``max_positions`` if provided."""
    pooled = np.full((chunks.shape[1], filters.shape[2]), -np.inf, filters.dtype)
    for position in range(CHUNK_BYTES - len(filters) + 1):
        response = filters[0].take(chunks[position], axis=0)
        for k in range(1, len(filters)):
            response += filters[k].take(chunks[position + k], axis=0)
        if max_positions is not None:
            np.maximum(
                max_positions,
                (response > pooled).view(np.uint8) * np.uint8(position),
                out=max_positions,
            )
        np.maximum(pooled, response, out=pooled)
    return pooled


def _judge(weights: Weights, pooled: np.ndarray) -> np.ndarray:
    return np.tanh(pooled.astype(float) @ weights.hidden + weights.hidden_bias)


def _output_probability(weights: Weights, doc_features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(doc_features @ weights.output + weights.output_bias)))
