"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks, and each filter is convolved over a chunk's bytes and max-pooled.
The mean and maximum of these activations across chunks, plus a text length feature, feed one hidden layer to
produce a single probability.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shoptrail.llm.ragged import lengths_to_bounds, bounds_to_row_indices, unpack_ragged

CHUNK, STRIDE = 144, 128
WIDTH, FILTERS, HIDDEN = 5, 16, 16

# This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_WINDOWS_PER_CHUNK = CHUNK - WIDTH + 1
_CHUNKS_PER_BATCH = 32
_TEXTS_PER_BATCH = 32
_LEARNING_RATE = 0.02
_ADAM_BETAS = 0.9, 0.99


def _chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per chunk, each text's chunk bounds, and the text lengths.

    The last chunk of each text is aligned to its end. Texts shorter than one chunk are padded.
    """
    data, text_bounds = unpack_ragged(texts, np.uint8)
    lengths = np.diff(text_bounds)
    last_starts = np.maximum(lengths - CHUNK, 0)
    bounds = lengths_to_bounds(-(-last_starts // STRIDE) + 1)
    text_idx = bounds_to_row_indices(bounds)
    starts = np.minimum(
        (np.arange(bounds[-1]) - bounds[text_idx]) * STRIDE, last_starts[text_idx]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK)), CHUNK)[
        text_bounds[text_idx] + starts
    ]
    short_idx = np.flatnonzero(lengths < CHUNK)
    chunks[bounds[short_idx]] = np.where(
        np.arange(CHUNK) < lengths[short_idx, None], chunks[bounds[short_idx]], _PADDING
    )
    return chunks, bounds, lengths


def _pool_text_features(
    pooled: np.ndarray, bounds: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    mean = (
        np.add.reduceat(pooled, bounds[:-1], dtype=np.float64)
        / np.diff(bounds)[:, None]
    )
    return np.column_stack(
        [mean, np.maximum.reduceat(pooled, bounds[:-1]), CHUNK / (CHUNK + lengths)]
    )


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN. ``filters[k, byte]`` is a byte's contribution to each filter at window offset ``k``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network that predicts a probability of 0.5 for every text."""
        filters = rng.normal(0, 0.05, (WIDTH, 256, FILTERS)).astype(np.float32)
        hidden = rng.normal(0, 0.2, (2 * FILTERS + 1, HIDDEN))
        return cls(filters, hidden, np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1))

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield filter responses of shape (position, chunk, filter), in batches small enough for the CPU cache."""
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            columns = chunks[start : start + _CHUNKS_PER_BATCH].T.astype(
                np.intp, order="C"
            )
            responses = self.filters[0].take(columns[:_WINDOWS_PER_CHUNK], axis=0)
            for offset in range(1, WIDTH):
                responses += self.filters[offset].take(
                    columns[offset : offset + _WINDOWS_PER_CHUNK], axis=0
                )
            yield responses

    def _combine(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(features @ self.hidden + self.hidden_bias)
        return hidden, (1 + np.tanh((hidden @ self.output + self.output_bias) / 2)) / 2

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks, bounds, lengths = _chunk_texts(texts)
        pooled = np.concatenate(
            [responses.max(axis=0) for responses in self._responses(chunks)]
        )
        return self._combine(_pool_text_features(pooled, bounds, lengths))[1]

    def gradients(self, texts: pa.Array, targets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean cross-entropy loss, in dataclass field order."""
        chunks, bounds, lengths = _chunk_texts(texts)
        batch_maxima = [
            (responses.max(axis=0), responses.argmax(axis=0))
            for responses in self._responses(chunks)
        ]
        pooled, argmax = map(np.concatenate, zip(*batch_maxima))
        features = _pool_text_features(pooled, bounds, lengths)
        hidden, probabilities = self._combine(features)

        d_logits = (probabilities - targets) / len(targets)
        d_hidden = np.outer(d_logits, self.output) * (1 - hidden**2)
        d_features = d_hidden @ self.hidden.T
        text_idx = bounds_to_row_indices(bounds)
        is_max = pooled == features[text_idx, FILTERS:-1]
        d_mean = d_features[:, :FILTERS] / np.diff(bounds)[:, None]
        d_max = d_features[:, FILTERS:-1] / np.add.reduceat(
            is_max, bounds[:-1], dtype=np.int64
        )
        d_pooled = (d_mean[text_idx] + d_max[text_idx] * is_max).ravel()
        d_filters = np.empty(self.filters.shape)
        for offset in range(WIDTH):
            flat_idx = np.take_along_axis(chunks, argmax + offset, axis=1).astype(
                np.intp
            ) * FILTERS + np.arange(FILTERS)
            d_filters[offset] = np.bincount(
                flat_idx.ravel(), d_pooled, 256 * FILTERS
            ).reshape(256, FILTERS)
        return (
            d_filters,
            features.T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(keepdims=True),
        )


def train_network(
    texts: pa.Array, targets: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train a network with Adam on random mini-batches of full texts, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    weights = astuple(ByteNetwork.untrained(rng))
    network = ByteNetwork(*weights)
    moments = [(np.zeros(weight.shape), np.zeros(weight.shape)) for weight in weights]
    beta1, beta2 = _ADAM_BETAS
    for step in range(1, steps + 1 if len(texts) else 0):
        batch_idx = rng.integers(len(texts), size=_TEXTS_PER_BATCH)
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - beta2**step)
            / (1 - beta1**step)
        )
        gradients = network.gradients(texts.take(batch_idx), targets[batch_idx])
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
