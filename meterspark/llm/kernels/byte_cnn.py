"""A small byte-level convolutional network for text classification.

Each text is split into fixed-length windows. The bytes are embedded and convolved with filters of several
widths, and the activations are max-pooled per window and fed to a softmax layer. A text's logits are the
length-weighted mean of its windows' logits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from meterspark.llm.kernels.ragged import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)

# This byte never occurs in valid UTF-8, so it is safe to use as padding.
_PADDING_BYTE = 0xFF
_WINDOW_BATCH_SIZE = 32
_ADAM_BETAS = (0.9, 0.999)


@dataclass(frozen=True)
class NetworkSettings:
    window_bytes: int = 128
    embedding_size: int = 8
    filter_widths: tuple[int, ...] = (1, 2, 3, 5)
    filters_per_width: int = 16
    steps: int = 400
    batch_windows: int = 64
    learning_rate: float = 0.02
    seed: int = 0


class ByteCnn:
    """Byte-level CNN classifier. Weights are randomly initialized; call :meth:`fit` to train them."""

    def __init__(self, num_classes: int, settings: NetworkSettings = NetworkSettings()):
        self._settings = settings
        self._span = max(settings.filter_widths)
        widths = np.repeat(settings.filter_widths, settings.filters_per_width)
        # Zero-pad all filters to the maximum width so that the convolution is a single matrix multiplication.
        self._in_filter = (
            np.arange(self._span * settings.embedding_size)[:, None]
            < widths * settings.embedding_size
        )
        normal = np.random.default_rng(settings.seed).standard_normal
        initial_weights = {
            "embedding": normal((256, settings.embedding_size)),
            "filters": normal(self._in_filter.shape)
            * self._in_filter
            / np.sqrt(self._in_filter.sum(axis=0)),
            "filter_bias": np.zeros(len(widths)),
            "output": normal((len(widths), num_classes)) / len(widths),
            "output_bias": np.zeros(num_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in initial_weights.items()
        }

    def fit(self, texts: Sequence[bytes], labels: np.ndarray) -> ByteCnn:
        """Train with Adam on random windows of non-empty texts. Half are truncated to mimic a text's last window."""
        settings = self._settings
        rng = np.random.default_rng(self._settings.seed)
        data, starts, sizes = self._laid_out(texts)
        moments = {
            name: np.zeros((2, *values.shape), np.float32)
            for name, values in self.weights.items()
        }
        for step in range(1, settings.steps + 1):
            rows = rng.integers(len(texts), size=settings.batch_windows)
            target_lengths = np.minimum(
                rng.integers(1, 2 * settings.window_bytes, len(rows)),
                settings.window_bytes,
            )
            lengths = np.minimum(target_lengths, sizes[rows])
            window_starts = starts[rows] + rng.integers(sizes[rows] - lengths + 1)
            learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
            for name, gradient in self.gradients(
                self._windows(data, window_starts, window_starts + lengths),
                labels[rows],
            ).items():
                for moment, beta, value in zip(
                    moments[name], _ADAM_BETAS, (gradient, gradient**2)
                ):
                    moment += (1 - beta) * (value - moment)
                m_hat, v_hat = (
                    moment / (1 - beta**step)
                    for moment, beta in zip(moments[name], _ADAM_BETAS)
                )
                self.weights[name] -= learning_rate * m_hat / (np.sqrt(v_hat) + 1e-8)
        return self

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the class probabilities for each text, using windows that cover the whole text."""
        data, starts, sizes = self._laid_out(texts)
        window_size = self._settings.window_bytes
        window_counts = -(-sizes // window_size)
        text_indices = counts_to_parent_indices(window_counts)
        window_starts = (
            starts[text_indices]
            + concat_ranges(np.zeros_like(window_counts), window_counts) * window_size
        )
        text_ends = (starts + sizes)[text_indices]
        logits = np.empty((len(text_indices), len(self.weights["output_bias"])))
        for start in range(0, len(text_indices), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            logits[batch] = self.logits(
                self._windows(data, window_starts[batch], text_ends[batch])
            )
        window_weights = (
            np.minimum(text_ends - window_starts, window_size) / sizes[text_indices]
        )
        return _softmax(
            np.column_stack(
                [
                    np.bincount(text_indices, column * window_weights, len(texts))
                    for column in logits.T
                ]
            )
        )

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return the logits for a batch of byte windows, given as one column per window."""
        return self._classify(self._convolve(windows)[1].max(axis=0))[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the batch's mean cross-entropy loss with respect to each weight."""
        patches, activations = self._convolve(windows)
        max_indices = activations.argmax(axis=0)[None]
        pooled, logits = self._classify(
            np.take_along_axis(activations, max_indices, axis=0)[0]
        )

        grad_logits = (
            _softmax(logits) - (labels[:, None] == np.arange(logits.shape[1]))
        ) / len(labels)
        grad_max = grad_logits @ self.weights["output"].T * (pooled > 0)
        grad_activations = np.zeros_like(activations)
        np.put_along_axis(grad_activations, max_indices, grad_max[None], axis=0)
        grad_activations = grad_activations.reshape(len(patches), -1)
        grad_patches = (grad_activations @ self.weights["filters"].T).reshape(
            -1, self._settings.embedding_size
        )
        patch_bytes = (
            sliding_window_view(windows, self._span, axis=0).astype(np.intp).ravel()
        )
        return {
            "embedding": np.column_stack(
                [np.bincount(patch_bytes, column, 256) for column in grad_patches.T]
            ),
            "filters": patches.T @ grad_activations * self._in_filter,
            "filter_bias": grad_max.sum(axis=0),
            "output": pooled.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the activations, the latter shaped (position, window, filter)."""
        patches = self.weights["embedding"].take(
            sliding_window_view(windows, self._span, axis=0), axis=0
        )
        patches = patches.reshape(-1, len(self._in_filter))
        return patches, (patches @ self.weights["filters"]).reshape(
            -1, windows.shape[1], self._in_filter.shape[1]
        )

    def _classify(self, max_activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_activations + self.weights["filter_bias"], 0)
        return pooled, pooled @ self.weights["output"] + self.weights["output_bias"]

    def _windows(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Extract padded windows. Each overlaps the next so that filters also see bytes across the boundary."""
        positions = (
            np.arange(self._settings.window_bytes + self._span - 1)[:, None] + starts
        )
        return np.where(
            positions < ends, data.take(positions, mode="clip"), _PADDING_BYTE
        )

    @staticmethod
    def _laid_out(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Concatenate the texts, ASCII-lowercased and space-padded, and return the buffer, starts and sizes."""
        sizes = np.array([len(text) + 2 for text in texts])
        return (
            np.frombuffer(b" %b " % b"  ".join(texts).lower(), np.uint8),
            counts_to_offsets(sizes)[:-1],
            sizes,
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
