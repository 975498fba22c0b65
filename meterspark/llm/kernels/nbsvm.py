"""Naive Bayes SVM (Wang and Manning, 2012) over hashed n-grams.

Each text is represented by binary n-gram features scaled by their log-count ratio between the two classes.
Vectors are L2-normalized so that long and short texts are comparable. A linear model with hinge loss is
then fitted by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np

from meterspark.llm.kernels.hashing import ngram_hashes, mix64
from meterspark.llm.kernels.ragged import slice_by_size, run_start_mask
from meterspark.llm.kernels.words import Words

FEATURE_BITS = 20
WORD_GRAMS = (1, 2)
SHAPE_GRAMS = (1, 2, 3)

_SMOOTHING = 1.0
_TOLERANCE = 0.01
_MAX_EPOCHS = 200
_TRAINING_BLOCK_BYTES = 2**19

# Map lowercase letters and non-ASCII bytes to "a", uppercase letters to "A" and digits to "0"; keep punctuation.
_SHAPE_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)


class NbSvm:
    """A fitted NBSVM model. Without training examples of both classes, it predicts the smoothed class 1 prior."""

    def __init__(
        self, ratios: np.ndarray, weights: np.ndarray, slope: float, intercept: float
    ):
        self._terms = np.column_stack([ratios * weights, ratios**2]).astype(np.float32)
        self._slope, self._intercept = slope, intercept

    @classmethod
    def fit(
        cls, texts: Sequence[bytes], labels: np.ndarray, cost: float = 1.0
    ) -> NbSvm:
        """Train on boolean ``labels``. ``cost`` (the SVM's C) trades off hinge loss against L2 regularization."""
        if labels.all() or not labels.any():
            zeros = np.zeros(2**FEATURE_BITS)
            return cls(
                zeros, zeros, 0.0, np.log((labels.sum() + 1) / ((~labels).sum() + 1))
            )
        features = []
        for block in slice_by_size(
            np.array([len(text) for text in texts]), _TRAINING_BLOCK_BYTES
        ):
            text_indices, block_features = extract_ngram_features(texts[block])
            features += np.split(
                block_features.astype(np.int32),
                np.searchsorted(text_indices, np.arange(1, len(texts[block]))),
            )

        ratios = _LogCountRatios(features, labels)
        # Use leave-one-out ratios so each example is scaled like unseen text; otherwise rare n-grams leak its label.
        vectors = [
            _l2_normalize(ratios.without_one(feature_ids, label))
            for feature_ids, label in zip(features, labels)
        ]
        weights, bias, margins = _fit_svm(
            features, vectors, np.where(labels, 1.0, -1.0), cost
        )
        slope, intercept = _fit_sigmoid(margins, labels)
        return cls(ratios.of_all(), weights, slope, intercept + slope * bias)

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        text_indices, features = extract_ngram_features(texts)
        dot_products, squared_norms = (
            np.bincount(text_indices, term, len(texts))
            for term in self._terms.take(features, axis=0).T
        )
        margins = dot_products / np.sqrt(
            np.maximum(squared_norms, np.finfo(float).tiny)
        )
        return _sigmoid(self._slope * margins + self._intercept)


def extract_ngram_features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, deduplicated (text index, hashed n-gram) pairs as two arrays.

    Features are n-grams of words and of word shapes. A shape encodes the character class of a word's first
    and last byte, and whether it repeats the previous word. Shapes let the model generalize to unseen words.
    """
    words = Words.split(texts)
    hashes = words.hashes()
    text_indices = words.owners()
    data = np.frombuffer(words.data, np.uint8)
    is_run_start = run_start_mask(hashes) | run_start_mask(text_indices)
    shapes = mix64(
        _SHAPE_OF_BYTE[data[words.starts]] << 9
        | _SHAPE_OF_BYTE[data[words.ends - 1]] << 1
        | is_run_start
    )
    keys = []
    for tokens, ngram_sizes in ((hashes, WORD_GRAMS), (shapes, SHAPE_GRAMS)):
        for ngram_size in ngram_sizes:
            ngrams = (ngram_hashes(tokens, ngram_size) >> 64 - FEATURE_BITS).view(
                np.int64
            )
            keys.append(
                (text_indices[: len(ngrams)] << FEATURE_BITS | ngrams)[
                    text_indices[: len(ngrams)] == text_indices[ngram_size - 1 :]
                ]
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.flatnonzero(run_start_mask(keys))]
    return keys >> FEATURE_BITS, keys & 2**FEATURE_BITS - 1


class _LogCountRatios:
    """Log ratios of each n-gram's smoothed document frequency in the two classes.

    Pseudo-counts are proportional to class size, so an unseen n-gram has a log ratio of 0.
    """

    def __init__(self, features: list[np.ndarray], labels: np.ndarray):
        self._counts = np.zeros((2, 2**FEATURE_BITS), np.float32)
        for feature_ids, label in zip(features, labels):
            self._counts[int(label), feature_ids] += 1
        self._pseudo_counts = (
            2 * _SMOOTHING * np.bincount(labels) / len(labels)
        ).astype(np.float32)[:, None]

    def of_all(self) -> np.ndarray:
        return self._log_ratio(self._counts)

    def without_one(self, feature_ids: np.ndarray, label: bool) -> np.ndarray:
        counts = self._counts.take(feature_ids, axis=1)
        counts[int(label)] -= 1
        return self._log_ratio(counts)

    def _log_ratio(self, counts: np.ndarray) -> np.ndarray:
        negative, positive = np.log1p(counts / self._pseudo_counts)
        return positive - negative


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / (np.linalg.norm(vector) or 1)


def _fit_svm(
    features: list[np.ndarray],
    vectors: list[np.ndarray],
    signs: np.ndarray,
    cost: float,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the weights, the bias, and each example's margin excluding its own contribution to the weights.

    Uses shrinking: examples stuck at a bound are skipped until the active set converges, then rechecked.
    """
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    bias = 0.0
    duals = np.zeros(len(signs))
    squared_norms = np.array([vector @ vector for vector in vectors], float)
    rng = np.random.default_rng(0)
    active_rows = range(len(signs))
    for _ in range(_MAX_EPOCHS):
        is_full_pass = len(active_rows) == len(signs)
        updated_rows = []
        max_delta = 0.0
        for row in rng.permutation(active_rows).tolist():
            gradient = (
                signs[row] * (float(weights.take(features[row]) @ vectors[row]) + bias)
                - 1
            )
            dual = min(max(duals[row] - gradient / (squared_norms[row] + 1), 0.0), cost)
            if delta := float((dual - duals[row]) * signs[row]):
                weights[features[row]] += delta * vectors[row]
                bias, duals[row], max_delta = (
                    bias + delta,
                    dual,
                    max(max_delta, abs(delta)),
                )
                updated_rows.append(row)
        if max_delta < _TOLERANCE and is_full_pass:
            break
        active_rows = updated_rows if max_delta >= _TOLERANCE else range(len(signs))
    dot_products = np.array(
        [
            weights.take(feature_ids) @ vector
            for feature_ids, vector in zip(features, vectors)
        ]
    )
    return weights, bias, dot_products + bias - duals * signs * squared_norms


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and intercept that calibrate margins to probabilities."""
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    # X^T X / 4 is an upper bound on the Hessian, so every step decreases the loss.
    inverse_hessian_bound = np.linalg.pinv(inputs.T @ inputs / 4)
    for _ in range(500):
        coefficients += inverse_hessian_bound @ (
            inputs.T @ (targets - _sigmoid(inputs @ coefficients))
        )
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
