"""Logistic regression on hashed word and character n-grams, with calibrated probabilities."""

from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clicktide.llm.arrays import odd_multipliers, run_start_mask, slice_texts
from clicktide.llm.words import Words, to_code_points, hash_ngrams

HASH_BITS = 18
L2_PENALTY = 0.1

_NUM_NGRAM_FAMILIES = 5
_MAX_ITERATIONS = 1000
_LBFGS_HISTORY_SIZE = 8
# Code points beyond the Latin, Greek and Cyrillic blocks are clipped to the last entry of the shape table.
_SHAPE_TABLE_SIZE = 0x530


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format with ``height`` rows, one per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's weighted sum plus the intercept, which is the last weight."""
        return (
            np.bincount(
                self.rows, weights.take(self.columns) * self.values, self.height
            )
            + weights[-1]
        )

    def slopes(self, residuals: np.ndarray, num_features: int) -> np.ndarray:
        """Return the gradient: column sums weighted by ``residuals``, then the sum of residuals for the intercept."""
        return np.append(
            np.bincount(
                self.columns, residuals.take(self.rows) * self.values, num_features
            ),
            residuals.sum(),
        )


def _char_shape(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "0" if character.isdigit() else character


_CHAR_SHAPES = np.array(
    [ord(_char_shape(chr(code_point))) for code_point in range(_SHAPE_TABLE_SIZE)],
    np.uint32,
)


def _ngram_families(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and per-text counts of each n-gram family.

    The families are word unigrams, word bigrams, character trigrams, and two language-independent ones:
    character-shape 4-grams and word-repetition bigrams.
    """
    words = Words(texts, fold_case=True)
    hashes = words.hashed().astype(np.uint32)
    code_points, lengths = to_code_points(texts.fill_null("").to_pylist())
    yield hashes, words.counts
    yield hash_ngrams(hashes, words.counts, 2)
    yield hash_ngrams(code_points, lengths, 3)
    yield hash_ngrams(_CHAR_SHAPES.take(code_points, mode="clip"), lengths, 4)
    is_new_word = run_start_mask(hashes)
    is_new_word[words.bounds[:-1][words.counts > 0]] = True
    yield hash_ngrams(is_new_word.astype(np.uint32), words.counts, 2)


def ngram_features(texts: pa.Array, hash_bits: int = HASH_BITS) -> SparseFeatures:
    """Build hashed n-gram features.

    Each value is the square root of the n-gram's relative frequency in its family, which normalizes for text length.
    """
    row_offsets = (
        np.arange(len(texts), dtype=np.min_scalar_type(len(texts) << hash_bits))
        << hash_bits
    )
    family_features = []
    for multiplier, (hashes, counts) in zip(
        odd_multipliers(_NUM_NGRAM_FAMILIES, 0, np.uint32), _ngram_families(texts)
    ):
        flat_indices = np.sort(
            np.repeat(row_offsets, counts) | (hashes * multiplier) >> (32 - hash_bits)
        )
        run_starts = np.flatnonzero(run_start_mask(flat_indices))
        rows = flat_indices[run_starts] >> hash_bits
        columns = flat_indices[run_starts] & ((1 << hash_bits) - 1)
        frequencies = (
            np.diff(run_starts, append=len(flat_indices)).astype(np.float32)
            / counts.astype(np.float32)[rows]
        )
        family_features.append(
            (
                rows.astype(np.min_scalar_type(len(texts))),
                columns.astype(np.int32),
                np.sqrt(frequencies),
            )
        )
    return SparseFeatures(*map(np.concatenate, zip(*family_features)), len(texts))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product so that rounding, and hence the model, is reproducible across machines."""
    return np.einsum("i,i", left, right)


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the L-BFGS search direction from recent steps and their gradient differences."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = (
        history[-1]
        if history
        else (gradient, gradient * _dot(gradient, gradient) ** 0.5)
    )
    direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)) * step
    return direction


def fit_logistic(
    batches: Sequence[tuple[SparseFeatures, np.ndarray]],
    num_features: int,
    penalty: float,
) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return ``num_features`` weights followed by the intercept.

    The objective is the log loss plus ``penalty`` times half the squared norm of the weights and intercept.
    ``batches`` are (features, targets) pairs, processed one at a time to bound working memory.
    """

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss = penalty / 2 * _dot(weights, weights)
        gradient = penalty * weights
        for features, targets in batches:
            margins = features.times(weights)
            loss += np.logaddexp(0, margins).sum() - _dot(targets, margins)
            gradient += features.slopes(_sigmoid(margins) - targets, num_features)
        return loss, gradient

    tolerance = 1e-4 * sum(features.height for features, _ in batches)
    weights, history = np.zeros(num_features + 1), deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(weights)
    for _ in range(_MAX_ITERATIONS):
        if _dot(gradient, gradient) ** 0.5 <= tolerance:
            return weights
        step = _lbfgs_direction(gradient, history)
        while (trial := loss_and_gradient(weights + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    raise ArithmeticError(
        f"the logistic regression has not converged in {_MAX_ITERATIONS} steps"
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Targets are smoothed by class counts to avoid overconfidence."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    mean_margin = margins.mean()
    num_samples = len(margins)
    # Margins that are not positively correlated with the labels carry no signal, so fall back to the base rate.
    centered = (
        margins - mean_margin
        if (margins - mean_margin) @ (labels - labels.mean()) > 0
        else np.zeros(num_samples)
    )
    features = SparseFeatures(
        np.arange(num_samples), np.zeros(num_samples, int), centered, num_samples
    )
    slope, intercept = fit_logistic([(features, targets)], 1, 1e-6)
    return slope, intercept - slope * mean_margin


class QualityModel(NamedTuple):
    """A linear model with one weight per n-gram hash bucket plus an intercept, with calibration already applied."""

    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is of good quality."""
        hash_bits = (len(self.weights) - 1).bit_length() - 1
        return _sigmoid(ngram_features(texts, hash_bits).times(self.weights))


def fit_calibrated(
    texts: pa.Array,
    labels: np.ndarray,
    folds: np.ndarray,
    hash_bits: int = HASH_BITS,
    penalty: float = L2_PENALTY,
) -> QualityModel:
    """Fit one model per held-out fold, calibrate on the out-of-fold margins, and average the models.

    With single-class labels the model predicts their base rate for every text; with no labels it predicts 0.5.
    """
    num_features = 1 << hash_bits
    if not len(texts):
        return QualityModel(np.zeros(num_features + 1))
    batches_by_fold = {}
    for fold in np.unique(folds):
        fold_texts, targets = texts.filter(folds == fold), labels[folds == fold].astype(
            float
        )
        batches_by_fold[fold] = [
            (ngram_features(fold_texts[chunk], hash_bits), targets[chunk])
            for chunk in slice_texts(fold_texts)
        ]
    margins, models = np.empty(len(texts)), []
    for fold, holdout_batches in batches_by_fold.items():
        train_batches = [
            batch
            for other_fold in batches_by_fold
            if other_fold != fold
            for batch in batches_by_fold[other_fold]
        ]
        models.append(fit_logistic(train_batches, num_features, penalty))
        margins[folds == fold] = np.concatenate(
            [features.times(models[-1]) for features, _ in holdout_batches]
        )
    slope, intercept = _fit_platt_scaling(margins, labels)
    weights = slope * np.mean(models, axis=0)
    weights[-1] += intercept
    return QualityModel(weights)
