"""A classifier chain (Read et al., 2011) of sparse logistic regressions, each using earlier predictions as features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A sparse column of the training matrix, as (row indices, values).
SparseFeature = tuple[np.ndarray, np.ndarray | float]

_MAX_SWEEPS = 60
_FULL_SWEEP_EVERY = 10


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression for one category. ``weights`` covers the text features, then the earlier categories."""

    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A ``size`` by ``width`` binary feature matrix in COO format: text ``rows[i]`` has feature ``columns[i]``."""

    rows: np.ndarray
    columns: np.ndarray
    size: int
    width: int


def predict_chain(
    classifiers: Sequence[CategoryClassifier], matrix: SparseBinaryMatrix
) -> np.ndarray:
    """Return the predicted probabilities, with one column per category."""
    chain_probs = np.empty((matrix.size, 0))
    for classifier in classifiers:
        chain_probs = np.column_stack(
            [chain_probs, _predict(classifier, matrix, chain_probs)]
        )
    return chain_probs


def fit_chain(
    matrix: SparseBinaryMatrix, labels: np.ndarray, folds: np.ndarray, penalty: float
) -> list[CategoryClassifier]:
    """Fit one classifier per column of ``labels``, whose values are 0, 1 or NaN for unknown.

    Later classifiers train on the out-of-fold predictions of earlier ones, so their weights reflect how well those
    predictions generalize rather than how well they fit the training labels.

    The training data is augmented with copies of each text that have only half of its features. Otherwise a word that
    always co-occurs with others in training would get too little weight to classify a text on its own.
    """
    matrix, labels, folds = (
        _augment_with_feature_splits(matrix),
        np.tile(labels, (3, 1)),
        np.tile(folds, 3),
    )
    order = np.argsort(matrix.columns, kind="stable")
    offsets = np.searchsorted(matrix.columns[order], np.arange(matrix.width + 1))
    features: list[SparseFeature] = [
        (matrix.rows[order[start:end]], 1.0) for start, end in zip(offsets, offsets[1:])
    ]

    classifiers = []
    chain_probs = np.empty((matrix.size, 0))
    for target in labels.T:
        is_labelled = ~np.isnan(target)
        classifiers.append(_fit(features, target == 1, is_labelled, penalty))
        if len(classifiers) == labels.shape[1]:
            break
        out_of_fold_probs = np.zeros(matrix.size)
        for fold in np.unique(folds):
            fold_classifier = _fit(
                features, target == 1, is_labelled & (folds != fold), penalty
            )
            out_of_fold_probs[folds == fold] = _predict(
                fold_classifier, matrix, chain_probs
            )[folds == fold]
        chain_probs = np.column_stack([chain_probs, out_of_fold_probs])
        features.append((np.arange(matrix.size), out_of_fold_probs))
    return classifiers


def _augment_with_feature_splits(matrix: SparseBinaryMatrix) -> SparseBinaryMatrix:
    """Stack the original rows, copies with a random half of each row's features, and copies with the other half."""
    split_ids = np.random.default_rng(0).integers(1, 3, len(matrix.rows))
    rows = np.concatenate([matrix.rows, matrix.rows + split_ids * matrix.size])
    return SparseBinaryMatrix(
        rows, np.tile(matrix.columns, 2), 3 * matrix.size, matrix.width
    )


def _predict(
    classifier: CategoryClassifier, matrix: SparseBinaryMatrix, chain_probs: np.ndarray
) -> np.ndarray:
    text_margins = np.bincount(
        matrix.rows, classifier.weights[matrix.columns], matrix.size
    )
    return _sigmoid(
        classifier.bias
        + text_margins
        + chain_probs @ classifier.weights[matrix.width :]
    )


def _fit(
    features: Sequence[SparseFeature],
    is_positive: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
) -> CategoryClassifier:
    """Fit an L1-regularized logistic regression to the rows in ``train_mask`` by coordinate descent."""
    num_positives = np.count_nonzero(is_positive & train_mask)
    num_negatives = np.count_nonzero(~is_positive & train_mask)
    weights, bias = np.zeros(len(features)), float(
        np.log((num_positives + 0.01) / (num_negatives + 1))
    )
    margins = np.zeros(len(train_mask))

    def newton_step(
        rows: np.ndarray | slice,
        values: np.ndarray | float,
        weight: float,
        l1_penalty: float,
    ) -> float:
        probs = _sigmoid(margins[rows] + bias)
        masked_values = train_mask[rows] * values
        curvature = (masked_values * values) @ (probs * (1 - probs)) + 1e-3
        unpenalized_weight = (
            weight - masked_values @ (probs - is_positive[rows]) / curvature
        )
        thresholded_weight = np.sign(unpenalized_weight) * max(
            abs(unpenalized_weight) - l1_penalty / curvature, 0
        )
        return min(max(thresholded_weight - weight, -1), 1)

    for sweep in range(_MAX_SWEEPS if num_positives and num_negatives else 0):
        for index in (
            np.flatnonzero(weights)
            if sweep % _FULL_SWEEP_EVERY
            else range(len(features))
        ):
            rows, values = features[index]
            if step := newton_step(rows, values, weights[index], penalty):
                weights[index] += step
                margins[rows] += step * values
        bias += newton_step(slice(None), 1.0, bias, 0)
    return CategoryClassifier(weights, bias)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
