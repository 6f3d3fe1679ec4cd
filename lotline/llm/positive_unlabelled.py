"""A linear classifier for positive-unlabelled (PU) learning, which needs no labelled negatives.

The unlabelled data is a mixture that contains positives at the rate ``prior``. Its loss when treated as negative, minus
``prior`` times the same loss on the labelled positives, therefore estimates the loss on true negatives. Overfitting the
positives drives this estimate below zero, so it is clamped at zero (Kiryo, Niu, du Plessis and Sugiyama,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator").
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_STEPS = 500
_LEARNING_RATE = 0.3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class SparseExamples:
    """A sparse matrix in COO format: example ``rows[i]`` has value ``values[i]`` for feature ``features[i]``."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, features: pa.ChunkedArray, values: pa.ChunkedArray | None = None
    ) -> SparseExamples:
        """Build the matrix from per-example lists of feature indices and values. Values default to 1."""
        features = features.combine_chunks()
        rows = features.value_parent_indices().to_numpy()
        flat_values = (
            np.ones(len(rows))
            if values is None
            else values.combine_chunks().flatten().to_numpy()
        )
        return cls(len(features), rows, features.flatten().to_numpy(), flat_values)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute each example's margin. The last weight is the bias."""
        return (
            np.bincount(self.rows, weights[self.features] * self.values, self.count)
            + weights[-1]
        )

    def gradient(self, margin_grads: np.ndarray, n_features: int) -> np.ndarray:
        """Compute the gradient of the mean loss from each example's loss derivative with respect to its margin."""
        feature_grads = np.bincount(
            self.features, margin_grads[self.rows] * self.values, n_features
        )
        return np.append(feature_grads, margin_grads.sum()) / self.count


def fit(
    positives: SparseExamples,
    unlabelled: SparseExamples,
    n_features: int,
    prior: float,
    sparsity: float,
) -> np.ndarray:
    """Minimise the non-negative risk and return the feature weights followed by the bias.

    False negatives incur the logistic loss, whose gradient does not vanish for badly misclassified examples. False
    positives incur the bounded sigmoid loss, which keeps the corrected estimate stable. Feature weights are constrained
    to be non-negative and are kept sparse by an L1 penalty that decreases as the number of positives grows.
    """
    weights = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    is_feature = np.arange(n_features + 1) < n_features
    penalty = is_feature * prior * sparsity / np.sqrt(positives.count)
    momentum = np.zeros_like(weights)
    for step in range(_STEPS):
        positive_probs = sigmoid(positives.margins(weights))
        unlabelled_probs = sigmoid(unlabelled.margins(weights))
        gradient = prior * positives.gradient(positive_probs - 1, n_features) + penalty
        if unlabelled_probs.mean() - prior * positive_probs.mean() > 0:
            gradient += unlabelled.gradient(
                unlabelled_probs * (1 - unlabelled_probs), n_features
            )
            gradient -= prior * positives.gradient(
                positive_probs * (1 - positive_probs), n_features
            )
        gradient[is_feature & (weights <= 0) & (gradient > 0)] = 0
        momentum = 0.8 * momentum + gradient
        weights -= (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * momentum
            / (np.abs(momentum).max() or 1)
        )
        weights[is_feature] = weights[is_feature].clip(0)
    return weights
