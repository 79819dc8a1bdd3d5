"""Per-task aggregates for each model: row count, sum of squared errors and gradient."""

from collections.abc import Iterable

import numpy as np

from cutline.functions.matrices import Block, predictions, probabilities
from cutline.passes.candidates import iter_labelled_slices

# Column indices of a totals matrix, which has one row per model.
N, SSE, GRADIENT = 0, 1, slice(2, None)


def add_totals(
    rules: np.ndarray,
    weights: np.ndarray,
    blocks: Iterable[Block],
    on_probability: bool = False,
) -> np.ndarray:
    """Compute the totals matrix over ``blocks`` for the given label ``rules`` and ``weights``."""
    predict_fn = probabilities if on_probability else predictions
    totals = np.zeros((len(weights), GRADIENT.start + weights.shape[1]))
    with np.errstate(all="ignore"):
        for model_indices, features, labels in iter_labelled_slices(rules, blocks):
            residuals = np.subtract(
                predict_fn(weights[model_indices], features), labels, dtype=np.float64
            )
            totals[model_indices, N] += features.shape[1]
            totals[model_indices, SSE] += np.vecdot(residuals, residuals)
            totals[model_indices, GRADIENT] += residuals @ features.T
    return totals


def count_positives(rules: np.ndarray, blocks: Iterable[Block]) -> np.ndarray:
    """Count the rows with label 1, returning a single-column matrix with one row per model."""
    positives = np.zeros((len(rules), 1))
    for model_indices, _, labels in iter_labelled_slices(rules, blocks):
        positives[model_indices, 0] += labels.sum(axis=1)
    return positives
