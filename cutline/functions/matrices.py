"""Vectorized linear model operations on a task's batches, for many models or long vectors.

``features`` has shape (n_features, n_samples) and ``weights`` has shape (n_models, n_features).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cutline.functions.linear import DECISION_BOUNDARY

# Number of elements of a models-by-samples matrix that fit in a CPU core's cache.
_CACHED_CELLS = 2**16


class Block(NamedTuple):
    """The ``features`` and ``target`` values for a block of samples with the same ``part`` key."""

    part: int
    features: np.ndarray
    target: np.ndarray


def incomplete_vector_message(dim: int) -> str:
    """Return the error message for an incomplete vector that validation should have removed."""
    return f"Every sample needs {dim} non-null features; validate the samples first"


def to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert feature vectors to a float64 matrix. Raises ``ValueError`` if any is incomplete."""
    values = vectors.flatten()
    if (
        vectors.null_count
        or values.null_count
        or (vectors.value_lengths().to_numpy() != dim).any()
    ):
        raise ValueError(incomplete_vector_message(dim))
    return np.ascontiguousarray(values.to_numpy().reshape(-1, dim).T, dtype=np.float64)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_cache_slices(n_samples: int, n_models: int) -> Iterator[slice]:
    """Yield sample slices sized so that the results for all models fit in the CPU cache."""
    slice_size = max(_CACHED_CELLS // max(n_models, 1), 64)
    return (
        slice(start, start + slice_size) for start in range(0, n_samples, slice_size)
    )


def margins(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Compute the margin per model and sample, summing left to right like ``vectors.dot``."""
    with np.errstate(all="ignore"):
        total = weights[:, :1] * features[0]
        for j in range(1, len(features)):
            total += weights[:, j, None] * features[j]
    return total


def predictions(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return whether each model predicts 1 for each sample, exactly matching :func:`margins`.

    Matrix multiplication is much faster for multiple models but may sum in a different order.
    Margins within its rounding error bound of the decision boundary are therefore recomputed.
    """
    if len(weights) == 1:
        return margins(weights, features) >= DECISION_BOUNDARY
    with np.errstate(all="ignore"):
        approx_margins = weights @ features
        max_abs = np.abs(weights) @ np.abs(features).max(
            axis=1, keepdims=True, initial=0.0
        )
        error_bound = (
            4 * len(features) * np.finfo(np.float64).eps * (max_abs - DECISION_BOUNDARY)
        )
        is_positive = approx_margins > DECISION_BOUNDARY + error_bound
        is_ambiguous = ~(
            is_positive | (approx_margins < DECISION_BOUNDARY - error_bound)
        )
    model_indices = np.flatnonzero(is_ambiguous.any(axis=1))
    if len(model_indices):
        sample_indices = np.flatnonzero(is_ambiguous[model_indices].any(axis=0))
        exact_margins = margins(weights[model_indices], features[:, sample_indices])
        is_positive[np.ix_(model_indices, sample_indices)] = (
            exact_margins >= DECISION_BOUNDARY
        )
    return is_positive


def probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Compute the probability of class 1 for each model and sample."""
    with np.errstate(all="ignore"):
        return 1.0 / (1.0 + np.exp(-margins(weights, features)))
