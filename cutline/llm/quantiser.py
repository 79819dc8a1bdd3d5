"""Encode vectors as binary codes using iterative quantization (ITQ; Gong and Lazebnik, 2011).

Centered vectors are projected onto their principal components, then rotated to minimize the
quantization error of taking their signs. The rotation balances the variance across the bits.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from cutline.llm.hamming import WORD_BITS

_ROTATION_ROUNDS = 30

# Centering balances the bits but widens angles, without bound if the vectors are tightly clustered.
# Clipping the center's norm to this value limits the increase to 50%.
_MAX_CENTRE = 1 / 3


@dataclass(frozen=True)
class Quantiser:
    """Encodes a unit vector as the sign bits of ``(vector - centre) @ projection``."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, vectors: pa.ListArray, num_words: int = 1, seed: int = 0) -> Self:
        """Fit the PCA projection and the ITQ rotation on a sample.

        Each code has ``num_words`` 64-bit words. Vectors with fewer dimensions than the code has
        bits are rotated into a space with one dimension per bit.
        """
        lengths = vectors.value_lengths().to_numpy()
        num_bits = WORD_BITS * num_words
        unit_vectors = to_normalized_matrix(
            vectors, np.bincount(lengths).argmax() if len(lengths) else 1
        )
        mean = unit_vectors.sum(axis=0) / max(len(unit_vectors), 1)
        centre = mean * _MAX_CENTRE / max(np.linalg.norm(mean), _MAX_CENTRE)
        centred = unit_vectors - centre
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -num_bits:]
        projected = centred @ components
        rotation = _orthonormalize(
            np.random.default_rng(seed).normal(size=(components.shape[1], num_bits))
        )
        for _ in range(_ROTATION_ROUNDS):
            signs = np.where(projected @ rotation >= 0, 1.0, -1.0)
            # Adding the previous rotation regularizes directions a small sample leaves undetermined.
            rotation = _orthonormalize(projected.T @ signs + rotation)
        return cls(centre, components @ rotation)

    def codes(self, vectors: pa.ListArray) -> pa.ListArray:
        """Return each vector's binary code as a list of longs."""
        signs = (
            to_normalized_matrix(vectors, len(self.centre)) - self.centre
        ) @ self.projection >= 0
        codes = np.packbits(signs, axis=1).view(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(codes) + 1) * codes.shape[1], codes.ravel()
        )


def to_scaled_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix, scaling each by a power of two so squaring cannot overflow.

    Vectors are zero-padded or wrapped around to length ``dim``, which keeps similar vectors close.
    """
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    row_indices = np.arange(len(lengths)).repeat(lengths)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), starts))
    flat_indices = (
        row_indices * dim + (np.arange(len(values)) - starts[row_indices]) % dim
    )
    sums = np.bincount(
        flat_indices, np.ldexp(values, -exponents[row_indices]), len(lengths) * dim
    )
    return sums.reshape(-1, dim)


def to_normalized_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Return the result of :func:`to_scaled_matrix` with L2-normalized rows."""
    matrix = to_scaled_matrix(vectors, dim)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return the nearest matrix with orthonormal rows."""
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
