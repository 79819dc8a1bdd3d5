"""Gradient-free minimization of 0/1 prediction error on a batch by rotating the decision boundary.

A boundary through ``dim - 2`` pivot rows has one rotational degree of freedom, so an angular sweep
finds the optimal angle exactly, however narrow the margin between classes. With three features,
the globally optimal boundary passes close to one of a few hundred random pivots, so the search is
near-optimal. With more features it is only a heuristic.
"""

import numpy as np

from cutline.functions import matrices

_MAX_ROTATIONS = 400
_WHITENING_ROUNDS = 12

# Directions within this angle are treated as equal to allow for floating-point error.
_ANGLE_TOLERANCE = 1e-11


def normalize_rows(features: np.ndarray) -> np.ndarray:
    """Return one L2-normalized row per sample, or a zero row if its direction is undefined."""
    return np.nan_to_num(features / np.linalg.norm(features, axis=0)).T


def inverse_sqrt_matrix(scatter: np.ndarray) -> np.ndarray:
    """Return the inverse square root of a scatter matrix, leaving its null space unscaled."""
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    return (
        eigenvectors
        / np.sqrt(np.where(eigenvalues > 1e-14, eigenvalues, 1.0))
        @ eigenvectors.T
    )


@np.errstate(all="ignore")
def best_boundary(
    features: np.ndarray, labels: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Return the finite weights with the lowest squared error over ``_MAX_ROTATIONS`` trials."""
    dim, gains = len(features), 2 * labels - 1
    whitening = _fit_whitening_matrix(features)
    directions = normalize_rows(whitening @ features)
    best_weights = np.zeros(dim)
    best_gain = gains.sum()
    for _ in range(_MAX_ROTATIONS):
        pivots = random.integers(len(labels), size=dim - 2)
        weights = whitening.T @ _rotate_boundary(directions, gains, pivots)
        # Rescale the weights, since a margin just below 0 would still predict 1.
        abs_margins = np.abs(weights @ features)
        weights /= abs_margins.min(where=abs_margins > 1e-100, initial=1.0)
        gain = matrices.predictions(weights[None], features)[0] @ gains
        if gain > best_gain and np.isfinite(weights).all():
            best_weights, best_gain = weights, gain
    return best_weights


def _fit_whitening_matrix(features: np.ndarray) -> np.ndarray:
    """A map under which the samples' directions are spread evenly."""
    scales = [
        np.median(np.abs(values[values != 0])) if values.any() else 1.0
        for values in features
    ]
    whitening = np.diag(1 / np.maximum(scales, 1e-150))
    for _ in range(_WHITENING_ROUNDS):
        directions = normalize_rows(whitening @ features)
        scatter = directions.T @ directions / len(directions)
        whitening = inverse_sqrt_matrix(len(features) * scatter) @ whitening
    return whitening


def _rotate_boundary(
    directions: np.ndarray, gains: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Find the best boundary through the pivots, then perturb it to classify them correctly."""
    plane = np.linalg.qr(directions[pivots].T, mode="complete").Q[:, -2:]
    x, y = (directions @ plane).T
    off_axis = np.hypot(x, y) > _ANGLE_TOLERANCE
    weights = np.zeros(len(plane))
    if off_axis.any():
        # A row's prediction is 1 while the weight vector is within 90 degrees of it.
        angles = np.arctan2(y[off_axis], x[off_axis])
        crossings = np.concatenate([angles - np.pi / 2, angles + np.pi / 2]) % (
            2 * np.pi
        )
        order = np.argsort(crossings)
        cumulative_gains = np.concatenate([gains[off_axis], -gains[off_axis]])[
            order
        ].cumsum()
        gaps = np.diff(crossings[order], append=crossings[order[0]] + 2 * np.pi)
        best_index = np.where(
            gaps > _ANGLE_TOLERANCE, cumulative_gains, -np.inf
        ).argmax()
        angle = crossings[order[best_index]] + gaps[best_index] / 2
        weights = plane @ [np.cos(angle), np.sin(angle)]
    perturbation = np.linalg.pinv(directions[pivots]) @ np.sign(gains[pivots])
    step_limits = np.abs(
        directions[off_axis] @ weights / (directions[off_axis] @ perturbation)
    )
    return weights + perturbation * np.fmin.reduce(step_limits, initial=1.0) / 2
