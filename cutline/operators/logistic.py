"""Fit multiple logistic regression models to convergence with Newton's method in shared passes.

Each pass aggregates every model's loss, gradient and Hessian. This takes more computation than
the gradient alone, but converges in a few passes regardless of feature scale, and the number of
passes dominates the cost on a large table.

An extreme outlier acts as a hard constraint: only its side of the decision boundary matters. Such
rows are first clipped to a norm that preserves this effect without dominating the sums.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutline.functions import matrices
from cutline.functions.matrices import Block
from cutline.operators.training import build_cutoff_candidates
from cutline.passes.blocks import SampleBlocks
from cutline.passes.candidates import (
    Candidate,
    iter_labelled_slices,
    build_label_rules,
    stack_initial_weights,
)
from cutline.passes.totals import count_positives
from cutline.settings import AGE_CUTOFFS

# Stop when the predicted decrease in mean loss from a full Newton step is below this.
_LEAST_GAIN = 1e-10
_MAX_PASSES = 200

# For probing steps (negligible predicted decrease): the mean loss below which they are skipped,
# and the relative loss increase tolerated as rounding error.
_NO_LOSS = 1e-7
_ROUNDING = 1e-12

# Warm start settings: rows per feature, convergence tolerance, and the minimum sampling stride
# that makes a warm start worthwhile.
WARM_START_ROWS = 5000
_LEAST_START_GAIN = 1e-5
_LEAST_STRIDE = 4

# The clipping threshold, in scaled feature units, is the larger of a fixed value and a multiple
# of the row count, so that a clipped outlier still outweighs all other rows.
_FAR, _FAR_PER_ROW = 2.0**30, 64

# Accept a fit on clipped rows if removing the clipping changes its mean loss by less than this.
_SAME_LOSS = 1e-6

# The binary exponents of doubles, and the largest allowed so that squared features do not overflow.
_EXPONENTS = np.arange(-1073, 1025)
_MAX_EXPONENT = 490


def fit_logistic(
    samples: DataFrame,
    dim: int,
    penalty: float = 0.0,
    warm_start_rows: int = WARM_START_ROWS,
) -> DataFrame:
    """Fit a logistic regression on finite features and 0/1 labels. Returns a one-row models table.

    The row also has ``n``, ``positives``, and the exact ``log_loss`` and ``error_rate`` of its
    weights. ``penalty`` is the L2 regularization strength, applied as if features were scaled to
    unit variance, so constant features are not penalized.

    A table with at least four times ``warm_start_rows`` rows per feature is warm-started on about
    ``warm_start_rows`` evenly spaced rows per feature; 0 disables this. The final fit always uses
    all rows. Raises ``NoSamplesError`` on empty input and ``RuntimeError`` on non-convergence.
    """
    with SampleBlocks(samples, dim) as blocks:
        blocks.require_rows()
        return _fit(blocks, [Candidate(0, np.zeros(dim))], penalty, warm_start_rows)


def sweep_logistic(
    samples: DataFrame,
    dim: int,
    source: str | Column,
    cutoffs: Iterable[float] = AGE_CUTOFFS,
    warm_start_rows: int = WARM_START_ROWS,
) -> DataFrame:
    """Fit a model as in :func:`fit_logistic` for each ``source`` cutoff that yields both classes.

    Adds ``gain``, the fraction of label entropy explained by the model. Unlike the error rate,
    it does not favor cutoffs that produce imbalanced classes.
    """
    with SampleBlocks(samples, dim, source) as blocks:
        candidates = build_cutoff_candidates(cutoffs, np.zeros(dim))
        positives = blocks.add_up(
            partial(count_positives, build_label_rules(candidates))
        )[:, 0]
        valid_candidates = [
            c for c, count in zip(candidates, positives) if 0 < count < blocks.n
        ]
        models = _fit(blocks, valid_candidates, 0.0, warm_start_rows)
    positive_rate = F.col("positives") / F.col("n")
    entropy = -positive_rate * F.log(positive_rate) - (1 - positive_rate) * F.log1p(
        -positive_rate
    )
    return models.withColumn("gain", 1 - F.col("log_loss") / entropy)


class _Sums(NamedTuple):
    """Views into an aggregate matrix with ``dim + 1`` rows per model and at least four columns."""

    n: np.ndarray
    positives: np.ndarray
    errors: np.ndarray
    loss: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray, dim: int) -> "_Sums":
        per_model = matrix.reshape(-1, dim + 1, matrix.shape[1])
        scalar_sums = per_model[:, dim, :4].T
        return cls(*scalar_sums, per_model[:, :dim, dim], per_model[:, :dim, :dim])

    @staticmethod
    def zeros(models: int, dim: int) -> np.ndarray:
        return np.zeros((models * (dim + 1), max(dim + 1, 4)))


class _ScaledView(NamedTuple):
    """A view of every ``stride``-th row, divided by ``units`` and clipped to max norm ``reach``."""

    units: np.ndarray
    reach: float = math.inf
    stride: int = 1

    def of(self, blocks: Iterable[Block]) -> Iterator[Block]:
        for part, features, target in blocks:
            features = features[:, :: self.stride]
            scales = self.units[:, None]
            if self.reach < math.inf:
                features = features / np.abs(features / self.reach / scales).max(
                    axis=0, initial=1
                )
            yield Block(part, features / scales, target[:: self.stride])


def _fit(
    blocks: SampleBlocks,
    candidates: Sequence[Candidate],
    penalty: float,
    warm_start_rows: int,
) -> DataFrame:
    """Fit the candidates on all rows, warm-starting from a subsample if the table is large."""
    rules = build_label_rules(candidates)
    weights = stack_initial_weights(candidates, blocks.dim)
    clipped, unclipped = _build_scaled_views(blocks)
    ridge = (
        penalty * _compute_variances(blocks, clipped)
        if penalty
        else np.zeros(blocks.dim)
    )

    def compute_sums(
        view: _ScaledView, indices: np.ndarray, trial_weights: np.ndarray
    ) -> _Sums:
        aggregate = partial(_sum_derivatives, rules[indices], trial_weights, view)
        return _Sums.of(blocks.add_up(aggregate), blocks.dim)

    stride = warm_start_rows and blocks.n // (warm_start_rows * blocks.dim)
    if stride >= _LEAST_STRIDE:
        compute_sample_sums = partial(compute_sums, clipped._replace(stride=stride))
        weights, _ = _run_newton(
            compute_sample_sums, weights, ridge / stride, _LEAST_START_GAIN
        )
    weights, sums = _run_newton(
        partial(compute_sums, clipped), weights, ridge, _LEAST_GAIN
    )
    if clipped.reach < math.inf:
        weights *= unclipped.units / clipped.units
        weights, sums = _run_newton(
            partial(compute_sums, unclipped), weights, ridge, _LEAST_GAIN, sums.loss
        )
    return blocks.spark.createDataFrame(
        _build_models_table(candidates, weights / unclipped.units, sums)
    )


def _build_scaled_views(blocks: SampleBlocks) -> tuple[_ScaledView, _ScaledView]:
    """Return two scaled views: one with any outliers clipped, and one unclipped.

    Each scale is close to the feature's median magnitude, or larger in the unclipped view if
    squares would overflow. Scales are powers of two, so margins are preserved exactly.
    """
    cum_counts = blocks.add_up(partial(_count_exponents, blocks.dim)).cumsum(axis=0)
    median_exp, max_exp = (
        np.where(
            cum_counts[-1] > 0,
            _EXPONENTS[(cum_counts >= q * cum_counts[-1]).argmax(axis=0)],
            0,
        )
        for q in (0.5, 1)
    )
    scale_exp = np.maximum(median_exp - 1, -2 * _MAX_EXPONENT)
    threshold = max(_FAR, _FAR_PER_ROW * blocks.n)
    max_norm = (
        threshold if (max_exp - scale_exp).max() > math.log2(threshold) else math.inf
    )
    return _ScaledView(2.0**scale_exp, max_norm), _ScaledView(
        2.0 ** np.maximum(scale_exp, max_exp - _MAX_EXPONENT)
    )


def _count_exponents(dim: int, blocks: Iterable[Block]) -> np.ndarray:
    counts = np.zeros((len(_EXPONENTS), dim))
    for block in blocks:
        for column, values in zip(counts.T, block.features):
            _, exponents = np.frexp(values[values != 0])
            column += np.bincount(exponents - _EXPONENTS[0], minlength=len(_EXPONENTS))
    return counts


@np.errstate(all="ignore")
def _run_newton(
    measure: Callable[[np.ndarray, np.ndarray], _Sums],
    start: np.ndarray,
    ridge: np.ndarray,
    least_gain: float,
    known_loss: np.ndarray | float = math.nan,
) -> tuple[np.ndarray, _Sums]:
    """Run Newton's method until all models converge, halving any step that increases the loss.

    Initial weights whose loss matches ``known_loss`` are left unchanged; otherwise, those worse
    than the all-zero baseline are reset to zero. A single outlier can dominate the Hessian and
    mask possible improvement on other rows, so while a weight's curvature is still decaying, the
    solver probes with increasing step sizes even if the predicted decrease is negligible.
    """
    all_indices = np.arange(len(start))
    sums = measure(all_indices, start)
    converged = np.abs(sums.loss - known_loss) <= _SAME_LOSS * sums.n
    weights = np.where(
        (converged | (sums.loss <= sums.n * np.log(2)))[:, None], start, 0.0
    )
    if (weights != start).any():
        sums = measure(all_indices, weights)
    step_sizes = np.ones(len(weights))
    decaying = np.zeros(weights.shape, bool)
    for _ in range(_MAX_PASSES):
        gradients = sums.gradient + ridge * weights
        steps = _solve_newton_steps(sums.curvature + np.diag(ridge), gradients)
        steps *= np.where(
            decaying, step_sizes[:, None], np.minimum(step_sizes[:, None], 1)
        )
        can_improve = (gradients * steps).sum(axis=1) / 2 > least_gain * sums.n
        probing = (
            decaying.any(axis=1) & (step_sizes >= 1) & (sums.loss > _NO_LOSS * sums.n)
        )
        probing &= ~can_improve
        active = np.flatnonzero((can_improve | probing) & ~converged)
        if not len(active):
            return weights, sums
        trial_weights = weights[active] - steps[active]
        trial_sums = measure(active, trial_weights)
        penalty_delta = (
            -(ridge * steps[active] * (trial_weights + weights[active])).sum(axis=1) / 2
        )
        accepted = (
            trial_sums.loss + penalty_delta
            < (sums.loss * (1 + _ROUNDING * probing))[active]
        )
        decayed = (
            _diagonal(trial_sums.curvature) < _diagonal(sums.curvature[active]) / 2
        )
        for current, trial in zip(
            (weights, decaying, *sums), (trial_weights, decayed, *trial_sums)
        ):
            current[active[accepted]] = trial[accepted]
        next_sizes = np.where(probing, 2 * step_sizes, 1.0)
        step_sizes[active] = np.where(
            accepted, next_sizes[active], step_sizes[active] / 2
        )
    raise RuntimeError(f"The logistic fit did not converge in {_MAX_PASSES} passes")


def _diagonal(hessians: np.ndarray) -> np.ndarray:
    return np.einsum("mjj->mj", hessians)


def _solve_newton_steps(hessians: np.ndarray, gradients: np.ndarray) -> np.ndarray:
    """Solve for Newton steps, tolerating badly scaled, all-zero or duplicate features."""
    scale = np.sqrt(_diagonal(hessians))
    scale[scale == 0] = 1
    preconditioned = hessians / scale[:, :, None] / scale[:, None, :]
    # Gaussian elimination preserves tiny step components that an eigendecomposition would lose.
    preconditioned += _ROUNDING * np.eye(gradients.shape[1])
    return (
        np.linalg.solve(preconditioned, (gradients / scale)[:, :, None])[:, :, 0]
        / scale
    )


def _build_models_table(
    candidates: Sequence[Candidate], weights: np.ndarray, sums: _Sums
) -> pa.Table:
    return pa.table(
        {
            "model_id": pa.array(
                [candidate.model_id for candidate in candidates], pa.int64()
            ),
            "cutoff": pa.array(
                [candidate.cutoff for candidate in candidates], pa.float64()
            ),
            "weights": matrices.to_vectors(weights),
            "n": sums.n.astype(np.int64),
            "positives": sums.positives.astype(np.int64),
            "log_loss": sums.loss / sums.n,
            "error_rate": sums.errors / sums.n,
        }
    )


def _sum_derivatives(
    rules: np.ndarray, weights: np.ndarray, view: _ScaledView, blocks: Iterable[Block]
) -> np.ndarray:
    dim = weights.shape[1]
    matrix = _Sums.zeros(len(weights), dim)
    sums = _Sums.of(matrix, dim)
    for indices, features, labels in iter_labelled_slices(rules, view.of(blocks)):
        margins = weights[indices] @ features
        odds = np.exp(-np.abs(margins))
        max_prob = 1 / (1 + odds)
        # Probability minus label, in a form that is numerically stable for large margins.
        residuals = (1.0 - np.signbit(margins) - labels) - np.copysign(
            odds * max_prob, margins
        )
        sums.n[indices] += features.shape[1]
        sums.positives[indices] += labels.sum(axis=1)
        sums.errors[indices] += (
            matrices.predictions(weights[indices], features) != labels
        ).sum(axis=1)
        sums.loss[indices] += (
            np.maximum((1 - 2 * labels) * margins, 0) + np.log1p(odds)
        ).sum(axis=1)
        sums.gradient[indices] += residuals @ features.T
        sums.curvature[indices] += _weighted_scatter(odds * max_prob**2, features)
    return matrix


def _weighted_scatter(sample_weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Compute the weighted sum of sample outer products for each row of ``sample_weights``."""
    if len(sample_weights) < len(features):
        return (sample_weights[:, None, :] * features) @ features.T
    return np.tensordot(sample_weights, features[:, None, :] * features, axes=(1, 2))


def _compute_variances(blocks: SampleBlocks, view: _ScaledView) -> np.ndarray:
    means, mean_squares = blocks.add_up(partial(_sum_moments, view)) / blocks.n
    return np.maximum(mean_squares - means**2, 0)


def _sum_moments(view: _ScaledView, blocks: Iterable[Block]) -> np.ndarray:
    sums = np.zeros((2, len(view.units)))
    for block in view.of(blocks):
        sums += [block.features.sum(axis=1), (block.features**2).sum(axis=1)]
    return sums
