"""Mini-batch training, with many weight updates per pass instead of one.

Each partition runs mini-batch SGD on its own rows, and the partitions' weights are averaged
after each pass (McDonald, Hall and Mann, "Distributed Training Strategies for the Structured
Perceptron", 2010). Frequent updates therefore cost no extra Spark jobs.

Gradient descent can stall when the classes are barely separated. Training then falls back to
gradient-free rotation of the decision boundary on larger batches (:mod:`cutline.passes.pivots`).
"""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutline.functions import matrices
from cutline.functions.matrices import Block
from cutline.operators.training import compute_candidate_totals
from cutline.passes.blocks import SampleBlocks
from cutline.passes.candidates import Candidate
from cutline.passes.pivots import best_boundary, normalize_rows, inverse_sqrt_matrix
from cutline.passes.totals import SSE
from cutline.settings import CLASSIFIER

_BATCHES_PER_BLOCK = 256
_SMALLEST_BATCH = 8
_PASSES_IN_PLACE = 6

# Default maximum number of feature values in the batch used for boundary optimization.
TURNING_CELLS = 2**17

# Rows are whitened and normalized to unit length, so one learning rate suits any dataset.
_LEARNING_RATE = 4.0


class _TrainingResult(NamedTuple):
    n: int
    mse: float
    weights: np.ndarray
    passes: int


def fit_minibatch(
    samples: DataFrame,
    dim: int,
    tol: float = CLASSIFIER.tol,
    max_passes: int = 50,
    seed: int = 0,
    turning_cells: int = TURNING_CELLS,
) -> DataFrame:
    """Train on finite samples until the MSE is at most ``tol`` and return a one-row models table.

    The row holds the best weights seen, ``n``, their exact ``mse`` on all rows, ``converged`` and
    ``passes``. If a few passes over the existing partitions do not converge, the decision boundary
    is optimized on one random batch. If that also misses ``tol``, the rows are shuffled to make
    each partition representative, and training restarts for up to ``max_passes`` passes. Raises
    ``NoSamplesError`` if there are no samples.

    ``turning_cells`` limits the number of feature values in that batch: at most
    ``max(turning_cells // dim, 1)`` rows are collected into the calling process. They are only
    used to propose a boundary, which is then evaluated on all rows.
    """
    train_df = samples.select("features", "label")
    with SampleBlocks(train_df, dim) as blocks:
        blocks.require_rows()
        results = [_train(blocks, tol, min(_PASSES_IN_PLACE, max_passes), seed)]
        if results[-1].mse > tol and dim > 1:
            results.append(_optimize_boundary(train_df, blocks, turning_cells, seed))
    if results[-1].mse > tol:
        with SampleBlocks(train_df.hint("rebalance"), dim) as blocks:
            results.append(_train(blocks, tol, max_passes, seed))
    best = min(results, key=lambda result: result.mse)
    model = {
        "model_id": [0],
        "cutoff": pa.array([None], pa.float64()),
        "weights": [best.weights],
        "n": [best.n],
        "mse": [best.mse],
        "converged": [best.mse <= tol],
        "passes": [sum(result.passes for result in results)],
    }
    return samples.sparkSession.createDataFrame(pa.table(model))


def _train(
    blocks: SampleBlocks, tol: float, max_passes: int, seed: int
) -> _TrainingResult:
    weights = np.zeros(blocks.dim)
    whitening = np.eye(blocks.dim)
    best_mse, best_weights = np.inf, weights
    for pass_no in range(1, max_passes + 1):
        train_fn = partial(_train_partition, weights, whitening, seed + pass_no)
        means = blocks.add_up(train_fn) / blocks.n
        mse = means[0, 0]
        avg_weights = means[1]
        scatter = means[2:]
        if mse < best_mse:
            best_mse, best_weights = mse, weights
        if best_mse <= tol:
            break
        weights = avg_weights
        whitening = inverse_sqrt_matrix(blocks.dim * scatter) @ whitening
    return _TrainingResult(blocks.n, best_mse, best_weights, pass_no)


def _optimize_boundary(
    df: DataFrame, blocks: SampleBlocks, max_cells: int, seed: int
) -> _TrainingResult:
    """Fit a decision boundary on a random batch of bounded size and evaluate it on all rows."""
    batch_size = max(max_cells // blocks.dim, 1)
    batch = df.dropna().orderBy(F.rand(seed)).limit(batch_size).toArrow()
    features = matrices.to_matrix(batch["features"].combine_chunks(), blocks.dim)
    weights = best_boundary(
        features, batch["label"].to_numpy(), np.random.default_rng(seed)
    )
    (totals,) = compute_candidate_totals(blocks, [Candidate(0, weights)])
    return _TrainingResult(blocks.n, totals[SSE] / blocks.n, weights, passes=2)


def _train_partition(
    weights: np.ndarray, whitening: np.ndarray, seed: int, blocks: Iterable[Block]
) -> np.ndarray:
    """Run one SGD pass over a partition and return its partial sums.

    The sums are the squared error of ``weights``, the updated weights scaled by the row count, and
    the scatter matrix.

    A prediction depends only on a row's direction, so rows are whitened and normalized to unit
    length, which stops a large feature or an outlier from dominating a batch. Updates minimize the
    squared error of the probability, whose gradient vanishes for badly mislabelled rows.
    """
    dim = len(weights)
    rng = np.random.default_rng(seed)
    sums, row_count = np.zeros((dim + 2, dim)), 0
    local_weights = np.linalg.solve(whitening.T, weights)
    for _, features, labels in blocks:
        sums[0, 0] += (
            (matrices.predictions(weights[None], features) - labels) ** 2
        ).sum()
        directions = normalize_rows(whitening @ features)
        sums[2:] += directions.T @ directions
        row_count += len(labels)
        targets = labels.clip(0, 1)
        num_batches = np.clip(len(labels) // _SMALLEST_BATCH, 1, _BATCHES_PER_BLOCK)
        for batch in np.array_split(rng.permutation(len(labels)), num_batches):
            probability = 1 / (1 + np.exp(-directions[batch] @ local_weights))
            margin_grad = (
                (probability - targets[batch]) * probability * (1 - probability)
            )
            local_weights -= (
                _LEARNING_RATE * dim * (margin_grad @ directions[batch]) / len(batch)
            )
    sums[1] = row_count * (whitening.T @ local_weights)
    return sums
