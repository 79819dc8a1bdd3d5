"""Single-pass aggregations for the two stages of a training round: weight update and evaluation.

Each task pre-aggregates its rows, so only one row per partition and model is shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cutline.functions.matrices import Block, to_matrix, to_vectors
from cutline.operators.models import validate_models, weight_matrix
from cutline.operators.samples import as_column, label_or_null
from cutline.operators.scoring import residuals
from cutline.operators.waves import chunk_to_df, iter_chunks
from cutline.passes.candidates import Candidate, build_label_rules
from cutline.passes.totals import GRADIENT, SSE, N, add_totals
from cutline.sources.workspace import union_incrementally

# Above this total weight count across models, a matrix product per batch of rows is faster
# than a SQL aggregate over one row per sample and model.
MAX_SQL_WEIGHTS = 64

_TOTALS = "model_id long, cutoff double, n long, sse double, gradient array<double>"

# Each batch is processed twice: with its labels for label models, and its source for cutoff models.
_LABELS, _SOURCE = 0, 1


def gradient(
    samples: DataFrame, models: DataFrame, dim: int, source: str | Column | None = None
) -> DataFrame:
    """Compute ``n``, ``sse`` and ``gradient`` (the sum of residual * features) per model.

    Models with no usable rows are omitted. Residuals use the 0/1 prediction. Totals are not
    divided by ``n``, so they are additive across datasets. See :func:`residuals` for ``source``.
    """
    return _compute_totals(samples, models, dim, source).drop("cutoff")


def evaluate(
    samples: DataFrame,
    models: DataFrame,
    dim: int,
    tol: float | Column,
    source: str | Column | None = None,
) -> DataFrame:
    """Return ``cutoff``, ``n``, ``sse``, ``mse`` and ``converged`` per model with usable rows.

    A model has converged when ``mse <= tol``; ``tol`` may depend on ``cutoff``. For 0/1 labels,
    ``mse`` is the misclassification rate.
    """
    return (
        _compute_totals(samples, models, dim, source)
        .drop("gradient")
        .withColumn("mse", mean_squared_error())
        .withColumn("converged", F.col("mse") <= tol)
    )


def step(
    samples: DataFrame,
    models: DataFrame,
    dim: int,
    step_size: float | Column,
    source: str | Column | None = None,
) -> DataFrame:
    """Apply one full-batch update and return the models with the ``n`` and ``gradient`` used.

    ``step_size`` may depend on any column of ``models``. A model with no usable rows has a zero
    gradient and keeps its weights.
    """
    totals = gradient(samples, models, dim, source).select("model_id", "n", "gradient")
    defaults = {
        "n": F.coalesce("n", F.lit(0)),
        "gradient": F.coalesce("gradient", F.array_repeat(F.lit(0.0), dim)),
    }
    return (
        models.drop(*defaults)
        .join(totals, "model_id", "left")
        .withColumns(defaults)
        .withColumn(
            "weights", F.zip_with("weights", "gradient", lambda w, g: w - g * step_size)
        )
    )


def error_sums() -> list[Column]:
    """Return aggregate expressions for ``n`` and ``sse`` over the output of :func:`residuals`."""
    return [F.count("*").alias("n"), F.sum("squared_error").alias("sse")]


def merged_error_sums() -> list[Column]:
    """Return aggregate expressions that merge partial ``n`` and ``sse`` totals."""
    return [F.sum("n").alias("n"), F.sum("sse").alias("sse")]


def merged_gradient(dim: int) -> Column:
    """Return an aggregate expression that sums partial ``gradient`` arrays element-wise."""
    return _array_of(f"sum(gradient[{j}])" for j in range(dim)).alias("gradient")


def mean_squared_error() -> Column:
    """Compute the mean squared error from the ``n`` and ``sse`` columns."""
    return F.try_divide("sse", "n")


def _compute_totals(
    samples: DataFrame, models: DataFrame, dim: int, source: str | Column | None
) -> DataFrame:
    """Compute totals with one scan per chunk of models, so the samples are never shuffled."""
    models = validate_models(models, dim)

    def aggregate_chunk(wave: list[Row]) -> DataFrame:
        if len(wave) * dim > MAX_SQL_WEIGHTS:
            terms = _compute_partition_totals(samples, wave, dim, source)
            agg_exprs = [*merged_error_sums(), merged_gradient(dim)]
        else:
            terms = residuals(samples, chunk_to_df(wave, models), dim, source)
            gradient_expr = _array_of(
                f"sum(residual * features[{j}])" for j in range(dim)
            )
            agg_exprs = [*error_sums(), gradient_expr.alias("gradient")]
        return terms.groupBy("model_id").agg(
            F.first("cutoff").alias("cutoff"), *agg_exprs
        )

    return union_incrementally(map(aggregate_chunk, iter_chunks(models, dim)))


def _array_of(expressions: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(expressions)})")


def _compute_partition_totals(
    samples: DataFrame, wave: list[Row], dim: int, source: str | Column | None
) -> DataFrame:
    targets = [label_or_null(samples).cast("double").alias("label")]
    if source is not None:
        targets.append(as_column(source).cast("double").alias("source"))
    candidates = [
        (
            Candidate(model.model_id, model.weights, part=_LABELS)
            if source is None or model.cutoff is None
            else Candidate(model.model_id, model.weights, model.cutoff, part=_SOURCE)
        )
        for model in wave
    ]
    aggregate = partial(_aggregate_partition, wave, build_label_rules(candidates), dim)
    return samples.select("features", *targets).mapInArrow(aggregate, _TOTALS)


def _aggregate_partition(
    wave: list[Row], rules: np.ndarray, dim: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = add_totals(
        rules, weight_matrix(wave, dim), _batches_to_blocks(batches, dim)
    )
    columns = {
        "model_id": pa.array([model.model_id for model in wave], pa.int64()),
        "cutoff": pa.array([model.cutoff for model in wave], pa.float64()),
        "n": totals[:, N].astype(np.int64),
        "sse": totals[:, SSE],
        "gradient": to_vectors(totals[:, GRADIENT]),
    }
    yield pa.record_batch(columns).filter(totals[:, N] > 0)


def _batches_to_blocks(batches: Iterable[pa.RecordBatch], dim: int) -> Iterator[Block]:
    for batch in batches:
        features = to_matrix(batch["features"], dim)
        labels = batch["label"]
        labelled_features = features.compress(np.asarray(labels.is_valid()), axis=1)
        yield Block(_LABELS, labelled_features, labels.drop_null().to_numpy())
        if "source" in batch.schema.names:
            yield Block(_SOURCE, features, np.asarray(batch["source"]))
