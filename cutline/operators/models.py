"""Filtering, validating and selecting models from a models table.

A models table has ``model_id``, ``cutoff`` and ``weights``. A label model has a null cutoff and
predicts a sample's label. A cutoff model predicts whether a value is at or above its cutoff.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cutline.functions.numbers import is_finite
from cutline.functions.vectors import is_all_finite, is_complete

MODEL_COLUMNS = ("model_id", "cutoff", "weights")


def filter_valid_models(models: DataFrame, dim: int, finite: bool = True) -> DataFrame:
    """Keep models with exactly ``dim`` non-null weights, all finite if ``finite`` is set."""
    weights = F.col("weights")
    return models.where(
        is_all_finite(weights, dim) if finite else is_complete(weights, dim)
    )


def validate_models(models: DataFrame, dim: int, *extra_cols: Column) -> DataFrame:
    """Select and cast the three model columns, and append any ``extra_cols``.

    Evaluating the result fails if a model does not have exactly ``dim`` non-null weights.
    """
    if "cutoff" not in models.columns:
        models = models.withColumn("cutoff", F.lit(None))
    message = F.format_string(
        f"Model %s does not have {dim} non-null weights", "model_id"
    )
    weights = F.when(
        is_complete(F.col("weights"), dim), F.col("weights").cast("array<double>")
    )
    return models.select(
        F.col("model_id").cast("long"),
        F.col("cutoff").cast("double"),
        weights.otherwise(F.raise_error(message)).alias("weights"),
        *extra_cols,
    )


def filter_label_models(models: DataFrame) -> DataFrame:
    """Keep models with a null cutoff."""
    return models.where(F.col("cutoff").isNull())


def filter_cutoff_models(models: DataFrame) -> DataFrame:
    """Keep models with a finite cutoff."""
    return models.where(is_finite(F.col("cutoff")))


def get_latest_model(models: DataFrame) -> DataFrame:
    """Return the latest model by ``published_at``, breaking ties by highest ``model_id``."""
    return models.orderBy(F.desc("published_at"), F.desc("model_id")).limit(1)


def get_latest_per_cutoff(models: DataFrame) -> DataFrame:
    """Return the latest model for each cutoff, using the ordering of :func:`get_latest_model`."""
    latest = F.max(F.struct("published_at", "model_id", "weights")).alias("newest")
    return models.groupBy("cutoff").agg(latest).select("cutoff", "newest.*")


def weight_matrix(wave: list[Row], dim: int) -> np.ndarray:
    """Stack the weights of a chunk of models into a matrix with one row per model."""
    return np.array([model.weights for model in wave], dtype=np.float64).reshape(
        -1, dim
    )
