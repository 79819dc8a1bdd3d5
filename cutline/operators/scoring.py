"""Scoring every sample with every model in a models table."""

import json
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cutline.functions import matrices
from cutline.functions.batches import apply_feature_udf
from cutline.functions.linear import (
    label_from_cutoff,
    margin_to_prediction,
    margin_to_probability,
)
from cutline.functions.vectors import MAX_UNROLLED_DIM, dot
from cutline.operators.models import MODEL_COLUMNS, validate_models, weight_matrix
from cutline.operators.samples import as_column, label_or_null
from cutline.operators.waves import collect_if_small, rows_per_chunk


def score(samples: DataFrame, models: DataFrame, dim: int) -> DataFrame:
    """Score each sample-model pair, adding ``model_id``, ``cutoff``, ``margin`` and ``probability``.

    There is no separate intercept, and NaN and infinite values propagate through the arithmetic.
    Models that fit in one chunk are embedded in the query plan, so the samples are neither joined
    nor shuffled. A larger models table is joined to the samples in batches.
    """
    models = validate_models(models, dim)
    margin = dot(F.col("weights"), F.col("features"), dim)
    model_rows = collect_if_small(models, dim)
    if model_rows is None:
        scored = _join_model_batches(samples, models, dim).withColumn("margin", margin)
    elif model_rows and dim > MAX_UNROLLED_DIM:
        scored = _score_long_vectors(samples, model_rows, models.schema, dim)
    else:
        paired = samples.select("*", F.inline(wave_literal(model_rows, models.schema)))
        scored = paired.withColumn("margin", margin)
    probability = margin_to_probability(F.col("margin")).alias("probability")
    return scored.select(samples["*"], "model_id", "cutoff", "margin", probability)


def predict(samples: DataFrame, models: DataFrame, dim: int) -> DataFrame:
    """Run :func:`score` and add ``prediction``. A margin of 0 predicts 1, and NaN predicts 0."""
    return score(samples, models, dim).withColumn(
        "prediction", margin_to_prediction(F.col("margin"))
    )


def residuals(
    samples: DataFrame, models: DataFrame, dim: int, source: str | Column | None = None
) -> DataFrame:
    """Run :func:`predict` and add ``residual`` (prediction minus label) and ``squared_error``.

    Numeric labels are used as is. If ``source`` is given, ``label`` is replaced for cutoff models
    by whether the source is at or above the cutoff. Rows with a null label are dropped.
    """
    label = label_or_null(samples)
    if source is not None:
        cutoff_label = label_from_cutoff(as_column(source), F.col("cutoff"))
        label = F.when(F.col("cutoff").isNull(), label).otherwise(cutoff_label)
    return (
        predict(samples, models, dim)
        .withColumn("label", label)
        .where(F.col("label").isNotNull())
        .withColumn("residual", F.col("prediction") - F.col("label"))
        .withColumn("squared_error", F.col("residual") * F.col("residual"))
    )


def wave_literal(wave: list[Row], schema: StructType) -> Column:
    """Encode a chunk of rows as a constant array of structs that Catalyst parses once per plan."""
    rows_json = json.dumps(
        [row.asDict() for row in wave], default=lambda ts: ts.isoformat()
    )
    return F.from_json(F.lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})


def _score_long_vectors(
    samples: DataFrame, wave: list[Row], schema: StructType, dim: int
) -> DataFrame:
    """Compute all of a sample's margins in one matrix operation, then explode them into rows."""
    weights = weight_matrix(wave, dim)

    def compute_margins(features: np.ndarray) -> pa.Array:
        return matrices.to_vectors(matrices.margins(weights, features).T)

    margins = apply_feature_udf(
        samples.sparkSession, compute_margins, dim, "array<double>"
    )
    scored = samples.select("*", F.posexplode(margins).alias("_slot", "margin"))
    model = F.get(wave_literal(wave, schema), "_slot")
    return scored.withColumns(
        {"model_id": model.model_id, "cutoff": model.cutoff}
    ).drop("_slot")


def _join_model_batches(samples: DataFrame, models: DataFrame, dim: int) -> DataFrame:
    """Pair samples with models using a salted join on chunk-sized model batches.

    Each sample is shuffled once per batch rather than once per model.
    """
    spark = samples.sparkSession
    num_batches = math.ceil(models.count() / rows_per_chunk(spark, dim))
    num_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    model_batches = (
        models.groupBy(F.pmod(F.hash("model_id"), num_batches).alias("_pack"))
        .agg(F.collect_list(F.struct(*MODEL_COLUMNS)).alias("_models"))
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))))
    )
    return (
        samples.withColumn("_salt", F.spark_partition_id() % num_salts)
        .withColumn("_pack", F.explode(F.sequence(F.lit(0), F.lit(num_batches - 1))))
        .join(model_batches.hint("merge"), ["_pack", "_salt"])
        .select("*", F.inline("_models"))
        .drop("_pack", "_salt", "_models")
    )
