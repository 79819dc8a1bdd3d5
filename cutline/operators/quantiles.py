"""Approximate margin quantiles for many models, with a deterministic error bound.

Feeding every margin to Spark's quantile sketch is slow. Instead, each task sorts the margins of a
chunk of rows and downsamples them at a fixed stride. The rank error is under one stride per chunk.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cutline.functions import matrices
from cutline.functions.batches import coalesce_batches, map_batches
from cutline.operators.models import validate_models, weight_matrix
from cutline.operators.waves import iter_chunks
from cutline.sources.workspace import union_incrementally

# Number of feature values per chunk of rows.
_CHUNK_CELLS = 2**21

_DOWNSAMPLED_SCHEMA = "model_id long, margins array<double>"


def margin_quantiles(
    samples: DataFrame,
    models: DataFrame,
    dim: int,
    percents: Sequence[int],
    accuracy: int = 1000,
) -> DataFrame:
    """Return ``n`` and the approximate ``margin`` quantile for each model and ``pct``.

    Each quantile is an observed margin with a rank error of at most ``n / accuracy``. Labels are
    not required, and NaN sorts as the largest margin. The result is empty if there are no samples.
    """
    features_df = samples.select("features")
    chunk_rows = _CHUNK_CELLS // dim
    partition_ids = features_df.select(F.spark_partition_id().alias("partition"))
    n, max_partition_id = partition_ids.agg(F.count("*"), F.max("partition")).first()
    num_chunks = n // chunk_rows + (max_partition_id or 0) + 1
    # Split the error budget evenly between downsampling and the sketch.
    stride = max(n // (2 * accuracy * (num_chunks + 1)), 1)
    quantiles = F.percentile_approx(
        "margin", [percent / 100 for percent in percents], 2 * accuracy
    )

    def compute_quantiles(model_chunk: list[Row]) -> DataFrame:
        downsample = partial(_downsample_margins, model_chunk, dim, chunk_rows, stride)
        return (
            map_batches(features_df, downsample, _DOWNSAMPLED_SCHEMA)
            .select("model_id", F.explode("margins").alias("margin"))
            .groupBy("model_id")
            .agg(quantiles.alias("margin"))
            .withColumns({"n": F.lit(n).cast("long"), "pct": F.lit(list(percents))})
            .select("model_id", "n", F.inline(F.arrays_zip("pct", "margin")))
        )

    return union_incrementally(
        map(compute_quantiles, iter_chunks(validate_models(models, dim), dim))
    )


def _downsample_margins(
    wave: list[Row],
    dim: int,
    chunk_rows: int,
    stride: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in coalesce_batches(batches, chunk_rows):
        features = matrices.to_matrix(chunk["features"], dim)
        for model, weights in zip(wave, weight_matrix(wave, dim)):
            sampled = np.sort(matrices.margins(weights[None], features))[
                :, stride // 2 :: stride
            ]
            columns = {
                "model_id": [model.model_id],
                "margins": matrices.to_vectors(sampled),
            }
            yield pa.record_batch(columns)
