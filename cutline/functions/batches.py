"""Helpers for processing Arrow batches in Python tasks.

Unless output is buffered, a task streams its results and holds about one batch in memory at a time.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from cutline.functions.matrices import to_matrix

# Session config that buffers a task's output until all input is consumed. Streaming output can
# fill the socket buffers in both directions, which hangs indefinitely on some Linux kernels.
# Disabled by default on a cluster and enabled by default in local mode.
BUFFER_OUTPUT = "spark.cutline.holdBackOutput"


def is_output_buffered(spark: SparkSession) -> bool:
    """Return whether the session's Python tasks buffer output until all input is consumed."""
    is_local = spark.sparkContext.master.startswith("local")
    return spark.conf.get(BUFFER_OUTPUT, str(is_local)).lower() == "true"


def emit_results[T](results: Iterable[T], buffered: bool) -> Iterator[T]:
    """Yield a task's results lazily, or compute them all first if ``buffered`` is true."""
    yield from list(results) if buffered else results


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``transform`` to the Arrow batches of each partition."""
    buffered = is_output_buffered(df.sparkSession)
    return df.mapInArrow(
        lambda batches: emit_results(transform(batches), buffered), schema
    )


def apply_batch_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: str | Column,
    result_type: DataType | str,
) -> Column:
    """Apply ``func`` to each batch of ``column`` as an Arrow UDF."""
    buffered = is_output_buffered(spark)

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return emit_results(map(func, batches), buffered)

    return process_batches(column)


def apply_feature_udf(
    spark: SparkSession,
    func: Callable[[np.ndarray], pa.Array],
    dim: int,
    result_type: DataType | str,
) -> Column:
    """Apply ``func`` to each batch's ``features`` matrix as an Arrow UDF."""
    return apply_batch_udf(
        spark, lambda batch: func(to_matrix(batch, dim)), "features", result_type
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach ``min_rows``, to build fewer and larger matrices."""
    return map(pa.concat_batches, chunk_by_size(batches, len, min_rows))


def chunk_by_size[T](
    items: Iterable[T], size_of: Callable[[T], int], min_size: int
) -> Iterator[list[T]]:
    """Chunk items in order, yielding each chunk at ``min_size``. The last may be smaller."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_of(item)
        if size >= min_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
