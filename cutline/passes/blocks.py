"""Matrix-based training passes, for training several models at once or one on high-dimensional data.

Each partition's rows are cached as dense matrices, so a pass costs a few matrix products per block
instead of an aggregation over one row per sample and model. For a full cutoff search this is about
three times as fast.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from cutline.functions.batches import coalesce_batches, map_batches
from cutline.functions.matrices import Block, to_matrix, to_vectors
from cutline.functions.vectors import MAX_UNROLLED_DIM
from cutline.passes.cache import CachedSamples, select_training_columns
from cutline.passes.candidates import get_required_parts
from cutline.passes.totals import add_totals

# Number of matrix elements in a full block.
_BLOCK_CELLS = 2**19

# Arrow batches of narrow rows are limited by row count only, so Spark skips the per-row size check.
# Batches of blocks are kept small, since large buffers cost more to allocate than to fill.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNCHECKED, _SMALL = 2**31 - 1, 2**20

# Maximum number of partial sums collected per pass. With more tasks, Spark pre-aggregates them.
MAX_PARTIALS = 32

_PARTIAL_SCHEMA = (
    StructType().add("slot", LongType()).add("sums", ArrayType(DoubleType()))
)


class SampleBlocks(CachedSamples):
    """Samples cached as one matrix per block of rows, where each block belongs to a single part."""

    def __init__(
        self,
        samples: DataFrame,
        dim: int,
        target: str | Column = "label",
        part: str | Column | None = None,
    ):
        training_df = select_training_columns(samples, target, part)
        blocks_df = map_batches(
            training_df,
            partial(_pack_blocks, dim),
            "part long, rows long, cells binary",
        )
        if part is not None:
            # Sort by part so that a pass over a single part can skip cached batches.
            blocks_df = blocks_df.sortWithinPartitions("part")
        super().__init__(blocks_df, F.col("rows"), dim)

    def __enter__(self) -> Self:
        with _arrow_batch_size(
            self.spark, _UNCHECKED if self.dim <= MAX_UNROLLED_DIM else _SMALL
        ):
            return super().__enter__()

    def totals(
        self, rules: np.ndarray, weights: np.ndarray, on_probability: bool
    ) -> np.ndarray:
        """Compute the totals for any number of models in a single pass."""
        summarise = partial(add_totals, rules, weights, on_probability=on_probability)
        return self.add_up(summarise, get_required_parts(rules))

    def add_up(
        self,
        summarise: Callable[[Iterable[Block]], np.ndarray],
        parts: Sequence[int] | None = None,
    ) -> np.ndarray:
        """Apply ``summarise`` to each task's blocks and sum the resulting matrices in one pass.

        For empty input, ``summarise`` must return a zero matrix of its usual shape.
        """
        total = summarise([])
        aggregate_fn = partial(_aggregate_partition, summarise, self.dim)
        partial_sums_df = self._scan(parts).mapInArrow(aggregate_fn, _PARTIAL_SCHEMA)
        if self._tasks > MAX_PARTIALS:
            sum_exprs = ", ".join(f"sum(sums[{j}])" for j in range(total.shape[1]))
            partial_sums_df = (
                partial_sums_df.withColumn(
                    "branch", F.spark_partition_id() % MAX_PARTIALS
                )
                .groupBy("slot", "branch")
                .agg(F.expr(f"array({sum_exprs})").alias("sums"))
            )
        with np.errstate(all="ignore"), _arrow_batch_size(self.spark, _SMALL):
            for row in partial_sums_df.collect():
                total[row.slot] += row.sums
        return total


@contextmanager
def _arrow_batch_size(spark: SparkSession, size: int) -> Iterator[None]:
    """Set the Arrow batch byte limit for this thread's jobs. Session config takes precedence."""
    sc = spark.sparkContext
    previous_size = sc.getLocalProperty(_BATCH_BYTES)
    sc.setLocalProperty(_BATCH_BYTES, str(size))
    try:
        yield
    finally:
        sc.setLocalProperty(_BATCH_BYTES, previous_size)


def _pack_blocks(
    dim: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in coalesce_batches(batches, max(_BLOCK_CELLS // (dim + 1), 1)):
        valid_rows = (
            rows.drop_null()
            if any(column.null_count for column in rows.columns)
            else rows
        )
        if len(valid_rows) < len(rows):
            yield _serialize_block(None, len(rows) - len(valid_rows), None)
        if not len(valid_rows):
            continue
        matrix = _downcast_if_lossless(
            np.vstack([to_matrix(valid_rows["features"], dim), valid_rows["target"]])
        )
        parts = valid_rows["part"].to_numpy()
        sort_order = np.argsort(parts, kind="stable")
        for indices in np.split(
            sort_order, np.flatnonzero(np.diff(parts[sort_order])) + 1
        ):
            yield _serialize_block(
                parts[indices[0]], len(indices), matrix.take(indices, axis=1).tobytes()
            )


def _downcast_if_lossless(matrix: np.ndarray) -> np.ndarray:
    """Downcast to float32 if no precision is lost, halving the data cached and read per pass."""
    with np.errstate(all="ignore"):
        downcast = matrix.astype(np.float32)
    return downcast if (downcast == matrix).all() else matrix


def _serialize_block(
    part: int | None, num_rows: int, cells: bytes | None
) -> pa.RecordBatch:
    columns = [
        pa.array([part], pa.int64()),
        pa.array([num_rows]),
        pa.array([cells], pa.binary()),
    ]
    return pa.record_batch(columns, names=["part", "rows", "cells"])


def _unpack_blocks(dim: int, batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for part, num_rows, cells in zip(*batch.columns):
            if cells.is_valid:
                buffer = cells.as_buffer()
                item_size = len(buffer) // ((dim + 1) * num_rows.as_py())
                matrix = np.frombuffer(buffer, f"f{item_size}").reshape(dim + 1, -1)
                matrix = matrix.astype(np.float64)
                yield Block(part.as_py(), matrix[:dim], matrix[dim])


def _aggregate_partition(
    summarise: Callable[[Iterable[Block]], np.ndarray],
    dim: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with np.errstate(all="ignore"):
        sums = summarise(_unpack_blocks(dim, batches))
    slots = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        [pa.array(slots), to_vectors(sums[slots])], names=["slot", "sums"]
    )
