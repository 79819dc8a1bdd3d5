"""Caching of training samples, so they are read and parsed once and reused across passes.

Partitions are persisted in memory or on disk without a shuffle. If an executor is lost, Spark
recomputes its partitions from the source, as with any cached DataFrame.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutline.operators.samples import as_column

# Target values per task. Much smaller partitions are coalesced, provided no core is left idle.
_TASK_CELLS = 2**23


class NoSamplesError(ValueError):
    """Raised when there are no valid rows to train on."""


def select_training_columns(
    samples: DataFrame, target: str | Column = "label", part: str | Column | None = None
) -> DataFrame:
    """Select the columns required for training: ``part``, ``features`` and ``target``.

    ``target`` is the label, or the value that labels are derived from. ``part`` is a
    low-cardinality subset ID, such as a fold or month, that a model can be restricted to.
    """
    return samples.select(
        (F.lit(0) if part is None else as_column(part)).cast("long").alias("part"),
        "features",
        as_column(target).cast("double").alias("target"),
    )


class CachedSamples(ABC):
    """Context manager that caches the output of :func:`select_training_columns`.

    After entry, ``counts`` holds the row count per part and ``n`` the total. Rows with null
    features or a null target are excluded from training and counted in ``skipped``.
    """

    def __init__(self, df: DataFrame, samples_per_row: Column, dim: int):
        """``df`` is the DataFrame to cache. Its ``part`` column is null for skipped samples."""
        self.spark = df.sparkSession
        self.dim = dim
        self._table = df
        self._samples_per_row = samples_per_row

    def __enter__(self) -> Self:
        self._table.persist()
        try:
            part_stats = (
                self._table.withColumn("partition", F.spark_partition_id())
                .groupBy("part")
                .agg(
                    F.sum(self._samples_per_row).alias("n"),
                    F.max("partition").alias("partition"),
                )
                .collect()
            )
        except BaseException:
            self._table.unpersist()
            raise
        self.counts = {row.part: row.n for row in part_stats}
        self.skipped = self.counts.pop(None, 0)
        self.n = sum(self.counts.values())
        self._tasks = 1 + max((row.partition for row in part_stats), default=0)
        self._per_task = self._table
        min_partitions = min(self.spark.sparkContext.defaultParallelism, self._tasks)
        num_partitions = max(math.ceil(self.n * self.dim / _TASK_CELLS), min_partitions)
        if num_partitions <= math.ceil(self._tasks / 2):
            self._tasks, self._per_task = num_partitions, self._table.coalesce(
                num_partitions
            )
        return self

    def __exit__(self, *exc_info) -> None:
        self._table.unpersist()

    def require_rows(self) -> None:
        """Raise :class:`NoSamplesError` if there are no valid rows to train on."""
        if not self.n:
            raise NoSamplesError("There is no usable row to train on")

    @abstractmethod
    def totals(
        self, rules: np.ndarray, weights: np.ndarray, on_probability: bool
    ) -> np.ndarray:
        """Compute the totals matrix for the given label rules and weights in a single pass.

        Residuals use probabilities if ``on_probability`` is set, and 0/1 predictions otherwise.
        """

    def _scan(self, parts: Sequence[int] | None = None) -> DataFrame:
        """Return the cached DataFrame, filtered at the scan to ``parts`` if given."""
        if parts is None or self.counts.keys() <= set(parts):
            return self._per_task
        return self._per_task.where(f"part IN ({', '.join(map(str, parts))})")
