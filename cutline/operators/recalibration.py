"""Calibrating a single model's margins into probabilities with isotonic regression.

The pool adjacent violators algorithm merges neighbouring margins until their positive rates are
monotonic. The merge order does not affect the result, so each range partition is pooled locally
first, and only the few remaining steps are merged across partitions.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cutline.operators.lookups import with_rank
from cutline.operators.scoring import wave_literal
from cutline.operators.waves import fold_chunks
from cutline.sources.workspace import cut_lineage, scratch_tables

# Number of range partitions merged by one task at each level of pooling.
_FAN_IN = 256

_STEPS = "margin double, n long, positives long"


def fit_isotonic_calibration(scored: DataFrame) -> DataFrame:
    """Fit a least-squares, non-decreasing step function from finite ``margin`` to ``label``.

    Returns one row per step with its lowest ``margin``, row count ``n`` and ``probability``.
    Labels other than 0 and 1 are ignored.
    """
    label, spark = F.col("label"), scored.sparkSession
    by_margin = scored.where(label.isin(0.0, 1.0)).groupBy("margin")
    steps = by_margin.agg(
        F.count("*").alias("n"), F.count_if(label == 1).alias("positives")
    )
    num_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with scratch_tables(spark) as materialize:
        while num_ranges > 1:
            steps, num_ranges = materialize(
                _pool_adjacent_violators(steps, num_ranges)
            ), math.ceil(num_ranges / _FAN_IN)
        probability = (F.col("positives") / F.col("n")).alias("probability")
        return cut_lineage(
            _pool_adjacent_violators(steps, 1).select("margin", "n", probability)
        )


def apply_isotonic_calibration(scored: DataFrame, steps: DataFrame) -> DataFrame:
    """Set ``probability`` from the last calibration step at or below each ``margin``.

    Margins below every step use the first step. The result is empty if ``steps`` is empty.
    """
    steps = steps.select("margin", "probability")
    (min_probability,) = steps.agg(F.min("probability")).first()

    def apply_steps(df: DataFrame, chunk: list[Row]) -> DataFrame:
        lookup = wave_literal(sorted(chunk), steps.schema)
        ranked = with_rank(df, "_reached", F.col("margin"), lookup.margin, len(chunk))
        step_prob = F.get(lookup.probability, F.col("_reached") - 1)
        return ranked.withColumn(
            "probability", F.greatest("probability", step_prob)
        ).drop("_reached")

    initial_df = scored.withColumn("probability", F.lit(min_probability).cast("double"))
    return fold_chunks(
        initial_df.where(F.lit(min_probability is not None)),
        steps,
        len(steps.columns),
        apply_steps,
    )


def _pool_adjacent_violators(steps: DataFrame, num_ranges: int) -> DataFrame:
    sorted_steps = steps.repartitionByRange(num_ranges, "margin").sortWithinPartitions(
        "margin"
    )
    return sorted_steps.mapInArrow(_pool_partition, _STEPS)


def _pool_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps = np.empty(0), np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        margins, n, positives = map(np.concatenate, zip(steps, batch.columns))
        while not (is_increasing := np.diff(positives / n, prepend=-1) > 0).all():
            starts = np.flatnonzero(is_increasing)
            margins, (n, positives) = margins[starts], np.add.reduceat(
                [n, positives], starts, 1
            )
        steps = margins, n, positives
    yield pa.record_batch(list(steps), names=["margin", "n", "positives"])
