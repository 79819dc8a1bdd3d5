"""Exact ranking metrics for 0/1 labels, which require each model's rows sorted by margin.

A window partitioned only by model would sort all of its rows in one task. Instead, the margins are
split into ranges no larger than an evenly sized partition. Each range is aggregated independently,
and only the per-range aggregates are sorted across ranges.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from cutline.functions.linear import margin_to_prediction
from cutline.operators.buckets import with_buckets
from cutline.operators.waves import chunk_to_df, iter_chunks
from cutline.sources.workspace import union_incrementally

# A band is a log-scale histogram bin about half a percent wide. Since doubles have a bounded
# exponent, a model has at most half a million bands regardless of its row count.
_BANDS_PER_DOUBLING = 128

_RANGE_COLUMNS = ("_partition", "_band")


def roc_auc(scored: DataFrame) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` (null if a class is empty) for each model.

    AUC is the fraction of positive-negative pairs in which the positive has the larger margin.
    Ties count as 0.5, and pairs with a NaN margin count as 0.

    The margins are shuffled once, into buckets. Rows with a frequent margin, such as all rows of
    a model with zero weights, are only counted within their existing partitions.
    """
    margins = scored.select("model_id", _ordered_margin().alias("margin"), "label")
    bucketed = with_buckets(margins, "model_id", "margin")
    bucket_keys = ["model_id", "bucket"]
    positives = F.col("positives")
    negatives = F.col("negatives")
    is_tied_bucket = F.col("bucket") % 2 != 0
    totals = [
        F.sum(column).alias(column) for column in ("positives", "negatives", "wins")
    ]
    negatives_below = _exclusive_prefix_sum(
        negatives, Window.partitionBy(*bucket_keys).orderBy("margin")
    )
    range_totals = (
        bucketed.where(~is_tied_bucket)
        .repartition(*bucket_keys)
        .groupBy(*bucket_keys, "margin")
        .agg(*_class_counts())
        .withColumn("wins", positives * (negatives_below + negatives / 2))
        .groupBy(bucket_keys)
        .agg(*totals)
    )
    tied_totals = (
        bucketed.where(is_tied_bucket).groupBy(bucket_keys).agg(*_class_counts())
    )
    valid_mask = (F.col("bucket") >= 0).cast("double")
    negatives_offset = _exclusive_prefix_sum(
        valid_mask * negatives, Window.partitionBy("model_id").orderBy("bucket")
    )
    num_pairs = positives.cast("double") * negatives
    return (
        range_totals.unionByName(tied_totals.withColumn("wins", num_pairs / 2))
        .withColumn("wins", valid_mask * (F.col("wins") + positives * negatives_offset))
        .groupBy("model_id")
        .agg(*totals)
        .select(
            "model_id",
            "positives",
            "negatives",
            F.try_divide("wins", num_pairs).alias("auc"),
        )
    )


def find_best_threshold(scored: DataFrame) -> DataFrame:
    """Return ``n``, the error-minimizing margin ``threshold`` and its ``errors`` for each model.

    Margins at or above the threshold predict 1. Ties go to the lowest threshold.
    ``default_errors`` is the error count at the default decision boundary. A histogram first prunes
    margins that cannot be optimal, so only the rest, usually few, are shuffled and sorted.
    """
    intervals = _find_candidate_intervals(scored)
    return union_incrementally(
        _find_best_in_intervals(scored, chunk_to_df(chunk, intervals))
        for chunk in iter_chunks(intervals, len(intervals.columns))
    )


def _find_candidate_intervals(scored: DataFrame) -> DataFrame:
    """Find the margin interval ``[lowest, highest]`` that contains each model's best threshold.

    The error count at a band's lowest margin is exact. Raising the threshold within the band
    removes at most one error per negative, so the band is pruned if that lower bound exceeds the
    best known error count.
    """
    model_window = Window.partitionBy("model_id")
    margin = _ordered_margin()
    errors = F.sum("negatives").over(model_window) + _exclusive_prefix_sum(
        _error_delta(), model_window.orderBy("band")
    )
    is_candidate = F.col("errors") - F.col("negatives") <= F.min("errors").over(
        model_window
    )
    return (
        scored.groupBy("model_id", _band(margin).alias("band"))
        .agg(
            *_class_counts(),
            F.min(margin).alias("lowest"),
            F.max(margin).alias("highest"),
            F.count_if(margin_to_prediction(F.col("margin")) != F.col("label")).alias(
                "default_errors"
            ),
        )
        .withColumn("errors", F.when(F.col("band").isNotNull(), errors))
        .withColumn(
            "open", F.when(is_candidate, F.struct("lowest", "highest", "errors"))
        )
        .groupBy("model_id")
        .agg(
            F.sum(F.col("positives") + F.col("negatives")).alias("n"),
            F.min("open").lowest.alias("lowest"),
            F.max("open").highest.alias("highest"),
            F.min("open").errors.alias("errors_at_lowest"),
            F.sum("default_errors").alias("default_errors"),
        )
    )


def _find_best_in_intervals(scored: DataFrame, intervals: DataFrame) -> DataFrame:
    """Compute :func:`find_best_threshold` for one chunk of :func:`_find_candidate_intervals`."""
    bounds = F.broadcast(intervals.select("model_id", "lowest", "highest"))
    in_interval = F.col("margin").between(F.col("lowest"), F.col("highest"))
    range_keys = dict(
        zip(_RANGE_COLUMNS, (F.spark_partition_id(), _band(F.col("margin"))))
    )
    margin_window = Window.partitionBy("model_id", *_RANGE_COLUMNS).orderBy("margin")
    # Partitions bound the size of each range, and bands provide enough keys to hash evenly.
    ranges = (
        scored.select("model_id", "margin", "label")
        .join(bounds, "model_id")
        .where(in_interval)
        .groupBy("model_id", "margin")
        .agg(*_class_counts())
        .repartitionByRange("model_id", "margin")
        .withColumns(range_keys)
        .withColumn(
            "surplus_below", _exclusive_prefix_sum(_error_delta(), margin_window)
        )
        .groupBy("model_id", *_RANGE_COLUMNS)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.min(F.struct("surplus_below", "margin")).alias("best"),
        )
    )
    total_delta = F.col("best.surplus_below") + _exclusive_prefix_sum(
        _error_delta(), _range_window()
    )
    best_per_model = (
        ranges.withColumn("best", F.col("best").withField("surplus_below", total_delta))
        .groupBy("model_id")
        .agg(F.min("best").alias("best"))
    )
    return intervals.join(best_per_model, "model_id", "left").select(
        "model_id",
        "n",
        F.col("best.margin").alias("threshold"),
        (F.col("errors_at_lowest") + F.col("best.surplus_below")).alias("errors"),
        "default_errors",
    )


def _ordered_margin() -> Column:
    """Return the margin with NaN replaced by null, so that it sorts below every threshold."""
    return F.nanvl("margin", F.lit(None))


def _band(margin: Column) -> Column:
    """Map a margin of any magnitude to a signed log-scale bin index, preserving order."""
    min_positive = math.ulp(0.0)
    log_magnitude = F.log2(F.abs(margin) + min_positive) - math.log2(min_positive)
    return F.signum(margin) * F.rint(log_magnitude * _BANDS_PER_DOUBLING)


def _class_counts() -> list[Column]:
    label = F.col("label")
    return [
        F.count_if(label == 1).alias("positives"),
        F.count_if(label == 0).alias("negatives"),
    ]


def _error_delta() -> Column:
    """Return the change in error count when the threshold is raised above these rows."""
    return F.col("positives") - F.col("negatives")


def _range_window() -> WindowSpec:
    return Window.partitionBy("model_id").orderBy(*_RANGE_COLUMNS)


def _exclusive_prefix_sum(value: str | Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))
