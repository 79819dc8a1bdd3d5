"""Incremental stream aggregations: daily errors, gradients and minimum errors of cutoff searches.

Each micro-batch is aggregated to one row per key before writing, and past input is never reread.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutline.operators.gradients import (
    gradient,
    mean_squared_error,
    merged_error_sums,
    merged_gradient,
)
from cutline.operators.scoring import residuals
from cutline.operators.selection import capped_error
from cutline.streaming.job import StreamJob, merge_into_table, pinned


def daily_errors(
    samples: DataFrame, models: DataFrame, dim: int, folder: str
) -> StreamJob:
    """Track ``n``, ``sse`` and ``mse`` per model and ``observed_on`` (the ``observed_at`` date)."""
    valid_df = samples.where(F.col("observed_at").isNotNull())
    errors_df = residuals(valid_df, pinned(models, folder), dim).select(
        "model_id",
        F.col("observed_at").cast("date").alias("observed_on"),
        F.lit(1).alias("n"),
        F.col("squared_error").alias("sse"),
    )

    def aggregate_errors(df: DataFrame) -> DataFrame:
        return df.groupBy("model_id", "observed_on").agg(*merged_error_sums())

    return _with_mean_error(
        merge_into_table(errors_df, folder, aggregate_errors, few_keys=True)
    )


def track_running_gradients(
    samples: DataFrame,
    models: DataFrame,
    dim: int,
    folder: str,
    source: str | Column | None = None,
) -> StreamJob:
    """Track each model's cumulative ``n``, ``sse``, ``mse`` and ``gradient``."""
    models = pinned(models, folder)

    def sum_gradients(df: DataFrame) -> DataFrame:
        return df.groupBy("model_id").agg(*merged_error_sums(), merged_gradient(dim))

    def compute_gradients(batch: DataFrame) -> DataFrame:
        return gradient(batch, models, dim, source)

    return _with_mean_error(
        merge_into_table(
            samples, folder, sum_gradients, compute_gradients, few_keys=True
        )
    )


def lowest_errors(history: DataFrame, folder: str) -> StreamJob:
    """Track ``best_mse``, capped at 1, and ``last_round`` per ``run_id`` and ``cutoff``."""
    last_round = F.col("round_no").alias("last_round")
    errors_df = history.select(
        "run_id", "cutoff", capped_error().alias("best_mse"), last_round
    )

    def aggregate_min_errors(df: DataFrame) -> DataFrame:
        return df.groupBy("run_id", "cutoff").agg(
            F.min("best_mse").alias("best_mse"), F.max("last_round").alias("last_round")
        )

    return merge_into_table(errors_df, folder, aggregate_min_errors)


def _with_mean_error(job: StreamJob) -> StreamJob:
    return replace(
        job, result=lambda: job.result().withColumn("mse", mean_squared_error())
    )
