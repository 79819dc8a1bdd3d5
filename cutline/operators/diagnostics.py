"""Data profiling and feature scaling to run before training."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutline.functions.numbers import is_finite
from cutline.operators.lookups import with_rank
from cutline.operators.samples import as_column
from cutline.passes.cache import NoSamplesError
from cutline.settings import AGE_CUTOFFS


def class_balance(
    samples: DataFrame, source: str | Column, cutoffs: Iterable[float] = AGE_CUTOFFS
) -> DataFrame:
    """Return ``n``, ``positives``, ``negatives`` and ``baseline_mse`` for each cutoff.

    ``baseline_mse`` is the error of always predicting the majority class. A cutoff selected by the
    search is a trivial result unless its error is lower. Rows are aggregated once, by the number of
    cutoffs they reach, and only those counts are expanded across the cutoffs.
    """
    cutoffs = sorted(map(float, cutoffs))
    cutoff_array = F.lit(cutoffs)
    value = F.nanvl(as_column(source).cast("double"), F.lit(None))
    counts = (
        with_rank(samples, "reached", value, cutoff_array, len(cutoffs))
        .groupBy("reached")
        .count()
    )
    positives = F.when(F.col("reached") > F.col("position"), F.col("count")).otherwise(
        0
    )
    return (
        counts.select("*", F.posexplode(cutoff_array).alias("position", "cutoff"))
        .groupBy("position", "cutoff")
        .agg(F.sum("count").alias("n"), F.sum(positives).alias("positives"))
        .withColumn("negatives", F.col("n") - F.col("positives"))
        .withColumn("baseline_mse", F.least("positives", "negatives") / F.col("n"))
        .drop("position")
    )


def describe_features(samples: DataFrame, dim: int) -> DataFrame:
    """Compute summary statistics per ``feature_no`` over the vectors of length ``dim``.

    The null, non-finite and finite counts sum to the number of those vectors. All other statistics
    cover finite values only, and ``std_value`` is the population standard deviation.
    """
    value, finite = F.col("value"), F.col("finite")
    # Merging partial aggregates can give a constant feature a tiny non-zero standard deviation.
    stddev = F.when(F.min(finite) == F.max(finite), 0.0).otherwise(F.stddev_pop(finite))
    return (
        samples.where(F.size("features") == dim)
        .select(F.posexplode("features").alias("feature_no", "value"))
        .withColumn("finite", F.when(is_finite(value), value.cast("double")))
        .groupBy("feature_no")
        .agg(
            F.count_if(value.isNull()).alias("n_null"),
            (F.count(value) - F.count(finite)).alias("n_non_finite"),
            F.count(finite).alias("n_finite"),
            F.count_if(finite < 0).alias("n_negative"),
            F.min(finite).alias("min_value"),
            F.max(finite).alias("max_value"),
            F.avg(finite).alias("mean_value"),
            stddev.alias("std_value"),
        )
    )


def standardize(samples: DataFrame, dim: int) -> tuple[DataFrame, DataFrame]:
    """Centre and scale finite features, returning the scaled samples and the statistics used.

    The statistics are ``mean_value`` and ``std_value`` per ``feature_no``. A constant feature has a
    standard deviation of 0 and is left unchanged, so it can still serve as the intercept.
    """
    stats_df = describe_features(samples, dim).select(
        "feature_no", "mean_value", "std_value"
    )
    stats = sorted(stats_df.take(dim))
    if not stats:
        raise NoSamplesError("There is no usable row to take the features' scales from")
    scaled = [
        (
            (F.get("features", position) - mean) / std
            if std
            else F.get("features", position)
        )
        for position, mean, std in stats
    ]
    stats_table = pa.Table.from_pylist([row.asDict() for row in stats])
    return (
        samples.withColumn("features", F.array(*scaled)),
        samples.sparkSession.createDataFrame(stats_table, stats_df.schema),
    )
