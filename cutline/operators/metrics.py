"""Model evaluation metrics over the output of ``scoring.predict`` and ``residuals``.

Each metric uses partial aggregation, so a model's rows are never shuffled to a single task.
Metrics expect 0/1 labels unless stated otherwise.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutline.operators.gradients import (
    error_sums,
    mean_squared_error,
    merged_error_sums,
)

# Log2 of the HyperLogLog register count, giving a standard error of about 0.8%.
_SKETCH_PRECISION = 14


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per model. Undefined ratios are null."""
    cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    counts = (
        F.count_if(
            (F.col("prediction") == prediction) & (F.col("label") == label)
        ).alias(name)
        for name, (prediction, label) in cells.items()
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    ratios = {
        "precision": F.try_divide(tp, tp + fp),
        "recall": F.try_divide(tp, tp + fn),
        "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
    }
    return predictions.groupBy("model_id").agg(*counts).withColumns(ratios)


def calibration_curve(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Compute ``n``, ``mean_probability`` and ``positive_rate`` per model and non-empty ``bin_no``.

    Bins have equal width, and the last includes probability 1.
    """
    bin_no = F.floor(F.least(F.col("probability") * bins, F.lit(bins - 1.0))).cast(
        "int"
    )
    return scored.groupBy("model_id", bin_no.alias("bin_no")).agg(
        F.count("*").alias("n"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("positive_rate"),
    )


def error_cube(residuals: DataFrame, dimensions: dict[str, str]) -> DataFrame:
    """Compute ``n``, ``sse`` and ``mse`` per model over a cube of the given dimensions.

    ``dimensions`` maps short names to columns. ``grain`` concatenates the names a row is grouped
    by, or is ``total``, which distinguishes subtotals from null-valued groups. Labels need not be
    binary. Subtotals are rolled up from the finest-grain aggregates rather than the input rows.
    """
    columns = list(dimensions.values())
    names = (
        F.when(F.grouping(column) == 0, name) for name, column in dimensions.items()
    )
    grain = F.coalesce(F.nullif(F.concat_ws("_", *names), F.lit("")), F.lit("total"))
    return (
        residuals.groupBy("model_id", *columns)
        .agg(*error_sums())
        .cube("model_id", *columns)
        .agg(grain.alias("grain"), *merged_error_sums())
        .where(F.col("model_id").isNotNull())
        .withColumn("mse", mean_squared_error())
    )


def most_confident_errors(predictions: DataFrame, key: str, top_n: int) -> DataFrame:
    """Return each model's ``top_n`` misclassified samples by absolute margin.

    Samples are deduplicated on ``key``, and ``place`` breaks ties by the lowest key. Each
    partition selects its own top rows per model before the shuffle, so no single task receives
    all of a model's errors or all duplicates of a sample.
    """
    sort_cols = F.abs("margin").desc(), key
    partition_window = Window.partitionBy("model_id", "_partition").orderBy(*sort_cols)
    return (
        predictions.where(F.col("prediction") != F.col("label"))
        .select(
            "model_id",
            key,
            "label",
            "margin",
            F.spark_partition_id().alias("_partition"),
        )
        .withColumn("place", F.dense_rank().over(partition_window))
        .where(F.col("place") <= top_n)
        .drop("_partition")
        .dropDuplicates(["model_id", key])
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("model_id").orderBy(*sort_cols)),
        )
        .where(F.col("place") <= top_n)
    )


def count_misclassified(predictions: DataFrame, key: str) -> DataFrame:
    """Count each model's errors (``wrong_rows``) and approximate distinct keys (``wrong_keys``)."""
    is_error = F.col("prediction") != F.col("label")
    sketch = F.hll_sketch_agg(F.when(is_error, F.col(key)), _SKETCH_PRECISION)
    return predictions.groupBy("model_id").agg(
        F.count_if(is_error).alias("wrong_rows"),
        F.hll_sketch_estimate(sketch).alias("wrong_keys"),
    )
