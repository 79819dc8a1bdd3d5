"""Approximate plans that trade accuracy for speed within a stated tolerance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutline.operators.estimates import (
    estimate_best_cutoff,
    estimate_errors,
    sweep_quantiles,
)
from cutline.operators.metrics import count_misclassified
from cutline.operators.models import filter_valid_models
from cutline.operators.quantiles import margin_quantiles
from cutline.plans.inputs import (
    age,
    predict_binary_samples,
    finite,
    read_cutoff_models,
    parse_sweep_samples,
    cutoff_as_int,
)
from cutline.settings import SAMPLE_DIM
from cutline.sources.tables import read_table

MARGIN_PERCENTS = (1, 5, 25, 50, 75, 95, 99)
DECILES = range(10, 100, 10)


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored model's margin quantiles with a relative rank error of at most 0.001."""
    samples = finite(read_table(spark, data_dir, "samples"))
    models = filter_valid_models(
        read_table(spark, data_dir, "stored_models"), SAMPLE_DIM
    )
    quantiles = margin_quantiles(samples, models, SAMPLE_DIM, MARGIN_PERCENTS)
    return quantiles.select("model_id", "pct", "n", "margin")


def approx_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored cutoff model's error to within 0.02 from a sample of the input lines."""
    lines = read_table(spark, data_dir, "sweep_lines")
    models = read_cutoff_models(spark, data_dir)
    return estimate_errors(lines, models, SAMPLE_DIM, age(), tolerance=0.02)


def approx_cutoff_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the input lines to find an age cutoff whose error is within 0.01 of the minimum."""
    lines = read_table(spark, data_dir, "sweep_lines")
    best_cutoff_df = estimate_best_cutoff(lines, SAMPLE_DIM, age(), tolerance=0.01)
    return best_cutoff_df.withColumn("cutoff", cutoff_as_int())


def search_quantile_cutoffs(
    spark: SparkSession, data_dir: str, position: int = 1
) -> DataFrame:
    """Search cutoffs for a feature with no predefined grid, using its deciles as candidates."""
    samples = finite(parse_sweep_samples(read_table(spark, data_dir, "sweep_lines")))
    errors = sweep_quantiles(samples, SAMPLE_DIM, F.get("features", position), DECILES)
    return errors.select("pct", "n", "cutoff", "rounds", "best_mse")


def approx_misclassified_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each label model's misclassified rows and estimate their distinct subject count."""
    predictions = predict_binary_samples(spark, data_dir).where(
        F.col("subject_id").isNotNull()
    )
    error_counts = count_misclassified(predictions, "subject_id")
    return error_counts.withColumnRenamed("wrong_keys", "wrong_subjects")
