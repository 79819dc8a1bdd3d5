"""Plans that evaluate and update the stored models using the typed samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutline.functions.numbers import is_finite
from cutline.functions.vectors import vector_to_columns
from cutline.jobs.model_tables import update_models_table
from cutline.operators.ensembles import compare_pairs
from cutline.operators.gradients import (
    error_sums,
    evaluate,
    gradient,
    mean_squared_error,
)
from cutline.operators.labels import latest_reports, relabel
from cutline.operators.metrics import (
    calibration_curve,
    confusion_matrix,
    error_cube,
    most_confident_errors,
)
from cutline.operators.models import filter_valid_models
from cutline.operators.ranking import find_best_threshold, roc_auc
from cutline.operators.scoring import residuals
from cutline.plans.inputs import (
    age,
    binary,
    predict_binary_samples,
    complete,
    finite,
    read_latest_label_model,
    read_label_models,
    filter_trainable,
)
from cutline.settings import CLASSIFIER, SAMPLE_DIM, SEARCH
from cutline.sources.tables import read_table
from cutline.sources.versioned import MergedTable, VersionedTable
from cutline.sources.workspace import new_folder


def model_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's full-batch gradient against its label or cutoff target."""
    samples = finite(_read_samples_with_cleaned_labels(spark, data_dir))
    gradients = gradient(
        samples, _read_usable_models(spark, data_dir), SAMPLE_DIM, age()
    )
    return gradients.select(
        "model_id", "n", *vector_to_columns("gradient", "g", SAMPLE_DIM)
    )


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's MSE and check it against the tolerance for its model type."""
    samples = complete(_read_samples_with_cleaned_labels(spark, data_dir))
    tol = _choose_by_model_kind(CLASSIFIER.tol, SEARCH.tol)
    return evaluate(
        samples, _read_usable_models(spark, data_dir), SAMPLE_DIM, tol, age()
    ).drop("cutoff")


def step_stored_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    update_id: str = "first",
) -> DataFrame:
    """Apply one gradient step to each valid model in a stored copy of the models table.

    The update is idempotent for a given ``update_id``.
    """
    table = VersionedTable(spark, output or new_folder(spark, "models"))
    if not table.exists():
        table.replace(read_table(spark, data_dir, "stored_models"))
    samples = finite(_read_samples_with_cleaned_labels(spark, data_dir))
    step_size = _choose_by_model_kind(CLASSIFIER.step_size, SEARCH.step_size)
    merged = update_models_table(
        table, samples, SAMPLE_DIM, step_size, update_id, age()
    )
    return merged.select("model_id", "cutoff", "weights", "updated")


def confusion_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 for each label model."""
    return confusion_matrix(predict_binary_samples(spark, data_dir))


def model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each label model."""
    return roc_auc(predict_binary_samples(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each label model's probabilities with the observed positive rate in ten bins."""
    return calibration_curve(predict_binary_samples(spark, data_dir), bins=10)


def best_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each label model's lowest-error margin threshold and compare it with the default."""
    return find_best_threshold(predict_binary_samples(spark, data_dir))


def error_by_site_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the latest model's MSE against the tolerance by site and month, with subtotals."""
    month_start = F.trunc(F.col("observed_at").cast("date"), "month")
    samples = read_table(spark, data_dir, "samples").withColumn(
        "month_start", month_start
    )
    errors = residuals(
        filter_trainable(samples), read_latest_label_model(spark, data_dir), SAMPLE_DIM
    )
    return error_cube(errors, {"site": "site", "month": "month_start"}).select(
        *("grain", "site", "month_start", "n", "sse", "mse"),
        (F.col("mse") <= CLASSIFIER.tol).alias("on_target"),
    )


def compare_model_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of label models, count the samples both, one or neither classify correctly."""
    samples = binary(read_table(spark, data_dir, "samples"))
    return compare_pairs(samples, read_label_models(spark, data_dir), SAMPLE_DIM)


def worst_errors(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return each label model's most confident misclassifications for manual review."""
    top_errors = most_confident_errors(
        predict_binary_samples(spark, data_dir), "sample_id", count
    )
    return top_errors.select("model_id", "place", "sample_id", "label", "margin")


def evaluate_with_reported_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert label reports into a table and evaluate the label models on the latest labels."""
    labels_table = MergedTable(
        spark, output or new_folder(spark, "labels"), latest_reports
    )
    labels_table.merge(read_table(spark, data_dir, "label_reports"))
    samples = finite(read_table(spark, data_dir, "samples"))
    relabelled = relabel(samples, labels_table.read()).where(is_finite(F.col("label")))
    return (
        residuals(relabelled, read_label_models(spark, data_dir), SAMPLE_DIM)
        .groupBy("model_id")
        .agg(*error_sums(), F.count_if("reported").alias("n_reported"))
        .select("model_id", "n", "n_reported", "sse", mean_squared_error().alias("mse"))
    )


def _read_samples_with_cleaned_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all samples, setting non-finite labels to null. Cutoff models do not need labels."""
    finite_label = F.when(is_finite(F.col("label")), F.col("label"))
    return read_table(spark, data_dir, "samples").withColumn("label", finite_label)


def _read_usable_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_models(
        read_table(spark, data_dir, "stored_models"), SAMPLE_DIM, finite=False
    )


def _choose_by_model_kind(for_label_model: float, for_cutoff_model: float) -> Column:
    return F.when(F.col("cutoff").isNull(), for_label_model).otherwise(for_cutoff_model)
