"""Plans that run the streaming jobs on the standard tables.

Each plan processes all files currently available in its source tables. When rerun with the same
``output``, it resumes from its checkpoint and processes only new files.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutline.functions.numbers import is_finite
from cutline.functions.vectors import vector_to_columns
from cutline.plans.inputs import (
    age,
    complete,
    finite,
    parse_labelled_samples,
    read_latest_label_model,
    read_cutoff_models,
    read_label_models,
    parse_sweep_samples,
    filter_trainable,
    weight_columns,
)
from cutline.settings import CLASSIFIER, LABELLED_DIM, SAMPLE_DIM
from cutline.sources.tables import stream_table
from cutline.sources.versioned import VersionedTable
from cutline.sources.workspace import new_folder
from cutline.streaming.ingest import LineIngest
from cutline.streaming.live import (
    catch_up_concurrently,
    predict_continuously,
    train_continuously,
)
from cutline.streaming.monitoring import (
    daily_errors,
    lowest_errors,
    track_running_gradients,
)
from cutline.streaming.scoring import (
    append_late_label_residuals,
    upsert_latest_predictions,
    predict_deduplicated,
)
from cutline.streaming.weekly import train_weekly

# Maximum delay between an observation and a label report for the two to be joined.
REPORTING_WINDOW = timedelta(days=14)


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse incoming search lines into a typed table, quarantining malformed lines."""
    lines = stream_table(spark, data_dir, "sweep_lines")
    ingest = LineIngest(
        lines, output or new_folder(spark, "ingest"), SAMPLE_DIM, labelled=False
    )
    return ingest.job.catch_up().select(
        "line_id", "folder", *vector_to_columns("features", "x", SAMPLE_DIM)
    )


def stream_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate incoming samples and score them with the latest stored model."""
    samples = complete(stream_table(spark, data_dir, "samples"))
    output = output or new_folder(spark, "predictions")
    return predict_deduplicated(
        samples, read_latest_label_model(spark, data_dir), SAMPLE_DIM, output
    ).catch_up()


def stream_daily_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each label model's MSE by observation date and flag whether it is within tolerance."""
    samples = filter_trainable(stream_table(spark, data_dir, "samples"))
    output = output or new_folder(spark, "daily-errors")
    job = daily_errors(samples, read_label_models(spark, data_dir), SAMPLE_DIM, output)
    return job.catch_up().withColumn("on_target", F.col("mse") <= CLASSIFIER.tol)


def stream_running_gradients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each cutoff model's full-batch gradient and MSE as lines arrive."""
    samples = parse_sweep_samples(stream_table(spark, data_dir, "sweep_lines"))
    models = read_cutoff_models(spark, data_dir)
    output = output or new_folder(spark, "gradients")
    totals = track_running_gradients(
        samples, models, SAMPLE_DIM, output, age()
    ).catch_up()
    return totals.select(
        "model_id", "n", "mse", *vector_to_columns("gradient", "g", SAMPLE_DIM)
    )


def stream_latest_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the prediction for each subject's most recently observed sample."""
    samples = finite(stream_table(spark, data_dir, "samples"))
    model = read_latest_label_model(spark, data_dir)
    output = output or new_folder(spark, "latest")
    latest = upsert_latest_predictions(samples, model, SAMPLE_DIM, output).catch_up()
    return latest.select("subject_id", "sample_id", "margin", "prediction")


def stream_late_label_residuals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join predictions to labels reported within two weeks and return one residual per report."""
    samples = finite(stream_table(spark, data_dir, "samples"))
    reports = stream_table(spark, data_dir, "label_reports").where(
        is_finite(F.col("label"))
    )
    model = read_latest_label_model(spark, data_dir)
    output = output or new_folder(spark, "residuals")
    job = append_late_label_residuals(
        samples, reports, model, SAMPLE_DIM, output, REPORTING_WINDOW
    )
    return job.catch_up().drop("model_id")


def stream_weekly_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier incrementally on labelled lines, one update per ``landed_at`` week."""
    samples = parse_labelled_samples(stream_table(spark, data_dir, "labelled_lines"))
    job = train_weekly(
        samples, "landed_at", LABELLED_DIM, output or new_folder(spark, "weekly")
    )
    return job.catch_up().select(
        "week_start", "n", "mse_before", *weight_columns(LABELLED_DIM)
    )


def stream_lowest_error_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the history of running searches and track the lowest error per run and cutoff."""
    history = stream_table(spark, data_dir, "round_history")
    return lowest_errors(
        history, output or new_folder(spark, "lowest-errors")
    ).catch_up()


def stream_predict_while_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify incoming samples while a concurrent trainer publishes a model after every batch.

    Returns each complete sample's prediction and the ID of the model in the ``models`` table that
    produced it. The model used for a batch depends on timing, but is always a trained one.
    """
    samples = stream_table(spark, data_dir, "samples")
    output = output or new_folder(spark, "live")
    models = VersionedTable(spark, f"{output}/models")
    trainer = train_continuously(
        filter_trainable(samples), models, SAMPLE_DIM, f"{output}/trainer"
    )
    classifier = predict_continuously(
        complete(samples), models, SAMPLE_DIM, f"{output}/classifier"
    )
    predictions = catch_up_concurrently(trainer, classifier, models)
    return predictions.select("sample_id", "model_id", "margin", "prediction", "label")
