"""Plans that apply the stored models to produce per-sample scores and predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutline.functions.numbers import is_finite
from cutline.functions.vectors import vector_to_columns
from cutline.jobs.classify import classify_with_models
from cutline.operators.ensembles import predict_as_of, vote_across_cutoffs
from cutline.operators.models import get_latest_per_cutoff, filter_valid_models
from cutline.operators.recalibration import (
    apply_isotonic_calibration,
    fit_isotonic_calibration,
)
from cutline.operators.scoring import predict, residuals, score
from cutline.operators.waves import materialize_if_small
from cutline.plans.inputs import (
    complete,
    finite,
    read_latest_label_model,
    read_cutoff_models,
    read_label_models,
    sweep_text,
)
from cutline.settings import SAMPLE_DIM, WIDE_DIM
from cutline.sources.tables import read_table
from cutline.sources.versioned import VersionedTable
from cutline.sources.workspace import new_folder


def score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored label model's margin and probability for every complete sample."""
    models = read_label_models(spark, data_dir, finite=False)
    scored = score(_read_complete_samples(spark, data_dir), models, SAMPLE_DIM)
    return scored.select("sample_id", "model_id", "margin", "probability")


def predict_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify complete samples with the latest valid model and overwrite earlier predictions."""
    predictions = predict(
        _read_complete_samples(spark, data_dir),
        read_latest_label_model(spark, data_dir),
        SAMPLE_DIM,
    )
    table = VersionedTable(spark, output or new_folder(spark, "predictions"))
    return table.replace(
        predictions.select("sample_id", "model_id", "prediction")
    ).read()


def classify_text_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify raw text folders with the latest valid model, without a typed staging table."""
    model = read_latest_label_model(spark, data_dir)
    output = output or new_folder(spark, "classified")
    with sweep_text(spark, data_dir) as text_dirs:
        predictions = classify_with_models(
            spark, text_dirs, model, output, on_malformed="drop"
        )
    return predictions.select(
        *vector_to_columns("features", "x", SAMPLE_DIM), "margin", "prediction"
    )


def sample_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled sample's residual and squared error for every stored label model."""
    models = read_label_models(spark, data_dir, finite=False)
    return residuals(
        _read_complete_samples(spark, data_dir), models, SAMPLE_DIM
    ).select(
        "sample_id", "model_id", "label", "prediction", "residual", "squared_error"
    )


def score_wide_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify the wide vectors with every stored model of matching dimension."""
    samples = complete(read_table(spark, data_dir, "wide_samples"), WIDE_DIM)
    models = filter_valid_models(
        read_table(spark, data_dir, "stored_models"), WIDE_DIM, finite=False
    )
    predictions = predict(samples, models, WIDE_DIM)
    return predictions.select(
        "vector_id", "model_id", "margin", "probability", "prediction"
    )


def apply_all_cutoff_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each sample using the latest model per cutoff and flag inconsistent predictions."""
    models = get_latest_per_cutoff(read_cutoff_models(spark, data_dir))
    samples = _read_complete_samples(spark, data_dir).select("sample_id", "features")
    return vote_across_cutoffs(samples, models, SAMPLE_DIM).drop("features")


def predict_with_model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce past predictions using the latest model as of each sample's ``received_at``."""
    samples = _read_complete_samples(spark, data_dir).select(
        "sample_id", "received_at", "features"
    )
    models = read_label_models(spark, data_dir)
    predictions = predict_as_of(samples, models, SAMPLE_DIM, "received_at")
    return predictions.select("sample_id", "model_id", "prediction")


def recalibrate_probabilities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit an isotonic calibration on the latest model's margins, save it as ``map`` and apply it.

    The calibrated results overwrite the ``probabilities`` table.
    """
    output = output or new_folder(spark, "recalibrated")
    model = materialize_if_small(read_latest_label_model(spark, data_dir), SAMPLE_DIM)
    scored = score(finite(read_table(spark, data_dir, "samples")), model, SAMPLE_DIM)
    scored = scored.where(is_finite(F.col("margin")))
    model_id = model.select("model_id").scalar().alias("model_id")
    calibration_map = fit_isotonic_calibration(scored).select(model_id, "*")
    stored_map = VersionedTable(spark, f"{output}/map").replace(calibration_map).read()
    calibrated = apply_isotonic_calibration(
        scored.select("sample_id", "model_id", "margin"), stored_map
    )
    return VersionedTable(spark, f"{output}/probabilities").replace(calibrated).read()


def _read_complete_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete(read_table(spark, data_dir, "samples"))
