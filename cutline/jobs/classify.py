"""Classify text files using a trained weight file or stored models."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cutline.operators.scoring import predict
from cutline.settings import SAMPLE_DIM
from cutline.sources.state_files import WorkingFolder
from cutline.sources.text import read_samples
from cutline.sources.versioned import VersionedTable


def classify_text(
    spark: SparkSession,
    data_folders: str | Sequence[str],
    weight_folder: str,
    output_folder: str,
    dim: int = SAMPLE_DIM,
    on_malformed: str = "fail",
) -> DataFrame:
    """Write each line's ``file``, ``features``, ``margin``, ``probability`` and ``prediction``.

    A rerun overwrites the output. Raises ``FileNotFoundError`` if the weight file is missing.
    """
    weights = WorkingFolder(spark, weight_folder).read_weights(dim)
    if weights is None:
        raise FileNotFoundError(f"There is no weight file in {weight_folder}")
    model_df = spark.createDataFrame(pa.table({"model_id": [0], "weights": [weights]}))
    return classify_with_models(
        spark, data_folders, model_df, output_folder, dim, on_malformed
    )


def classify_with_models(
    spark: SparkSession,
    data_folders: str | Sequence[str],
    models_df: DataFrame,
    output_folder: str,
    dim: int = SAMPLE_DIM,
    on_malformed: str = "fail",
) -> DataFrame:
    """Classify like :func:`classify_text`, writing one row per line and model in ``models_df``."""
    samples = read_samples(
        spark, data_folders, dim, labelled=False, on_malformed=on_malformed
    )
    return (
        VersionedTable(spark, output_folder)
        .replace(predict(samples, models_df, dim))
        .read()
    )
