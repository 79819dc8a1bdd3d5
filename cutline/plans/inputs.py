"""Sample filters, model readers and column helpers shared by the plans."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutline.functions.vectors import vector_to_columns
from cutline.operators.lines import parse_lines
from cutline.operators.models import (
    filter_cutoff_models,
    filter_label_models,
    get_latest_model,
    filter_valid_models,
)
from cutline.operators.samples import validate
from cutline.operators.scoring import predict
from cutline.settings import AGE_POSITION, LABELLED_DIM, SAMPLE_DIM
from cutline.sources.tables import read_table
from cutline.sources.text import write_line_folders, write_lines
from cutline.sources.workspace import scratch_folder

# Positions of all features except age.
READING_POSITIONS = [
    position for position in range(SAMPLE_DIM) if position != AGE_POSITION
]


def age() -> Column:
    """Extract the age from the ``features`` array."""
    return F.get("features", AGE_POSITION)


def cutoff_as_int() -> Column:
    """Cast the ``cutoff`` column of an age search to int, as its values are whole numbers."""
    return F.col("cutoff").cast("int")


def weight_columns(dim_or_positions: int | list[int] = SAMPLE_DIM) -> list[Column]:
    """Expand ``weights`` into the columns ``w0``, ``w1`` and so on."""
    return vector_to_columns("weights", "w", dim_or_positions)


def outcome_columns() -> list[Column]:
    """Return the ``rounds``, ``mse`` and ``converged`` columns for a model's final history row."""
    return [F.col("round_no").alias("rounds"), F.col("mse"), F.col("converged")]


def complete(samples: DataFrame, dim: int = SAMPLE_DIM) -> DataFrame:
    """Keep samples with no missing features, allowing NaN and infinity. Labels are optional."""
    return validate(samples, dim, "drop", labelled=False)


def finite(samples: DataFrame, dim: int = SAMPLE_DIM) -> DataFrame:
    """Keep samples whose features are all present and finite. Labels are optional."""
    return validate(samples, dim, "drop", labelled=False, finite=True)


def filter_trainable(samples: DataFrame, dim: int = SAMPLE_DIM) -> DataFrame:
    """Keep samples with finite features and a finite label."""
    return validate(samples, dim, "drop", finite=True)


def binary(samples: DataFrame, dim: int = SAMPLE_DIM) -> DataFrame:
    """Keep samples with finite features and a label of 0 or 1."""
    return finite(samples, dim).where(F.col("label").isin(0.0, 1.0))


def split_age_feature(samples: DataFrame) -> DataFrame:
    """Move the age from ``features`` into a separate ``age`` column."""
    readings = F.array(*(F.get("features", position) for position in READING_POSITIONS))
    return samples.withColumns({"age": age(), "features": readings})


def parse_sweep_samples(lines: DataFrame) -> DataFrame:
    """Parse ``sweep_lines`` into unlabelled samples, dropping malformed lines."""
    return parse_lines(lines, SAMPLE_DIM, labelled=False, on_malformed="drop")


def parse_labelled_samples(lines: DataFrame) -> DataFrame:
    """Parse ``labelled_lines`` into labelled samples, dropping malformed lines."""
    return parse_lines(lines, LABELLED_DIM, on_malformed="drop")


def read_label_models(
    spark: SparkSession, data_dir: str, dim: int = SAMPLE_DIM, finite: bool = True
) -> DataFrame:
    """Read the valid stored models that predict the label."""
    return filter_label_models(
        filter_valid_models(read_table(spark, data_dir, "stored_models"), dim, finite)
    )


def read_latest_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the most recently published label model with finite weights, if any."""
    return get_latest_model(read_label_models(spark, data_dir))


def read_cutoff_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored models with a finite cutoff and finite weights."""
    return filter_cutoff_models(
        filter_valid_models(read_table(spark, data_dir, "stored_models"), SAMPLE_DIM)
    )


def predict_binary_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid label model's prediction for every finite sample labelled 0 or 1."""
    samples = binary(read_table(spark, data_dir, "samples"))
    return predict(samples, read_label_models(spark, data_dir), SAMPLE_DIM)


@contextmanager
def labelled_text(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Export ``labelled_lines`` as raw text to a temporary folder and yield its path."""
    with scratch_folder(spark, "labelled-text") as text_dir:
        write_lines(read_table(spark, data_dir, "labelled_lines"), text_dir)
        yield text_dir


@contextmanager
def sweep_text(spark: SparkSession, data_dir: str) -> Iterator[list[str]]:
    """Export ``sweep_lines`` as raw text to a temporary folder per ``folder``; yield the paths."""
    with scratch_folder(spark, "sweep-text") as root:
        yield write_line_folders(
            read_table(spark, data_dir, "sweep_lines"), root, with_names=False
        )
