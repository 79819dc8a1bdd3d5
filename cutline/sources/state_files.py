"""Read and write trainer state: one-line text files for the weights, cutoff and lowest error.

A states folder contains one working folder per state, named after its integer ID.
"""

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cutline.operators.states import parse_weights
from cutline.operators.waves import iter_chunks
from cutline.sources.files import SharedPath

# Maps each text column of a state to its file name.
STATE_FILE_NAMES = {
    "weight_text": "weights.txt",
    "cutoff_text": "cutoff.txt",
    "error_text": "error.txt",
}

# Assumed number of values per state, used to size the chunks collected to the driver.
_STATE_WIDTH = 64
_CONCURRENT_WRITES = 8


def format_number_line(numbers: Sequence[float]) -> str:
    """Format numbers as a CSV line that round-trips exactly, including NaN and infinity."""
    return ",".join(json.dumps(float(number)) for number in numbers) + "\n"


def format_number_line_column(numbers: Column) -> Column:
    """Format an array column as a CSV line, like :func:`format_number_line`."""
    return F.concat(F.array_join(numbers.cast("array<string>"), ","), F.lit("\n"))


class WorkingFolder:
    """The state files of a single trainer. Each write replaces its file atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        folder = SharedPath(spark, path)
        self._weights, self._cutoff, self._error = (
            folder / name for name in STATE_FILE_NAMES.values()
        )

    def read_weights(self, dim: int) -> list[float] | None:
        """Return the weights, or ``None`` if the weights file is missing.

        Raises ``ValueError`` if the file is malformed.
        """
        if not self._weights.exists():
            return None
        text_table = pa.table(
            {"text": [self._weights.read_bytes().decode(errors="replace")]}
        )
        parsed_df = self._spark.createDataFrame(text_table).select(
            parse_weights(F.col("text"), dim)
        )
        (weights,) = parsed_df.first()
        if weights is None:
            raise ValueError(
                f"{self._weights} does not start with {dim} comma-separated numbers"
            )
        return weights

    def has_error(self) -> bool:
        """Return whether the error file exists."""
        return self._error.exists()

    def write_weights(self, weights: Sequence[float]) -> None:
        """Write the weights file."""
        self._weights.write_bytes(format_number_line(weights).encode())

    def write_error(self, mse: float) -> None:
        """Write the mean squared error to the error file."""
        self._error.write_bytes(format_number_line([mse]).encode())

    def write_cutoff(self, cutoff: float) -> None:
        """Write the cutoff file, formatting whole numbers as integers."""
        self._cutoff.write_bytes(
            f"{int(cutoff) if cutoff.is_integer() else cutoff}\n".encode()
        )


def write_state_files(states: DataFrame, root: str) -> None:
    """Write or overwrite a file for each state's non-null text columns. Other files are unchanged.

    Spark's writers cannot set file names or create empty files, so the states, only a few bytes
    each, are collected in chunks and written from the driver.
    """
    folder = SharedPath(states.sparkSession, root)
    folder.make_folder()
    columns = [column for column in STATE_FILE_NAMES if column in states.columns]

    def write_state(state: Row) -> None:
        working_folder = folder / str(state.state_id)
        working_folder.make_folder()
        for column in columns:
            if state[column] is not None:
                (working_folder / STATE_FILE_NAMES[column]).write_bytes(
                    state[column].encode()
                )

    with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
        for chunk in iter_chunks(states.select("state_id", *columns), _STATE_WIDTH):
            list(pool.map(write_state, chunk))


def read_state_files(spark: SparkSession, root: str, trainer: str) -> DataFrame:
    """Return ``state_id``, ``trainer`` and the three text columns for each working folder.

    A text column is null if its file is missing.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    # The scan returns no rows for empty files or folders, so add them from the listing.
    listed_paths = files_df.inputFiles() + [
        f"/{name}/" for name in SharedPath(spark, root).names()
    ]
    listing_df = spark.createDataFrame(
        pa.table({"path": pa.array(listed_paths, pa.string())})
    )
    text_df = files_df.select(
        "path", F.col("content").cast("string").alias("text")
    ).unionByName(listing_df.withColumn("text", F.lit("")))
    state_id = (
        F.split_part("path", F.lit("/"), F.lit(-2)).try_cast("long").alias("state_id")
    )
    name = F.split_part("path", F.lit("/"), F.lit(-1))
    agg_exprs = (
        F.max(F.when(name == STATE_FILE_NAMES[column], F.col("text"))).alias(column)
        for column in STATE_FILE_NAMES
    )
    return (
        text_df.groupBy(state_id)
        .agg(*agg_exprs)
        .where(F.col("state_id").isNotNull())
        .select("state_id", F.lit(trainer).alias("trainer"), *STATE_FILE_NAMES)
    )
