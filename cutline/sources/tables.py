"""The standard input tables: Parquet files or folders named ``<table>.parquet`` in one folder."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "sweep_lines": (
        "line_id long, folder string, file_name string, line_no long, "
        "landed_at timestamp_ntz, line string"
    ),
    "labelled_lines": (
        "line_id long, file_name string, line_no long, landed_at timestamp_ntz, line string"
    ),
    "saved_states": (
        "state_id long, trainer string, weight_text string, cutoff_text string, error_text string"
    ),
    "samples": (
        "sample_id long, subject_id long, site string, observed_at timestamp_ntz, "
        "received_at timestamp_ntz, features array<double>, label double"
    ),
    "label_reports": "report_id long, sample_id long, reported_at timestamp_ntz, label double",
    "subject_profiles": (
        "subject_id long, age int, baseline float, is_member boolean, intake_score string, "
        "label int"
    ),
    "wide_samples": "vector_id long, features array<float>, label double, category int",
    "stored_models": (
        "model_id long, cutoff double, weights array<double>, published_at timestamp_ntz"
    ),
    "round_history": (
        "entry_id long, run_id long, cutoff int, round_no int, n long, mse double, "
        "weights array<double>, logged_at timestamp_ntz"
    ),
}

# Per-core input limit for each micro-batch, so that a backlog is committed incrementally.
_BATCH_BYTES_PER_CORE = 512 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table as a stream of its existing and newly arriving files."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The streaming file source rejects a path to a single file but accepts a glob matching it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
