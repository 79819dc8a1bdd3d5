"""Plans that read, convert, validate and profile training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutline.functions.vectors import vector_to_columns
from cutline.operators.diagnostics import class_balance, describe_features
from cutline.operators.lines import (
    audit_files,
    filter_lines_by_files,
    find_malformed_lines,
    parse_lines,
)
from cutline.operators.samples import (
    threshold_label,
    to_samples,
    validate,
    with_validation_status,
)
from cutline.operators.shift import compute_feature_drift
from cutline.plans.inputs import age, complete, parse_sweep_samples, cutoff_as_int
from cutline.settings import LABELLED_DIM, SAMPLE_DIM
from cutline.sources.runs import write_split_tables
from cutline.sources.tables import read_table
from cutline.sources.text import (
    read_line_folders,
    read_samples,
    write_line_folders,
    write_lines,
)
from cutline.sources.versioned import VersionedTable
from cutline.sources.workspace import (
    cut_lineage,
    new_folder,
    scratch_folder,
    session_folder,
)

# Key columns that identify an input file for the cutoff search.
_FILE = ("folder", "file_name")


def read_labelled_samples(
    spark: SparkSession, data_dir: str, on_malformed: str = "drop"
) -> DataFrame:
    """Read a folder of labelled text into three features and a label per well-formed line."""
    text_dir = session_folder(spark, "labelled-text")
    write_lines(read_table(spark, data_dir, "labelled_lines"), text_dir)
    samples = read_samples(spark, text_dir, LABELLED_DIM, on_malformed=on_malformed)
    return samples.select(*vector_to_columns("features", "x", LABELLED_DIM), "label")


def read_sweep_folders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    on_malformed: str = "drop",
) -> DataFrame:
    """Load multiple folders of unlabelled text into one typed table, keeping duplicates."""
    table = VersionedTable(spark, output or new_folder(spark, "typed"))
    with scratch_folder(spark, "sweep-text") as root:
        write_line_folders(read_table(spark, data_dir, "sweep_lines"), root)
        lines = read_line_folders(spark, root)
        samples = parse_lines(
            lines, SAMPLE_DIM, labelled=False, on_malformed=on_malformed
        )
        table.replace(
            samples.select("folder", *vector_to_columns("features", "x", SAMPLE_DIM))
        )
    return table.read()


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine each line either trainer would skip, with its full text, location and reason."""

    def read_malformed_lines(table_name: str, num_fields: int) -> DataFrame:
        return find_malformed_lines(
            read_table(spark, data_dir, table_name), num_fields
        ).select(
            F.lit(table_name).alias("source"),
            *("line_id", "file_name", "line_no", "line", "reason", "bad_field"),
        )

    malformed_sweep_lines = read_malformed_lines("sweep_lines", SAMPLE_DIM)
    lines = malformed_sweep_lines.unionByName(
        read_malformed_lines("labelled_lines", LABELLED_DIM + 1)
    )
    return (
        VersionedTable(spark, output or new_folder(spark, "quarantine"))
        .replace(lines)
        .read()
    )


def validate_files_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each search input file passes strict validation, and where it first fails."""
    return audit_files(read_table(spark, data_dir, "sweep_lines"), SAMPLE_DIM, _FILE)


def read_files_strict(
    spark: SparkSession, data_dir: str, accepted: bool = True
) -> DataFrame:
    """Parse only the files accepted by :func:`validate_files_strict`, in strict mode.

    With ``accepted=False``, the rejected files are parsed instead, which fails with an error
    identifying a malformed line.
    """
    files = validate_files_strict(spark, data_dir).where(F.col("accepted") == accepted)
    lines = filter_lines_by_files(
        read_table(spark, data_dir, "sweep_lines"), cut_lineage(files), _FILE
    )
    location = F.format_string("%s/%s, line %d", *_FILE, "line_no")
    samples = parse_lines(
        lines, SAMPLE_DIM, labelled=False, on_malformed="fail", place=location
    )
    return samples.select(
        "line_id", *_FILE, *vector_to_columns("features", "x", SAMPLE_DIM)
    )


def profiles_to_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each subject profile to an intercept, four features and a label, keeping nulls."""
    features = [F.lit(1), "age", "baseline", "is_member", "intake_score"]
    samples = to_samples(
        read_table(spark, data_dir, "subject_profiles"), features, "label"
    )
    return samples.select("subject_id", "features", "label")


def validate_samples(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    on_malformed: str = "drop",
) -> DataFrame:
    """Write samples to ``valid`` and ``quarantine`` tables and return their validation status."""
    samples = read_table(spark, data_dir, "samples")
    with_status = with_validation_status(samples, SAMPLE_DIM)
    is_valid = F.col("verdict") == "valid"
    validated = (
        with_status
        if on_malformed == "drop"
        else validate(with_status, SAMPLE_DIM, on_malformed)
    )
    target_table = F.when(is_valid, "valid").otherwise("quarantine")
    columns_by_table = {
        "valid": samples.columns,
        "quarantine": [*samples.columns, "verdict"],
    }
    output = output or new_folder(spark, "validated")
    write_split_tables(
        validated.drop("finite"), target_table, columns_by_table, output, "overwrite"
    )
    return with_status.select("sample_id", "verdict", "finite")


def label_by_cutoff(
    spark: SparkSession, data_dir: str, cutoff: float = 15
) -> DataFrame:
    """Label each complete sample 1 if its age is at least ``cutoff``, otherwise 0."""
    samples = complete(read_table(spark, data_dir, "samples"))
    return threshold_label(
        samples.select("sample_id", age().alias("age")), "age", cutoff
    )


def cutoff_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and the majority-class baseline error for each age cutoff."""
    samples = parse_sweep_samples(read_table(spark, data_dir, "sweep_lines"))
    return class_balance(samples, age()).withColumn("cutoff", cutoff_as_int())


def feature_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's missing values, signs and scale to catch problems before training."""
    return describe_features(read_table(spark, data_dir, "samples"), SAMPLE_DIM)


def folder_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between each folder and the rest to check if they can be pooled."""
    return compute_feature_drift(
        parse_sweep_samples(read_table(spark, data_dir, "sweep_lines")), "folder"
    )
