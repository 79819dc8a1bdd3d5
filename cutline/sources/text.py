"""Read and write folders of headerless, comma-separated text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutline.operators.lines import parse_lines
from cutline.sources.files import SharedPath

# Prevents partition type inference from parsing a digest as a number.
_NAME_PREFIX = "n-"


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read each ``line`` and its source ``file`` from folders or files, keeping duplicates.

    To read subfolders, list them explicitly or use a glob such as ``folder/*``.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def read_samples(
    spark: SparkSession,
    paths: str | Sequence[str],
    dim: int,
    labelled: bool = True,
    on_malformed: str = "fail",
) -> DataFrame:
    """Parse text files into samples with ``file``, ``features`` and optionally ``label``.

    Each line must contain ``dim`` features and, if ``labelled``, a label. See :func:`parse_lines`
    for how malformed lines are handled.
    """
    lines = read_lines(spark, paths)
    return parse_lines(lines, dim, labelled, on_malformed, place=F.col("file")).drop(
        "line"
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the ``line`` column unchanged as text files in a new folder."""
    lines.select("line").write.text(folder)


def write_line_folders(
    lines: DataFrame, root: str, with_names: bool = True
) -> list[str]:
    """Write ``line`` unchanged as text under a new root, partitioned by ``folder``.

    Returns the partition paths. Rebalancing writes a small partition as one file and splits a
    large one across tasks. Partitions are named by a digest of ``folder``, because not every value
    is a valid file name. ``with_names`` also writes the digest-to-name lookup table that
    :func:`read_line_folders` needs.
    """
    digest = F.concat(F.lit(_NAME_PREFIX), F.sha2("folder", 256)).alias("digest")
    rebalanced_df = lines.select(digest, "line").hint("rebalance", "digest")
    rebalanced_df.write.partitionBy("digest").text(f"{root}/lines")
    if with_names:
        lines.select("folder").distinct().select(digest, "folder").write.parquet(
            f"{root}/names"
        )
    folders = SharedPath(lines.sparkSession, f"{root}/lines").names()
    return [f"{root}/lines/{name}" for name in folders]


def read_line_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read ``folder`` and ``line`` from all partitions written by :func:`write_line_folders`."""
    lines = spark.read.text(f"{root}/lines")
    if "digest" not in lines.columns:
        lines = lines.withColumn("digest", F.lit(_NAME_PREFIX))
    lookup_df = spark.read.schema("digest string, folder string").parquet(
        f"{root}/names"
    )
    return lines.join(lookup_df, "digest", "left").select(
        "folder", F.col("value").alias("line")
    )


def fingerprint_files(spark: SparkSession, paths: str | Sequence[str]) -> str:
    """Return a short fingerprint of the files' paths, sizes and modification times.

    File contents are not read, and the metadata is aggregated on the executors.
    """
    files_df = spark.read.format("binaryFile").load(
        [paths] if isinstance(paths, str) else list(paths)
    )
    metadata_hash = F.xxhash64("path", "length", "modificationTime").cast("decimal(38)")
    return "{} files, {}".format(
        *files_df.agg(F.count("*"), F.sum(metadata_hash)).first()
    )
