"""Read and write training runs and model tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cutline.operators.models import validate_models
from cutline.operators.training import Run
from cutline.sources.files import SharedPath
from cutline.sources.versioned import VersionLog

_MODES = ("errorifexists", "overwrite")


def write_run(run: Run, path: str, mode: str = "errorifexists") -> None:
    """Write a run's ``history``, its ``models`` and, for a cutoff search, its ``best`` row.

    The tables are committed atomically. Raises ``FileExistsError`` if a run already exists,
    unless ``mode`` is ``"overwrite"``.
    """
    tables = {"history": run.history, "models": run.models}
    if run.searched:
        tables["best"] = run.best
    write_tables(tables, path, mode)


def write_models(models: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a standalone models table that :func:`read_models` can load."""
    write_tables({"models": models}, path, mode)


def write_tables(
    tables: dict[str, DataFrame], path: str, mode: str = "errorifexists"
) -> None:
    """Atomically write a set of named tables that :func:`read_run_table` can load."""
    spark = next(iter(tables.values())).sparkSession
    schemas = {name: df.schema for name, df in tables.items()}
    with _new_version(spark, path, mode, schemas) as folder:
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}")


def write_split_tables(
    df: DataFrame,
    table_col: Column,
    columns_by_table: dict[str, Sequence[str]],
    path: str,
    mode: str = "errorifexists",
) -> None:
    """Write several tables like :func:`write_tables`, in a single pass over ``df``.

    Rows are partitioned by ``table_col``, and ``columns_by_table`` defines each table's schema.
    """
    schemas = {
        name: df.select(*columns).schema for name, columns in columns_by_table.items()
    }
    with _new_version(df.sparkSession, path, mode, schemas, prefix="table=") as folder:
        df.withColumn("table", table_col).write.partitionBy("table").parquet(folder)
        for name in columns_by_table:
            SharedPath(df.sparkSession, f"{folder}/table={name}").make_folder()


def read_run_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read all columns of one table stored at ``path``, such as ``history``."""
    folders, details, _ = VersionLog(spark, path).current()
    if table not in details.get("schemas", {}):
        raise FileNotFoundError(f"No table {table!r} has been stored at {path}")
    reader = spark.read.schema(StructType.fromJson(details["schemas"][table]))
    return reader.parquet(f"{folders[0]}/{details.get('prefix', '')}{table}")


def read_models(
    spark: SparkSession, path: str, dim: int, table: str = "models"
) -> DataFrame:
    """Load models for scoring or resuming training, validating that each has ``dim`` weights."""
    return validate_models(read_run_table(spark, path, table), dim)


def check_output_available(spark: SparkSession, path: str, mode: str) -> None:
    """Fail fast, before training, if :func:`write_run` would reject this path or mode."""
    if mode not in _MODES:
        raise ValueError(f"mode must be one of {_MODES}, not {mode!r}")
    if mode == "errorifexists" and VersionLog(spark, path).exists():
        raise FileExistsError(
            f"{path} is in use; pass mode='overwrite' to replace what it holds"
        )


@contextmanager
def _new_version(
    spark: SparkSession,
    path: str,
    mode: str,
    schemas: dict[str, StructType],
    prefix: str = "",
) -> Iterator[str]:
    """Yield a staging folder for tables named ``<prefix><name>`` and commit it on success."""
    check_output_available(spark, path, mode)
    version_log = VersionLog(spark, path)
    base_version = version_log.current()
    folder = version_log.new_folder(base_version)
    yield folder
    json_schemas = {name: schema.jsonValue() for name, schema in schemas.items()}
    version_log.commit(base_version, [folder], schemas=json_schemas, prefix=prefix)
