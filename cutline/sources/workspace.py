"""Working folders on shared storage that all executors can access and that survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from cutline.sources.files import SharedPath

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The path of an unused folder under the shared ``spark.checkpoint.dir``.

    Only a local session may leave that setting out. It then gets a temporary folder, which is
    removed when the process ends.
    """
    return f"{_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def session_folder(spark: SparkSession, purpose: str) -> str:
    """Return a path like :func:`new_folder`, scoped to the lifetime of the Spark application."""
    return str(SharedPath(spark, _shared_root(spark)).session_folder("work") / purpose)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path like :func:`new_folder`, scoped to the ``with`` block."""
    with SharedPath(spark, _shared_root(spark)).temporary_folder("scratch") as folder:
        yield str(folder / purpose)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{_local_root().name}"


@functools.cache
def _local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="cutline-", ignore_cleanup_errors=True)


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to a temporary table and reading it back.

    The table is kept for the lifetime of the Spark application.
    """
    return _materialize_frames([rows], session_folder(rows.sparkSession, "rows"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`cut_lineage` whose tables are deleted on context exit."""
    with scratch_folder(spark, "rows") as folder:
        table_ids = count()
        yield lambda rows: _materialize_frames([rows], f"{folder}/{next(table_ids)}")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each query's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def union_incrementally(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that are produced sequentially.

    Multiple inputs are appended to a temporary table one at a time, so no single query plan
    contains all of them.
    """
    dfs = iter(dfs)
    first, second = next(dfs), next(dfs, None)
    if second is None:
        return first
    return _materialize_frames(
        chain([first, second], dfs), session_folder(first.sparkSession, "rows")
    )


def _materialize_frames(dfs: Iterable[DataFrame], folder: str) -> DataFrame:
    for df in dfs:
        df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
