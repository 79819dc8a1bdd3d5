"""A streaming job wrapper and helpers for writing streams to tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cutline.operators.waves import chunk_to_df
from cutline.sources.versioned import MAX_FOLDERS, MergedTable, VersionedTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that has not been started. ``result()`` reads its output so far."""

    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query from its checkpoint, passing keyword arguments to Spark's ``trigger``."""
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start()

    @contextmanager
    def running(self, **trigger) -> Iterator[StreamingQuery]:
        """:meth:`start` the query and stop it when the ``with`` block exits."""
        query = self.start(**trigger)
        try:
            yield query
        finally:
            query.stop()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        with self.running(availableNow=True) as query:
            query.awaitTermination()
        return self.result()


def append_to_table(stream: DataFrame, folder: str, *partition_by: str) -> StreamJob:
    """Append each row of the stream exactly once to a Parquet table."""
    spark = stream.sparkSession
    table_path = f"{folder}/table"
    writer = (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .partitionBy(*partition_by)
    )
    return StreamJob(
        folder, writer, lambda: spark.read.schema(stream.schema).parquet(table_path)
    )


def for_each_batch(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, str], object],
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Call ``write_batch`` with each micro-batch and a change ID that is stable across replays."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"batch-{batch_id}")

    return StreamJob(
        folder, stream.writeStream.foreachBatch(process_batch), read_result
    )


def merge_into_table(
    stream: DataFrame,
    folder: str,
    combine: Callable[[DataFrame], DataFrame],
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    few_keys: bool = False,
) -> StreamJob:
    """Apply ``transform`` to each micro-batch and merge it into a ``MergedTable`` exactly once.

    The table is the only state and there is no watermark, so late rows are never dropped.
    With ``few_keys``, every batch rewrites the table so its files hold the fully merged result.
    """
    max_folders = 1 if few_keys else MAX_FOLDERS
    table = MergedTable(stream.sparkSession, f"{folder}/table", combine, max_folders)

    def merge_batch(batch: DataFrame, change_id: str) -> None:
        table.merge(transform(batch), change_id)

    def read_result() -> DataFrame:
        return (
            table.read()
            if table.exists()
            else combine(transform(empty_batch_like(stream)))
        )

    return for_each_batch(stream, folder, merge_batch, read_result)


def pinned(models: DataFrame, folder: str) -> DataFrame:
    """Snapshot the models on the job's first run and return that same snapshot on every run."""
    return (
        VersionedTable(models.sparkSession, f"{folder}/models")
        .replace(models, "pinned")
        .read()
    )


def empty_batch_like(stream: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's schema."""
    return chunk_to_df([], stream)
