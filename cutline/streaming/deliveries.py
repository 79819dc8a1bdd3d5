"""Deduplicate a stream, keeping the first row per key no matter how late duplicates arrive."""

from collections.abc import Collection, Iterable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutline.sources.files import SharedPath
from cutline.sources.versioned import MAX_FOLDERS, Version, VersionedTable

# Partition column: the event date as days since the Unix epoch.
_DAY_COLUMN = "day_no"

# Maximum number of batch keys to broadcast when filtering the existing keys.
_MAX_BROADCAST_KEYS = 2**20


def expand_days(days: Iterable[int], before: int = 0, after: int = 0) -> set[int]:
    """Return each day together with the ``before`` preceding and ``after`` following days."""
    return {
        nearby_day
        for day in days
        for nearby_day in range(day - before, day + after + 1)
    }


class DeduplicatedTable(VersionedTable):
    """A table that deduplicates incoming rows by ``key``.

    A state store would have to retain every key indefinitely and would shuffle all duplicates of
    a row to one task. This table collapses duplicates before the shuffle. Duplicates must share
    the same event time in ``time_col``, so each batch is compared only with the day partitions
    that it touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        time_col: str,
        max_folders: int = MAX_FOLDERS,
    ):
        super().__init__(spark, path, max_folders)
        self._key = list(key)
        self._time = time_col

    def add(self, df: DataFrame, change_id: str) -> Self:
        """Append one row per new key, unless ``change_id`` is already committed."""
        version = self.current()
        if version.has(change_id):
            return self
        new_df = df.dropDuplicates(self._key)
        if version.folders:
            rows_per_day = dict(df.groupBy(self._day()).count().collect())
            existing_keys = self._read_days(
                version, version.folders, rows_per_day
            ).select(self._key)
            if sum(rows_per_day.values()) <= _MAX_BROADCAST_KEYS:
                existing_keys = existing_keys.join(
                    F.broadcast(df.select(self._key)), self._key, "left_semi"
                )
            new_df = new_df.join(existing_keys, self._key, "left_anti").select(
                df.columns
            )
        return self._append(version, new_df, change_id)

    def days_of_last_write(self) -> set[int]:
        """Return the day partitions of the rows added by the latest commit."""
        return {day for folder in self.folders()[-1:] for day in self._days_in(folder)}

    def read_days(
        self, days: Collection[int], with_last_write: bool = True
    ) -> DataFrame:
        """Read the given day partitions without listing the files in any others."""
        version = self.current()
        return self._read_days(
            version, version.folders[: None if with_last_write else -1], days
        )

    def _day(self) -> Column:
        return F.coalesce(F.unix_date(F.to_date(self._time)), F.lit(0))

    def _days_in(self, folder: str) -> list[int]:
        return [
            int(name.partition("=")[2])
            for name in SharedPath(self.spark, folder).names()
        ]

    def _read_days(
        self, version: Version, folders: list[str], days: Collection[int]
    ) -> DataFrame:
        partitions = (
            (folder, day) for folder in folders for day in self._days_in(folder)
        )
        return self._read(
            version,
            [f"{root}/{_DAY_COLUMN}={day}" for root, day in partitions if day in days],
        )

    def _store(self, version: Version, df: DataFrame) -> str:
        folder = self.new_folder(version)
        rebalanced_df = df.withColumn(_DAY_COLUMN, self._day()).hint(
            "rebalance", _DAY_COLUMN
        )
        rebalanced_df.write.partitionBy(_DAY_COLUMN).parquet(folder)
        return folder
