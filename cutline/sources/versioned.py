"""Versioned Parquet tables with atomic commits and idempotent writes keyed by change ID.

Each write goes to a new folder and becomes visible only once a commit record references it.
Readers never see partial writes, a failed write loses no data, and a job can overwrite a table
that it is reading. Each path supports only one writer at a time.

Nothing is deleted unless the session sets :data:`KEEP_VERSIONS_KEY`.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple, Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cutline.sources.files import OwnedPath, SharedPath

# Session config key for how many of its own versions a writer retains (at least 2). The writer
# deletes its older commit records and folders, so their change IDs are no longer recognised.
KEEP_VERSIONS_KEY = "spark.cutline.keepVersions"

# Maximum number of data folders in a table version.
MAX_FOLDERS = 32


class Version(NamedTuple):
    """A committed version: its ``folders``, its ``details`` and the ``log`` of record names."""

    folders: list[str]
    details: dict
    log: list[str]

    @property
    def number(self) -> int:
        """The number of commits so far."""
        return int(self.log[-1].partition("-")[0]) if self.log else 0

    def has(self, change_id: str | None) -> bool:
        """Return whether the log contains a commit with this change ID."""
        committed_ids = (record.partition("-")[2] for record in self.log)
        return change_id is not None and quote(change_id, safe="") in committed_ids


class VersionLog:
    """The commit log of the writes under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._root = SharedPath(spark, path)
        self._records = self._root / "_versions"
        self._keep = int(spark.conf.get(KEEP_VERSIONS_KEY, "0"))
        self._own_folders: dict[str, OwnedPath] = {}
        self._own_records: deque[tuple[OwnedPath, Sequence[str]]] = deque()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._records.names())

    def has(self, change_id: str) -> bool:
        """Return whether this change ID has been committed."""
        return self.current().has(change_id)

    def folders(self) -> list[str]:
        """Return the current version's data folders. All others under the path may be expired."""
        return self.current().folders

    def current(self) -> Version:
        """Return the latest committed version, listing the commit records only once."""
        log = self._records.names()
        record = (
            json.loads((self._records / log[-1]).read_bytes())
            if log
            else {"folders": []}
        )
        return Version(
            [f"{self.path}/{name}" for name in record.pop("folders")], record, log
        )

    def new_folder(self, base_version: Version) -> str:
        """Return a unique staging folder path, invisible to readers until it is committed."""
        name = f"{base_version.number + 1:010d}-{uuid.uuid4().hex}"
        if self._keep:
            self._own_folders[f"{self.path}/{name}"] = OwnedPath(self._root, name)
        return f"{self.path}/{name}"

    def commit(
        self,
        base_version: Version,
        folders: Sequence[str],
        change_id: str | None = None,
        **details,
    ) -> None:
        """Commit ``folders`` as the next version, recording ``change_id`` if given."""
        name = f"{base_version.number + 1:010d}-{quote(change_id or uuid.uuid4().hex, safe='')}"
        content = {
            "folders": [folder.rpartition("/")[2] for folder in folders],
            **details,
        }
        record = OwnedPath(self._records, name)
        record.write_bytes(json.dumps(content).encode())
        if self._keep:
            self._own_records.append((record, folders))
            self._expire()

    def _expire(self) -> None:
        while len(self._own_records) > max(self._keep, 2):
            record, _ = self._own_records.popleft()
            record.remove()
        referenced_folders = {
            folder for _, folders in self._own_records for folder in folders
        }
        for folder in self._own_folders.keys() - referenced_folders:
            self._own_folders.pop(folder).remove()


class VersionedTable(VersionLog):
    """A versioned table that supports overwrites and appends.

    Writes with a ``change_id`` are idempotent: a second write with the same ID is a no-op, so it
    is safe to retry a job or replay a micro-batch.

    The newest folders are compacted into one before the table would exceed ``max_folders``. To
    limit write amplification, an older folder is included only once the newer ones together hold
    at least as many writes as it does.
    """

    def __init__(self, spark: SparkSession, path: str, max_folders: int = MAX_FOLDERS):
        super().__init__(spark, path)
        self._max_folders = max_folders

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        version = self.current()
        return self._read(version, version.folders)

    def read_last_write(self) -> DataFrame:
        """Read only the rows added by the latest commit."""
        version = self.current()
        return self._read(version, version.folders[-1:])

    def replace(self, df: DataFrame, change_id: str | None = None) -> Self:
        """Overwrite the table with ``df``."""
        return self._append(
            self.current()._replace(folders=[], details={}), df, change_id
        )

    def append(self, df: DataFrame, change_id: str | None = None) -> Self:
        """Append ``df`` to the table."""
        return self._append(self.current(), df, change_id)

    def _append(self, version: Version, df: DataFrame, change_id: str | None) -> Self:
        if version.has(change_id):
            return self
        folders = list(version.folders)
        write_counts = version.details.get("writes", [1] * len(folders))
        if len(folders) >= max(self._max_folders, 2):
            candidates = range(len(folders) - 1)
            start = next(
                (
                    i
                    for i in candidates
                    if write_counts[i] <= sum(write_counts[i + 1 :])
                ),
                candidates[-1],
            )
            folders[start:] = [
                self._store(version, self._read(version, folders[start:]))
            ]
            write_counts = [*write_counts[:start], sum(write_counts[start:])]
        folders.append(self._store(version, df))
        self.commit(
            version,
            folders,
            change_id,
            schema=df.schema.jsonValue(),
            writes=[*write_counts, 1],
        )
        return self

    def _store(self, version: Version, df: DataFrame) -> str:
        folder = self.new_folder(version)
        df.write.parquet(folder)
        return folder

    def _read(self, version: Version, folders: Sequence[str]) -> DataFrame:
        if "schema" not in version.details:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        reader = self.spark.read.schema(StructType.fromJson(version.details["schema"]))
        return reader.parquet(*folders, recursiveFileLookup=True)


class MergedTable(VersionedTable):
    """A merge-on-read table with one row per key.

    ``combine`` must reduce any mix of existing and new rows to one row per key, preserve the
    columns and be order-independent, such as a sum, a minimum or the latest row. Updates are
    appended as deltas and combined on read and during compaction. If ``max_folders`` is 1, every
    merge rewrites the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        max_folders: int = MAX_FOLDERS,
    ):
        super().__init__(spark, path, max_folders)
        self._combine = combine

    def merge(self, df: DataFrame, change_id: str | None = None) -> Self:
        """Merge ``df`` into the table by key, unless ``change_id`` is already committed."""
        version = self.current()
        updates_df = self._combine(df)
        if self._max_folders == 1 and version.folders:
            updates_df = self._combine(
                self._read(version, version.folders).unionByName(updates_df)
            )
            version = version._replace(folders=[], details={})
        return self._append(version, updates_df, change_id)

    def _read(self, version: Version, folders: Sequence[str]) -> DataFrame:
        df = super()._read(version, folders)
        return self._combine(df) if len(folders) > 1 else df
