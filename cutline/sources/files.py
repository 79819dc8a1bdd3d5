"""Small-file I/O on shared storage, using the Spark session's Hadoop configuration."""

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on any file system that Spark is configured for, such as HDFS or S3.

    Intended for weight files and commit records. Use Spark's readers and writers for datasets.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._path = self._new_path(str(path))
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Self:
        child = copy.copy(self)
        child._path = self._new_path(self._path, name)
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for use with other libraries."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Self]:
        """Create a temporary subfolder that is deleted when the context exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        try:
            yield folder
        finally:
            self._fs.delete(folder._path, True)

    def session_folder(self, prefix: str) -> Self:
        """Create a temporary subfolder that is deleted when the Spark application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        self._fs.deleteOnExit(folder._path)
        return folder

    def names(self) -> list[str]:
        """Return the sorted non-hidden names in this folder, or an empty list if it is missing."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
        paths = self._hadoop.FileUtil.stat2Paths(self._fs.listStatus(self._path))
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: Self) -> None:
        """Rename the file or folder to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot move {self} to {target}")

    def read_bytes(self) -> bytes:
        """Read the entire file as bytes."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write to a hidden temporary file and rename it, so readers never see a partial write."""
        temp_path = self._new_path(self._path.getParent(), f".draft-{uuid.uuid4().hex}")
        # Skip the local checksum file, which would make reads fail after a manual edit.
        is_local = self._fs.getUri().getScheme() == "file"
        file_system = self._fs.getRawFileSystem() if is_local else self._fs
        stream = file_system.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not file_system.rename(temp_path, self._path):
            self._rename_over(temp_path)

    def _rename_over(self, temp_path) -> None:
        """Rename over an existing file; HDFS and object stores need an explicit ``OVERWRITE``."""
        rename_enum = self._hadoop.Options.Rename
        options = rename_enum.values()
        for index in range(len(options)):
            options[index] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(temp_path, self._path, options)


class OwnedPath(SharedPath):
    """A path written and owned by the current run. It must not exist beforehand."""

    def __init__(self, parent: SharedPath, name: str):
        vars(self).update(vars(parent / name))
        if self.exists():
            raise FileExistsError(f"{self} is in use")

    def remove(self) -> None:
        """Delete the file or folder recursively."""
        self._fs.delete(self._path, True)
