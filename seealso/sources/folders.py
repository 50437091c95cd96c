"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class Folder:
    """A directory path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._handle = self._make_path(self.path)
        self._fs = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._fs.isDirectory(self._handle)

    def child(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def make(self) -> None:
        self._fs.mkdirs(self._handle)

    def qualify(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI on this folder's file system."""
        return self._fs.makeQualified(self._make_path(path)).toString()

    def holds(self, relative_path: str) -> bool:
        return self._fs.exists(self._make_path(f"{self.path}/{relative_path}"))

    def signature(self) -> tuple[int, int, int]:
        """Return the total size, file count and modification time, for change detection."""
        summary = self._fs.getContentSummary(self._handle)
        modified_at = self._fs.getFileStatus(self._handle).getModificationTime()
        return summary.getLength(), summary.getFileCount(), modified_at

    def names(self, holding: str | None = None) -> list[str]:
        """Return the sorted names of all entries, or of subfolders containing the file ``holding``."""
        pattern, name_index = (f"*/{holding}", -2) if holding else ("*", -1)
        statuses = self._fs.globStatus(self._make_path(f"{self.path}/{pattern}"))
        return sorted(
            status.getPath().toString().split("/")[name_index]
            for status in statuses or ()
        )

    def partitions(self, columns: Sequence[str]) -> list[str]:
        """Return the sorted relative paths of the Hive-style partition folders for ``columns``."""
        pattern = "/".join(f"{column}=*" for column in columns)
        statuses = self._fs.globStatus(self._make_path(f"{self.path}/{pattern}")) or ()
        paths = (status.getPath().toString().split("/") for status in statuses)
        return sorted("/".join(path[-len(columns) :]) for path in paths)


class TemporaryFolder(Folder):
    """A newly created folder with a random name. This library never deletes any other kind."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/seealso-{uuid.uuid4().hex}")
        self.make()

    def remove(self) -> None:
        self._fs.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._handle)
