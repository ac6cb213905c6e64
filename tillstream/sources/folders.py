"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class HadoopDirectory:
    """A path accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopDirectory:
        return HadoopDirectory(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._location)

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix``; empty if the directory is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._file_system.getContentSummary(self._location)
        return summary.getFileCount(), summary.getLength()

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._file_system.mkdirs(self._location)

    def touch(self) -> None:
        """Create an empty marker file at this path."""
        self._file_system.createNewFile(self._location)

    def rename_to(self, target: HadoopDirectory) -> None:
        """Publish a completed directory by renaming it to ``target``, which must not exist."""
        self._file_system.mkdirs(target._location.getParent())
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"could not publish {self.path} as {target.path}")


class StagingDirectory(HadoopDirectory):
    """A randomly named temporary directory, the only kind that this library deletes."""

    def __init__(self, parent: HadoopDirectory) -> None:
        super().__init__(parent.spark, (parent / uuid4().hex).path)

    def discard(self) -> None:
        """Recursively delete the staging directory."""
        self._file_system.delete(self._location, True)

    def discard_on_exit(self) -> None:
        """Delete the staging directory when the application exits."""
        self._file_system.deleteOnExit(self._location)
