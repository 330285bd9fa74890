"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path wrapper exposing the Hadoop FileSystem operations needed for table storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def pattern(self) -> str:
        """Return the path with wildcard characters escaped, for use as a glob prefix."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def uri(self) -> str:
        """Return the fully qualified URI, for readers and writers that don't use Spark's default file system."""
        fs, path = self._locate()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def create(self) -> None:
        fs, path = self._locate()
        fs.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it doesn't exist."""
        fs, path = self._locate()
        return (
            sorted(status.getPath().getName() for status in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def rename(self, destination: Folder) -> None:
        """Move the folder with a single rename, which is how completed output is committed."""
        fs, path = self._locate()
        if destination.exists() or not fs.rename(path, destination._locate()[1]):
            raise OSError(f"cannot rename {self.path} to {destination.path}")

    def _locate(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class StagingFolder(Folder):
    """A uniquely named folder that readers ignore. Only staging folders created in this run can be deleted."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/_new-{uuid.uuid4().hex}")

    def publish(self, destination: Folder) -> None:
        """Rename the folder to its final destination, which must not exist yet."""
        self.rename(destination)
        self.path = destination.path

    def discard(self) -> None:
        fs, path = self._locate()
        fs.delete(path, True)
