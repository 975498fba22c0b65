"""Basic file operations on any file system accessible to Spark."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


class MissingInputError(LookupError):
    """Raised when a required table, column or model does not exist."""


class SharedPath:
    """A path on a Hadoop-compatible file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def child_names(self) -> Iterator[str]:
        """Iterate over the names of this directory's direct children; empty if it doesn't exist."""
        children = self._system.listStatus(self._path) if self.exists() else []
        return (status.getPath().getName() for status in children)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, so readers never see a partial write."""
        temp_path = self._path.suffix(".draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"{self} was created by another job")

    def remove(self) -> None:
        """Recursively delete this file or directory. Use only on paths created by the current job."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def create_temporary_folder(self) -> None:
        """Create this directory, which must not already exist, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(f"{self} exists already")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
