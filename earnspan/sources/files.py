"""Hadoop FileSystem wrappers for the file operations that the DataFrame API lacks."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def stamp(self) -> str:
        """Return a fingerprint of the path, modification time, total size and file count."""
        modified_at = self._files.getFileStatus(self._path).getModificationTime()
        summary = self._files.getContentSummary(self._path)
        return f"{self}@{modified_at}:{summary.getLength()}:{summary.getFileCount()}"

    def child_names(self) -> list[str]:
        return sorted(
            child.getPath().getName() for child in self._files.listStatus(self._path)
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def move_to(self, target: Location) -> None:
        """Move a file or directory, failing if the target already exists."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"{self} cannot be moved to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically, failing if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(self._path) or not self._files.rename(
            temp_path, self._path
        ):
            raise FileExistsError(f"{self} was written by another job")


class TemporaryFolder(Location):
    """A new, uniquely named directory that is deleted on application exit if not removed sooner."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
