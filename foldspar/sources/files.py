"""Path utilities for Hadoop-compatible file systems: local, HDFS and object stores."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder accessed through the Hadoop FileSystem API. Never deletes data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._parse = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._parse(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def qualified(self) -> str:
        """Return the absolute path with its scheme, as it appears in Spark's file listings."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the percent-encoded qualified path, as it appears in `_metadata.file_path`."""
        return self._parse(self.qualified()).toUri().toString()

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def empty_files(self) -> list[str]:
        """Return the names of the folder's zero-byte files, which Spark's readers skip."""
        empty = [
            status for status in self._fs.listStatus(self._path) if status.getLen() == 0
        ]
        return [status.getPath().getName() for status in empty if status.isFile()]

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def signature(self) -> tuple[str, int, int, int] | None:
        """Return (path, file count, size, mtime) for change detection, or None if missing."""
        if not self.exists():
            return None
        summary = self._fs.getContentSummary(self._path)
        mtime = self._fs.getFileStatus(self._path).getModificationTime()
        return self.qualified(), summary.getFileCount(), summary.getLength(), mtime

    def write_bytes(self, content: bytes) -> None:
        """Create a small file; fails if it exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ManagedFolders:
    """Track folders for cleanup. Only folders reserved through this instance can be deleted."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: dict[str, HadoopPath] = {}

    def reserve(self, path: str) -> str:
        """Register a path that the caller is about to create; fails if it exists."""
        folder = HadoopPath(self.spark, path)
        if folder.exists():
            raise FileExistsError(f"{path} is there already.")
        self._made[path] = folder
        return path

    def release(self, keep: Iterable[str] = ()) -> None:
        """Delete all reserved folders except those in `keep`."""
        for path in sorted(self._made.keys() - set(keep)):
            folder = self._made.pop(path)
            folder._fs.delete(folder._path, True)
