"""Lightweight file and directory operations for any file system that Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed via the Hadoop FileSystem API with the session's credentials and configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self._path.getName()

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme that non-Hadoop tools require."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file. The path must exist."""
        return self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes, summed recursively for a directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def children(self) -> list[Location]:
        """Return the directory's immediate children, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return [self / entry.getPath().getName() for entry in entries]

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small file into memory as text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.uri}.draft")
        stream = self._fs.create(temp_file._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: Location) -> None:
        """Rename this file to ``target``, which must not already exist."""
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")


class WorkFolder(Location):
    """A uniquely named temporary directory owned by this run. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. It must already exist."""
        self._fs.deleteOnExit(self._path)
