"""Path utilities for any file system that Spark supports."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession

# Write options that skip the _SUCCESS marker, for output that is only read after the write returns.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# As in Spark, listings ignore names that start with a dot or an underscore.
_VISIBLE_FILES_GLOB = "[^._]*"


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, url: str):
        self.spark = spark
        self.url = str(url).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.url}/{name}")

    @cached_property
    def path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.url)

    @cached_property
    def file_system(self):
        return self.path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.path)

    def names(self, pattern: str = _VISIBLE_FILES_GLOB) -> list[str]:
        """Return the sorted names of the directory entries that match ``pattern``."""
        return [entry.getPath().getName() for entry in self._entries(pattern)]

    def last_name(self, pattern: str = _VISIBLE_FILES_GLOB) -> str | None:
        """Return the last of `names`, avoiding the cost of fetching every name from the JVM."""
        entries = self._entries(pattern)
        return entries[-1].getPath().getName() if len(entries) else None

    def count(self, pattern: str = _VISIBLE_FILES_GLOB) -> int:
        return len(self._entries(pattern))

    def read_text(self) -> str:
        stream = self.file_system.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Atomically create the file ``name`` in this directory, so readers never see a partial write."""
        temp_file = self / f".{uuid.uuid4().hex}"
        stream = self.file_system.create(temp_file.path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. An existing ``target`` is never overwritten."""
        if target.exists():
            raise FileExistsError(target.url)
        if not self.file_system.rename(self.path, target.path):
            raise OSError(f"Could not move {self.url} to {target.url}")

    def _entries(self, pattern: str):
        return self.file_system.globStatus((self / pattern).path) or []
