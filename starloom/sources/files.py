"""Directory listings and small JSON manifests on any file system Spark can access."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted file and subdirectory names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._location):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._location)
        )

    def has(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists."""
        return self._fs.exists(self._child(name))

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of the file or directory ``name``."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_manifest(self, name: str) -> Any:
        """Parse a small JSON file, or return None if it does not exist."""
        if not self.has(name):
            return None
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_manifest(self, name: str, content: Any) -> None:
        """Create a small JSON file atomically, so readers never see a partial write."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(content, indent=2).encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._child(name)):
            raise OSError(f"could not write {self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)


class ManagedFolder(Folder):
    """A uniquely named directory owned by this process. This is the only folder type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(
            spark, f"{str(parent).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        )

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)
