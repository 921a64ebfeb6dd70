"""Folder operations on any Hadoop-compatible file system. This module never deletes files."""

import uuid

from pyspark.sql import SparkSession

# Spark's readers ignore names that start with an underscore.
TEMP_PREFIX = "_draft-"


def new_temp_name() -> str:
    """Return a unique, hidden name for an in-progress write."""
    return TEMP_PREFIX + uuid.uuid4().hex


class Folder:
    """A folder on a local, HDFS or cloud file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._root)

    def qualified(self) -> str:
        """Return the fully qualified path. On a cluster, a path without a scheme is not necessarily local."""
        return self._files.makeQualified(self._root).toString()

    def depth(self) -> int:
        """Return the number of components in the folder's absolute path."""
        return self._files.makeQualified(self._root).depth()

    def has(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it does not exist."""
        if not self._files.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._root)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._files.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        return self.read_bytes(name).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        self.write_bytes(name, text.encode())

    def read_bytes(self, name: str) -> bytes:
        """Read a small file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, temp_name: str, name: str) -> None:
        """Commit a completed write with a single rename to its final name, which must not already exist."""
        if self.has(name) or not self._files.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(
                f"Could not publish {self.path}/{name}; is another job writing here?"
            )
