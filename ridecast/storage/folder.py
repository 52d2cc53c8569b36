"""Hadoop FileSystem operations that Spark's readers and writers do not expose."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Marks a folder as fully written. Spark's readers skip names that start with an underscore.
COMPLETION_MARKER = "_complete"


class Folder:
    """A folder on any file system accessible to the session: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark.sparkContext._jvm
        self._root = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def write_text(self, name: str, text: str = "") -> None:
        stream = self._files.create(self._child(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class OwnedFolder(Folder):
    """A uniquely named folder created by this run. Only owned folders support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def remove_file(self, name: str) -> None:
        self._files.delete(self._child(name), False)

    def remove(self) -> None:
        self._files.delete(self._root, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._root)
