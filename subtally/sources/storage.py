"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

from subtally.session import resolve_hadoop_path


class Storage:
    """A root directory on shared storage. All paths are relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files, root_path = resolve_hadoop_path(spark, root)
        self.root = self._files.makeQualified(root_path).toString().rstrip("/")

    def url(self, path: str) -> str:
        """Return the fully qualified URL of ``path`` for Spark readers and writers."""
        return f"{self.root}/{path}"

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def folders(self, path: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories of ``path``."""
        entries = self._files.listStatus(self._path(path))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a text file atomically. Return False if the path already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists(path) and self._files.rename(temp_path, self._path(path)):
            return True
        self._files.delete(temp_path, False)
        if not self.exists(path):
            raise OSError(f"could not create {self.url(path)}")
        return False

    def _path(self, path: str):
        return self._hadoop_path(self.url(path))
