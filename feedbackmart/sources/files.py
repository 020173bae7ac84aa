"""Small-file operations on any Hadoop-compatible file system (HDFS, object stores, local)."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def uri_to_path(uri: str) -> str:
    """Convert a URL-encoded ``_metadata.file_path`` to a glob-escaped path for Spark's readers."""
    return escape_glob(unquote(uri))


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        folder_path = self._hadoop_path(path)
        self._fs = folder_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(folder_path).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")

    def _matches(self, pattern: str):
        return (
            self._fs.globStatus(self._hadoop_path(f"{escape_glob(self.uri)}/{pattern}"))
            or []
        )

    def _relative(self, status) -> str:
        return status.getPath().toString()[len(self.uri) + 1 :]

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this folder and sorted by name."""
        return [self._relative(status) for status in self._matches(pattern)]

    def find_last(self, pattern: str) -> str | None:
        """Return the last result of :meth:`find` without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return self._relative(matches[len(matches) - 1]) if matches else None

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Fails if the target exists."""
        target_path = self._child(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(target_path.toString())


class TemporaryFolder(Folder):
    """A uniquely named folder that this object creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._hadoop_path(self.uri))

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path(self.uri), True)
