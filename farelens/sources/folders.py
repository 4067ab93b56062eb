"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object-store directory, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob such as ``fleet=*/vintage=*``."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(m.getPath().toString().split("/")[-depth:]) for m in matches
        )

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists, without a directory listing."""
        return self._files.exists(self._child(name))

    def last(self, pattern: str) -> str | None:
        """Return the file name that sorts last among those that match a glob."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def create_folder(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file. The destination must not already exist."""
        if self.has(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current run."""
        self._files.delete(self._root, True)

    def _child(self, name: str):
        return self._path_class(self._root, name)
