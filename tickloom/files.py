"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _matches(self, pattern: str) -> JavaObject | list:
        return self._system.globStatus(self._path(pattern)) or []

    def absolute(self, path: str) -> str:
        """Return the fully qualified ``path``, which is independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob, sorted by name."""
        return [match.getPath().toString() for match in self._matches(pattern)]

    def find_last(self, pattern: str) -> str | None:
        """Return the last path by name that matches a glob, or None if there is no match."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a temporary file or directory created by this run."""
        self._system.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def concatenate(
        self, parts: Sequence[str], target: str, first_byte: bytes, suffix: bytes
    ) -> None:
        """Stream ``parts`` into a new file, replacing the first byte with ``first_byte`` and appending ``suffix``."""
        output = self._system.create(self._path(target), False)
        is_at_start = True
        try:
            output.write(first_byte)
            for part in parts:
                stream = self._system.open(self._path(part))
                try:
                    is_at_start = is_at_start and stream.read() < 0
                    stream.transferTo(output)
                finally:
                    stream.close()
            output.write(suffix)
        finally:
            output.close()
