"""Directory operations on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

import re
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through Spark's Hadoop FileSystem API. Child paths are relative."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        # Fully qualified URI, including the scheme, so it resolves the same way on every node.
        self.uri: str = self._path.toString()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def exists(self, child: str = ".") -> bool:
        return self._files.exists(self._child(child))

    def holds(self, uri: str) -> bool:
        """Return whether a location URI, as reported by the catalog, is under this directory."""
        return (
            self._new_path(unquote(uri)).toString().startswith(f"{unquote(self.uri)}/")
        )

    def holders_of(self, pattern: str) -> list[tuple[str, str]]:
        """Return the sorted (grandparent, parent) directory names of the files matching a glob."""
        escaped_uri = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)
        statuses = (
            self._files.globStatus(self._new_path(f"{escaped_uri}/{pattern}")) or []
        )
        return sorted(
            tuple(status.getPath().toString().split("/")[-3:-1]) for status in statuses
        )

    def write_note(self, child: str, text: str) -> None:
        """Write a short string via a temporary file, so readers never see a partial write."""
        with closing(self._files.create(self._child(f"{child}.partial"))) as stream:
            stream.writeUTF(text)
        self.move(f"{child}.partial", child)

    def read_note(self, child: str) -> str:
        with closing(self._files.open(self._child(child))) as stream:
            return stream.readUTF()

    def move(self, child: str, target: str) -> None:
        if not self._files.rename(self._child(child), self._child(target)):
            raise OSError(f"cannot move {child} to {target} in {self.uri}")

    def remove(self, child: str) -> None:
        self._files.delete(self._child(child), True)

    def _child(self, name: str):
        return self._new_path(self._path, name)
