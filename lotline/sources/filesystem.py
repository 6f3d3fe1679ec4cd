"""Lightweight metadata operations on any file system that Spark can access (local, HDFS, object stores)."""

from __future__ import annotations

import copy
import re
import uuid

from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_uri(uri: str) -> str:
    scheme, colon, rest = uri.partition(":")
    return _ARROW_SCHEMES.get(scheme, scheme) + colon + rest


def open_in_task(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified URI to an Arrow file system and path, since Python workers cannot access Hadoop classes."""
    return FileSystem.from_uri(arrow_uri(uri))


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\\\]{}]", r"\\\g<0>", path)


def input_file_count(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


class Location:
    """A file or directory path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, uri: str):
        self._jvm = spark._jvm
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.uri, self._path = uri, self._new_path(uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, relative_path: str) -> Location:
        child_location = copy.copy(self)
        child_location.uri = f"{self.uri}/{relative_path}"
        child_location._path = self._new_path(child_location.uri)
        return child_location

    def qualified(self) -> str:
        """Return the fully qualified URI, using the session's default file system if none is specified."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def absolute(self) -> str:
        """Return the absolute path in the unescaped form that Spark's readers expect."""
        return self._fs.makeQualified(self._path).toString()

    def name(self) -> str:
        return self._fs.makeQualified(self._path).getName()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def takes_unicode_names(self) -> bool:
        """Return whether Unicode file names are supported. On a local file system, this depends on the JVM's locale."""
        encoding = getattr(self._jvm, "java.lang.System").getProperty(
            "sun.jnu.encoding"
        )
        return encoding == "UTF-8" or self._fs.getUri().getScheme() != "file"

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        pattern = self._new_path(f"{literal_path(self.uri)}/*")
        return [
            status.getPath().getName() for status in self._fs.globStatus(pattern) or []
        ]

    def matches(self) -> list[str]:
        """Expand this location as a glob pattern and return the matching paths, sorted by name."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or []
        ]

    def last_match(self) -> str | None:
        """Return the last path in :meth:`matches` without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._path)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def move_to(self, target: Location) -> None:
        """Rename within the file system. Idempotent: a missing source is treated as already moved."""
        try:
            if not self._fs.rename(self._path, target._path):
                raise OSError(f"Cannot move {self.uri} to {target.uri}")
        except (OSError, Py4JJavaError):
            if self.exists():
                raise

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_atomically(self, content: bytes) -> None:
        """Create the file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.absolute())


class NewFolder(Location):
    """A new, uniquely named directory. Only the instance that created it can remove it."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/lotline-{label}-{uuid.uuid4().hex}"
        )
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)


class TemporaryFolder(NewFolder):
    """A new directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent, label)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._fs.cancelDeleteOnExit(self._path)
