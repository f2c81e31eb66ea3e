"""Paths on any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta
from functools import cached_property
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# The marker file that Spark creates once a folder is fully written.
SUCCESS_MARKER = "_SUCCESS"

_EPOCH = datetime(1970, 1, 1)
_FIRST_READ_BYTES = 4096


class Location:
    """A file or folder, with the file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str | JavaObject):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = path if isinstance(path, JavaObject) else hadoop_path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._qualified

    @cached_property
    def _qualified(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def parent(self) -> Location:
        """The parent folder."""
        return Location(self.spark, self._files.makeQualified(self._path).getParent())

    @property
    def literal(self) -> str:
        """The path with glob characters escaped, so that Spark readers do not expand them."""
        return literal_path(str(self))

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        return self._files.isDirectory(self._path)

    def modified_at(self) -> datetime:
        """Return the modification time in UTC."""
        status = self._files.getFileStatus(self._path)
        return _EPOCH + timedelta(milliseconds=status.getModificationTime())

    def names(self) -> list[str]:
        """Return the sorted names in this folder, excluding those that Spark treats as hidden."""
        if not self.is_folder():
            return []
        # Join the paths in the JVM so that a listing of any size is fetched in one Py4J call.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        path_strings = (
            jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
        )
        names = (path.rpartition("/")[2] for path in path_strings if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_start(self, size: int) -> bytes:
        """Read the first ``size`` bytes of this file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def first_line(self) -> bytes | None:
        """Return the first line without its line feed, or ``None`` if the file is empty."""
        size = _FIRST_READ_BYTES
        while b"\n" not in (prefix := self.read_start(size)) and len(prefix) == size:
            size *= 4
        return prefix.partition(b"\n")[0] if prefix else None

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not exist yet."""
        self._files.mkdirs(target.parent._path)
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths created by the current run."""
        self._files.delete(self._path, True)

    def is_finished(self) -> bool:
        """Return whether this folder has a success marker, meaning it is fully written."""
        return (self / SUCCESS_MARKER).exists()

    def mark_finished(self, metadata: dict[str, Any] | None = None) -> None:
        """Write a success marker containing ``metadata``, creating this folder if needed."""
        (self / SUCCESS_MARKER).write_json(metadata)

    def notes(self) -> dict[str, Any]:
        """Return the metadata that :meth:`mark_finished` stored for this folder."""
        return (self / SUCCESS_MARKER).read_json()

    def write_json(self, content: dict[str, Any] | None) -> None:
        """Write ``content`` to this path as JSON, or an empty file if there is no content."""
        stream = self._files.create(self._path)
        try:
            stream.write(json.dumps(content).encode() if content else b"")
        finally:
            stream.close()

    def read_json(self) -> dict[str, Any]:
        """Read a file written by :meth:`write_json`, returning ``{}`` if missing or truncated."""
        try:
            return json.loads(self.read_start(2**31 - 1)) if self.exists() else {}
        except json.JSONDecodeError:
            return {}


class TemporaryFolder(Location):
    """A new folder that is deleted by :meth:`remove` or on application exit."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, f"{parent}/{label}-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._files.cancelDeleteOnExit(self._path)


def literal_path(path: str) -> str:
    """Escape the glob characters in ``path``."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
