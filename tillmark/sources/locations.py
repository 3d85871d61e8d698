"""Paths on any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import SparkSession

from tillmark.errors import MissingInputError


class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str | os.PathLike):
        self.spark = spark
        self.uri = os.fspath(uri)

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{child}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def absolute(self) -> str:
        """Return the fully qualified URI, resolved against the working directory."""
        return self._file_system.makeQualified(self._path).toString()

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._path).getModificationTime()

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when any file here is added, removed or rewritten.

        Only file metadata is used; contents are not read.
        """
        files = self.spark.read.format("binaryFile").load(
            self.uri, recursiveFileLookup=True
        )
        stats = files.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        )
        return "{} files, checksum {}".format(*stats.first())

    def matching(self, pattern: str) -> list[Location]:
        """List the paths under this folder that match a glob pattern."""
        glob = Location(self.spark, f"{escape_glob(self.uri.rstrip('/'))}/{pattern}")
        statuses = self._file_system.globStatus(glob._path) or ()
        return [
            Location(self.spark, status.getPath().toString()) for status in statuses
        ]

    def copy_to(self, target: Location) -> None:
        copy = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        copy(
            self._file_system,
            self._path,
            target._file_system,
            target._path,
            False,
            hadoop_conf,
        )

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current run."""
        self._file_system.delete(self._path, True)

    def make_folder(self, *, remove_on_exit: bool = False) -> None:
        """Create the folder. `remove_on_exit` is ignored if it already exists."""
        is_new = not self.exists()
        self._file_system.mkdirs(self._path)
        if is_new and remove_on_exit:
            self._file_system.deleteOnExit(self._path)

    def read_text(self) -> str:
        """Read a small UTF-8 file, or return an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def find_first_existing(
    spark: SparkSession, uris: Iterable[str | os.PathLike]
) -> Location:
    """Return the first location in `uris` that exists, or raise MissingInputError."""
    candidates = [Location(spark, uri) for uri in uris]
    for location in candidates:
        if location.exists():
            return location
    paths = ", ".join(map(str, candidates))
    raise MissingInputError(
        f"no input found at {paths}" if paths else "no input was given"
    )
