"""List folders and read and write small control files on any file system that Spark supports."""

from __future__ import annotations

import json
import re
from typing import Any, NamedTuple

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or folder in a directory listing."""

    name: str
    path: str
    is_folder: bool
    size: int


def join_path(folder: object, *segments: str) -> str:
    """Append path segments to a local path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def literal_path(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem API that uses the Spark session's configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def locate(self, path: str) -> tuple[Any, Any]:
        """Return the Hadoop `FileSystem` and `Path` objects for a path."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, so that it resolves the same way on every node."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def entry(self, path: str) -> FileEntry:
        """Return the `FileEntry` for a file or folder."""
        fs, hadoop_path = self.locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(path)
        status = fs.getFileStatus(hadoop_path)
        return FileEntry(
            hadoop_path.getName(), path, status.isDirectory(), status.getLen()
        )

    def entries(self, folder: str) -> list[FileEntry]:
        """List a folder's entries sorted by name, or return an empty list if it does not exist."""
        fs, hadoop_path = self.locate(folder)
        if not fs.exists(hadoop_path):
            return []
        statuses = {
            status.getPath().getName(): status for status in fs.listStatus(hadoop_path)
        }
        return [
            FileEntry(
                name,
                join_path(folder, name),
                statuses[name].isDirectory(),
                statuses[name].getLen(),
            )
            for name in sorted(statuses)
        ]

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self.locate(folder)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target path must not already exist."""
        fs, hadoop_path = self.locate(source)
        if self.exists(target) or not fs.rename(hadoop_path, self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def first_line(self, path: str) -> bytes:
        """Read the first line of a file as bytes, without the line terminator."""
        fs, hadoop_path = self.locate(path)
        # Bypass checksums: the local file system cannot build a checksum path for a name containing a colon.
        if is_instance_of(self._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
            fs = fs.getRawFileSystem()
        line = getattr(self._jvm, "org.apache.hadoop.io.Text")()
        reader = getattr(self._jvm, "org.apache.hadoop.util.LineReader")(
            fs.open(hadoop_path)
        )
        try:
            reader.readLine(line)
        finally:
            reader.close()
        return bytes(line.copyBytes())

    def read_json(self, path: str) -> Any:
        """Read a JSON control file, returning None if it is missing or only partially written."""
        fs, hadoop_path = self.locate(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        self.write_bytes(path, json.dumps(content).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self.locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
