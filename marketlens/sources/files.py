"""File operations on any storage configured for Spark: local disk, HDFS or an object store."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

# IDs are random digits, which Snappy does not compress.
PARQUET_CODEC = "zstd"


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto a folder path or URI."""
    return posixpath.join(folder, *names)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@dataclass(frozen=True)
class FileEntry:
    """A file or folder in a listing."""

    path: str
    size: int
    modified: int

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    @property
    def folder(self) -> str:
        return posixpath.dirname(self.path)


class HadoopFileSystem:
    """A thin wrapper around the Hadoop FileSystem calls used by the jobs."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of a path, which resolves identically in every process."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def find(self, folder: str, pattern: str) -> list[FileEntry]:
        """List the entries under a folder that match a glob pattern, sorted by path."""
        fs, hadoop_path = self._locate(join_path(escape_glob(folder), pattern))
        statuses = fs.globStatus(hadoop_path) or []
        entries = [
            FileEntry(s.getPath().toString(), s.getLen(), s.getModificationTime())
            for s in statuses
        ]
        return sorted(entries, key=lambda entry: entry.path)

    def write_text(self, path: str, text: str = "") -> None:
        """Create a small text file. Fails if it exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file. Fails if it exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file or folder within one file system. Fails if the target exists."""
        fs, destination = self._locate(target)
        if fs.exists(destination):
            raise FileExistsError(target)
        fs.mkdirs(destination.getParent())
        if not fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def create_folder(self, path: str) -> None:
        """Create a folder. Fails if it exists."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)

    def disposable_folder(self, path: str) -> Callable[[], None]:
        """Create a new folder and return a cleanup callback that deletes it."""
        self.create_folder(path)
        fs, hadoop_path = self._locate(path)
        return lambda: fs.delete(hadoop_path, True)

    def _new_folder(self, parent: str) -> str:
        path = join_path(parent, f"marketlens-{uuid4().hex}")
        self.create_folder(path)
        return path

    def folder_until_exit(self, parent: str) -> str:
        """Create a new folder that is deleted when the Spark application exits."""
        path = self._new_folder(parent)
        fs, hadoop_path = self._locate(path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a new folder that is deleted when the context exits."""
        path = self._new_folder(parent)
        fs, hadoop_path = self._locate(path)
        try:
            yield path
        finally:
            fs.delete(hadoop_path, True)
