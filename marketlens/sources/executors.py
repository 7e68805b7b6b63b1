"""Package distribution and shared file system access for Python code running on executors."""

from __future__ import annotations

import io
import re
import threading
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyarrow import fs
from pyspark.sql import SparkSession

from marketlens.sources.files import HadoopFileSystem, join_path
from marketlens.sources.scratch import application_folder

_PACKAGE = "marketlens"

_applications_with_package: set[str] = set()
_lock = threading.Lock()


def _modules(directory: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def distribute_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _applications_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _modules(files(_PACKAGE), _PACKAGE):
                archive.writestr(name, source)
        path = join_path(application_folder(spark), f"{_PACKAGE}-modules.zip")
        HadoopFileSystem(spark).write_bytes(path, buffer.getvalue())
        sc.addPyFile(path)
        _applications_with_package.add(sc.applicationId)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path, since Python tasks cannot call the Hadoop FileSystem API."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", uri, re.DOTALL):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
