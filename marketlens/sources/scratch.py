"""Intermediate results persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.files import (
    PARQUET_CODEC,
    HadoopFileSystem,
    escape_glob,
    join_path,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _shared_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-"))
    return sc.getCheckpointDir()


def application_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``. It lasts until the application ends."""
    with _lock:
        checkpoint_dir = _shared_checkpoint_dir(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = HadoopFileSystem(spark).folder_until_exit(
                checkpoint_dir
            )
        return _application_folders[cache_key]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. DataFrames that read them must not be used afterwards."""
    with HadoopFileSystem(spark).temporary_folder(application_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the application's folder."""
    return join_path(
        _scope.get() or application_folder(spark), f"{prefix}-{uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to a scratch Parquet table and return a scan of that table.

    Downstream queries all see the same rows, read only the columns they need, and are planned with the
    table's actual size, so Spark broadcasts it only if it is small.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))
