"""Python worker setup (package distribution and batch size limits) and Arrow helpers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from marketlens.sources.executors import distribute_package

BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to the executors and set a byte limit on Arrow batches if none is configured.

    Spark's default limit of 10,000 rows suits numeric data but not documents, as a task holds several copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    distribute_package(spark)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def to_utf8_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """Convert strings to UTF-8 bytes, replacing nulls with empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def slice_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return zero-copy slices of a buffer between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
