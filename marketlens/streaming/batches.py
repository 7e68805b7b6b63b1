"""Helpers for reading a folder as a stream and processing it in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from marketlens.schema import Table
from marketlens.sources.files import escape_glob
from marketlens.sources.scratch import scratch_scope


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that includes old files; by default Spark skips those a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder or its subfolders, oldest file first."""
    reader = (
        file_stream_reader(spark).schema(table.ddl).option("recursiveFileLookup", True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(escape_glob(input_dir))


def with_heartbeat(stream_df: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger without adding rows, for work that must run even with no new data."""
    ticks = (
        stream_df.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return stream_df.unionByName(
        ticks.filter("value < 0").select(), allowMissingColumns=True
    )


def start(
    stream_df: DataFrame,
    handler: Callable[[DataFrame], object],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch and checkpoints to ``checkpoint_dir``.

    With a trigger ``interval`` such as ``5 minutes`` the query keeps running. Without one it processes the available
    data and stops. Scratch tables are deleted after each batch, so the query can run indefinitely.
    """

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            handler(batch_df)

    writer = stream_df.writeStream.foreachBatch(handle_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()
