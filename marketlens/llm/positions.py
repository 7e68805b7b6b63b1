"""Look up values by file position to avoid shuffling wide rows in a join."""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.workers import prepare_workers
from marketlens.sources.executors import resolve_filesystem
from marketlens.sources.files import PARQUET_CODEC, HadoopFileSystem, join_path
from marketlens.sources.scratch import scratch_path

# Chunk size: a task keeps the values for this many consecutive rows of a file in memory at a time.
STRETCH_ROWS = 250_000


def file_position(df: DataFrame) -> Column:
    """Return the chunk id (``stretch``) and row ``index`` of each row in a Parquet scan, independent of file splits."""
    metadata = df.metadataColumn("_metadata")
    chunk_id = F.concat_ws(
        "-",
        F.sha2(metadata["file_path"], 256),
        F.floor(metadata["row_index"] / STRETCH_ROWS),
    )
    return F.struct(chunk_id.alias("stretch"), metadata["row_index"].alias("index"))


@lru_cache(maxsize=1)
def _read_chunk(folder: str, name: str) -> pa.Table:
    filesystem, path = resolve_filesystem(join_path(folder, f"stretch={name}"))
    return pq.read_table(
        path, filesystem=filesystem, partitioning=None, use_threads=False
    ).combine_chunks()


def lookup_by_position(lookup_df: DataFrame, position: Column) -> Column:
    """Look up the ``value`` for each position. The lookup table must have exactly one row per ``position``.

    The table is written partitioned by chunk (``stretch``), so each task reads only the chunks for its own rows.
    """
    spark = lookup_df.sparkSession
    prepare_workers(spark)
    folder = HadoopFileSystem(spark).qualified(scratch_path(spark, "positions"))
    partitioned = (
        lookup_df.select("position.*", "value")
        .repartition("stretch")
        .sortWithinPartitions("stretch", "index")
    )
    partitioned.write.partitionBy("stretch").parquet(folder, compression=PARQUET_CODEC)

    @F.arrow_udf(lookup_df.schema["value"].dataType)
    def lookup_values(chunk_ids: pa.Array, row_indices: pa.Array) -> pa.Array:
        runs = pc.run_end_encode(chunk_ids)
        results = []
        start = 0
        for chunk_id, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            chunk = _read_chunk(folder, chunk_id)
            matches = pc.index_in(row_indices[start:end], chunk["index"])
            if matches.null_count:
                raise ValueError("the input changed between two reads")
            results += chunk["value"].take(matches).chunks
            start = end
        return pa.concat_arrays(results)

    return lookup_values(position["stretch"], position["index"])
