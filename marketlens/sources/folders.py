"""Append-only Parquet table folders, optionally bucketed by key.

Bucketing plays the role of a primary-key index: orders, items and payments join without a shuffle, and a
load looks up its keys without shuffling the stored table. The trade-off is that each bucket is read by a
single task, so bucketing suits datasets that are not heavily skewed towards any one order.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from marketlens.functions.sql_text import literal
from marketlens.schema import Table
from marketlens.sources.files import (
    PARQUET_CODEC,
    HadoopFileSystem,
    escape_glob,
    join_path,
)

# Prefix of the empty marker file in a bucketed folder. The suffix is the number of buckets.
BUCKETS_MARKER = "_BUCKETS_"

# Prefix of the empty marker file in a rewritten folder. The suffix is a unique version ID.
VERSION_MARKER = "_EDITION_"

# Folders next to the tables for staged writes, committed changes not yet moved into place, and obsolete files.
_DRAFTS = "_drafts"
_COMMITTED = "_committed"
RETIRED = "retired"
_ADDITION = "addition"
_REPLACEMENT = "replacement"

# An append commits all completed task output in the work folder for this attempt ID. The ID defaults to 0,
# so files left by a killed append would be committed by the next one, duplicating their rows.
_WORK_FOLDER_OPTION = "mapreduce.job.application.attempt.id"


def empty_dataframe(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    columns = ", ".join(
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def _random_attempt_id() -> int:
    return secrets.randbits(31)


def append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer that does not commit files left behind by a killed append."""
    writer = df.write.mode("append").option("compression", PARQUET_CODEC)
    return writer.option(_WORK_FOLDER_OPTION, _random_attempt_id())


def _bloom_filter_options(column: str) -> dict[str, bool]:
    """Return Parquet Bloom filter options that let point lookups on a column skip row groups."""
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
    }


class TableFolder:
    """A table stored at ``<folder>/<name>.parquet``. Any Parquet reader can open its files, bucketed or not.

    ``append_at_once`` and ``rewrite`` commit by renaming a fully written staging folder. Moving its contents into
    place takes further steps; if these are interrupted, the next caller to open the table completes them first.
    """

    def __init__(self, spark: SparkSession, folder: str, table: Table):
        self._spark = spark
        self._folder = folder
        self._table = table
        self._path = join_path(folder, f"{table.name}.parquet")
        self._files = HadoopFileSystem(spark)

    def exists(self) -> bool:
        self._settle()
        return self._files.exists(self._path)

    def create_bucketed(self, num_buckets: int) -> None:
        """Create an empty table that is hash-bucketed by its first key column."""
        if num_buckets < 1:
            raise ValueError("there must be at least one bucket")
        if escape_glob(self._path) != self._path:
            raise ValueError(f"Spark's catalog would read {self._path} as a pattern")
        if self.exists():
            raise FileExistsError(self._path)
        self._files.write_text(join_path(self._path, f"{BUCKETS_MARKER}{num_buckets}"))

    def read(self) -> DataFrame:
        """Read a snapshot of the table's declared columns. Later appends are not visible."""
        if num_buckets := self._marked(BUCKETS_MARKER):
            with self._in_catalog(self._path, num_buckets) as table_name:
                return self._spark.table(table_name)
        return self._spark.read.schema(self._table.ddl).parquet(escape_glob(self._path))

    def edition(self) -> str | None:
        """Return the version ID, which changes on every ``rewrite``, or None if the table was never rewritten."""
        return self._marked(VERSION_MARKER)

    def append(self, df: DataFrame) -> None:
        """Append rows. Missing declared columns read as null. An interruption can leave a partial write."""
        self._settle()
        self._write(df, self._path)

    def append_at_once(self, df: DataFrame) -> None:
        """Append rows atomically: after an interruption, either all of them are stored or none."""
        self._commit(self._draft(df), _ADDITION)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table, keeping its bucketing. Old files move to ``<folder>/retired`` for the owner to purge."""
        staging_path = self._draft(df)
        num_buckets = self._marked(BUCKETS_MARKER)
        self._files.write_text(join_path(staging_path, VERSION_MARKER + uuid4().hex))
        if num_buckets:
            self._files.write_text(
                join_path(staging_path, BUCKETS_MARKER + num_buckets)
            )
        self._commit(staging_path, _REPLACEMENT)

    def _draft(self, df: DataFrame) -> str:
        self._settle()
        staging_path = join_path(self._folder, _DRAFTS, uuid4().hex)
        self._write(df, staging_path)
        return staging_path

    def _commit(self, staging_path: str, change_type: str) -> None:
        self._files.move(
            staging_path,
            join_path(self._folder, _COMMITTED, f"{self._table.name}.{change_type}"),
        )
        self._settle()

    def _settle(self) -> None:
        for committed in self._files.find(
            self._folder, f"{_COMMITTED}/{self._table.name}.*"
        ):
            retired_path = join_path(
                self._folder, RETIRED, f"{self._table.name}-{uuid4().hex}"
            )
            if committed.name.endswith(_ADDITION):
                for file in self._files.find(committed.path, "part-*"):
                    self._files.move(file.path, join_path(self._path, file.name))
                self._files.move(committed.path, retired_path)
            else:
                if self._files.exists(self._path):
                    self._files.move(self._path, retired_path)
                self._files.move(committed.path, self._path)

    def _write(self, df: DataFrame, path: str) -> None:
        if num_buckets := self._marked(BUCKETS_MARKER):
            aligned_df = empty_dataframe(self._spark, self._table).unionByName(
                df, allowMissingColumns=True
            )
            with self._in_catalog(path, num_buckets) as table_name:
                aligned_df.hint(
                    "rebalance", int(num_buckets), self._table.key[0]
                ).write.insertInto(table_name)
        else:
            append_writer(df).options(
                **_bloom_filter_options(self._table.key[0])
            ).parquet(path)

    def _marked(self, prefix: str) -> str | None:
        return next(
            (
                marker.name.removeprefix(prefix)
                for marker in self._files.find(self._path, f"{prefix}*")
            ),
            None,
        )

    @contextmanager
    def _in_catalog(self, path: str, num_buckets: str) -> Iterator[str]:
        """Temporarily register the path as a table, since Spark only reads bucketing metadata from its catalog.

        The table is external, so dropping it keeps the files.
        """
        table_name = f"{self._table.name}_{uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {table_name} ({self._table.ddl}) USING parquet "
            f"OPTIONS ('{_WORK_FOLDER_OPTION}' = '{_random_attempt_id()}') "
            f"CLUSTERED BY ({self._table.key[0]}) INTO {int(num_buckets)} BUCKETS "
            f"LOCATION {literal(self._files.qualified(path))}"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")
