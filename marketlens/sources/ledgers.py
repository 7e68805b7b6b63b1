"""Append-only tables partitioned by month, so a few days can be read without scanning the full history."""

from __future__ import annotations

import posixpath
from collections import Counter
from collections.abc import Collection
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.sql_text import literal, is_in
from marketlens.operators.ids import pack_ids, unpack_ids
from marketlens.operators.keys import bloom_filter_rows
from marketlens.schema import Table
from marketlens.sources.files import FileEntry, HadoopFileSystem, escape_glob, join_path
from marketlens.sources.folders import RETIRED, append_writer, empty_dataframe

MONTH = "month"

# Files below this size are compacted once a partition has this many of them. Larger files are never rewritten.
SMALL_FILE_BYTES = 16 << 20
SMALL_FILES = 32

# Prefix of the empty markers next to compacted files, one per replaced file. The suffix is that file's name.
_REPLACES_MARKER = "_REPLACES_"


def distinct_days(df: DataFrame, day: str) -> set[date | None]:
    """Collect the distinct values of a date column. Dates have low cardinality, so the result stays small."""
    return {value for (value,) in df.select(day).distinct().collect()}


def _month_partition_path(folder: str, file: FileEntry, name: str) -> str:
    """Return the path for ``name`` under ``folder``, in the same month partition as ``file``."""
    return join_path(folder, posixpath.basename(file.folder), name)


class Ledger:
    """A table at ``<folder>/<table>``, partitioned by the month of its ``day`` column. A key's day never changes.

    Only one job may use it at a time, as both its writer and its only reader.
    """

    def __init__(self, spark: SparkSession, folder: str, table: Table, day: str):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._folder = folder
        self._path = join_path(folder, table.name)
        self._merged = join_path(folder, "_merged", table.name)
        self.table = table
        self.day = day

    def _write(self, df: DataFrame, path: str) -> None:
        with_month_df = df.select(
            *self.table.columns, F.trunc(self.day, "month").alias(MONTH)
        )
        # Rebalancing writes few files per month, and still splits a month that is too large for one task.
        rebalanced_df = (
            pack_ids(with_month_df)
            .hint("rebalance", MONTH)
            .sortWithinPartitions(MONTH, self.day)
        )
        append_writer(unpack_ids(rebalanced_df)).partitionBy(MONTH).parquet(path)

    def _where(self, condition: str) -> DataFrame:
        self._settle()
        if not self._files.exists(self._path):
            return empty_dataframe(self._spark, self.table)
        stored_df = self._spark.read.schema(f"{self.table.ddl}, {MONTH} date").parquet(
            escape_glob(self._path)
        )
        return stored_df.filter(condition).drop(MONTH)

    def on(self, days: Collection[date]) -> DataFrame:
        """Return the rows for the given days, scanning only their month partitions."""
        months = {day.replace(day=1) for day in days}
        return self._where(
            f"{is_in(MONTH, sorted(months))} AND {is_in(self.day, sorted(days))}"
        )

    def between(
        self, start_month: date = date.min, end_month: date = date.max
    ) -> DataFrame:
        """Return the rows in ``[start_month, end_month)``, where each month is given by its first day."""
        return self._where(
            f"{MONTH} >= {literal(start_month)} AND {MONTH} < {literal(end_month)}"
        )

    def record(self, df: DataFrame, days: Collection[date]) -> None:
        """Append the rows for the given days, skipping keys that already exist. Input keys must be unique."""
        if days:
            incoming_df = df.filter(is_in(self.day, sorted(days)))
            key_cols = list(self.table.key)
            existing_df = bloom_filter_rows(self.on(days), incoming_df, key_cols)
            self._write(
                pack_ids(incoming_df).join(
                    pack_ids(existing_df), key_cols, "left_anti"
                ),
                self._path,
            )

    def compact(self, days: Collection[date]) -> None:
        """Compact accumulated small files in the given days' partitions. DataFrames must be re-read afterwards.

        Compaction commits by renaming a fully written staging folder, so an interruption neither loses nor duplicates
        rows. Replaced files move to ``<folder>/retired`` for the owner to purge.
        """
        self._settle()
        months = {day.replace(day=1) for day in days}
        files = (
            file
            for month in months
            for file in self._files.find(self._path, f"{MONTH}={month}/part-*")
        )
        small_files = [file for file in files if file.size < SMALL_FILE_BYTES]
        counts_by_partition = Counter(file.folder for file in small_files)
        if to_compact := [
            file
            for file in small_files
            if counts_by_partition[file.folder] >= SMALL_FILES
        ]:
            staging_path = f"{self._merged}-draft-{uuid4().hex}"
            paths = [escape_glob(file.path) for file in to_compact]
            self._write(
                self._spark.read.schema(self.table.ddl).parquet(*paths), staging_path
            )
            for file in to_compact:
                self._files.write_text(
                    _month_partition_path(
                        staging_path, file, _REPLACES_MARKER + file.name
                    )
                )
            self._files.move(staging_path, self._merged)
            self._settle()

    def _settle(self) -> None:
        """Move the files of a committed compaction into place, resuming if it was interrupted."""
        if not self._files.exists(self._merged):
            return
        retired_path = join_path(
            self._folder, RETIRED, f"{self.table.name}-{uuid4().hex}"
        )
        for marker in self._files.find(self._merged, f"*/{_REPLACES_MARKER}*"):
            name = marker.name.removeprefix(_REPLACES_MARKER)
            if self._files.exists(
                replaced_path := _month_partition_path(self._path, marker, name)
            ):
                self._files.move(
                    replaced_path, _month_partition_path(retired_path, marker, name)
                )
        for file in self._files.find(self._merged, "*/part-*"):
            self._files.move(
                file.path, _month_partition_path(self._path, file, file.name)
            )
        self._files.move(self._merged, join_path(retired_path, "_markers"))
