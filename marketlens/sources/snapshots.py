"""Versioned snapshot tables that are fully replaced without affecting concurrent readers."""

from __future__ import annotations

import posixpath
from collections import deque
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.keys import upsert_by_key, require_unique
from marketlens.sources.files import (
    PARQUET_CODEC,
    HadoopFileSystem,
    escape_glob,
    join_path,
)

PUBLISHED_MARKER = "_PUBLISHED"


class SnapshotTable:
    """A table stored as numbered Parquet versions under ``<folder>/<name>``. Reads use the latest version.

    A version becomes visible only once it has a marker file, which is created after the data is written and
    validated. Readers therefore never see partial results, a failed write leaves the table unchanged, and
    running queries keep their files. Concurrent writers are not supported.

    A writer that publishes repeatedly can limit how many of its own versions are retained. It never deletes
    versions from other writers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        key: Sequence[str] = (),
        own_versions_kept: int | None = None,
    ):
        self.spark = spark
        self.name = name
        self.key = list(key)
        self.path = join_path(folder, name)
        self._files = HadoopFileSystem(spark)
        self._own_versions_kept = own_versions_kept
        self._discards: deque[Callable[[], None]] = deque()

    def versions(self) -> list[str]:
        """List published version paths, oldest first. All but the latest may be expired once they have no readers."""
        return [
            marker.folder
            for marker in self._files.find(self.path, f"*/{PUBLISHED_MARKER}")
        ]

    def exists(self) -> bool:
        return bool(self.versions())

    def read(self, ddl: str | None = None) -> DataFrame:
        """Read the latest published version. A partitioned table needs an explicit schema in case it is empty."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(
                f"no table {self.name} in {posixpath.dirname(self.path)}"
            )
        return (self.spark.read.schema(ddl) if ddl else self.spark.read).parquet(
            escape_glob(versions[-1])
        )

    def publish(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Replace the table with a new version and return the stored rows. Fails on duplicate keys."""
        return self._publish(df, self.versions(), partition_by)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert rows by key and return the table. This rewrites the whole table, so it is best suited to summaries."""
        if versions := self.versions():
            df = upsert_by_key(
                self.spark.read.parquet(escape_glob(versions[-1])), df, self.key
            )
        return self._publish(df, versions)

    def _publish(
        self, df: DataFrame, versions: list[str], partition_by: Sequence[str] = ()
    ) -> DataFrame:
        if self._files.exists(f"{self.path}.parquet"):
            raise FileExistsError(
                f"{self.path}.parquet would hide the published table; choose another folder"
            )
        version_number = (
            int(posixpath.basename(versions[-1]).split("-")[0]) + 1 if versions else 1
        )
        version_path = join_path(self.path, f"{version_number:010d}-{uuid4().hex[:8]}")
        delete_version = self._files.disposable_folder(version_path)
        df.write.mode("append").partitionBy(*partition_by).parquet(
            version_path, compression=PARQUET_CODEC
        )
        stored_df = self.spark.read.schema(df.schema).parquet(escape_glob(version_path))
        if self.key:
            require_unique(stored_df, self.key, self.name)
        self._files.write_text(join_path(version_path, PUBLISHED_MARKER))
        if self._own_versions_kept:
            self._discards.append(delete_version)
            while len(self._discards) > self._own_versions_kept:
                self._discards.popleft()()
        return stored_df
