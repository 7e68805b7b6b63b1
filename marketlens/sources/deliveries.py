"""Discover incoming CSV files and archive them after loading.

An export directory contains ``<table>.csv`` and a drop directory contains ``<yyyy-MM-dd>/<table>.csv``. Each is
a single file, or a directory of part files with headers that are treated as one file in name order. Producers
should write to a staging location and then move the result into place, so that loads never read partial data.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import SparkSession

from marketlens.schema import Table
from marketlens.sources.files import FileEntry, HadoopFileSystem, join_path

DATE_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"


@dataclass(frozen=True)
class Delivery:
    """An input file for one table and drop date. ``drop_date`` is None for an export.

    ``delivery_id`` is a fingerprint of the file paths, sizes and modification times. It is stable across
    reruns and changes when a corrected file is delivered under the same name.
    """

    table: Table
    drop_date: date | None
    path: str
    delivery_id: str


def file_name(table: Table) -> str:
    """Return the expected CSV file name for a table."""
    return f"{table.name}.csv"


def _fingerprint(entries: Iterable[FileEntry]) -> str:
    listing = "\n".join(
        f"{entry.path} {entry.size} {entry.modified}" for entry in entries
    )
    return hashlib.sha256(listing.encode()).hexdigest()[:16]


def _find_deliveries(
    spark: SparkSession, base_dir: str, tables: Sequence[Table], dated: bool
) -> list[Delivery]:
    fs = HadoopFileSystem(spark)
    tables_by_file_name = {file_name(table): table for table in tables}
    pattern = join_path(
        DATE_FOLDER_GLOB if dated else "", "{" + ",".join(tables_by_file_name) + "}"
    )
    parts_by_dir = defaultdict(list)
    for part in fs.find(base_dir, f"{pattern}/[!_.]*"):
        parts_by_dir[part.folder].append(part)
    return [
        Delivery(
            tables_by_file_name[entry.name],
            date.fromisoformat(posixpath.basename(entry.folder)) if dated else None,
            entry.path,
            _fingerprint(parts_by_dir.get(entry.path, [entry])),
        )
        for entry in fs.find(base_dir, pattern)
    ]


def list_export_deliveries(
    spark: SparkSession, export_dir: str, tables: Sequence[Table]
) -> list[Delivery]:
    """List the deliveries for ``tables`` in an export directory."""
    return _find_deliveries(spark, export_dir, tables, dated=False)


def list_drop_deliveries(
    spark: SparkSession, drop_dir: str, tables: Sequence[Table]
) -> list[Delivery]:
    """List the deliveries for ``tables`` in a drop directory, earliest date first."""
    return _find_deliveries(spark, drop_dir, tables, dated=True)


def archive(
    spark: SparkSession,
    deliveries: Iterable[Delivery],
    archive_dir: str,
    archived_at: datetime,
) -> None:
    """Move loaded files to ``<archive_dir>/[<date>/]<table>_<time>.csv``, which must be on the same file system."""
    fs = HadoopFileSystem(spark)
    for delivery in deliveries:
        archive_name = f"{delivery.table.name}_{archived_at:%Y%m%dT%H%M%S%f}.csv"
        fs.move(
            delivery.path,
            join_path(archive_dir, str(delivery.drop_date or ""), archive_name),
        )
