"""Merge a backlog of landed files in a single batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.keys import first_per_key
from marketlens.operators.parsing import IS_VALID
from marketlens.plans.quality.dropped_files import LandedFiles
from marketlens.schema import ITEMS, Table
from marketlens.sources.scratch import scratch_path
from marketlens.sources.tables import Source, Tables
from marketlens.sources.warehouse import Warehouse


def merge_backlog(
    warehouse: Warehouse, landed_tables: Tables, table: Table
) -> DataFrame:
    """Insert the first valid record for each new key, without checking foreign keys.

    Returns the inserted rows with their source ``record_id``.
    """
    valid_df = LandedFiles(landed_tables).parsed(table).filter(IS_VALID)
    deduplicated_df = first_per_key(valid_df, table.key, ["drop_date", "record_id"])
    return warehouse.insert_absent(
        table, deduplicated_df.select(*table.columns, "record_id")
    )


def merge_dropped_items(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge all landed item files into the warehouse's items table and return the inserted rows.

    The merge is insert-only and idempotent, and keeps the first record for each key. Without
    ``warehouse_dir`` it is a dry run against a scratch copy of the source's items.
    """
    tables = Tables(spark, source)
    warehouse = Warehouse(spark, warehouse_dir or scratch_path(spark, "items"))
    if not warehouse_dir:
        warehouse.append(ITEMS, tables.items)
    return merge_backlog(warehouse, tables, ITEMS)
