"""Apply removal requests while preserving referential integrity."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.frames import literal_table, union_all
from marketlens.operators.keys import find_new_rows
from marketlens.schema import (
    CUSTOMERS,
    ORDER_CHILD_TABLES,
    ORDERS,
    PRODUCTS,
    REMOVAL_REQUESTS,
    SELLERS,
    Table,
)
from marketlens.session import run_concurrently
from marketlens.sources.scratch import materialize, scratch_path, scratch_scope
from marketlens.sources.snapshots import SnapshotTable
from marketlens.sources.tables import Source, Tables
from marketlens.sources.warehouse import Warehouse

# Deletes from these tables cascade to child rows. Deleting a customer is instead blocked while they have orders.
CASCADE_ROOT_TABLES = (ORDERS, PRODUCTS, SELLERS)


def _requested_keys(requests_df: DataFrame, table: Table) -> DataFrame:
    return (
        requests_df.filter(F.col("table_name") == table.name)
        .select("row_key")
        .toDF(*table.key)
    )


def match_removal_requests(tables: Tables, requests_df: DataFrame) -> DataFrame:
    """Return the requests that match an existing row, deduplicated and materialized."""
    return materialize(
        union_all(
            tables.read(table)
            .join(
                _requested_keys(requests_df, table).distinct(),
                list(table.key),
                "left_semi",
            )
            .select(
                F.lit(table.name).alias("table_name"),
                F.col(*table.key).alias("row_key"),
            )
            for table in (*CASCADE_ROOT_TABLES, CUSTOMERS)
        )
    )


def get_remaining_rows(
    read_table: Callable[[Table], DataFrame], requests_df: DataFrame, table: Table
) -> DataFrame:
    """Return a table's remaining rows, with all columns, after applying the result of ``match_removal_requests``."""
    source_df = remaining_df = read_table(table)
    if table is CUSTOMERS:
        deletable_keys_df = find_new_rows(
            _requested_keys(requests_df, table),
            get_remaining_rows(read_table, requests_df, ORDERS),
            table.key,
        )
        return source_df.join(deletable_keys_df, "customer_id", "left_anti")
    for root_table in table.parents if table in ORDER_CHILD_TABLES else (table,):
        remaining_df = remaining_df.join(
            _requested_keys(requests_df, root_table), list(root_table.key), "left_anti"
        )
    return remaining_df.select(source_df.columns)


def _apply_removals(
    read_table: Callable[[Table], DataFrame],
    requests_df: DataFrame,
    write_table: Callable[[Table, DataFrame], DataFrame],
) -> DataFrame:
    """Write the remaining rows and return row counts. Child tables go first so readers never see new orphans."""

    def apply_to_table(table: Table) -> tuple:
        count_before = read_table(table).count()
        written_df = write_table(
            table, get_remaining_rows(read_table, requests_df, table)
        )
        count_after = written_df.count()
        blocked_count = (
            written_df.join(
                _requested_keys(requests_df, table), "customer_id", "semi"
            ).count()
            if table is CUSTOMERS
            else 0
        )
        return (
            table.name,
            count_before,
            count_before - count_after,
            count_after,
            blocked_count,
        )

    spark = requests_df.sparkSession
    table_groups = (ORDER_CHILD_TABLES, CASCADE_ROOT_TABLES, (CUSTOMERS,))
    summary_rows = [
        row
        for group in table_groups
        for row in run_concurrently(spark, apply_to_table, group)
    ]
    counts_ddl = ", ".join(
        f"rows_{name} bigint" for name in ("before", "removed", "after", "blocked")
    )
    return literal_table(spark, summary_rows, f"table_name string, {counts_ddl}")


def cascade_delete(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    requests_source: Source | None = None,
) -> DataFrame:
    """Apply all removal requests, publish the seven resulting tables and return deletion counts per table.

    Deletes cascade from an order to its items, payments and reviews, and from a product or seller to its items.
    A customer who still has an order is kept and counted as blocked. The source is not modified; use
    ``delete_from_warehouse`` to delete in place. Without ``output_dir`` the tables are temporary and last for the
    lifetime of the Spark application. ``removal_requests`` is read from ``requests_source``, which defaults to
    ``source``.
    """
    tables = Tables(spark, source)
    output_dir = output_dir or scratch_path(spark, "survivors")
    requests_df = match_removal_requests(
        tables, Tables(spark, requests_source or source).read(REMOVAL_REQUESTS)
    )
    return _apply_removals(
        tables.read,
        requests_df,
        lambda table, df: SnapshotTable(spark, output_dir, table.name).publish(df),
    )


def delete_from_warehouse(warehouse: Warehouse, requests_df: DataFrame) -> DataFrame:
    """Apply removal requests in place, following the rules of ``cascade_delete``, and return deletion counts per table.

    Only tables with deleted rows are rewritten, preserving their lineage and bucketing. Rerun an interrupted deletion
    to complete it. Summaries and KPIs are updated by the next nightly run.
    """

    def rewrite_if_changed(table: Table, remaining_df: DataFrame) -> DataFrame:
        if remaining_df.count() < warehouse.read(table).count():
            warehouse.rewrite(table, remaining_df)
        return warehouse.read(table)

    with scratch_scope(warehouse.spark):
        return _apply_removals(
            warehouse.read,
            match_removal_requests(Tables(warehouse.spark, warehouse), requests_df),
            rewrite_if_changed,
        )
