"""Orders and their child tables partitioned by purchase month, so one day can be read without a full scan."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import month_of, timestamp
from marketlens.operators.frames import aggregate_by, union_all
from marketlens.plans.facts import PURCHASED_AT
from marketlens.schema import ORDER_TABLES, ORDERS, TIMESTAMP, Table
from marketlens.session import run_concurrently
from marketlens.sources.scratch import scratch_path
from marketlens.sources.snapshots import SnapshotTable
from marketlens.sources.tables import Source, Tables

MONTH = "purchase_month"


class OrderHistory:
    """The four order tables stored under a folder. Each row includes its order's purchase time, or null if unknown."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _stored(self, table: Table) -> SnapshotTable:
        return SnapshotTable(self._spark, self._folder, f"{table.name}_by_month")

    def publish(self, tables: Tables) -> None:
        """Overwrite the history with the rows of ``tables``, without cleaning or filtering them."""
        purchase_times_df = tables.orders.select("order_id", PURCHASED_AT)

        def publish_table(table: Table) -> None:
            df = (
                tables.orders
                if table is ORDERS
                else tables.read(table).join(purchase_times_df, "order_id", "left")
            )
            # Rebalancing splits a large month across files. Sorting enables data skipping when filtering by day.
            rebalanced_df = df.withColumn(MONTH, month_of(PURCHASED_AT)).hint(
                "rebalance", MONTH
            )
            self._stored(table).publish(
                rebalanced_df.sortWithinPartitions(MONTH, PURCHASED_AT), MONTH
            )

        run_concurrently(self._spark, publish_table, ORDER_TABLES)

    def read(self, table: Table) -> DataFrame:
        """Read a table, including its purchase time and ``purchase_month`` columns."""
        data_schema = (
            table.ddl if table is ORDERS else f"{table.ddl}, {PURCHASED_AT} {TIMESTAMP}"
        )
        return self._stored(table).read(f"{data_schema}, {MONTH} date")

    def purchased(
        self, start_date: date, end_date: date | None = None
    ) -> dict[str, DataFrame]:
        """Filter the four tables to a purchase date or inclusive range, for use as the source of any order query."""
        end_date = end_date or start_date
        partition_filter = F.col(MONTH).between(
            start_date.replace(day=1), end_date.replace(day=1)
        )
        date_filter = (F.col(PURCHASED_AT) >= timestamp(start_date)) & (
            F.col(PURCHASED_AT) < timestamp(end_date + timedelta(days=1))
        )
        return {
            table.name: self.read(table)
            .filter(partition_filter & date_filter)
            .select(table.columns)
            for table in ORDER_TABLES
        }


def partition_order_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write orders, items, payments and reviews partitioned by purchase month, and return per-partition statistics.

    Rows with no matching order go to the null partition. A rerun overwrites the tables in ``output_dir``. If it is
    omitted, the tables are temporary and last for the lifetime of the Spark application.
    """
    history = OrderHistory(spark, output_dir or scratch_path(spark, "history"))
    history.publish(Tables(spark, source))
    combined_df = union_all(
        history.read(table).select(
            F.lit(table.name).alias("table_name"), MONTH, "order_id", PURCHASED_AT
        )
        for table in ORDER_TABLES
    )
    return aggregate_by(
        combined_df,
        ["table_name", MONTH],
        row_count="count(*)",
        order_count="count(DISTINCT order_id)",
        first_purchase=f"min({PURCHASED_AT})",
        last_purchase=f"max({PURCHASED_AT})",
    )
