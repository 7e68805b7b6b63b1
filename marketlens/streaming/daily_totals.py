"""Incrementally maintain daily aggregate tables from payment and item streams.

Distinct order and customer counts are not additive across batches. Each stream therefore keeps a narrow ledger of
the rows it has seen, partitioned by month, and uses it to recompute only the days affected by a batch.

Orders and customers are re-read for every batch. A row whose order is not loaded yet is kept as pending and retried
whenever those tables change, so it is counted exactly once regardless of arrival order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.dates import date_of, timestamp, utc_now
from marketlens.operators.frames import literal_table
from marketlens.operators.ids import pack_ids
from marketlens.operators.keys import first_per_key, left_join_by_id, prefilter_by_ids
from marketlens.plans.facts import CUSTOMER_UNIQUE_ID, PURCHASED_AT, item_totals
from marketlens.plans.warehouse.kpis import (
    KPI_DATE,
    PAYMENT_LEDGER,
    kpi_table,
    aggregate_ledger_by_day,
    new_customers_per_day,
)
from marketlens.plans.warehouse.summaries import (
    DAILY_ORDER_KEY,
    DAILY_ORDER_SUMMARY,
    orders_with_customers,
    summarize_daily_orders,
)
from marketlens.schema import AMOUNT, CUSTOMERS, INT, ITEMS, ORDERS, Field, Table
from marketlens.sources.folders import empty_dataframe
from marketlens.sources.ledgers import Ledger, distinct_days
from marketlens.sources.scratch import materialize
from marketlens.sources.snapshots import SnapshotTable
from marketlens.sources.tables import Tables
from marketlens.streaming.batches import start, with_heartbeat

# Number of published versions that each stream run retains for readers still using them.
RETAINED_VERSIONS = 100

ITEM_LEDGER = Table(
    "item_ledger",
    (
        Field("order_id"),
        Field("order_item_id", INT),
        Field("order_date", "date"),
        Field("order_status"),
        Field(CUSTOMER_UNIQUE_ID),
        Field("price", AMOUNT),
        Field("freight_value", AMOUNT),
    ),
    key=ITEMS.key,
)

# Order columns required by ``orders_with_customers``.
_ORDER_CUSTOMER_COLUMNS = ("order_id", "customer_id", "order_status", PURCHASED_AT)


def _lookup_purchase_dates(tables: Tables, rows: DataFrame) -> DataFrame:
    """Return the ``kpi_date`` of each order referenced by ``rows``. The result may include other orders."""
    return prefilter_by_ids(tables.orders, rows, "order_id").select(
        "order_id", date_of(PURCHASED_AT).alias(KPI_DATE)
    )


def _lookup_order_customers(tables: Tables, rows: DataFrame) -> DataFrame:
    """Return ``orders_with_customers`` for the orders referenced by ``rows``.

    Both tables are prefiltered before the join. The result may include other orders.
    """
    # Materialize so that filtering customers does not rescan all orders.
    filtered_orders = materialize(
        prefilter_by_ids(tables.orders, rows, "order_id").select(
            *_ORDER_CUSTOMER_COLUMNS
        )
    )
    customers = prefilter_by_ids(tables.customers, filtered_orders, "customer_id")
    orders = filtered_orders.unionByName(
        empty_dataframe(tables.spark, ORDERS), allowMissingColumns=True
    )
    return orders_with_customers(
        Tables(tables.spark, {ORDERS.name: orders, CUSTOMERS.name: customers})
    )


class _LedgerIngestor:
    """Joins streamed rows to their orders, appends them to a ledger, and stores unmatched rows for retry."""

    def __init__(self, tables: Tables, store_dir: str, table: Table, day: str):
        self._tables = tables
        self.ledger = Ledger(tables.spark, store_dir, table, day)
        self._waiting = SnapshotTable(
            tables.spark, store_dir, f"{table.name}_waiting", own_versions_kept=2
        )
        self._seen_files: set[str] = set()

    def open(self) -> tuple[Tables, bool]:
        """Return the current orders and customers, and whether they may have changed since the last batch."""
        current_dfs = {
            table.name: self._tables.read(table) for table in (ORDERS, CUSTOMERS)
        }
        input_files = [set(df.inputFiles()) for df in current_dfs.values()]
        has_changed = (
            not all(input_files) or set.union(*input_files) != self._seen_files
        )
        self._seen_files = set.union(*input_files)
        return Tables(self._tables.spark, current_dfs), has_changed

    @contextmanager
    def entering(
        self, batch_df: DataFrame, lookup_orders: Callable[[DataFrame], DataFrame]
    ) -> Iterator[set[date]]:
        """Append matched batch and pending rows to the ledger, and yield the affected days.

        Matched rows are removed from the pending table only if the context exits without an error.
        """
        table = self.ledger.table
        date_col = self.ledger.day
        df = batch_df.select(
            [name for name in table.columns if name in batch_df.columns]
        )
        df = df.union(self._waiting.read()) if self._waiting.exists() else df
        deduplicated_df = first_per_key(pack_ids(df), table.key, df.columns)
        joined_df = materialize(
            left_join_by_id(deduplicated_df, lookup_orders(df), "order_id")
        )
        days = distinct_days(joined_df, date_col) - {None}
        self.ledger.record(joined_df, days)
        yield days
        self._waiting.publish(joined_df.filter(F.isnull(date_col)).select(df.columns))
        self.ledger.compact(days)


def maintain_daily_kpis(
    payments: DataFrame,
    tables: Tables,
    store_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the KPI table from a stream of all payments. A late payment updates the KPIs for its order's date.

    New customer counts are recomputed only when orders or customers have been loaded.
    """
    ingestor = _LedgerIngestor(tables, store_dir, PAYMENT_LEDGER, KPI_DATE)
    kpis = kpi_table(tables.spark, store_dir, RETAINED_VERSIONS)
    new_customers: dict[date, int] = {}

    def refresh_new_customers(current_tables: Tables) -> set[date]:
        """Recompute new customer counts and return the dates whose stored count is stale. Collects one row per day."""
        new_customers.clear()
        new_customers.update(
            new_customers_per_day(
                current_tables.orders, current_tables.customers
            ).collect()
        )
        stored_counts = (
            kpis.read().select(KPI_DATE, "new_customers").collect()
            if kpis.exists()
            else []
        )
        return {
            day for day, count in stored_counts if count != new_customers.get(day, 0)
        }

    def process_batch(batch_df: DataFrame) -> None:
        current_tables, has_changed = ingestor.open()
        if not has_changed and batch_df.isEmpty():
            return
        stale_days = refresh_new_customers(current_tables) if has_changed else set()
        with ingestor.entering(
            batch_df, partial(_lookup_purchase_dates, current_tables)
        ) as days:
            counts_df = literal_table(
                tables.spark,
                new_customers.items(),
                f"{KPI_DATE} date, new_customers bigint",
            )
            kpi_df = aggregate_ledger_by_day(
                ingestor.ledger.on(days | stale_days)
            ).join(counts_df, KPI_DATE, "left")
            kpis.upsert(
                kpi_df.fillna(0, ["new_customers"]).withColumn(
                    "updated_at", timestamp(utc_now())
                )
            )

    return start(with_heartbeat(payments), process_batch, checkpoint_dir, interval)


def maintain_daily_order_summary(
    items: DataFrame,
    tables: Tables,
    store_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the daily order summary so that it matches a full refresh over all items streamed so far."""
    ingestor = _LedgerIngestor(tables, store_dir, ITEM_LEDGER, "order_date")
    summary = SnapshotTable(
        tables.spark, store_dir, DAILY_ORDER_SUMMARY, DAILY_ORDER_KEY, RETAINED_VERSIONS
    )

    def process_batch(batch_df: DataFrame) -> None:
        current_tables, has_changed = ingestor.open()
        if not has_changed and batch_df.isEmpty():
            return
        with ingestor.entering(
            batch_df, partial(_lookup_order_customers, current_tables)
        ) as days:
            ledger_df = pack_ids(ingestor.ledger.on(days))
            summary.upsert(
                summarize_daily_orders(
                    item_totals(
                        ledger_df, "order_id", *DAILY_ORDER_KEY, CUSTOMER_UNIQUE_ID
                    )
                )
            )

    return start(with_heartbeat(items), process_batch, checkpoint_dir, interval)
