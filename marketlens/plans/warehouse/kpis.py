"""The daily KPI table: paid orders, total payment value and new customers per purchase date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import date_of, timestamp
from marketlens.functions.numbers import MONEY, money_sum, null_to_zero
from marketlens.operators.ids import pack_ids
from marketlens.plans.facts import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from marketlens.schema import AMOUNT, INT, PAYMENTS, TIMESTAMP, Field, Table
from marketlens.sources.snapshots import SnapshotTable
from marketlens.sources.tables import Tables

KPI_DATE = "kpi_date"
KPI_METRICS = ("total_orders", "gmv", "new_customers")
KPI_DDL = f"{KPI_DATE} date, total_orders bigint, gmv {MONEY}, new_customers bigint, updated_at {TIMESTAMP}"

# Payments attributed to their order's purchase date.
PAYMENT_LEDGER = Table(
    "payment_ledger",
    (
        Field("order_id"),
        Field("payment_sequential", INT),
        Field(KPI_DATE, "date"),
        Field("payment_value", AMOUNT),
    ),
    key=PAYMENTS.key,
)


@dataclass(frozen=True)
class KpiRun:
    """A run's timestamp and inclusive date range. An omitted bound defaults to the earliest or latest purchase date."""

    run_time: datetime
    first: date | None = None
    last: date | None = None

    @classmethod
    def for_day(cls, run_time: datetime, day: date) -> KpiRun:
        return cls(run_time, day, day)


def kpi_table(
    spark: SparkSession, store_dir: str, own_versions_kept: int | None = None
) -> SnapshotTable:
    """Return the KPI snapshot table under ``store_dir``."""
    return SnapshotTable(spark, store_dir, "daily_kpis", [KPI_DATE], own_versions_kept)


def aggregate_paid_orders_by_day(paid_orders_df: DataFrame) -> DataFrame:
    """Aggregate order count and GMV by date. Expects one row per order, with ``kpi_date`` and ``paid`` columns."""
    return paid_orders_df.groupBy(KPI_DATE).agg(
        F.count("*").alias("total_orders"), money_sum("paid").alias("gmv")
    )


def aggregate_ledger_by_day(payments_df: DataFrame) -> DataFrame:
    """Aggregate payment ledger rows into order count and GMV by date."""
    return aggregate_paid_orders_by_day(
        pack_ids(payments_df)
        .groupBy(KPI_DATE, "order_id")
        .agg(F.sum("payment_value").alias("paid"))
    )


def new_customers_per_day(orders_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Count unique customers by the date of their first order, paid or not."""
    return (
        pack_ids(orders_df)
        .join(pack_ids(customers_df), "customer_id")
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(F.min(date_of(PURCHASED_AT)).alias(KPI_DATE))
        .groupBy(KPI_DATE)
        .agg(F.count("*").alias("new_customers"))
    )


def _build_date_spine(
    tables: Tables, start_date: date | None, end_date: date | None
) -> DataFrame:
    start_col = F.lit(start_date) if start_date else F.min(date_of(PURCHASED_AT))
    end_col = F.lit(end_date) if end_date else F.max(date_of(PURCHASED_AT))
    select_single_row = (
        tables.spark.range(1).select if start_date and end_date else tables.orders.agg
    )
    date_array_df = select_single_row(
        F.when(start_col <= end_col, F.sequence(start_col, end_col)).alias("days")
    )
    return date_array_df.select(F.explode("days").alias(KPI_DATE))


def daily_kpis(
    tables: Tables, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Compute KPIs for every date in a range, in one pass regardless of its length. Dates without orders get zeros.

    When both bounds are given, only payments for orders in the range and their buyers' order history are aggregated.
    """
    history_df = tables.orders
    if end_date:
        history_df = history_df.filter(
            F.col(PURCHASED_AT) < timestamp(end_date + timedelta(days=1))
        )
    orders_in_range_df = (
        history_df.filter(F.col(PURCHASED_AT) >= timestamp(start_date))
        if start_date
        else history_df
    )
    payments_df = tables.payments
    customers_df = tables.customers
    if start_date and end_date:
        payments_df = payments_df.join(orders_in_range_df, "order_id", "left_semi")
        buyers_df = (
            customers_df.join(orders_in_range_df, "customer_id", "left_semi")
            .select(CUSTOMER_UNIQUE_ID)
            .distinct()
        )
        customers_df = customers_df.join(buyers_df, CUSTOMER_UNIQUE_ID, "left_semi")
    payment_totals_df = payments_df.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid")
    )
    paid_orders_df = orders_in_range_df.join(payment_totals_df, "order_id").withColumn(
        KPI_DATE, date_of(PURCHASED_AT)
    )
    return (
        _build_date_spine(tables, start_date, end_date)
        .join(aggregate_paid_orders_by_day(paid_orders_df), KPI_DATE, "left")
        .join(new_customers_per_day(history_df, customers_df), KPI_DATE, "left")
        .withColumns({metric: null_to_zero(metric) for metric in KPI_METRICS})
    )


def upsert_daily_kpis(tables: Tables, store_dir: str, run: KpiRun) -> DataFrame:
    """Upsert the KPIs for a run's date range with ``updated_at`` set to its run time, and return the KPI table.

    Other dates are unchanged. If the run fails, the whole table is left unchanged.
    """
    kpis_df = daily_kpis(tables, run.first, run.last)
    return kpi_table(tables.spark, store_dir).upsert(
        kpis_df.withColumn("updated_at", timestamp(run.run_time))
    )
