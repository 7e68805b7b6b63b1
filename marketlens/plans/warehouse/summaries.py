"""Refresh the materialized summary tables that dashboards query by name.

A refresh recomputes the summary and validates its key before switching readers to the new version. Summaries
are stored in ``store_dir``; if it is omitted, they last only for the lifetime of the Spark application.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import date_of
from marketlens.functions.numbers import (
    MONEY,
    money_sum,
    money_sum_or_zero,
    divide,
    divide_half_up,
)
from marketlens.operators.ids import pack_ids, unpack_ids
from marketlens.operators.keys import join_lookup, with_placeholders
from marketlens.operators.ranking import with_ntiles
from marketlens.operators.report_tables import grand_total
from marketlens.plans.facts import (
    CATEGORY,
    ENGLISH_CATEGORY,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    days_early,
    delivered_orders,
    item_totals,
    purchase_month,
    review_totals,
    with_categories,
)
from marketlens.sources.files import join_path
from marketlens.sources.scratch import application_folder, materialize
from marketlens.sources.snapshots import SnapshotTable
from marketlens.sources.tables import Source, Tables

DAILY_ORDER_SUMMARY = "daily_order_summary"
DAILY_ORDER_KEY = ("order_date", "order_status")
RFM_SCORES = 5


def refresh(
    df: DataFrame, name: str, key: Sequence[str], store_dir: str | None
) -> DataFrame:
    """Publish ``df`` as a new snapshot of the summary, register it as the temp view ``name``, and return it."""
    spark = df.sparkSession
    store_dir = store_dir or join_path(application_folder(spark), "summaries")
    snapshot = SnapshotTable(spark, store_dir, name, key).publish(df)
    snapshot.createOrReplaceTempView(name)
    return snapshot


def _order_review_score(mean_per_order: bool) -> Column:
    """Return the sum of an order's review scores, which can exceed 5, or their mean if ``mean_per_order`` is set."""
    return divide("score_sum", "reviews") if mean_per_order else F.col("score_sum")


def refresh_order_status_summary(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Refresh the count and percentage of orders per status."""
    summary = (
        Tables(spark, source)
        .orders.groupBy("order_status")
        .agg(F.count("*").alias("number_of_orders"))
        .withColumn("total_orders", grand_total("number_of_orders"))
        .withColumn(
            "percentage_of_total",
            divide_half_up(
                F.col("number_of_orders") * 100, "total_orders", digits=9, places=6
            ),
        )
    )
    return refresh(summary, "order_status_summary", ["order_status"], store_dir)


def orders_with_customers(tables: Tables) -> DataFrame:
    """Inner join orders to customers and return each order's id, date, status and unique customer id. Ids are packed."""
    joined = pack_ids(tables.orders).join(pack_ids(tables.customers), "customer_id")
    return joined.select(
        "order_id",
        date_of(PURCHASED_AT).alias("order_date"),
        "order_status",
        CUSTOMER_UNIQUE_ID,
    )


def summarize_daily_orders(orders: DataFrame) -> DataFrame:
    """Aggregate orders by date and status. Expects ``orders_with_customers`` joined to per-order ``item_totals``."""
    return orders.groupBy(*DAILY_ORDER_KEY).agg(
        F.count("*").alias("order_count"),
        F.count_distinct(CUSTOMER_UNIQUE_ID).alias("unique_customers"),
        money_sum("revenue").alias("product_revenue"),
        money_sum("freight").alias("freight_revenue"),
        money_sum("gmv").alias("gmv"),
    )


def refresh_daily_order_summary(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Refresh order, customer and revenue totals by purchase date and status, for orders with items and a known customer."""
    tables = Tables(spark, source)
    summary = summarize_daily_orders(
        orders_with_customers(tables).join(
            item_totals(pack_ids(tables.items), "order_id"), "order_id"
        )
    )
    return refresh(summary, DAILY_ORDER_SUMMARY, DAILY_ORDER_KEY, store_dir)


def refresh_seller_performance(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    mean_per_order: bool = False,
) -> DataFrame:
    """Refresh each seller's delivered order count, revenue, review and on-time delivery metrics.

    The delay is positive for early deliveries, and only deliveries on the estimated date count as on time.
    Orders without items are grouped under a null seller. Review scores are summed per order, or averaged
    if ``mean_per_order`` is set.
    """
    tables = Tables(spark, source)
    orders = pack_ids(delivered_orders(tables, drop_missing=True))
    seller_order_totals = with_placeholders(
        item_totals(pack_ids(tables.items), "order_id", "seller_id"),
        orders,
        ["order_id"],
    )
    summary = (
        join_lookup(
            seller_order_totals,
            orders.join(review_totals(tables, pack=True), "order_id", "left"),
            ["order_id"],
        )
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("total_orders_fulfilled"),
            money_sum("revenue").alias("total_revenue"),
            F.avg(_order_review_score(mean_per_order)).alias("average_review_score"),
            F.count("reviews").alias("review_volume"),
            F.avg(days_early()).alias("average_delivery_delay_in_days"),
            F.count_if(days_early() == 0).alias("count_of_on_time_deliveries"),
        )
    )
    return refresh(unpack_ids(summary), "seller_performance", ["seller_id"], store_dir)


def refresh_category_monthly_revenue(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    mean_per_order: bool = False,
) -> DataFrame:
    """Refresh the order count, revenue, mean price and mean review score per category and purchase month.

    Scores are weighted by item count. An order with no known products is excluded from the order count, but its
    score has a weight of 1 in the null category. Review scores are summed per order, or averaged if
    ``mean_per_order`` is set.
    """
    tables = Tables(spark, source)
    category = F.coalesce(F.nullif(F.col(ENGLISH_CATEGORY), F.lit("")), CATEGORY).alias(
        "category"
    )
    order_category_totals = item_totals(
        with_categories(tables.items, tables, known_only=True), "order_id", category
    )
    score = _order_review_score(mean_per_order)
    weight = F.when(score.isNotNull(), F.coalesce("item_count", F.lit(1)))
    summary = (
        tables.orders.join(order_category_totals, "order_id", "left")
        .join(review_totals(tables), "order_id", "left")
        .groupBy(purchase_month(), "category")
        .agg(
            F.count("item_count").alias("total_orders_fulfilled"),
            money_sum("revenue").alias("total_revenue"),
            divide(F.sum("revenue"), F.sum("priced_items")).alias("average_price"),
            divide(F.sum(score * weight), F.sum(weight)).alias("average_review_score"),
        )
    )
    return refresh(
        summary, "category_monthly_revenue", ["month", "category"], store_dir
    )


def refresh_customer_rfm(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Refresh each customer's recency, frequency and monetary (RFM) scores over delivered orders, from 1 to 5 (best).

    Recency is measured from the latest purchase across all orders. Scores are equal-sized quintiles with ties
    broken by unique customer id, so equal values can get different scores.
    """
    tables = Tables(spark, source)
    reference_date = tables.orders.agg(F.max(date_of(PURCHASED_AT))).scalar()
    rfm_metrics = materialize(
        delivered_orders(tables)
        .join(item_totals(tables.items, "order_id"), "order_id", "left")
        .join(tables.customers, "customer_id")
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.max(date_of(PURCHASED_AT)).alias("last_purchase"),
            F.count("*").alias("frequency"),
            (money_sum_or_zero("revenue") + money_sum_or_zero("freight"))
            .cast(MONEY)
            .alias("monetary"),
        )
        .select(
            CUSTOMER_UNIQUE_ID,
            F.datediff(reference_date, "last_purchase").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )
    sort_keys = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    return refresh(
        with_ntiles(rfm_metrics, CUSTOMER_UNIQUE_ID, sort_keys, RFM_SCORES),
        "customer_rfm",
        [CUSTOMER_UNIQUE_ID],
        store_dir,
    )
