"""Customer reports on location, lifetime value and repeat purchases.

``customer_id`` identifies a single checkout; the customer's unique ID identifies them across orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import month_of, seconds_between, whole_days_between
from marketlens.functions.numbers import exact_mean, percent
from marketlens.operators.keys import first_per_key
from marketlens.plans.facts import CUSTOMER_UNIQUE_ID, PURCHASED_AT, item_totals
from marketlens.sources.tables import Source, Tables

FIRST_ORDER_DATE = "first_order_date"
SECOND_ORDER_DATE = "second_order_date"


def customers_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact distinct counts of customers and cities per customer state."""
    return (
        Tables(spark, source)
        .customers.groupBy("customer_state")
        .agg(
            F.count_distinct(CUSTOMER_UNIQUE_ID).alias("number_of_customers"),
            F.count_distinct("customer_city").alias("number_of_distinct_cities"),
        )
    )


def customer_lifetime_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean lifetime spend and order count for one-time and repeat customers.

    Orders with no matching customer are grouped together as a single customer.
    """
    tables = Tables(spark, source)
    customer_totals = (
        tables.orders.join(item_totals(tables.items, "order_id"), "order_id", "left")
        .join(tables.customers, "customer_id", "left")
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(F.count("*").alias("orders"), F.sum("gmv").alias("spend"))
    )
    customer_type = F.when(F.col("orders") > 1, "repeat").otherwise("one time")
    return customer_totals.groupBy(customer_type.alias("customer_type")).agg(
        exact_mean("spend").alias("average_total_value"),
        F.avg("orders").alias("average_total_orders_placed"),
    )


def _first_two_purchases(tables: Tables) -> DataFrame:
    """Return each customer's first two order timestamps; the second is null for one-time customers."""
    purchases = tables.orders.join(tables.customers, "customer_id").select(
        CUSTOMER_UNIQUE_ID, PURCHASED_AT
    )
    return (
        first_per_key(purchases, [CUSTOMER_UNIQUE_ID], [PURCHASED_AT], keep=2)
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.min(PURCHASED_AT).alias(FIRST_ORDER_DATE),
            F.when(F.count("*") > 1, F.max(PURCHASED_AT)).alias(SECOND_ORDER_DATE),
        )
    )


def second_order_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the time between each repeat customer's first two orders, in whole seconds and whole days."""
    return (
        _first_two_purchases(Tables(spark, source))
        .dropna(subset=SECOND_ORDER_DATE)
        .withColumn(
            "seconds_between_orders",
            F.floor(seconds_between(FIRST_ORDER_DATE, SECOND_ORDER_DATE)).cast("long"),
        )
        .withColumn(
            "days_between_orders",
            whole_days_between(FIRST_ORDER_DATE, SECOND_ORDER_DATE),
        )
    )


def cohort_repeat_rate(
    spark: SparkSession, source: Source, within_days: int = 90
) -> DataFrame:
    """Compute the percentage of customers who reorder within ``within_days`` days, by first purchase month."""
    return (
        _first_two_purchases(Tables(spark, source))
        .groupBy(month_of(FIRST_ORDER_DATE).alias("cohort_month"))
        .agg(
            F.count("*").alias("customers"),
            F.count_if(
                whole_days_between(FIRST_ORDER_DATE, SECOND_ORDER_DATE) <= within_days
            ).alias("repeaters"),
        )
        .withColumn("repeat_pct", percent("repeaters", "customers"))
    )
