"""Monthly sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import (
    MONEY,
    money_sum,
    money_sum_or_zero,
    divide_half_up,
)
from marketlens.plans.facts import delivered_orders, item_totals, purchase_month
from marketlens.sources.tables import Source, Tables


def monthly_gmv(spark: SparkSession, source: Source) -> DataFrame:
    """Orders and merchandise value per purchase month, split into product revenue and freight.

    Every status counts, and so do orders without items.
    """
    tables = Tables(spark, source)
    return (
        tables.orders.join(item_totals(tables.items, "order_id"), "order_id", "left")
        .groupBy(purchase_month())
        .agg(
            F.count("*").alias("order_count"),
            money_sum_or_zero("revenue").alias("total_sales"),
            money_sum_or_zero("freight").alias("total_freight_value"),
            (money_sum_or_zero("revenue") + money_sum_or_zero("freight"))
            .cast(MONEY)
            .alias("total_gmv"),
        )
    )


def gmv_running_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly GMV for delivered orders, with a running total and month-over-month growth.

    Growth is relative to the most recent prior month with a delivered order, regardless of any gap.
    """
    tables = Tables(spark, source)
    monthly_totals = (
        delivered_orders(tables)
        .join(item_totals(tables.items, "order_id"), "order_id", "left")
        .groupBy(purchase_month())
        .agg(money_sum("gmv").alias("gmv"))
    )
    month_window = Window.orderBy("month")
    previous_gmv = F.lag("gmv", 1, 0).over(month_window)
    return monthly_totals.select(
        "month",
        "gmv",
        F.sum("gmv").over(month_window).cast(MONEY).alias("running_total"),
        previous_gmv.alias("previous_month_gmv"),
        divide_half_up((F.col("gmv") - previous_gmv) * 100, previous_gmv).alias(
            "month_over_month_growth_percentage"
        ),
    )
