"""Early, on-time and late delivery rates over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import whole_days_between
from marketlens.functions.numbers import null_to_zero, percent, divide
from marketlens.operators.report_tables import grand_total
from marketlens.plans.facts import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_DATE,
    delivered_orders,
    purchase_month,
)
from marketlens.sources.tables import Source, Tables


def delivery_performance_study(
    spark: SparkSession, source: Source, drop_missing: bool = False
) -> DataFrame:
    """Compute the share of delivered orders that were early, on time or late, per purchase month and overall.

    An order is on time if it arrived in the 24 hours starting at its estimated delivery time, or if either
    timestamp is null.
    """
    delay_days = null_to_zero(whole_days_between(ESTIMATED_DELIVERY_DATE, DELIVERED_AT))
    buckets = {
        "Early": delay_days < 0,
        "On Time": delay_days == 0,
        "Late": delay_days > 0,
    }
    return (
        delivered_orders(Tables(spark, source), drop_missing)
        .groupBy(purchase_month())
        .agg(
            F.count("*").alias("in_month"),
            *[F.count_if(condition).alias(name) for name, condition in buckets.items()],
        )
        .withColumn("overall", grand_total("in_month"))
        .unpivot(
            ["month", "in_month", "overall"], list(buckets), "bucket", "order_count"
        )
        .select(
            "month",
            "bucket",
            "order_count",
            percent("order_count", "in_month").alias("pct_of_month"),
            divide(
                F.sum("order_count").over(Window.partitionBy("bucket")), "overall"
            ).alias("overall_share"),
        )
    )
