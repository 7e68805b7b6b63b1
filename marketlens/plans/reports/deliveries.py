"""Delivery reports on punctuality and review scores by delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numbers import (
    bin_number,
    bin_label,
    null_to_zero,
    divide_half_up,
)
from marketlens.operators.report_tables import grand_total
from marketlens.plans.facts import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_DATE,
    days_early,
    delivered_orders,
    review_totals,
)
from marketlens.sources.tables import Source, Tables

# Buckets run from latest to earliest. Edges are inclusive upper bounds in days early; the last bucket has none.
DELAY_BUCKETS = (
    "very late",
    "moderately late",
    "slightly late",
    "on time",
    "early",
    "very early",
)
DELAY_BUCKET_EDGES = (-6, -3, -1, 0, 5)


def delivery_punctuality(
    spark: SparkSession, source: Source, drop_missing: bool = False
) -> DataFrame:
    """Return the count and share of delivered orders that are on time, late by any amount, or missing a timestamp."""
    category = (
        F.when(F.col(DELIVERED_AT).isNull(), "missing")
        .when(F.col(DELIVERED_AT) > F.col(ESTIMATED_DELIVERY_DATE), "Late")
        .otherwise("On Time")
    )
    count_col = "count_orders_category"
    return (
        delivered_orders(Tables(spark, source), drop_missing)
        .groupBy(category.alias("delivery_category"))
        .agg(F.count("*").alias(count_col))
        .withColumn(
            "proportion",
            divide_half_up(count_col, grand_total(count_col), digits=9, places=6),
        )
    )


def review_by_delay_bucket(
    spark: SparkSession, source: Source, drop_missing: bool = False
) -> DataFrame:
    """Compute the mean review score per delivery delay bucket, with delays measured in calendar days.

    Orders missing the actual or estimated delivery date count as very late.
    """
    tables = Tables(spark, source)
    bucket = bin_label(
        null_to_zero(bin_number(days_early(), DELAY_BUCKET_EDGES)) + 1, DELAY_BUCKETS
    )
    return (
        delivered_orders(tables, drop_missing)
        .join(review_totals(tables), "order_id", "left")
        .groupBy(bucket.alias("delay_bucket"))
        .agg(
            divide_half_up(F.sum("score_sum"), F.sum("reviews")).alias("average_review")
        )
    )
