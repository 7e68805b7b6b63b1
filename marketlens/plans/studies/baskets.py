"""Compare single-item and multi-item orders. Two units of the same product count as a multi-item order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numbers import null_to_zero, divide
from marketlens.operators.association import point_biserial
from marketlens.operators.report_tables import grand_total
from marketlens.plans.facts import item_totals
from marketlens.sources.tables import Source, Tables

SINGLE_ITEM = "Single Item"
MULTI_ITEM = "Multi Item"


def basket_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and share of single-item and multi-item orders."""
    basket_type = F.when(F.col("item_count") > 1, MULTI_ITEM).otherwise(SINGLE_ITEM)
    return (
        item_totals(Tables(spark, source).items, "order_id")
        .groupBy(basket_type.alias("basket_type"))
        .agg(F.count("*").alias("order_count"))
        .withColumn("proportion", divide("order_count", grand_total("order_count")))
    )


def basket_value_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the point-biserial correlation between a multi-item flag and order value, and its significance."""
    baskets = item_totals(Tables(spark, source).items, "order_id")
    correlation = point_biserial(
        baskets,
        F.col("item_count") > 1,
        null_to_zero("revenue") + null_to_zero("freight"),
    )
    return correlation.withColumnRenamed("row_count", "order_count")
