"""Concentration of gross merchandise value (GMV) in the highest-value orders, overall and by category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numbers import money_sum, money_sum_or_zero, percent, divide
from marketlens.functions.text import coalesce_unknown
from marketlens.operators.concentration import (
    inequality_metrics,
    lorenz_curve,
    top_fraction,
    top_shares,
)
from marketlens.operators.distribution import Distribution, quantile_bin
from marketlens.operators.report_tables import grand_total, top_n_with_other
from marketlens.plans.facts import (
    ENGLISH_CATEGORY,
    item_value,
    order_values,
    with_categories,
)
from marketlens.sources.tables import Source, Tables

TOP_PCTS = (1, 5, 10, 20, 30, 50)
PARETO_TARGET_PCT = 80
TOP_ORDERS_PCT = 10


def gmv_top_share(
    spark: SparkSession, source: Source, pcts: Sequence[int] = TOP_PCTS
) -> DataFrame:
    """Compute the GMV share of the top N percent of orders by value, for each N in ``pcts``."""
    shares = top_shares(order_values(Tables(spark, source)), "order_gmv", pcts)
    return shares.withColumnsRenamed({"row_count": "order_count", "amount": "gmv"})


def gmv_lorenz_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the full Lorenz curve: cumulative share of GMV against share of orders, highest value first."""
    curve = lorenz_curve(order_values(Tables(spark, source)), "order_gmv", "order_id")
    return curve.withColumnsRenamed(
        {"cumulative_amount": "cumulative_gmv", "row_pct": "order_pct"}
    )


def gmv_pareto_gini(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of orders making up 80% of GMV, and the Gini coefficient and shape of order values."""
    summary = inequality_metrics(
        order_values(Tables(spark, source)), "order_gmv", PARETO_TARGET_PCT
    )
    return summary.withColumnsRenamed(
        {
            "row_count": "order_count",
            "total": "total_gmv",
            "mean": "mean_gmv",
            "median": "median_gmv",
            "pareto_pct": f"pct_orders_for_{PARETO_TARGET_PCT}",
        }
    )


def gmv_by_decile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the GMV share per order value decile. Ties fall in the same decile, and decile 1 is the lowest."""
    return (
        Distribution.of(order_values(Tables(spark, source)), "order_gmv")
        .steps.groupBy(quantile_bin(10).alias("decile"))
        .agg(
            F.sum("weight").alias("order_count"),
            money_sum(F.col("value") * F.col("weight")).alias("gmv"),
        )
        .withColumn("share_pct", percent("gmv", grand_total("gmv")))
    )


def _top_order_categories(tables: Tables) -> DataFrame:
    """Return GMV in the top 10% of orders and in all orders, for each category present in the top 10%."""
    top_orders = top_fraction(
        order_values(tables), "order_gmv", "order_id", TOP_ORDERS_PCT
    )
    is_top_order = F.col("order_gmv").isNotNull()
    product_gmv = (
        tables.items.join(top_orders, "order_id", "left")
        .groupBy("product_id", is_top_order.alias("in_top"))
        .agg(money_sum_or_zero(item_value()).alias("gmv"))
    )
    return (
        with_categories(product_gmv, tables)
        .groupBy(coalesce_unknown(ENGLISH_CATEGORY).alias("category"))
        .agg(
            money_sum(F.when(F.col("in_top"), F.col("gmv"))).alias("gmv_top"),
            money_sum("gmv").alias("gmv_all"),
        )
        .dropna(subset="gmv_top")
    )


def category_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Compute category concentration metrics for the top 10% of orders by value.

    ``share_in_top_10`` is the share of a category's GMV that comes from those orders, ``concentration_index``
    is its share of those orders' GMV, and ``overall_share`` is its share of the listed categories' total GMV.
    A ``lift`` above 1 means the category is overrepresented in high-value orders.
    """
    return (
        _top_order_categories(Tables(spark, source))
        .withColumns(
            {
                "share_in_top_10": percent("gmv_top", "gmv_all"),
                "concentration_index": percent("gmv_top", grand_total("gmv_top")),
                "overall_share": percent("gmv_all", grand_total("gmv_all")),
            }
        )
        .withColumn("concentration_ratio", divide("share_in_top_10", "overall_share"))
        .withColumn("lift", divide("concentration_index", "overall_share"))
    )


def top_categories_with_other(
    spark: SparkSession, source: Source, size: int = 5
) -> DataFrame:
    """Break down the GMV of the top 10% of orders into the top categories and an "Other Categories" row."""
    categories = _top_order_categories(Tables(spark, source))
    breakdown = top_n_with_other(
        categories, "category", "gmv_top", size, "Other Categories"
    )
    return breakdown.withColumn("share_pct", percent("gmv_top", grand_total("gmv_top")))
