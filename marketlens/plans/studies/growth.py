"""Month-over-month and year-over-year growth for orders that have items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import MONEY, percent_change, money_sum_or_zero
from marketlens.operators.frames import literal_table
from marketlens.operators.report_tables import row_number_by
from marketlens.plans.facts import item_totals, purchase_month
from marketlens.sources.tables import Source, Tables

# Months with fewer orders than this would make growth rates meaningless.
MIN_MONTHLY_ORDERS = 400

# The years and months that are compared by default.
COMPARED_YEARS = (2017, 2018)
COMPARED_MONTHS = range(1, 9)

GROWTH_MEASURES = {
    "orders_growth": "total_orders",
    "gmv_growth": "gmv",
    "price_growth": "total_price",
    "freight_growth": "total_freight_value",
}


def monthly_trend(tables: Tables) -> DataFrame:
    """Aggregate order count, product revenue, freight and GMV by purchase month, across all order statuses."""
    return (
        tables.orders.join(item_totals(tables.items, "order_id"), "order_id")
        .groupBy(purchase_month())
        .agg(
            F.count("*").alias("total_orders"),
            money_sum_or_zero("revenue").alias("total_price"),
            money_sum_or_zero("freight").alias("total_freight_value"),
            (money_sum_or_zero("revenue") + money_sum_or_zero("freight"))
            .cast(MONEY)
            .alias("gmv"),
        )
    )


def with_growth(trend_df: DataFrame, min_orders: int = MIN_MONTHLY_ORDERS) -> DataFrame:
    """Flag the peak GMV month and add growth rates between successive months with at least ``min_orders`` orders."""
    has_min_orders = F.col("total_orders") >= min_orders
    month_window = Window.partitionBy(has_min_orders).orderBy("month")
    growth_rates = {
        name: F.when(
            has_min_orders, percent_change(measure, F.lag(measure).over(month_window))
        )
        for name, measure in GROWTH_MEASURES.items()
    }
    return trend_df.withColumn(
        "is_peak", row_number_by(F.desc("gmv"), "month") == 1
    ).withColumns(growth_rates)


def compare_years(
    trend_df: DataFrame,
    years: tuple[int, int] = COMPARED_YEARS,
    months: Sequence[int] = COMPARED_MONTHS,
    min_orders: int = MIN_MONTHLY_ORDERS,
) -> DataFrame:
    """Pivot two years of a monthly trend into columns and add year-over-year growth rates."""
    measures = {"orders": "total_orders", "gmv": "gmv"}
    pivot_exprs = [
        F.max(F.when(F.year("month") == year, F.col(measure))).alias(f"{name}_{year}")
        for name, measure in measures.items()
        for year in years
    ]
    pivoted_df = (
        trend_df.filter(F.col("total_orders") >= min_orders)
        .groupBy(F.month("month").alias("month_number"))
        .agg(*pivot_exprs)
    )
    base_year, target_year = years
    growth_rates = {
        f"{name}_yoy_growth": percent_change(
            f"{name}_{target_year}", f"{name}_{base_year}"
        )
        for name in measures
    }
    months_df = literal_table(
        trend_df.sparkSession, [(month,) for month in months], "month_number int"
    )
    return months_df.join(pivoted_df, "month_number", "left").withColumns(growth_rates)


def monthly_trend_growth(
    spark: SparkSession, source: Source, min_orders: int = MIN_MONTHLY_ORDERS
) -> DataFrame:
    """Return the monthly order and revenue trend with a peak flag and growth rates that skip low-volume months."""
    return with_growth(monthly_trend(Tables(spark, source)), min_orders)


def year_over_year(
    spark: SparkSession,
    source: Source,
    years: tuple[int, int] = COMPARED_YEARS,
    months: Sequence[int] = COMPARED_MONTHS,
    min_orders: int = MIN_MONTHLY_ORDERS,
) -> DataFrame:
    """Orders and merchandise value against the same months of an earlier year; thin months stay empty."""
    return compare_years(
        monthly_trend(Tables(spark, source)), years, months, min_orders
    )
