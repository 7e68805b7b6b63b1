"""Order approval time analysis. Negative durations (approval recorded before purchase) are preserved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import SECONDS_PER_HOUR, seconds_between
from marketlens.operators import distribution
from marketlens.operators.distribution import Distribution
from marketlens.plans.facts import APPROVED_AT, PURCHASED_AT, purchase_month
from marketlens.sources.tables import Source, Tables

WAIT_PERCENTILES = (5, 10, 25, 50, 75, 90, 95, 99)


def approval_wait_times(tables: Tables) -> DataFrame:
    """Return each approved order's purchase ``month`` and approval time in ``hours`` and whole ``wait_seconds``."""
    seconds = seconds_between(PURCHASED_AT, APPROVED_AT)
    return tables.orders.filter(F.col(APPROVED_AT).isNotNull()).select(
        purchase_month(),
        (seconds.cast("double") / SECONDS_PER_HOUR).alias("hours"),
        F.floor(seconds).cast("long").alias("wait_seconds"),
    )


def approval_time_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics and exact percentiles of the hours from purchase to approval."""
    return Distribution.of(
        approval_wait_times(Tables(spark, source)), "hours"
    ).summarize(
        order_count=distribution.count(),
        mean_hours=distribution.mean(),
        mean_days=f"{distribution.mean()} / 24",
        mean_minutes=f"{distribution.mean()} * 60",
        std=distribution.std(),
        min_value=distribution.minimum(),
        max_value=distribution.maximum(),
        **distribution.percentiles(WAIT_PERCENTILES),
        skewness=distribution.skewness(),
        kurtosis=distribution.kurtosis(),
    )


def approval_time_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean and exact median approval time per purchase month."""
    return Distribution.of(
        approval_wait_times(Tables(spark, source)), "hours", by=["month"]
    ).summarize(
        order_count=distribution.count(),
        mean_hours=distribution.mean(),
        median_hours=distribution.quantile(50),
    )


def approval_time_ecdf(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the empirical CDF of approval times at one-second resolution."""
    ecdf = Distribution.of(
        approval_wait_times(Tables(spark, source)), "wait_seconds"
    ).cumulative()
    return ecdf.select(
        F.col("value").alias("wait_seconds"),
        (F.col("value") / SECONDS_PER_HOUR).alias("hours"),
        F.col("weight").alias("order_count"),
        "cumulative_count",
        "share",
    )
