"""Seller rankings and delivery delay reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import SECONDS_PER_DAY, seconds_between
from marketlens.functions.numbers import money_sum, divide, divide_half_up
from marketlens.operators import distribution
from marketlens.operators.distribution import Distribution, quantile
from marketlens.operators.frames import union_all
from marketlens.operators.keys import join_lookup
from marketlens.operators.ranking import with_dense_ranks, with_ntiles
from marketlens.operators.report_tables import top_n
from marketlens.plans.facts import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_DATE,
    delivered_orders,
    item_totals,
    review_totals,
)
from marketlens.sources.scratch import materialize
from marketlens.sources.tables import Source, Tables


def _delivered_orders_by_seller(tables: Tables) -> DataFrame:
    """Return item totals for delivered orders, with one row per order and seller."""
    return item_totals(tables.items, "order_id", "seller_id").join(
        delivered_orders(tables), "order_id"
    )


def _seller_delays(tables: Tables) -> DataFrame:
    """Return the ``delay`` per seller and delivered order, rounded to the nearest day; 0 if early or unknown."""
    days_late = F.round(
        F.floor(seconds_between(ESTIMATED_DELIVERY_DATE, DELIVERED_AT))
        / SECONDS_PER_DAY
    ).cast("int")
    return _delivered_orders_by_seller(tables).select(
        "seller_id", F.greatest(days_late, F.lit(0)).alias("delay")
    )


def top_sellers(spark: SparkSession, source: Source, size: int = 10) -> DataFrame:
    """Return two rankings of top sellers: by delivered order count and by delivered revenue excluding freight."""
    sellers = (
        _delivered_orders_by_seller(Tables(spark, source))
        .groupBy("seller_id")
        .agg(
            money_sum("revenue").alias("total_revenue"),
            F.count("*").alias("distinct_order_count"),
        )
    )
    return union_all(
        top_n(sellers, [F.desc_nulls_last(measure), "seller_id"], size).select(
            F.lit(ranked_by).alias("ranked_by"), "place", *sellers.columns
        )
        for ranked_by, measure in (
            ("orders", "distinct_order_count"),
            ("revenue", "total_revenue"),
        )
    )


def seller_delay_percentiles(
    spark: SparkSession, source: Source, min_orders: int = 20
) -> DataFrame:
    """Compute mean, median, p90 and p95 delivery delay per seller with at least ``min_orders`` delivered orders."""
    delays = Distribution.of_few_values(
        _seller_delays(Tables(spark, source)), "delay", by=["seller_id"]
    )
    return delays.summarize(
        delivered_orders=distribution.count(),
        avg_delay_days=divide_half_up(
            F.sum(F.col("value") * F.col("weight")), F.sum("weight")
        ),
        median_delay_days=quantile(50),
        p90_delay_days=quantile(90),
        p95_delay_days=quantile(95),
    ).filter(F.col("delivered_orders") >= min_orders)


def overall_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the marketplace-wide mean delivery delay as a baseline for individual sellers."""
    return _seller_delays(Tables(spark, source)).agg(
        F.count("*").alias("seller_orders"),
        divide_half_up(F.sum("delay"), F.count("*")).alias("avg_delay_days"),
    )


def seller_rank_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each reviewed seller a dense rank and quartile by mean review score and by revenue, highest first.

    Each item counts once per review of its order, including for revenue. Unreviewed items are excluded.
    """
    tables = Tables(spark, source)
    seller_orders = item_totals(tables.items, "order_id", "seller_id")
    sellers = materialize(
        join_lookup(seller_orders, review_totals(tables), ["order_id"])
        .groupBy("seller_id")
        .agg(
            F.sum(F.col("item_count") * F.col("score_sum")).alias("points"),
            F.sum(F.col("item_count") * F.col("reviews")).alias("ratings"),
            money_sum(F.col("revenue") * F.col("reviews")).alias("total_revenue"),
        )
    )
    sort_keys = {
        "review_score": -divide("points", "ratings"),
        "total_revenue": -F.col("total_revenue"),
    }
    quartiles = {f"{name}_quartile": sort_key for name, sort_key in sort_keys.items()}
    ranks = {f"{name}_rank": sort_key for name, sort_key in sort_keys.items()}
    return with_dense_ranks(
        with_ntiles(sellers, "seller_id", quartiles, tiles=4), ranks
    ).select(
        "seller_id",
        divide("points", "ratings").alias("average_review_score"),
        "review_score_rank",
        "review_score_quartile",
        "total_revenue",
        "total_revenue_rank",
        "total_revenue_quartile",
    )
