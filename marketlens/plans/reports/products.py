"""Reports on revenue, reviews and freight by product category, and on products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numbers import money_sum, divide
from marketlens.functions.text import coalesce_unknown
from marketlens.operators.baskets import co_occurrences
from marketlens.operators.keys import join_lookup
from marketlens.plans.facts import (
    CATEGORY,
    ENGLISH_CATEGORY,
    item_totals,
    review_totals,
    with_categories,
)
from marketlens.sources.tables import Source, Tables

# The statuses of orders for which freight has been charged.
BILLED_STATUSES = ("delivered", "shipped", "invoiced")


def top_categories(spark: SparkSession, source: Source, size: int = 10) -> DataFrame:
    """Return the top categories by revenue, using English names where available."""
    tables = Tables(spark, source)
    return (
        with_categories(item_totals(tables.items, "product_id"), tables)
        .groupBy(coalesce_unknown(ENGLISH_CATEGORY, CATEGORY).alias("category_name"))
        .agg(
            money_sum("revenue").alias("total_revenue"),
            divide(F.sum("revenue"), F.sum("priced_items")).alias("average_price"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), "category_name")
        .limit(size)
    )


def category_review_scores(
    spark: SparkSession, source: Source, more_than: int = 50
) -> DataFrame:
    """Compute the mean review score for each category whose review count exceeds ``more_than``.

    A review counts once per category in its order, but its score is weighted by the order's item count
    in that category.
    """
    tables = Tables(spark, source)
    order_categories = item_totals(
        tables.items.join(tables.products, "product_id", "left"), "order_id", CATEGORY
    )
    item_count = F.col("item_count")
    return (
        order_categories.join(review_totals(tables), "order_id")
        .groupBy(CATEGORY)
        .agg(
            F.sum("reviews").alias("number_of_reviews"),
            divide(
                F.sum(item_count * F.col("score_sum")),
                F.sum(item_count * F.col("reviews")),
            ).alias("average_review_score"),
        )
        .filter(F.col("number_of_reviews") > more_than)
    )


def product_pairs(
    spark: SparkSession, source: Source, distinct_orders: bool = False
) -> DataFrame:
    """Count how often each product pair occurs in the same order, and include both products' categories.

    An order containing A, A and B counts twice for the pair, or once with ``distinct_orders``.
    """
    tables = Tables(spark, source)
    order_items = join_lookup(
        tables.items, tables.products, ["product_id"], "left"
    ).select(
        "order_id", F.col("product_id").alias("product"), F.col(CATEGORY).alias("name")
    )
    pairs = co_occurrences(
        order_items.distinct() if distinct_orders else order_items,
        "order_id",
        "product",
        ["name"],
    )
    return pairs.withColumnsRenamed(
        {"name_1": "product_1_name", "name_2": "product_2_name"}
    )


def freight_share_by_category_state(
    spark: SparkSession, source: Source, min_orders: int = 30
) -> DataFrame:
    """Compute mean freight as a percentage of price for billed orders, by category and customer state.

    Groups with fewer than ``min_orders`` orders are excluded. Items with a null amount or a zero price
    contribute to the order count but not to the mean.
    """
    tables = Tables(spark, source)
    freight_pct = F.try_divide(F.col("freight_value") * 100, F.col("price"))
    order_categories = (
        tables.items.join(tables.products, "product_id", "left")
        .groupBy("order_id", CATEGORY)
        .agg(
            F.sum(freight_pct).alias("share_sum"), F.count(freight_pct).alias("shares")
        )
    )
    billed_orders = tables.orders.filter(F.col("order_status").isin(*BILLED_STATUSES))
    # The percentages have 13 decimal places. Round to 10 first so that precision loss from repeating
    # decimals cannot make a mean exactly halfway between two hundredths round the wrong way.
    mean_freight_pct = divide(F.sum("share_sum"), F.sum("shares")).cast(
        "decimal(26,10)"
    )
    return (
        order_categories.join(
            billed_orders.join(tables.customers, "customer_id", "left"), "order_id"
        )
        .groupBy(CATEGORY, "customer_state")
        .agg(
            mean_freight_pct.cast("decimal(18,2)").alias(
                "average_freight_as_percentage_of_price"
            ),
            F.count("*").alias("total_orders"),
        )
        .filter(F.col("total_orders") >= min_orders)
    )
