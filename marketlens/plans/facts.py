"""Business definitions shared by several queries.

Items, payments and reviews are pre-aggregated to one row per order before being joined to orders. This reduces
shuffle size, turns a distinct count of orders into a plain count, and removes skew from very large orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import date_of, month_of
from marketlens.functions.numbers import money_sum, money_sum_or_zero
from marketlens.operators.frames import aggregate_by
from marketlens.operators.ids import pack_ids, packed
from marketlens.operators.keys import first_per_key
from marketlens.sources.tables import Tables

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_DATE = "order_estimated_delivery_date"

CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"
CUSTOMER_UNIQUE_ID = "customer_unique_id"


def purchase_month() -> Column:
    """Return the first day of the order's purchase month, aliased as ``month``."""
    return month_of(PURCHASED_AT).alias("month")


def days_early() -> Column:
    """Return how many calendar days before its promised date an order was delivered; negative if late."""
    return F.datediff(date_of(ESTIMATED_DELIVERY_DATE), date_of(DELIVERED_AT))


def item_value() -> Column:
    """Return the item's price plus freight, or null if either is null."""
    return F.col("price") + F.col("freight_value")


def delivered_orders(tables: Tables, drop_missing: bool = False) -> DataFrame:
    """Return orders with status ``delivered``. ``drop_missing`` excludes those with no delivery timestamp."""
    orders = tables.orders.filter(F.col("order_status") == "delivered")
    return orders.dropna(subset=DELIVERED_AT) if drop_missing else orders


def item_totals(items: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``item_count``, ``priced_items`` and the sums ``revenue``, ``freight`` and ``gmv`` per group."""
    return aggregate_by(
        items,
        group_cols,
        item_count="count(*)",
        priced_items="count(price)",
        revenue="sum(price)",
        freight="sum(freight_value)",
        gmv=money_sum(item_value()),
    )


def order_values(tables: Tables) -> DataFrame:
    """Return ``order_gmv`` for each order ID in the items table; 0 if no item has both price and freight."""
    return tables.items.groupBy("order_id").agg(
        money_sum_or_zero(item_value()).alias("order_gmv")
    )


def review_totals(tables: Tables, pack: bool = False) -> DataFrame:
    """Return the ``reviews`` count and ``score_sum`` per order. If ``pack`` is set, order IDs are packed.

    The export contains duplicate review IDs. Deduplication keeps the lowest order ID, then the lowest score.
    """
    reviews = tables.reviews.withColumn("review_id", F.expr(packed("review_id")))
    reviews = first_per_key(reviews, ["review_id"], ["order_id", "review_score"])
    reviews = pack_ids(reviews) if pack else reviews
    return aggregate_by(
        reviews, ["order_id"], reviews="count(*)", score_sum="sum(review_score)"
    )


def with_categories(
    df: DataFrame, tables: Tables, known_only: bool = False
) -> DataFrame:
    """Add the local and English category name of each row's product. ``known_only`` drops unknown products."""
    products = tables.products.select("product_id", CATEGORY)
    return df.join(products, "product_id", "inner" if known_only else "left").join(
        tables.translations, CATEGORY, "left"
    )
