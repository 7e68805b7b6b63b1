"""Feature engineering: build one feature row per order item from the source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import whole_days_between
from marketlens.functions.geo import great_circle_km
from marketlens.functions.numbers import exact_mean
from marketlens.functions.sql_text import all_not_null, is_in
from marketlens.functions.text import coalesce_unknown, pad_zip, strip
from marketlens.operators.frames import aggregate_by, named
from marketlens.operators.keys import join_lookup, with_placeholders
from marketlens.plans.facts import (
    CATEGORY,
    DELIVERED_AT,
    SHIPPED_AT,
    ESTIMATED_DELIVERY_DATE,
    PURCHASED_AT,
    delivered_orders,
)
from marketlens.schema import ITEMS
from marketlens.sources.scratch import materialize
from marketlens.sources.tables import Source, Tables

KEY = list(ITEMS.key)
LABEL = "delivery_time_days"
PROMISED_DAYS = "promised_days"

# November and December, when carriers are busiest.
PEAK_MONTHS = (11, 12)

SIZE_COLUMNS = ("product_length_cm", "product_height_cm", "product_width_cm")
AMOUNT_COLUMNS = ("price", "freight_value", "product_weight_g", *SIZE_COLUMNS)
COORDINATE_COLUMNS = ("seller_lat", "seller_lng", "customer_lat", "customer_lng")

# Features grouped by preprocessing method.
SCALED_FEATURES = (
    *AMOUNT_COLUMNS,
    "distance_km",
    "order_item_count",
    "product_volume_cm3",
    "seller_handling_days",
)
UNSCALED_FEATURES = (
    *COORDINATE_COLUMNS,
    "purchase_dow",
    "purchase_month",
    "same_state",
    "is_peak_season",
)
CATEGORICAL_FEATURES = (CATEGORY, "seller_state", "customer_state")
FEATURES = (*SCALED_FEATURES, *UNSCALED_FEATURES, *CATEGORICAL_FEATURES)


def _normalize_zip_prefix(column: str) -> Column:
    return F.expr(pad_zip(strip(column)))


def _compute_zip_centroids(tables: Tables) -> DataFrame:
    return aggregate_by(
        tables.geolocation.distinct().withColumn(
            "zip_prefix", _normalize_zip_prefix("geolocation_zip_code_prefix")
        ),
        ["zip_prefix"],
        point_count="count(*)",
        lat=exact_mean("geolocation_lat"),
        lng=exact_mean("geolocation_lng"),
    )


def zip_centroids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the centroid of each zip prefix, after removing exact duplicate geolocation rows."""
    return _compute_zip_centroids(Tables(spark, source))


def _join_party_location(
    df: DataFrame, role: str, parties: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Join each row's seller or customer, with their zip centroid as ``<role>_lat`` and ``<role>_lng``.

    Centroids are joined to ``parties`` first, so the wide rows go through only one join.
    """
    zip_col = f"{role}_zip_code_prefix"
    locations = centroids.selectExpr(
        f"zip_prefix AS {zip_col}", f"lat AS {role}_lat", f"lng AS {role}_lng"
    )
    return df.join(
        parties.withColumn(zip_col, _normalize_zip_prefix(zip_col)).join(
            locations, zip_col, "left"
        ),
        f"{role}_id",
        "left",
    )


def _enrich_items_and_orders(
    tables: Tables, items: DataFrame, orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Enrich items with product and seller attributes, and orders with customer attributes.

    Unmatched attributes are null. The two are enriched separately so the wide item rows join to orders only once.
    """
    centroids = materialize(_compute_zip_centroids(tables))
    products = tables.products.withColumn(CATEGORY, coalesce_unknown(CATEGORY))
    items = _join_party_location(items, "seller", tables.sellers, centroids).join(
        products, "product_id", "left"
    )
    return items, _join_party_location(orders, "customer", tables.customers, centroids)


def _build_shipments(tables: Tables) -> DataFrame:
    orders = delivered_orders(tables)
    items, orders = _enrich_items_and_orders(
        tables, with_placeholders(tables.items, orders, ["order_id"]), orders
    )
    return join_lookup(items, orders, ["order_id"])


def shipment_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each delivered item with its product, seller and customer locations, and the distance between them.

    A delivered order with no items still produces one row.
    """
    return _build_shipments(Tables(spark, source)).select(
        *KEY,
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        *CATEGORICAL_FEATURES,
        *COORDINATE_COLUMNS,
        great_circle_km(*COORDINATE_COLUMNS).alias("distance_km"),
    )


def shipment_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the missing values that exclude delivered items from the training data.

    Returns one row per joined shipment column that contains nulls. ``only_gap`` counts the shipments where it
    is the only null column, which could be recovered by filling that column alone.
    """
    shipments = _build_shipments(Tables(spark, source))
    null_checks = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in shipments.columns
    )
    incomplete = shipments.filter(f"NOT ({all_not_null(shipments.columns)})")
    nulls_per_row = incomplete.selectExpr(
        f"array_compact(array({null_checks})) AS gaps"
    )
    exploded = nulls_per_row.selectExpr(
        "explode(gaps) AS column_name", "size(gaps) = 1 AS alone"
    )
    return aggregate_by(
        exploded, ["column_name"], null_count="count(*)", only_gap="count_if(alone)"
    )


def _feature_columns() -> list[Column]:
    """Build the feature columns, using only data available at carrier pickup."""
    month = f"month(date({PURCHASED_AT}))"
    derived = {
        **{amount: f"double({amount})" for amount in AMOUNT_COLUMNS},
        "distance_km": great_circle_km(*COORDINATE_COLUMNS),
        "product_volume_cm3": " * ".join(f"double({size})" for size in SIZE_COLUMNS),
        "seller_handling_days": whole_days_between(PURCHASED_AT, SHIPPED_AT),
        "purchase_dow": f"weekday(date({PURCHASED_AT}))",
        "purchase_month": month,
        "same_state": "int(seller_state = customer_state)",
        "is_peak_season": f"int({is_in(month, PEAK_MONTHS)})",
    }
    return named({name: derived.get(name, name) for name in FEATURES})


def _join_orders(items: DataFrame, orders: DataFrame, counted: DataFrame) -> DataFrame:
    """Join items to their orders and add ``order_item_count``, the number of rows per order in ``counted``."""
    item_counts = aggregate_by(counted, ["order_id"], order_item_count="count(*)")
    return join_lookup(items, orders.join(item_counts, "order_id"), ["order_id"])


def build_labelled_features(tables: Tables) -> DataFrame:
    """Return the key, features, label and ``promised_days`` for delivered items with no missing values.

    An item is dropped if it, or its order, product, seller or customer, has a null in any column, even one
    that no feature uses.
    """
    enriched_dfs = _enrich_items_and_orders(
        tables, tables.items, delivered_orders(tables)
    )
    items, orders = (df.filter(all_not_null(df.columns)) for df in enriched_dfs)
    # Materialize the complete items, since both the count and the join read them.
    items = materialize(
        items.select(
            *KEY, *AMOUNT_COLUMNS, CATEGORY, "seller_state", "seller_lat", "seller_lng"
        )
    )
    return _join_orders(items, orders, counted=items).select(
        *KEY,
        *_feature_columns(),
        whole_days_between(PURCHASED_AT, DELIVERED_AT).alias(LABEL),
        whole_days_between(PURCHASED_AT, ESTIMATED_DELIVERY_DATE).alias(PROMISED_DAYS),
    )


def build_in_transit_features(tables: Tables) -> DataFrame:
    """Return the key and features for every item of a shipped order. Features that cannot be derived are null."""
    items, orders = _enrich_items_and_orders(
        tables, tables.items, tables.orders.filter(F.col("order_status") == "shipped")
    )
    return _join_orders(items, orders, counted=tables.items).select(
        *KEY, *_feature_columns()
    )


def delivery_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the complete-case table of 21 features and the label (whole days from purchase to delivery)."""
    return build_labelled_features(Tables(spark, source)).drop(PROMISED_DAYS)
