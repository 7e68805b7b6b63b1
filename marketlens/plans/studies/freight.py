"""Freight ratio analysis: shipping cost relative to item price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numbers import (
    amount_ratio,
    bin_number,
    bin_label,
    null_to_zero,
    divide,
)
from marketlens.functions.text import coalesce_unknown
from marketlens.operators import distribution
from marketlens.operators.association import linear_trend
from marketlens.operators.curves import density_curve
from marketlens.operators.distribution import Distribution, count_values, quantile_bin
from marketlens.operators.frames import literal_table
from marketlens.operators.report_tables import grand_total
from marketlens.operators.sampling import sample_eligible
from marketlens.plans.facts import CATEGORY
from marketlens.schema import ITEMS
from marketlens.sources.scratch import materialize
from marketlens.sources.tables import Source, Tables

RATIO_PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)
DENSITY_POINTS = 100

# Freight ratio bands mapped to their exclusive lower bounds.
RATIO_BANDS = {
    "<5%": 0.0,
    "5-10%": 0.05,
    "10-15%": 0.10,
    "15-20%": 0.15,
    "20-30%": 0.20,
    "30-50%": 0.30,
    "50-100%": 0.50,
    ">100%": 1.0,
}

# Price quintile labels in ascending order.
PRICE_TIERS = ("Very Low", "Low", "Medium", "High", "Very High")


def sold_items(tables: Tables) -> DataFrame:
    """Return items with a matching order and customer, adding ``customer_state`` and the freight ``ratio``.

    The ratio is null if either amount is null or the price is zero.
    """
    order_states = tables.orders.join(tables.customers, "customer_id").select(
        "order_id", "customer_state"
    )
    return tables.items.join(order_states, "order_id").withColumn(
        "ratio", amount_ratio("freight_value", "price")
    )


def items_with_freight_ratio(tables: Tables) -> DataFrame:
    """Return sold items with a non-null freight ratio."""
    return sold_items(tables).filter(
        F.col("freight_value").isNotNull() & (F.col("price") != 0)
    )


def describe_ratios(ratios: Distribution) -> DataFrame:
    """Summarize a freight ratio distribution, including separate means for free and paid shipping."""
    return ratios.summarize(
        item_count=distribution.count(),
        mean=distribution.mean(),
        std=distribution.std(),
        min_value=distribution.minimum(),
        max_value=distribution.maximum(),
        **distribution.percentiles(RATIO_PERCENTILES),
        skewness=distribution.skewness(),
        free_items=distribution.count("x = 0"),
        mean_free=f"zeroifnull({distribution.mean('x = 0')})",
        mean_paid=f"zeroifnull({distribution.mean('x != 0')})",
    )


def freight_ratio_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics and exact percentiles of the freight ratio, with a free shipping breakdown."""
    return describe_ratios(
        Distribution.of(items_with_freight_ratio(Tables(spark, source)), "ratio")
    )


def freight_ratio_ecdf(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the empirical CDF of item freight ratios."""
    ecdf = Distribution.of(
        items_with_freight_ratio(Tables(spark, source)), "ratio"
    ).cumulative()
    return ecdf.withColumnsRenamed({"value": "ratio", "weight": "item_count"})


def freight_ratio_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of items in each freight ratio band, excluding items with free shipping."""
    band_number = bin_number("ratio", list(RATIO_BANDS.values())).alias("band_number")
    counts = (
        items_with_freight_ratio(Tables(spark, source)).groupBy(band_number).count()
    )
    bands = literal_table(
        spark, enumerate(RATIO_BANDS, start=1), "band_number int, band string"
    )
    return (
        bands.join(counts, "band_number", "left")
        .select("band_number", "band", null_to_zero("count").alias("item_count"))
        .withColumn("proportion", divide("item_count", grand_total("item_count")))
    )


def _ratios_by_price_tier(tables: Tables) -> DataFrame:
    """Count freight ratios per ``tier_number`` and ``tier``. Tiers are based on all sold items with a price."""
    counts = materialize(
        sold_items(tables).dropna(subset="price").groupBy("price", "ratio").count()
    )
    tiers = Distribution.of(counts, "price", weight="count").steps.select(
        F.col("value").alias("price"),
        quantile_bin(len(PRICE_TIERS)).alias("tier_number"),
    )
    tiered_counts = counts.join(tiers, "price").withColumn(
        "tier", bin_label("tier_number", PRICE_TIERS)
    )
    return count_values(
        tiered_counts, "ratio", by=["tier_number", "tier"], weight="count"
    )


def freight_ratio_by_price_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Compute box plot statistics of the freight ratio for each price quintile."""
    ratios = Distribution.from_counts(
        _ratios_by_price_tier(Tables(spark, source)), by=["tier_number", "tier"]
    )
    return ratios.box().withColumnRenamed("value_count", "item_count")


def freight_density_by_price_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the freight ratio density for each price quintile, for use in a violin plot."""
    counts = materialize(_ratios_by_price_tier(Tables(spark, source)))
    return density_curve(counts, DENSITY_POINTS, by=["tier_number", "tier"])


def freight_ratio_top_categories(
    spark: SparkSession, source: Source, size: int = 10, cap_pct: float = 95
) -> DataFrame:
    """Compute box plot statistics of the freight ratio for the top categories by item count.

    Ratios are capped at the ``cap_pct`` percentile, pooled across those categories.
    """
    tables = Tables(spark, source)
    items = items_with_freight_ratio(tables).join(tables.products, "product_id", "left")
    counts = materialize(
        count_values(
            items.withColumn("category", coalesce_unknown(CATEGORY)),
            "ratio",
            ["category"],
        )
    )
    top_categories = (
        counts.groupBy("category")
        .sum("weight")
        .orderBy(F.desc("sum(weight)"), "category")
        .limit(size)
    )
    ratios = Distribution.from_counts(
        counts.join(top_categories, "category", "left_semi"), by=["category"]
    )
    cap = Distribution.of(ratios.counts, "value", weight="weight").caps(cap_pct)
    box_stats = ratios.capped(cap).box().withColumnRenamed("value_count", "item_count")
    return box_stats.select(
        "category", cap.scalar().alias("cap"), *box_stats.columns[1:]
    )


def item_sample(
    spark: SparkSession, source: Source, size: int = 5000, seed: int = 42
) -> DataFrame:
    """Return a reproducible uniform sample of sold items for plotting freight against price.

    Items are sampled before joining to orders and customers, so those tables only need to be scanned.
    """
    tables = Tables(spark, source)
    items = tables.items.select(*ITEMS.key, "seller_id", "price", "freight_value")

    def filter_sold_items(candidates: DataFrame) -> DataFrame:
        matched_items = materialize(
            candidates.join(tables.orders.select("order_id", "customer_id"), "order_id")
        )
        return matched_items.join(tables.customers, "customer_id").select(items.columns)

    return sample_eligible(items, filter_sold_items, ITEMS.key, size, seed)


def freight_price_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least-squares regression of freight on price over all sold items."""
    trend = linear_trend(
        sold_items(Tables(spark, source)), x="price", y="freight_value"
    )
    return trend.withColumnRenamed("row_count", "item_count")
