"""Freight ratio analysis by customer state and region."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numbers import bin_number, percent, divide
from marketlens.functions.text import coalesce_unknown
from marketlens.operators import distribution
from marketlens.operators.association import kruskal_wallis
from marketlens.operators.curves import density_curve
from marketlens.operators.distribution import (
    Distribution,
    count_values,
    quantile,
    with_cap,
)
from marketlens.operators.frames import aggregate_by
from marketlens.operators.report_tables import (
    grand_total,
    top_n,
    min_max_scaled,
    row_number_by,
    row_share_aggregates,
)
from marketlens.plans.studies.freight import (
    DENSITY_POINTS,
    RATIO_PERCENTILES,
    items_with_freight_ratio,
    sold_items,
)
from marketlens.schema import ITEMS
from marketlens.sources.scratch import materialize
from marketlens.sources.tables import Source, Tables

STATE = "customer_state"

# Brazil's five regions and their states.
REGIONS = {
    "North": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Northeast": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Central-West": ("DF", "GO", "MS", "MT"),
    "South": ("PR", "RS", "SC"),
    "Southeast": ("ES", "MG", "RJ", "SP"),
}

# Freight ratio bands for the state crosstab, mapped to their exclusive lower bounds.
STATE_BANDS = {
    "share_0_10": 0.0,
    "share_10_20": 0.1,
    "share_20_30": 0.2,
    "share_30_50": 0.3,
    "share_50_80": 0.5,
    "share_80_100": 0.8,
    "share_over_100": 1.0,
}

SCALED_MEASURES = {
    "scaled_mean": "mean_ratio",
    "scaled_median": "median_ratio",
    "scaled_freight": "avg_freight",
    "scaled_price": "avg_price",
}


def _mean_ratio_desc() -> list:
    """Return sort keys for descending ``mean_ratio``, rounded so that summation order cannot affect ties."""
    return [F.round("mean_ratio", 12).desc(), STATE]


def _mean_ratios(ratios: Distribution) -> DataFrame:
    return aggregate_by(ratios.counts, [STATE], mean_ratio=distribution.mean())


def ratio_counts_by_state(tables: Tables) -> DataFrame:
    """Materialize sold item counts and price and freight totals by state and ratio, including null ratios."""
    return materialize(
        sold_items(tables)
        .groupBy(STATE, F.col("ratio").alias("value"))
        .agg(
            F.count("*").alias("weight"),
            F.sum("price").alias("price_sum"),
            F.count("price").alias("prices"),
            F.sum("freight_value").alias("freight_sum"),
            F.count("freight_value").alias("freights"),
        )
    )


def rank_states(counts: DataFrame, scaled_places: int = 20) -> DataFrame:
    """Aggregate the output of ``ratio_counts_by_state`` to one row per state, ranked by mean freight ratio."""
    ratios = Distribution.from_counts(
        counts.select(STATE, "value", "weight").dropna(subset="value"), [STATE]
    )
    ratio_stats = ratios.summarize(
        item_count=distribution.count(),
        mean_ratio=distribution.mean(),
        median_ratio=quantile(50),
        std_ratio=distribution.std(),
        min_ratio=distribution.minimum(),
        max_ratio=distribution.maximum(),
    )
    avg_amounts = counts.groupBy(STATE).agg(
        divide(F.sum("freight_sum"), F.sum("freights")).alias("avg_freight"),
        divide(F.sum("price_sum"), F.sum("prices")).alias("avg_price"),
    )
    state_stats = ratio_stats.join(avg_amounts, STATE)
    scaled_cols = {
        name: min_max_scaled(F.when(F.col("place") <= scaled_places, F.col(measure)))
        for name, measure in SCALED_MEASURES.items()
    }
    return (
        state_stats.select(
            STATE,
            row_number_by(*_mean_ratio_desc()).alias("place"),
            *state_stats.columns[1:],
        )
        .withColumn("pct_of_items", percent("item_count", grand_total("item_count")))
        .withColumns(scaled_cols)
    )


def freight_ratio_by_state(
    spark: SparkSession, source: Source, scaled_places: int = 20
) -> DataFrame:
    """Rank states by mean freight ratio, with summary statistics and item counts.

    Measures for the top ``scaled_places`` states are also min-max scaled to [0, 1].
    """
    return rank_states(ratio_counts_by_state(Tables(spark, source)), scaled_places)


def freight_bands_by_state(
    spark: SparkSession, source: Source, size: int = 10
) -> DataFrame:
    """Compute the share of items in each band for the states with the highest mean freight ratio."""
    band_numbers = {name: number for number, name in enumerate(STATE_BANDS, start=1)}
    return (
        items_with_freight_ratio(Tables(spark, source))
        .withColumn("band", bin_number("ratio", list(STATE_BANDS.values())))
        .groupBy(STATE)
        .agg(
            F.avg("ratio").alias("mean_ratio"),
            F.count_if(F.col("band") > 0).alias("banded_items"),
            *row_share_aggregates("band", band_numbers),
        )
        .orderBy(_mean_ratio_desc())
        .limit(size)
        .drop("mean_ratio")
    )


def freight_state_contrast(
    spark: SparkSession, source: Source, size: int = 5
) -> DataFrame:
    """Compute box plot statistics of the freight ratio for the states with the highest and lowest mean ratios."""
    ratios = Distribution.of(
        items_with_freight_ratio(Tables(spark, source)), "ratio", by=[STATE]
    )
    rank = row_number_by(*_mean_ratio_desc())
    state_group = F.when(rank <= size, f"Top {size} (High Ratio)").when(
        rank > grand_total(F.lit(1)) - size, f"Bottom {size} (Low Ratio)"
    )
    selected_states = (
        _mean_ratios(ratios)
        .select(STATE, state_group.alias("state_group"))
        .dropna(subset="state_group")
    )
    return selected_states.join(ratios.box(), STATE).withColumnRenamed(
        "value_count", "item_count"
    )


def freight_capped_spread_by_state(
    spark: SparkSession, source: Source, size: int = 15, cap_pct: float = 99
) -> DataFrame:
    """Compute box plot statistics of the freight ratio for the states with the highest mean ratios.

    Ratios are capped at each state's own ``cap_pct`` percentile.
    """
    ratios = Distribution.of(
        items_with_freight_ratio(Tables(spark, source)), "ratio", by=[STATE]
    )
    top_states = top_n(_mean_ratios(ratios), _mean_ratio_desc(), size).select(
        STATE, "place"
    )
    caps = ratios.caps(cap_pct)
    box_stats = ratios.capped(caps).box().withColumnRenamed("value_count", "item_count")
    return top_states.join(caps, STATE).join(box_stats, STATE)


def freight_state_rank_test(spark: SparkSession, source: Source) -> DataFrame:
    """Run a Kruskal-Wallis test over all items for differences in freight ratio between states."""
    test_result = kruskal_wallis(
        items_with_freight_ratio(Tables(spark, source)), STATE, "ratio"
    )
    return test_result.withColumnsRenamed(
        {"row_count": "item_count", "group_count": "state_count"}
    )


def freight_ratio_by_region(
    spark: SparkSession, source: Source, regions: Mapping[str, Sequence[str]] = REGIONS
) -> DataFrame:
    """Compute the mean freight ratio per region, weighted by item count."""
    region = coalesce_unknown(
        *[F.when(F.col(STATE).isin(*states), name) for name, states in regions.items()]
    )
    return (
        items_with_freight_ratio(Tables(spark, source))
        .groupBy(STATE)
        .agg(F.count("*").alias("items"), F.sum("ratio").alias("ratio_sum"))
        .groupBy(region.alias("region"))
        .agg(
            F.sum("items").alias("item_count"),
            F.count("*").alias("state_count"),
            divide(F.sum("ratio_sum"), F.sum("items")).alias("mean_ratio"),
        )
    )


def cap_freight_ratio_by_state(
    spark: SparkSession, source: Source, cap_pct: float = 99
) -> DataFrame:
    """Cap each item's freight ratio at its state's ``cap_pct`` percentile to limit the influence of outliers."""
    items = materialize(
        items_with_freight_ratio(Tables(spark, source)).select(
            *ITEMS.key, STATE, "ratio"
        )
    )
    return with_cap(items, "ratio", cap_pct, by=[STATE])


def freight_ratio_density(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the freight ratio density for each state with at least two distinct ratios."""
    counts = materialize(
        count_values(
            items_with_freight_ratio(Tables(spark, source)), "ratio", by=[STATE]
        )
    )
    return density_curve(counts, DENSITY_POINTS, by=[STATE])


def approx_freight_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 10000
) -> DataFrame:
    """Compute approximate freight ratio percentiles per state using a single-pass sketch.

    The relative rank error is at most ``1 / accuracy``.
    """
    fractions = [pct / 100 for pct in RATIO_PERCENTILES]
    return (
        items_with_freight_ratio(Tables(spark, source))
        .groupBy(STATE)
        .agg(
            F.count("*").alias("item_count"),
            F.percentile_approx("ratio", fractions, accuracy).alias("approx_ratio"),
        )
        .withColumn("pct", F.lit(list(RATIO_PERCENTILES)))
        .select(STATE, "item_count", F.inline(F.arrays_zip("pct", "approx_ratio")))
        .select(STATE, "pct", "item_count", "approx_ratio")
    )
