"""Chart data for the distributions of freight ratio, approval time and order value."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.curves import density_curve, histogram
from marketlens.operators.distribution import Distribution
from marketlens.operators.frames import union_all
from marketlens.plans.facts import order_values
from marketlens.plans.studies.approval import approval_wait_times
from marketlens.plans.studies.freight import DENSITY_POINTS, items_with_freight_ratio
from marketlens.sources.tables import Source, Tables

CAP_PCT = 99


def _build_distributions(measures: Mapping[str, DataFrame]) -> Distribution:
    """Union single-column DataFrames into one distribution grouped by measure, so they share a single sort."""
    combined_df = union_all(
        df.toDF("value").withColumn("measure", F.lit(name))
        for name, df in measures.items()
    )
    return Distribution.of(combined_df, "value", by=["measure"])


def _waits_and_ratios(tables: Tables) -> dict[str, DataFrame]:
    return {
        "ratio": items_with_freight_ratio(tables).select("ratio"),
        "hours": approval_wait_times(tables).select("hours"),
    }


def _measure_with_suffix(suffix: str) -> Column:
    return F.concat("measure", F.lit(f"_{suffix}")).alias("measure")


def _capped_and_log_counts(tables: Tables) -> DataFrame:
    """Return counts of capped and log-transformed values, which make long-tailed distributions readable."""
    order_values_df = order_values(tables).select(F.col("order_gmv").cast("double"))
    distributions = _build_distributions(
        {**_waits_and_ratios(tables), "value": order_values_df}
    )
    caps_df = distributions.caps(CAP_PCT).filter(F.col("measure") != "value")
    capped_df = distributions.capped(caps_df).counts.select(
        _measure_with_suffix("capped"), F.col("x").alias("value"), "weight"
    )
    log_scaled_df = distributions.counts.filter(F.col("x") > -1).select(
        _measure_with_suffix("log"), F.log1p("x").alias("value"), "weight"
    )
    return capped_df.unionByName(log_scaled_df)


def study_histograms(spark: SparkSession, source: Source, bins: int = 50) -> DataFrame:
    """Compute histograms of freight ratio and approval hours capped at p99, and of log(1 + x) for all measures."""
    return histogram(
        _capped_and_log_counts(Tables(spark, source)), bins, by=["measure"]
    )


def study_density_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a smoothed density curve to overlay on each of the study's histograms."""
    return density_curve(
        _capped_and_log_counts(Tables(spark, source)), DENSITY_POINTS, by=["measure"]
    )


def study_box_plots(spark: SparkSession, source: Source) -> DataFrame:
    """Compute box plot statistics for freight ratio and approval hours, each capped at its 99th percentile."""
    distributions = _build_distributions(_waits_and_ratios(Tables(spark, source)))
    return (
        distributions.capped(distributions.caps(CAP_PCT))
        .box()
        .withColumn("measure", _measure_with_suffix("capped"))
    )
