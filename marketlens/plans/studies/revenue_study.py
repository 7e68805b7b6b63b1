"""Run the full order and revenue study as a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.distribution import Distribution
from marketlens.plans.studies.approval import approval_time_distribution
from marketlens.plans.studies.baskets import SINGLE_ITEM, basket_mix
from marketlens.plans.studies.concentration import (
    TOP_ORDERS_PCT,
    category_concentration,
    gmv_top_share,
)
from marketlens.plans.studies.freight import describe_ratios
from marketlens.plans.studies.freight_geography import (
    rank_states,
    ratio_counts_by_state,
)
from marketlens.plans.studies.growth import compare_years, monthly_trend, with_growth
from marketlens.session import run_concurrently
from marketlens.sources.scratch import materialize, scratch_path
from marketlens.sources.snapshots import SnapshotTable
from marketlens.sources.tables import Source, Tables


def _growth_results(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    trend_df = materialize(monthly_trend(Tables(spark, source)))
    return {
        "monthly_trend_growth": with_growth(trend_df),
        "year_over_year": compare_years(trend_df),
    }


def _freight_results(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    counts_df = ratio_counts_by_state(Tables(spark, source))
    return {
        "freight_ratio_distribution": describe_ratios(
            Distribution.of(counts_df, "value", weight="weight")
        ),
        "freight_ratio_by_state": rank_states(counts_df),
    }


def _order_results(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    return {
        "basket_mix": basket_mix(spark, source),
        "approval_time_distribution": approval_time_distribution(spark, source),
    }


def _concentration_results(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    return {
        "gmv_top_share": gmv_top_share(spark, source),
        "category_concentration": category_concentration(spark, source),
    }


def _headline_metrics(results: dict[str, DataFrame]) -> DataFrame:
    single_item_share = F.when(
        F.col("basket_type") == SINGLE_ITEM, F.col("proportion")
    ).otherwise(0.0)
    metrics = {
        "single_item_share": results["basket_mix"].agg(F.sum(single_item_share)),
        "mean_freight_ratio": results["freight_ratio_distribution"].select("mean"),
        "mean_approval_hours": results["approval_time_distribution"].select(
            "mean_hours"
        ),
        "top_tenth_gmv_pct": results["gmv_top_share"]
        .filter(F.col("top_pct") == TOP_ORDERS_PCT)
        .select("share_pct"),
    }
    return (
        results["monthly_trend_growth"]
        .filter("is_peak")
        .agg(F.max("month").alias("peak_month"), F.max("gmv").alias("peak_gmv"))
        .withColumns({name: metric_df.scalar() for name, metric_df in metrics.items()})
    )


def revenue_study_run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the eight result tables of the revenue study and return its headline metrics.

    Common joins are computed once and reused. A rerun overwrites the tables in ``output_dir``. If it is omitted,
    the tables are temporary and last for the lifetime of the Spark application.
    """
    output_dir = output_dir or scratch_path(spark, "revenue-study")

    def publish_results(build_results) -> dict[str, DataFrame]:
        results = build_results(spark, source)
        return {
            name: SnapshotTable(spark, output_dir, name).publish(df)
            for name, df in results.items()
        }

    builders = (
        _growth_results,
        _freight_results,
        _order_results,
        _concentration_results,
    )
    published = run_concurrently(spark, publish_results, builders)
    return _headline_metrics(
        {name: df for result_group in published for name, df in result_group.items()}
    )
