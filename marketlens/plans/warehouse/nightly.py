"""The nightly pipeline: load landed files, then refresh summaries and KPIs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from marketlens.functions.dates import utc_now
from marketlens.plans.warehouse.kpi_revisions import IncrementalKpiUpdater
from marketlens.plans.warehouse.loads import LoadResult, load_drops
from marketlens.plans.warehouse.summaries import (
    refresh_daily_order_summary,
    refresh_seller_performance,
)
from marketlens.session import run_concurrently
from marketlens.sources.warehouse import Warehouse


@dataclass(frozen=True)
class NightlyResult:
    """The load result and updated KPI table from a nightly run."""

    load: LoadResult
    kpis: DataFrame


def run_nightly(
    warehouse: Warehouse,
    drop_dir: str,
    archive_dir: str,
    run_time: datetime | None = None,
) -> NightlyResult:
    """Load all pending drop dates, then refresh the summaries and update the affected KPI dates.

    Dimensions are loaded before orders, and orders before their child tables. A rejected file does not block
    the others. Every step is idempotent, so an interrupted run can be resumed by rerunning it.
    """
    spark = warehouse.spark
    load_result = load_drops(warehouse, drop_dir, archive_dir)
    steps = (
        lambda: IncrementalKpiUpdater(warehouse).revise(run_time or utc_now()),
        lambda: refresh_daily_order_summary(spark, warehouse, warehouse.folder),
        lambda: refresh_seller_performance(spark, warehouse, warehouse.folder),
    )
    kpis_df, *_ = run_concurrently(spark, lambda step: step(), steps)
    return NightlyResult(load_result, kpis_df)
