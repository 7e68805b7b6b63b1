"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.dates import utc_now
from marketlens.plans.catalog import all_queries
from marketlens.plans.delivery_time.models import DEFAULT_FOREST, ForestSettings
from marketlens.plans.delivery_time.scoring import score_shipped_orders, train_and_store
from marketlens.plans.quality.cleaning import clean_export_tables
from marketlens.plans.quality.raw_files import clean_raw_export, profile_drop_folder
from marketlens.plans.studies.revenue_study import revenue_study_run
from marketlens.plans.warehouse import summaries
from marketlens.plans.warehouse.history import partition_order_history
from marketlens.plans.warehouse.kpi_revisions import IncrementalKpiUpdater
from marketlens.plans.warehouse.kpis import KpiRun, upsert_daily_kpis
from marketlens.plans.warehouse.load_log import rejection_reasons
from marketlens.plans.warehouse.loads import (
    LoadResult,
    load_all_or_nothing,
    load_dimension_drops,
    load_export,
    load_order_drops,
)
from marketlens.plans.warehouse.nightly import run_nightly
from marketlens.plans.warehouse.removals import cascade_delete, delete_from_warehouse
from marketlens.plans.warehouse.retries import retry_orphans
from marketlens.schema import ITEMS, PAYMENTS, REMOVAL_REQUESTS, REVIEWS, SHOP_TABLES
from marketlens.session import build_session
from marketlens.sources.database import Database
from marketlens.sources.snapshots import SnapshotTable
from marketlens.sources.tables import Source, Tables
from marketlens.sources.warehouse import Warehouse
from marketlens.streaming.batches import read_parquet_stream
from marketlens.streaming.daily_totals import (
    maintain_daily_kpis,
    maintain_daily_order_summary,
)
from marketlens.streaming.drop_folder import ingest_order_drops
from marketlens.streaming.reviews import store_first_reviews

MAX_DISPLAY_ROWS = 100

SUMMARIES = {
    "order_status_summary": summaries.refresh_order_status_summary,
    "daily_order_summary": summaries.refresh_daily_order_summary,
    "seller_performance": summaries.refresh_seller_performance,
    "category_monthly_revenue": summaries.refresh_category_monthly_revenue,
    "customer_rfm": summaries.refresh_customer_rfm,
}

OPTIONS = {
    "query": {
        "choices": all_queries(),
        "metavar": "QUERY",
        "help": "a name from the list command",
    },
    "summary": {"choices": SUMMARIES},
    "table": {"choices": SHOP_TABLES},
    "--source": {
        "required": True,
        "help": "folder of tables (an export, a warehouse, a job's output) or JDBC URL",
    },
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--base": {
        "help": "folder of existing tables that the warehouse adopts without copying"
    },
    "--buckets": {
        "required": True,
        "type": int,
        "help": "buckets per table; aim at 1 GB of items in each",
    },
    "--url": {
        "required": True,
        "help": "JDBC URL of a database that has the shop's tables",
    },
    "--input": {"required": True, "help": "folder in which the files arrive"},
    "--archive": {"required": True, "help": "folder that loaded files are moved to"},
    "--output": {"required": True, "help": "folder that the results are published in"},
    "--publish": {
        "help": "folder to publish the whole result in, under the query's name"
    },
    "--requests": {
        "help": "folder that holds removal_requests.parquet (default: that of the tables)"
    },
    "--model": {"required": True, "help": "folder of the stored model"},
    "--checkpoint": {"required": True, "help": "folder for the stream's progress"},
    "--interval": {
        "help": "keep watching at this interval, such as '5 minutes', instead of stopping when idle"
    },
    "--date": {"type": date.fromisoformat, "help": "the only date to compute"},
    "--first": {
        "type": date.fromisoformat,
        "help": "first date (default: the earliest purchase)",
    },
    "--last": {
        "type": date.fromisoformat,
        "help": "last date (default: the latest purchase)",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the time to stamp KPI rows with (default: now, in UTC)",
    },
    "--trees": {"type": int, "default": DEFAULT_FOREST.trees},
    "--depth": {"type": int, "default": DEFAULT_FOREST.max_depth},
}


def _source(spark: SparkSession, given: Namespace) -> Source:
    if given.source.startswith("jdbc:"):
        return Database(spark, given.source)
    return Warehouse(spark, given.source, given.base) if given.base else given.source


def _warehouse(spark: SparkSession, given: Namespace) -> Warehouse:
    return Warehouse(spark, given.warehouse, given.base)


def _run_query(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a report, study or check."""
    df = all_queries()[given.query](spark, _source(spark, given))
    return (
        SnapshotTable(spark, given.publish, given.query).publish(df)
        if given.publish
        else df
    )


def _create_warehouse(spark: SparkSession, given: Namespace) -> None:
    """Create an empty warehouse, bucketed by ID to avoid shuffles in order joins."""
    Warehouse.create_bucketed(spark, given.warehouse, given.buckets)


def _compact_table(spark: SparkSession, given: Namespace) -> None:
    """Compact the small files of a warehouse table."""
    _warehouse(spark, given).compact(SHOP_TABLES[given.table])


def _load_export(spark: SparkSession, given: Namespace) -> LoadResult:
    """Load the nine exported CSV files into a warehouse."""
    return load_export(_warehouse(spark, given), given.input, given.archive)


def _load_orders(spark: SparkSession, given: Namespace) -> LoadResult:
    """Load order, item, payment and review files from the drop folder."""
    return load_order_drops(_warehouse(spark, given), given.input, given.archive)


def _load_dimensions(spark: SparkSession, given: Namespace) -> LoadResult:
    """Load customer, seller, product, translation and location files from the drop folder."""
    return load_dimension_drops(_warehouse(spark, given), given.input, given.archive)


def _load_strict(spark: SparkSession, given: Namespace) -> LoadResult:
    """Load files from the drop folder, accepting or rejecting each file in full."""
    return load_all_or_nothing(_warehouse(spark, given), given.input, given.archive)


def _retry_orphans(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load quarantined orphan records whose parents have since arrived, and count all orphans by outcome."""
    return retry_orphans(_warehouse(spark, given)).groupBy("table_name", "fate").count()


def _revise_kpis(spark: SparkSession, given: Namespace) -> DataFrame:
    """Update KPIs for dates affected by loads since the last revision, and list the revisions, latest first."""
    updater = IncrementalKpiUpdater(_warehouse(spark, given))
    updater.revise(given.run_time or utc_now(), night_by_night=True)
    return updater.revisions().orderBy("drop_date", "kpi_date", ascending=False)


def _run_nightly(spark: SparkSession, given: Namespace) -> LoadResult:
    """Load all files from the drop folder, refresh the summaries and update the KPIs."""
    return run_nightly(
        _warehouse(spark, given), given.input, given.archive, given.run_time
    ).load


def _count_rejects(spark: SparkSession, given: Namespace) -> DataFrame:
    """Count rejected records by file and reason, latest first."""
    reasons_df = rejection_reasons(Warehouse(spark, given.warehouse))
    return reasons_df.orderBy("drop_date", "records", ascending=False)


def _export_to_database(spark: SparkSession, given: Namespace) -> None:
    """Insert missing rows into a relational database."""
    for name, count in (
        Database(spark, given.url)
        .insert_absent(Tables(spark, _source(spark, given)))
        .items()
    ):
        print(f"{name}: {count} inserted")


def _refresh_summary(spark: SparkSession, given: Namespace) -> DataFrame:
    """Refresh a summary table."""
    return SUMMARIES[given.summary](spark, _source(spark, given), given.output)


def _kpis(spark: SparkSession, given: Namespace) -> DataFrame:
    """Upsert daily KPIs for a single date or a date range."""
    run = KpiRun(
        given.run_time or utc_now(), given.date or given.first, given.date or given.last
    )
    return upsert_daily_kpis(Tables(spark, _source(spark, given)), given.output, run)


def _clean_tables(spark: SparkSession, given: Namespace) -> DataFrame:
    """Publish cleaned copies of the nine tables."""
    return clean_export_tables(spark, _source(spark, given), given.output)


def _clean_raw(spark: SparkSession, given: Namespace) -> DataFrame:
    """Profile and clean the nine exported CSV files, and publish the results."""
    return clean_raw_export(spark, given.input, given.output)


def _profile_input_files(spark: SparkSession, given: Namespace) -> DataFrame:
    """Publish a profile of every column in the pending files without ingesting them."""
    return SnapshotTable(spark, given.output, "drop_profile").publish(
        profile_drop_folder(spark, given.input)
    )


def _publish_history(spark: SparkSession, given: Namespace) -> DataFrame:
    """Publish the order tables partitioned by purchase month."""
    return partition_order_history(spark, _source(spark, given), given.output)


def _apply_deletions(spark: SparkSession, given: Namespace) -> DataFrame:
    """Apply the removal requests to a warehouse."""
    requests_df = Tables(spark, given.requests or given.warehouse).read(
        REMOVAL_REQUESTS
    )
    return delete_from_warehouse(_warehouse(spark, given), requests_df)


def _publish_retained_tables(spark: SparkSession, given: Namespace) -> DataFrame:
    """Publish copies of the tables with the removal requests applied."""
    return cascade_delete(spark, _source(spark, given), given.output, given.requests)


def _publish_revenue_study(spark: SparkSession, given: Namespace) -> DataFrame:
    """Publish the result tables of the order and revenue study."""
    return revenue_study_run(spark, _source(spark, given), given.output)


def _train(spark: SparkSession, given: Namespace) -> None:
    """Train and save the delivery-time random forest model."""
    train_and_store(
        spark,
        _source(spark, given),
        given.model,
        ForestSettings(given.trees, given.depth),
    )


def _score(spark: SparkSession, given: Namespace) -> DataFrame:
    """Publish delivery estimates for the items in transit."""
    estimates_df = score_shipped_orders(spark, _source(spark, given), given.model)
    return SnapshotTable(spark, given.output, "delivery_estimates").publish(
        estimates_df
    )


def _stream_orders(spark: SparkSession, given: Namespace) -> None:
    """Ingest order files as they arrive in the drop folder."""
    warehouse = _warehouse(spark, given)
    ingest_order_drops(
        warehouse, given.input, given.archive, given.checkpoint, given.interval
    ).awaitTermination()


def _stream_reviews(spark: SparkSession, given: Namespace) -> None:
    """Deduplicate the review stream, storing the first row received for each review."""
    reviews_df = read_parquet_stream(spark, given.input, REVIEWS)
    store_first_reviews(
        reviews_df, _warehouse(spark, given), given.checkpoint, given.interval
    ).awaitTermination()


def _stream_kpis(spark: SparkSession, given: Namespace) -> None:
    """Update the KPI table from the payment stream."""
    payments_df = read_parquet_stream(spark, given.input, PAYMENTS)
    tables = Tables(spark, _source(spark, given))
    maintain_daily_kpis(
        payments_df, tables, given.output, given.checkpoint, given.interval
    ).awaitTermination()


def _stream_summary(spark: SparkSession, given: Namespace) -> None:
    """Update the daily order summary from the item stream."""
    items_df = read_parquet_stream(spark, given.input, ITEMS)
    tables = Tables(spark, _source(spark, given))
    maintain_daily_order_summary(
        items_df, tables, given.output, given.checkpoint, given.interval
    ).awaitTermination()


_READ_OPTIONS = ("--source", "--base")
_LOAD_OPTIONS = ("--input", "--warehouse", "--base", "--archive")
_STREAM_OPTIONS = ("--checkpoint", "--interval")

COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {
    "query": (_run_query, ("query", *_READ_OPTIONS, "--publish")),
    "create-warehouse": (_create_warehouse, ("--warehouse", "--buckets")),
    "compact": (_compact_table, ("table", "--warehouse", "--base")),
    "load-export": (_load_export, _LOAD_OPTIONS),
    "load-orders": (_load_orders, _LOAD_OPTIONS),
    "load-dimensions": (_load_dimensions, _LOAD_OPTIONS),
    "load-strictly": (_load_strict, _LOAD_OPTIONS),
    "retry-orphans": (_retry_orphans, ("--warehouse", "--base")),
    "revise-kpis": (_revise_kpis, ("--warehouse", "--base", "--run-time")),
    "nightly": (_run_nightly, (*_LOAD_OPTIONS, "--run-time")),
    "rejects": (_count_rejects, ("--warehouse",)),
    "to-database": (_export_to_database, (*_READ_OPTIONS, "--url")),
    "refresh": (_refresh_summary, ("summary", *_READ_OPTIONS, "--output")),
    "kpis": (
        _kpis,
        (*_READ_OPTIONS, "--output", "--date", "--first", "--last", "--run-time"),
    ),
    "clean": (_clean_tables, (*_READ_OPTIONS, "--output")),
    "clean-raw": (_clean_raw, ("--input", "--output")),
    "profile-drops": (_profile_input_files, ("--input", "--output")),
    "history": (_publish_history, (*_READ_OPTIONS, "--output")),
    "delete": (_apply_deletions, ("--warehouse", "--base", "--requests")),
    "survivors": (_publish_retained_tables, (*_READ_OPTIONS, "--output", "--requests")),
    "revenue-study": (_publish_revenue_study, (*_READ_OPTIONS, "--output")),
    "train": (_train, (*_READ_OPTIONS, "--model", "--trees", "--depth")),
    "score": (_score, (*_READ_OPTIONS, "--model", "--output")),
    "stream-orders": (_stream_orders, (*_LOAD_OPTIONS, *_STREAM_OPTIONS)),
    "stream-reviews": (
        _stream_reviews,
        ("--input", "--warehouse", "--base", *_STREAM_OPTIONS),
    ),
    "stream-kpis": (
        _stream_kpis,
        ("--input", *_READ_OPTIONS, "--output", *_STREAM_OPTIONS),
    ),
    "stream-summary": (
        _stream_summary,
        ("--input", *_READ_OPTIONS, "--output", *_STREAM_OPTIONS),
    ),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="marketlens", description="Marketplace analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit status 1 if a load rejected a file or an expected file was missing."""
    given = _build_parser().parse_args(argv)
    if given.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    result = given.job(build_session(), given)
    if isinstance(result, LoadResult):
        result.audit.drop("load_id", "loaded_at").orderBy(
            "drop_date", "table_name"
        ).show(MAX_DISPLAY_ROWS, truncate=40)
        return 1 if result.failures else 0
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=40)
    return 0
