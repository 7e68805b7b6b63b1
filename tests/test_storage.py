"""Tests for snapshot tables, the jobs that maintain them, and scratch storage."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from marketlens.operators.keys import DuplicateKeyError
from marketlens.plans.catalog import all_queries
from marketlens.plans.quality.integrity import foreign_key_orphans
from marketlens.plans.statements import load_query_sql
from marketlens.plans.studies.revenue_study import revenue_study_run
from marketlens.plans.warehouse.kpis import KpiRun, upsert_daily_kpis
from marketlens.plans.warehouse.removals import cascade_delete
from marketlens.plans.warehouse.summaries import refresh_order_status_summary
from marketlens.schema import ITEMS, ORDERS
from marketlens.session import run_concurrently
from marketlens.sources.files import HadoopFileSystem
from marketlens.sources.scratch import materialize, scratch_scope
from marketlens.sources.snapshots import SnapshotTable
from marketlens.sources.tables import Tables
from tests.comparing import assert_rows_equal, connect_duckdb, collect_sorted_rows
from tests.shops import customer, make_order, make_payment, write_shop


def test_refresh_replaces_summary_without_affecting_existing_readers(spark, tmp_path):
    store = str(tmp_path / "store")
    before = write_shop(
        tmp_path / "before", shop_orders=[make_order("o1", status="created")]
    )
    after = write_shop(
        tmp_path / "after",
        shop_orders=[
            make_order("o1"),
            make_order("o2"),
            make_order("o3", status="shipped"),
        ],
    )

    previous_df = refresh_order_status_summary(spark, before, store)
    refresh_order_status_summary(spark, after, store)

    assert collect_sorted_rows(previous_df) == [("created", 1, 1, 100)]
    for current_df in (
        spark.table("order_status_summary"),
        SnapshotTable(spark, store, "order_status_summary").read(),
    ):
        assert collect_sorted_rows(current_df, "order_status", "number_of_orders") == [
            ("delivered", 2),
            ("shipped", 1),
        ]


def test_failed_publish_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "numbers", key=["id"])
    table.publish(spark.range(2))

    with pytest.raises(DuplicateKeyError, match="numbers"):
        table.upsert(spark.range(3).union(spark.range(1)))
    with pytest.raises(Exception, match="out of luck"):
        table.publish(
            spark.range(9).filter(
                F.isnull(F.assert_true(F.col("id") < 8, "out of luck"))
            )
        )

    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert (
        collect_sorted_rows(table.publish(spark.range(5, 6)))
        == collect_sorted_rows(table.read())
        == [(5,)]
    )


def test_publish_fails_when_parquet_file_would_shadow_snapshot(spark, tmp_path):
    shop = write_shop(tmp_path)
    with pytest.raises(FileExistsError, match="shop_orders.parquet"):
        SnapshotTable(spark, shop, ORDERS.name).publish(Tables(spark, shop).orders)


def test_writer_expires_only_its_own_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "totals").publish(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), "totals", own_versions_kept=2)
    for row_count in (2, 3, 4):
        table.publish(spark.range(row_count))
    assert [spark.read.parquet(version).count() for version in table.versions()] == [
        1,
        3,
        4,
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="shop_orders"):
        Tables(spark, tmp_path).read(ORDERS)


def test_kpi_upsert_updates_only_requested_dates(spark, tmp_path):
    store = str(tmp_path / "store")
    monday = datetime(2018, 1, 8)
    tuesday = datetime(2018, 1, 9)
    orders = [
        make_order("o1"),
        make_order("o2", purchased="2018-01-03 23:59:59.999999"),
    ]
    unpaid_shop = write_shop(
        tmp_path / "unpaid", shop_orders=orders, customers=[customer("c1")]
    )
    payments = [make_payment("o1"), make_payment("o2"), make_payment("o2", 2)]
    paid_shop = write_shop(
        tmp_path / "paid",
        shop_orders=orders,
        customers=[customer("c1")],
        order_payments=payments,
    )
    upsert_daily_kpis(Tables(spark, unpaid_shop), store, KpiRun(monday))

    for _ in range(2):
        kpis_df = upsert_daily_kpis(
            Tables(spark, paid_shop), store, KpiRun.for_day(tuesday, date(2018, 1, 3))
        )

    assert collect_sorted_rows(kpis_df) == [
        (date(2018, 1, 1), 0, 0, 1, monday),
        (date(2018, 1, 2), 0, 0, 0, monday),
        (date(2018, 1, 3), 1, 220, 0, tuesday),
    ]


def test_revenue_study_persists_query_results(spark, odd_shop, tmp_path):
    revenue_study_run(spark, odd_shop, str(tmp_path))
    table_names = [path.name for path in tmp_path.iterdir()]
    assert len(table_names) == 8
    for name in table_names:
        expected = (
            connect_duckdb(odd_shop)
            .execute(load_query_sql(all_queries()[name]))
            .fetchall()
        )
        assert_rows_equal(SnapshotTable(spark, str(tmp_path), name).read(), expected)


def test_cascade_delete_creates_no_orphans_and_is_idempotent(spark, odd_shop, tmp_path):
    cascade_delete(spark, odd_shop, str(tmp_path))

    before, after = (
        collect_sorted_rows(foreign_key_orphans(spark, shop))
        for shop in (odd_shop, tmp_path)
    )
    assert all(
        after_row[4] <= before_row[4]
        for before_row, after_row in zip(before, after, strict=True)
    )
    assert set(
        collect_sorted_rows(
            cascade_delete(spark, tmp_path, requests_source=odd_shop), "rows_removed"
        )
    ) == {(0,)}


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def files_exist(df) -> bool:
        return all(map(HadoopFileSystem(spark).exists, df.inputFiles()))

    unscoped_df = materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        scoped_dfs = run_concurrently(
            spark, materialize, [spark.range(1), spark.range(2)]
        )
        assert all(map(files_exist, scoped_dfs))
        raise ZeroDivisionError

    assert not any(map(files_exist, scoped_dfs))
    assert files_exist(unscoped_df) and files_exist(materialize(spark.range(3)))
