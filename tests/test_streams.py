"""Tests that streaming results match the batch jobs regardless of batching, duplicate input or restarts."""

import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from marketlens.plans.warehouse.kpis import daily_kpis, kpi_table
from marketlens.plans.warehouse.summaries import (
    DAILY_ORDER_SUMMARY,
    refresh_daily_order_summary,
)
from marketlens.schema import ITEMS, ORDERS, PAYMENTS, REVIEWS
from marketlens.sources import ledgers
from marketlens.sources.ledgers import Ledger
from marketlens.sources.snapshots import SnapshotTable
from marketlens.sources.tables import Tables
from marketlens.streaming.batches import read_parquet_stream
from marketlens.streaming.daily_totals import (
    maintain_daily_kpis,
    maintain_daily_order_summary,
)
from tests.comparing import collect_sorted_rows
from tests.load_by_hand import read_shop
from tests.shops import customer, make_item, make_order, write_shop, write_table


def failing_after(func):
    """Wrap a function to raise after it runs, so a micro-batch fails after writing but before it is committed."""

    def wrapper(*args):
        func(*args)
        raise RuntimeError("power cut")

    return wrapper


def stream_with_failures(spark, monkeypatch, base_dir, shop, table, start_query) -> str:
    """Stream a table as two overlapping files, failing once between the ledger write and the aggregate update."""
    rows = read_shop(shop)[table.name]
    store = str(base_dir / "store")
    monkeypatch.setattr(ledgers, "SMALL_FILES", 2)

    def run_stream():
        stream_df = read_parquet_stream(
            spark, str(base_dir / "inbox"), table, files_per_batch=1
        )
        start_query(
            stream_df, Tables(spark, shop), store, str(base_dir / "progress")
        ).awaitTermination()

    write_table(base_dir / "inbox/1.parquet", table, rows[::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Ledger, "record", failing_after(Ledger.record))
        run_stream()
    write_table(base_dir / "inbox/2.parquet", table, rows[1::2] + rows[:50])
    run_stream()
    assert {
        len(list(partition.glob("part-*")))
        for partition in base_dir.glob("store/*_ledger/month=*")
    } == {1}
    return store


def test_streaming_kpis_match_batch_computation(spark, monkeypatch, odd_shop, tmp_path):
    store = stream_with_failures(
        spark, monkeypatch, tmp_path, odd_shop, PAYMENTS, maintain_daily_kpis
    )
    expected_df = daily_kpis(Tables(spark, odd_shop)).filter("total_orders > 0")
    assert collect_sorted_rows(
        kpi_table(spark, store).read().drop("updated_at")
    ) == collect_sorted_rows(expected_df)


def test_streaming_summary_matches_full_refresh(spark, monkeypatch, odd_shop, tmp_path):
    store = stream_with_failures(
        spark, monkeypatch, tmp_path, odd_shop, ITEMS, maintain_daily_order_summary
    )
    streamed_df = SnapshotTable(spark, store, DAILY_ORDER_SUMMARY).read()
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
        refresh_daily_order_summary(spark, odd_shop)
    )


def test_items_are_deduplicated_and_null_join_keys_do_not_match(spark, tmp_path):
    # Synthetic data: null keys and strings, duplicate items, and an empty final file.
    orders = [
        make_order("0a"),
        make_order("0A", status=None),
        make_order("o3", None),
        make_order(None),
    ]
    shop = write_shop(
        tmp_path / "shop",
        shop_orders=orders,
        customers=[customer("c1"), customer(None)],
    )
    batches = [
        [
            make_item("0a"),
            make_item("0a", price=90),
            make_item("0A", freight=None),
            make_item("o3"),
            make_item(None),
            make_item("unknown"),
        ],
        [
            make_item("0a", price=1),
            make_item("0a", 2),
            make_item("0a", 2),
            make_item("unknown"),
        ],
        [],
    ]
    store = str(tmp_path / "store")
    for batch_index, rows in enumerate(batches):
        write_table(tmp_path / f"inbox/{batch_index}.parquet", ITEMS, rows)
        items_df = read_parquet_stream(spark, str(tmp_path / "inbox"), ITEMS)
        maintain_daily_order_summary(
            items_df, Tables(spark, shop), store, str(tmp_path / "progress")
        ).awaitTermination()

    assert set(
        collect_sorted_rows(SnapshotTable(spark, store, DAILY_ORDER_SUMMARY).read())
    ) == {
        (date(2018, 1, 1), "delivered", 1, 1, 190, 20, 210),
        (date(2018, 1, 1), None, 1, 1, 100, None, None),
    }
    unmatched_df = SnapshotTable(spark, store, "item_ledger_waiting").read()
    assert sorted((row.order_id for row in unmatched_df.collect()), key=str) == [
        None,
        "o3",
        "unknown",
    ]
