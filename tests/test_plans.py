"""Tests for the physical plan properties needed to handle large and skewed data."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from marketlens.operators.keys import join_lookup, first_per_key, matching_keys
from marketlens.operators.ranking import RangePartitionedRows
from marketlens.plans.delivery_time import features
from marketlens.plans.quality.dropped_files import parse_dropped_orders
from marketlens.plans.reports.sales import gmv_running_growth
from marketlens.plans.warehouse.kpis import daily_kpis
from marketlens.sources.tables import Tables
from tests.comparing import physical_plan, collect_sorted_rows

ROWS = 30_000


@pytest.fixture
def cluster(settings):
    """Set thresholds so Spark plans a few thousand rows as it would billions on a cluster."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


@pytest.fixture
def sales(spark):
    """Return skewed sales data in which a third of the rows belong to seller 0."""
    return spark.range(0, ROWS, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS seller", "hash(id) AS amount"
    )


@pytest.fixture
def scans(settings):
    """Return a function that lists the scans of a table in a DataFrame's physical plan."""
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    return lambda df, table: [
        line for line in physical_plan(df).splitlines() if f"/{table}.parquet" in line
    ]


def test_join_to_own_aggregate_uses_skew_join(cluster, sales):
    totals = sales.groupBy("seller").agg(F.sum("amount").alias("total"))
    result = (
        join_lookup(sales, totals, ["seller"])
        .groupBy("seller")
        .agg(F.max(F.col("amount") - F.col("total")))
    )

    assert len(result.collect()) == ROWS * 2 // 3 + 1
    assert "skew=true" in physical_plan(result)


def test_skewed_group_is_split_across_range_partitions(cluster, sales):
    partition_counts = (
        RangePartitionedRows(sales, ["amount"], by=["seller"])
        .rows.groupBy(F.input_file_name())
        .count()
    )
    assert max(collect_sorted_rows(partition_counts, "count")) < (ROWS / 10,)


def test_first_per_key_deduplicates_before_shuffle(sales):
    _, before_shuffle = physical_plan(
        first_per_key(sales, ["seller"], ["amount"])
    ).split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_small_batch_filters_existing_keys_before_shuffle(spark, sales):
    plan = physical_plan(
        matching_keys(sales, spark.range(5).toDF("seller"), ["seller"])
    )
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_large_batch_joins_deduplicated_existing_keys(spark, cluster, sales):
    plan = physical_plan(
        matching_keys(sales, spark.range(5).toDF("seller"), ["seller"])
    )
    assert plan.index("SortMergeJoin") < plan.index("HashAggregate")


def test_report_prunes_columns_and_pushes_down_filters(spark, small_shop, scans):
    report = gmv_running_growth(spark, small_shop)
    (orders_scan,), (items_scan,) = scans(report, "shop_orders"), scans(
        report, "order_items"
    )
    assert "EqualTo(order_status,delivered)" in orders_scan
    assert items_scan.endswith(
        "struct<order_id:string,price:decimal(10,2),freight_value:decimal(10,2)>"
    )


def test_daily_kpis_push_date_filter_down_to_orders_scan(spark, small_shop, scans):
    day = date(2018, 6, 30)
    kpis_df = daily_kpis(Tables(spark, small_shop), day, day)
    orders_scans = scans(kpis_df, "shop_orders")
    assert all("< 2018-07-01" in scan for scan in orders_scans)
    assert sum(">= 2018-06-30" not in scan for scan in orders_scans) == 1
    plan_above_payments = physical_plan(kpis_df).split("order_payments.parquet")[0]
    assert plan_above_payments.rindex("LeftSemi") > plan_above_payments.rindex(
        "HashAggregate"
    )


def test_delivery_features_enrich_items_once_and_push_down_product_filter(
    spark, small_shop, scans, monkeypatch
):
    dfs = []
    original_materialize = features.materialize
    monkeypatch.setattr(
        features, "materialize", lambda df: dfs.append(df) or original_materialize(df)
    )
    dfs.append(features.delivery_features(spark, small_shop))
    for table in ("order_items", "sellers", "products"):
        (scan,) = (scan for df in dfs for scan in scans(df, table))
    assert "IsNotNull(product_photos_qty)" in scan


def test_parser_pushes_down_file_filter_and_splits_each_record_once(
    spark, settings, small_shop, scans
):
    settings({"spark.sql.debug.maxToStringFields": "1000"})
    parsed_df = parse_dropped_orders(spark, small_shop).filter(
        "NOT malformed AND order_status = 'shipped'"
    )
    (records_scan,) = scans(parsed_df, "drop_records")
    assert "In(file_id" in records_scan
    assert physical_plan(parsed_df).count("split(record_text") == 1
