"""Brute-force checks of queries with no SQL equivalent, and hand-computed checks of metric definitions."""

from datetime import date

import numpy as np
import pytest
from marketlens.plans.reports.deliveries import (
    delivery_punctuality,
    review_by_delay_bucket,
)
from marketlens.plans.reports.payments import multi_payment_orders
from marketlens.plans.reports.products import (
    category_review_scores,
    freight_share_by_category_state,
    product_pairs,
)
from marketlens.plans.reports.sales import monthly_gmv
from marketlens.plans.reports.sellers import (
    overall_delay,
    seller_delay_percentiles,
    seller_rank_quartiles,
)
from marketlens.plans.studies.baskets import basket_value_correlation
from marketlens.plans.studies.freight import freight_ratio_bands, item_sample
from marketlens.plans.studies.freight_geography import (
    approx_freight_quantiles,
    freight_state_rank_test,
)
from marketlens.plans.studies.punctuality import delivery_performance_study
from marketlens.plans.warehouse.summaries import (
    refresh_category_monthly_revenue,
    refresh_seller_performance,
)
from marketlens.schema import EXPORT_TABLES, GEOLOCATION, ITEMS, PRODUCTS
from tests.comparing import assert_rows_equal, connect_duckdb, collect_sorted_rows
from tests.shops import (
    customer,
    make_item,
    make_order,
    make_payment,
    make_review,
    write_shop,
)

SOLD_ITEMS_SQL = """
    SELECT *, (freight_value * 100)::BIGINT / nullif((price * 100)::BIGINT, 0) AS ratio
    FROM order_items JOIN shop_orders USING (order_id) JOIN customers USING (customer_id)
"""


@pytest.fixture(params=["medium_shop", "odd_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def test_basket_correlation_matches_numpy(spark, shop):
    value_expr = "sum(coalesce(price, 0) + coalesce(freight_value, 0))"
    baskets_sql = (
        f"SELECT count(*) > 1, {value_expr} FROM order_items GROUP BY order_id"
    )
    is_multi_item, values = np.array(
        connect_duckdb(shop).execute(baskets_sql).fetchall(), dtype=float
    ).T
    r = np.corrcoef(is_multi_item, values)[0, 1]
    n = len(is_multi_item)
    result_df = basket_value_correlation(spark, shop).select(
        "order_count", "correlation", "t_statistic"
    )
    assert_rows_equal(result_df, [(n, r, r * np.sqrt((n - 2) / (1 - r * r)))])


def test_rank_test_matches_kruskal_wallis_formula(spark, many_slices, shop):
    items = connect_duckdb(shop).execute(SOLD_ITEMS_SQL).df().dropna(subset="ratio")
    ranks = items["ratio"].rank().groupby(items["customer_state"])
    n = len(items)
    ties = items["ratio"].value_counts()
    uncorrected_h = 12 / (n * (n + 1)) * (ranks.sum() ** 2 / ranks.size()).sum() - 3 * (
        n + 1
    )
    corrected_h = uncorrected_h / (1 - (ties**3 - ties).sum() / (n**3 - n))
    result_df = freight_state_rank_test(spark, shop).select(
        "item_count", "state_count", "h_statistic"
    )
    assert_rows_equal(result_df, [(n, ranks.ngroups, corrected_h)])


def test_approximate_quantiles_are_within_rank_error(spark, shop):
    items = connect_duckdb(shop).execute(SOLD_ITEMS_SQL).df().dropna(subset="ratio")
    ratios = {
        state: np.sort(values)
        for state, values in items.groupby("customer_state")["ratio"]
    }
    estimates = collect_sorted_rows(approx_freight_quantiles(spark, shop))
    assert len(estimates) == 9 * len(ratios)
    for state, pct, n, estimate in estimates:
        rank_bounds = np.clip(
            [np.floor((pct / 100 - 0.001) * n), np.ceil((pct / 100 + 0.001) * n) + 1],
            1,
            n,
        )
        low, high = ratios[state][rank_bounds.astype(int) - 1]
        assert n == len(ratios[state]) and low <= estimate <= high


def test_item_sample_is_representative(spark, medium_shop):
    items = (
        connect_duckdb(medium_shop)
        .execute(SOLD_ITEMS_SQL)
        .df()
        .set_index(list(ITEMS.key))
    )
    items["month"], items["cheap"] = (
        items["order_purchase_timestamp"].dt.to_period("M"),
        items["price"] < 80,
    )
    sample = items.loc[collect_sorted_rows(item_sample(spark, medium_shop), *ITEMS.key)]
    assert len(sample) == 5000 and sample.index.is_unique
    for column in ("seller_id", "month", "cheap"):
        shares = items[column].value_counts(normalize=True), sample[
            column
        ].value_counts(normalize=True)
        assert shares[0].sub(shares[1], fill_value=0).abs().max() < 0.04


def clean_cell(table, field, cell):
    if table is PRODUCTS and field.name == "product_category_name" and cell is None:
        return "unknown"
    if table is ITEMS or not isinstance(cell, str):
        return cell
    return cell.strip().rjust(5 if field.is_zip else 0, "0")


@pytest.mark.parametrize(
    ("delivered", "by_instant", "rounded_days", "by_calendar_day", "by_whole_day"),
    [
        ("2018-01-04 12:00", "On Time", 0, "very early", "Early"),
        ("2018-01-09 18:00", "On Time", 0, "early", "Early"),
        ("2018-01-10 00:00", "On Time", 0, "on time", "On Time"),
        ("2018-01-10 12:00", "Late", 1, "on time", "On Time"),
        ("2018-01-12 06:00", "Late", 2, "slightly late", "Late"),
        ("2018-01-15 18:00", "Late", 6, "moderately late", "Late"),
        ("2018-01-16 00:00", "Late", 6, "very late", "Late"),
        (None, "missing", 0, "very late", "On Time"),
    ],
)
def test_late_delivery_definitions(
    spark, tmp_path, delivered, by_instant, rounded_days, by_calendar_day, by_whole_day
):
    orders = [make_order("o1", delivered=delivered, promised="2018-01-10 00:00")]
    shop = write_shop(tmp_path, shop_orders=orders, order_items=[make_item("o1")])
    assert delivery_punctuality(spark, shop).first().delivery_category == by_instant
    assert overall_delay(spark, shop).first().avg_delay_days == rounded_days
    assert review_by_delay_bucket(spark, shop).first().delay_bucket == by_calendar_day
    assert (
        delivery_performance_study(spark, shop).filter("order_count = 1").first().bucket
        == by_whole_day
    )
    assert delivery_punctuality(spark, shop, drop_missing=True).count() == (
        delivered is not None
    )


def test_monthly_aggregates_include_order_without_items(spark, tmp_path):
    shop = write_shop(
        tmp_path,
        shop_orders=[make_order("o1")],
        order_reviews=[make_review("r1", "o1")],
    )
    january = date(2018, 1, 1)
    assert collect_sorted_rows(monthly_gmv(spark, shop)) == [(january, 1, 0, 0, 0)]
    assert collect_sorted_rows(refresh_category_monthly_revenue(spark, shop)) == [
        (january, None, 0, None, None, 5)
    ]


def test_seller_metrics_for_order_with_two_reviews(spark, tmp_path):
    shop = write_shop(
        tmp_path,
        shop_orders=[make_order("o1", delivered="2018-01-08 12:00")],
        order_items=[make_item("o1", price="100")],
        order_reviews=[make_review("r1", "o1", 4), make_review("r2", "o1", 5)],
    )
    metrics = ("total_revenue", "average_review_score")
    assert collect_sorted_rows(seller_rank_quartiles(spark, shop), *metrics) == [
        (200, 4.5)
    ]
    assert collect_sorted_rows(refresh_seller_performance(spark, shop), *metrics) == [
        (100, 9)
    ]
    assert collect_sorted_rows(
        refresh_seller_performance(spark, shop, mean_per_order=True), *metrics
    ) == [(100, 4.5)]


def test_product_pairs_for_basket_with_repeated_product(spark, tmp_path):
    shop = write_shop(
        tmp_path,
        order_items=[
            make_item("o1", 1, "A"),
            make_item("o1", 2, "A"),
            make_item("o1", 3, "B"),
        ],
    )
    assert collect_sorted_rows(product_pairs(spark, shop)) == [
        ("A", None, "B", None, 2)
    ]
    assert collect_sorted_rows(
        product_pairs(spark, shop, distinct_orders=True), "times_together"
    ) == [(1,)]


def test_long_payment_sequence_preserves_ordering(spark, tmp_path):
    methods = ["voucher" if position % 7 else "boleto" for position in range(10_000)]
    payments = [
        make_payment("o1", position, method)
        for position, method in enumerate(methods, start=-5)
    ]
    vouchers_only = [make_payment("o2", 1, "voucher"), make_payment("o2", 2, "voucher")]
    result_df = multi_payment_orders(
        spark, write_shop(tmp_path, order_payments=payments[::-1] + vouchers_only)
    )
    assert collect_sorted_rows(result_df) == [
        ("o1", "boleto, voucher", ", ".join(methods), 10_000, 1_100_000, 1, 1)
    ]


def test_groups_exactly_at_size_threshold(spark, tmp_path):
    order_ids = [f"o{number}" for number in range(30)]
    shop = write_shop(
        tmp_path,
        shop_orders=[make_order(order_id) for order_id in order_ids],
        order_items=[
            make_item(order_id, seller="s1" if order_id in order_ids[:20] else "s2")
            for order_id in order_ids
        ],
        order_reviews=[make_review(f"r{number}", "o1") for number in range(50)],
    )
    assert category_review_scores(spark, shop).count() == 0
    assert collect_sorted_rows(seller_delay_percentiles(spark, shop), "seller_id") == [
        ("s1",)
    ]
    assert freight_share_by_category_state(spark, shop).count() == 1


def test_mean_of_repeating_decimals_rounds_half_up(spark, tmp_path):
    one_third_items = [
        make_item("o1", position, price="3", freight="1") for position in (1, 2, 3)
    ]
    items = [*one_third_items, make_item("o1", 4, price="50", freight="0.01")]
    shop = write_shop(tmp_path, shop_orders=[make_order("o1")], order_items=items)
    assert (
        str(freight_share_by_category_state(spark, shop, min_orders=1).first()[2])
        == "25.01"
    )


def test_freight_ratios_at_band_boundaries(spark, tmp_path):
    amounts = [("10", "0"), ("5.80", "0.29"), ("1.40", "0.07"), ("10", "0.51")]
    items = [
        make_item("o1", n, price=price, freight=freight)
        for n, (price, freight) in enumerate(amounts)
    ]
    shop = write_shop(
        tmp_path,
        shop_orders=[make_order("o1")],
        customers=[customer("c1")],
        order_items=items,
    )
    non_empty_bands_df = freight_ratio_bands(spark, shop).filter("item_count > 0")
    assert collect_sorted_rows(non_empty_bands_df, "band_number", "item_count") == [
        (1, 2),
        (2, 1),
    ]
