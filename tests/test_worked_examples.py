"""Small edge cases for each query, with expected results computed by hand, independently of the project's SQL."""

import math
from datetime import date

import pytest

from marketlens.plans.delivery_time.evaluation import promise_baseline_accuracy
from marketlens.plans.delivery_time.features import (
    shipment_facts,
    shipment_gaps,
    zip_centroids,
)
from marketlens.plans.quality.dropped_files import (
    constraint_violations,
    drop_file_verdicts,
)
from marketlens.plans.quality.integrity import stored_rule_violations
from marketlens.plans.reports.customers import (
    cohort_repeat_rate,
    customer_lifetime_value,
)
from marketlens.plans.reports.payments import payment_method_mix
from marketlens.plans.reports.products import top_categories
from marketlens.plans.reports.sellers import top_sellers
from marketlens.plans.studies.concentration import (
    category_concentration,
    top_categories_with_other,
)
from marketlens.plans.studies.growth import monthly_trend_growth, year_over_year
from marketlens.plans.warehouse.summaries import refresh_customer_rfm
from marketlens.schema import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS
from tests.comparing import assert_rows_equal
from tests.shops import (
    csv_record,
    customer,
    make_item,
    make_location,
    make_order,
    make_payment,
    product,
    make_review,
    seller,
    write_shop,
)


@pytest.fixture
def shop(tmp_path):
    return lambda **rows: write_shop(tmp_path, **rows)


def test_tie_at_rank_ten_is_broken_by_name_ascending(spark, shop):
    names = [*"abcdefghi", "Z", "j"]
    shop_dir = shop(
        shop_orders=[
            make_order("o1"),
            make_order("o2"),
            make_order("o3", status="shipped"),
        ],
        products=[product(name, name) for name in names],
        category_translation=[("a", "first")],
        order_items=[
            *(
                make_item("o1", position, name, name, 5 if name in "Zj" else 10)
                for position, name in enumerate(names)
            ),
            make_item("o2", 1, "a", "j", None),
            make_item("o3", 1, "a", "j", 20),
        ],
    )
    tied_categories = [(name, 10, 10.0) for name in "bcdefghi"]
    assert_rows_equal(
        top_categories(spark, shop_dir),
        [("first", 30, 15.0), *tied_categories, ("Z", 5, 5.0)],
    )
    by_orders = [("orders", 1, "j", 5, 2), ("orders", 2, "Z", 5, 1)]
    by_orders += [
        ("orders", rank, name, 10, 1) for rank, name in enumerate("abcdefgh", 3)
    ]
    by_revenue = [
        ("revenue", rank, name, 10, 1) for rank, name in enumerate("abcdefghi", 1)
    ]
    assert_rows_equal(
        top_sellers(spark, shop_dir),
        [*by_orders, *by_revenue, ("revenue", 10, "Z", 5, 1)],
    )


def test_average_installments_round_half_up(spark, shop):
    payments = [
        make_payment("nowhere", seq, "boleto", int(seq == 1), value=seq)
        for seq in range(1, 9)
    ]
    shop_dir = shop(order_payments=[*payments, make_payment("o1", 1, "Boleto", 3, 0)])
    mix_df = payment_method_mix(spark, shop_dir).selectExpr(
        "* EXCEPT (average_number_of_installments)"
    )
    assert_rows_equal(mix_df, [("boleto", 8, 36), ("Boleto", 1, 0)])
    averages_df = payment_method_mix(spark, shop_dir).selectExpr(
        "string(average_number_of_installments)"
    )
    assert_rows_equal(averages_df, [("0.13",), ("3.00",)])


def test_repeat_purchase_window_includes_day_ninety(spark, shop):
    reorder_times = {"ann": "2018-04-02 09:59:59", "bob": "2018-04-02 10:00:00"}
    shop_dir = shop(
        customers=[
            *(customer(f"{name}{n}", name) for name in reorder_times for n in (1, 2)),
            customer("cy1", "cy"),
        ],
        shop_orders=[
            *(
                make_order(f"{name}1", f"{name}1")
                for name in ("ann", "bob", "cy", "lost", "gone")
            ),
            *(
                make_order(f"{name}2", f"{name}2", "canceled", purchased)
                for name, purchased in reorder_times.items()
            ),
        ],
        order_items=[
            make_item("ann1"),
            make_item("ann2"),
            make_item("bob1", freight=None),
            make_item("cy1", price=1),
            make_item("lost1"),
        ],
    )
    assert_rows_equal(
        cohort_repeat_rate(spark, shop_dir), [(date(2018, 1, 1), 3, 1, 100 / 3)]
    )
    # The two orders with no matching customer count as one extra repeat buyer; bob's lifetime value is null.
    assert_rows_equal(
        customer_lifetime_value(spark, shop_dir),
        [("repeat", 165.0, 2.0), ("one time", 11.0, 1.0)],
    )


def test_rfm_quintiles_put_extra_customer_in_first_bucket(spark, shop):
    shop_dir = shop(
        customers=[customer(name, name) for name in "abcdef"],
        shop_orders=[
            *(
                make_order(name, name, purchased=f"2018-01-0{day} 23:00:00")
                for day, name in enumerate("abcdef", 1)
            ),
            make_order("again", "a"),
            make_order("latest", "a", "canceled", "2018-01-10 01:00:00"),
        ],
        order_items=[make_item("b", freight=None), make_item("c")],
    )
    expected = [
        ("a", 9, 2, 0, 1, 5, 1),
        ("b", 8, 1, 100, 1, 1, 4),
        ("c", 7, 1, 110, 2, 1, 5),
    ]
    expected += [
        ("d", 6, 1, 0, 3, 2, 1),
        ("e", 5, 1, 0, 4, 3, 2),
        ("f", 4, 1, 0, 5, 4, 3),
    ]
    assert_rows_equal(refresh_customer_rfm(spark, shop_dir), expected)


def test_growth_requires_at_least_400_orders_per_month(spark, shop):
    order_counts = {"2017-01": 400, "2017-02": 399, "2018-01": 500, "2018-02": 500}
    orders = [
        make_order(f"{month}/{n}", purchased=f"{month}-15")
        for month, count in order_counts.items()
        for n in range(count)
    ]
    shop_dir = shop(
        shop_orders=orders,
        order_items=[make_item(order[0], price=2, freight=None) for order in orders],
    )
    trend_df = monthly_trend_growth(spark, shop_dir).select(
        "month", "is_peak", "orders_growth", "freight_growth"
    )
    expected = [
        (date(2017, 1, 1), False, None, None),
        (date(2017, 2, 1), False, None, None),
    ]
    assert_rows_equal(
        trend_df,
        [
            *expected,
            (date(2018, 1, 1), True, 25.0, None),
            (date(2018, 2, 1), False, 0.0, None),
        ],
    )
    expected = [
        (1, 400, 500, 800, 1000, 25.0, 25.0),
        (2, None, 500, None, 1000, None, None),
    ]
    assert_rows_equal(
        year_over_year(spark, shop_dir),
        expected + [(month, *[None] * 6) for month in range(3, 9)],
    )


def test_top_decile_of_nineteen_orders_contains_one_order(spark, shop):
    large_order_items = [
        make_item("a", 1, "p1", price=50),
        make_item("a", 2, "p2", price=10),
        make_item("b", 1, "p1", price=70),
    ]
    shop_dir = shop(
        order_items=[
            *large_order_items,
            *(make_item(f"o{n}", 1, "p3", price=1) for n in range(17)),
        ],
        products=[
            product("p1", "bola"),
            product("p2", "untranslated"),
            product("p3", "cama"),
        ],
        category_translation=[("bola", "balls"), ("cama", "beds")],
    )
    balls_row = "balls", 60, 140, 300 / 7, 75.0, 87.5, 300 / 7 / 87.5, 75 / 87.5
    assert_rows_equal(
        category_concentration(spark, shop_dir),
        [balls_row, ("unknown", 20, 20, 100.0, 25.0, 12.5, 8.0, 2.0)],
    )
    expected = [
        (1, "balls", 60, 75.0),
        (2, "unknown", 20, 25.0),
        (6, "Other Categories", 0, 0.0),
    ]
    assert_rows_equal(top_categories_with_other(spark, shop_dir), expected)


def test_shipment_features_and_baseline_for_quarter_equator_distance(spark, shop):
    timestamps = {
        "approved": "2018-01-01 11:00:00",
        "handed_over": "2018-01-02",
        "promised": "2018-01-11 09:00:00",
    }
    deliveries = {
        "o1": "2018-01-08 10:00:00",
        "o2": "2018-01-14 10:00:00",
        "o3": "2018-01-09",
    }
    locations = [
        make_location("1000", 0, 0),
        make_location("1000", 0, 0),
        make_location("1000", 0, 3, "Vila"),
        make_location(" 01000", 0, -3),
    ]
    shop_dir = shop(
        geolocation=[*locations, make_location("02000", 0, 90)],
        sellers=[seller("s1", zip_prefix="1000")],
        customers=[customer("c1", state="RJ", zip_prefix="2000")],
        products=[product("p1", None), product("p2", weight=None)],
        shop_orders=[
            make_order(order_id, delivered=delivered, **timestamps)
            for order_id, delivered in deliveries.items()
        ],
        order_items=[
            make_item("o1"),
            make_item("o2"),
            make_item("o3", product="p2"),
            make_item("o3", 2, "p2", price=None),
        ],
    )
    assert_rows_equal(
        zip_centroids(spark, shop_dir),
        [("01000", 3, 0.0, 0.0), ("02000", 1, 0.0, 90.0)],
    )
    expected_shipment = (
        "o1",
        1,
        "p1",
        "s1",
        100,
        10,
        "unknown",
        "SP",
        "RJ",
        0.0,
        0.0,
        0.0,
        90.0,
        6371 * math.pi / 2,
    )
    assert_rows_equal(
        shipment_facts(spark, shop_dir).filter("order_id = 'o1'"), [expected_shipment]
    )
    assert_rows_equal(
        shipment_gaps(spark, shop_dir), [("product_weight_g", 2, 1), ("price", 1, 0)]
    )
    # The baseline estimate is 9 whole days; the two items with no missing features took 7 and 13 days.
    expected = 2, 1.0, 3.0, 10.0, math.sqrt(10), 1 - 10 / 9, 50.0, 50.0, 100.0
    assert_rows_equal(promise_baseline_accuracy(spark, shop_dir), [expected])


def test_file_statuses_and_constraint_violations_for_daily_drop(spark, shop):
    headers = {
        "customers": ",".join(CUSTOMERS.columns),
        "products": ",".join([*PRODUCTS.columns, "cable_length"]).replace(
            "length", "lenght"
        ),
        "shop_orders": ",".join(ORDERS.columns),
        "order_payments": ",".join(PAYMENTS.columns).replace("order_id", "Order_id"),
    }
    customers = [
        customer("c1", zip_prefix="1000"),
        customer("c1"),
        customer("", state="sp", city="x" * 61),
        "a,b",
    ]
    records = [(0, row) for row in customers] + [
        (1, (*product("p1"), "3 m")),
        (3, make_payment("o1")),
    ]
    shop_dir = shop(
        drop_files=[
            (file_id, "2018-09-01", *table_header)
            for file_id, table_header in enumerate(headers.items())
        ],
        drop_records=[
            (record_id, file_id, csv_record(row))
            for record_id, (file_id, row) in enumerate(records)
        ],
        order_reviews=[
            make_review("r1", "o1", message="x" * length) for length in (400, 401)
        ],
    )
    expected = [
        ("customers", 4, "", "", 2, "rejected"),
        ("products", 1, "", "cable_lenght", 0, "accepted"),
    ]
    expected += [("shop_orders", 0, "", "", 0, "empty")]
    expected += [("order_payments", 1, "order_id", "Order_id", None, "bad_header")]
    expected += [
        (name, None, None, None, None, "absent")
        for name in ("order_items", "order_reviews")
    ]
    assert_rows_equal(drop_file_verdicts(spark, shop_dir).drop("drop_date"), expected)
    expected = [
        ("*", "key", 1, 1),
        ("*", "shape", 1, 3),
        ("customer_id", "required", 1, 2),
    ]
    expected += [("customer_state", "value", 1, 2), ("customer_city", "length", 1, 2)]
    assert_rows_equal(
        constraint_violations(spark, shop_dir).drop("table_name"), expected
    )
    violations_df = stored_rule_violations(spark, shop_dir).select(
        "table_name", "column_name", "rule", "violations"
    )
    assert_rows_equal(
        violations_df,
        [
            ("order_reviews", "review_comment_message", "length", 1),
            ("order_reviews", "*", "key", 1),
        ],
    )
