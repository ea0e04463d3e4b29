"""Test audit and report jobs on synthetic edge cases with hand-calculated expected results."""

import math
from datetime import date
from hashlib import md5

import pytest

from orderloom.datasets import (
    CATEGORIES,
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from orderloom.named_jobs import named_queries
from tests.samples import FEBRUARY, JANUARY, MARCH, make_raw_row, write_exports
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("interpreted")

APRIL = date(2024, 4, 1)
DIMENSION_ROWS = {CUSTOMERS: [("c",)], SELLERS: [("s",)], PRODUCTS: [("p",)]}


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on rows of leading column values. A trailing date sets the row's export date."""

    def to_raw_row(dataset, row):
        has_export_date = isinstance(row[-1], date)
        return (
            make_raw_row(dataset, *row[:-1], on=row[-1])
            if has_export_date
            else make_raw_row(dataset, *row)
        )

    def run_job(job_name, exports):
        rows = {
            dataset: [to_raw_row(dataset, row) for row in exports[dataset]]
            for dataset in exports
        }
        return named_queries()[job_name](spark, write_exports(tmp_path, rows))

    return run_job


def make_order(
    order_id,
    bought=None,
    delivered=None,
    estimated=None,
    status=None,
    customer="c",
    handoff=None,
):
    return order_id, customer, status, bought, None, handoff, delivered, estimated


def items(order_id, *products_and_prices):
    indexed_items = enumerate(products_and_prices)
    return [
        (order_id, str(item_id), product, "s", price)
        for item_id, (product, price) in indexed_items
    ]


def test_dq_rules_flag_violations_and_respect_boundaries(run):
    rows = [
        ("o", "1", "p", "s", "10", "50"),
        ("o", "2", "p", "s", "10", "50.01"),
        ("o", "3", "p", "s", "-1", "1"),
        ("o", "4", "P", None, None, "9"),
        ("bare", "1", "p", "s", "0", "0"),
    ]
    orders = [make_order("o", "2024-01-05"), make_order("bare", customer="c ")]
    negative_price_rules = ("negative_price", "non_positive_value", "excessive_freight")
    incomplete_item_rules = ("missing_amount", "unknown_product", "unknown_seller")
    incomplete_order_rules = ("non_positive_value", "unknown_customer", "unknown_date")
    expected = [
        ("o", 2, "excessive_freight", 10.0, 50.01),
        *(("o", 3, rule, -1.0, 1.0) for rule in negative_price_rules),
        *(("o", 4, rule, None, 9.0) for rule in incomplete_item_rules),
        *(("bare", 1, rule, 0.0, 0.0) for rule in incomplete_order_rules),
    ]
    assert_rows(
        run("dq_violating_rows", {**DIMENSION_ROWS, ORDERS: orders, ITEMS: rows}),
        expected,
    )


def test_item_with_two_unknown_ids_counts_as_unmatched_once(run):
    exports = {
        ORDERS: [make_order("o", "2024-01-05"), make_order("undated")],
        ITEMS: [
            ("o", "1", "p", "s", "10", "1"),
            ("o", "2", "x", None, "20", "2"),
            ("o", "3", "x", "s", "40", None),
            ("undated", "1", "p", "s", "5", "1"),
        ],
        PAYMENTS: [("o", "1", "0")],
        REVIEWS: [("r", "undated", "4")],
    }
    expected = [
        ("2024-01", 3, 0, 1, 2, 0, 3, 2 / 3, 22.0),
        (None, 1, 0, 0, 0, 1, 0, 0.0, 0.0),
    ]
    assert_rows(run("dq_monthly_completeness", DIMENSION_ROWS | exports), expected)


def test_sanity_checks_allow_equal_timestamps_and_flag_one_second_early(run):
    noon = "2024-03-10 12:00:00"
    before_noon = "2024-03-10 11:59:59"
    exports = {
        ORDERS: [
            ("equal", "c", "delivered", noon, noon, noon, noon),
            (
                "early",
                "c",
                None,
                noon,
                before_noon,
                "2024-03-10 11:59:00",
                "2024-03-09 12:00:00",
            ),
            ("timeless", "c", " Delivered "),
            (None, "c", "delivered"),
        ],
        REVIEWS: [("a", "equal", "1"), ("b", "equal", "5"), ("c", "equal", None)]
        + [("d", "timeless", "0"), ("e", "timeless", "6"), ("f", "no order", "9")],
    }
    expected = [
        ("early", "approved_before_purchase", 1),
        ("early", "handoff_before_approval", 59),
        ("early", "delivered_before_handoff", 86_340),
        ("early", "delivered_before_purchase", 86_400),
        ("timeless", "delivered_without_time", None),
        ("timeless", "score_out_of_range", None),
    ]
    assert_rows(run("order_sanity_violations", exports), expected)


def test_payments_are_reconciled_to_the_cent(run):
    order_ids = ("exact", "over", "under", "unpaid", "gap", None)
    exports = {
        ITEMS: [
            *((order_id, "1", "p", "s", "0.10", "0.20") for order_id in order_ids),
            ("gap", "2", "p", "s", "7"),
        ],
        PAYMENTS: [
            *[("exact", "1", "0.3")] * 2,
            ("over", "1", "0.305"),
            ("under", "1", "0.2"),
            ("under", "2", "0.09"),
            ("gap", "1", "0.30"),
            ("itemless", "1", None),
        ],
    }
    expected = [
        ("exact", 0.3, 0.3, 0.0, "matched"),
        ("over", 0.3, 0.31, 0.01, "overpaid"),
        ("under", 0.3, 0.29, -0.01, "underpaid"),
        ("unpaid", 0.3, None, None, "no_payments"),
        ("gap", 0.3, 0.3, 0.0, "incomplete"),
        ("itemless", None, None, None, "no_items"),
    ]
    assert_rows(run("payment_reconciliation", exports), expected)


def test_duplicate_keys_conflict_only_when_values_differ_in_latest_export(run):
    payments = [
        ("respelt", "1", "5"),
        ("respelt", "1.0", " 5.00"),
        ("single", "1", "5"),
    ]
    payments += [
        ("settled", "1", "1"),
        ("settled", "1", "2"),
        ("settled", "1", "2", FEBRUARY),
    ]
    payments += [(None, None, "1"), (None, "n/a", None)]
    reviews = [("r", "o", "5", "good"), ("r", "o", "5", "Good")]
    report = run(
        "duplicate_key_report", {PAYMENTS: payments, REVIEWS: reviews}
    ).collect()
    expected = [
        ("raw_order_payments", 8, 4, 3, 2, 1),
        ("raw_order_reviews", 2, 1, 1, 1, 1),
    ]
    assert_rows([row for row in report if any(row[1:])], expected)
    assert len(report) == 8


def test_null_foreign_keys_are_not_orphans_but_empty_strings_are(run):
    exports = {
        ORDERS: [make_order("o"), make_order("itemless", customer=None)],
        ITEMS: [
            ("o", "1", "p", "s"),
            ("O", "1", "", None),
            ("O", "2", "", "s"),
            (None, "1", "p", "t"),
        ],
        CUSTOMERS: [("c", "b", " 01037 ")] * 2,
        SELLERS: [("s", "1037")],
        PRODUCTS: [("p", "casa ")],
        CATEGORIES: [(" casa",)],
        GEOLOCATION: [("01037",)] * 2,
    }
    expected = [
        ("items_orders", 4, 1, 2, 1),
        ("items_products", 4, 0, 2, 1),
        ("items_sellers", 4, 1, 1, 1),
        ("orders_items", 2, 0, 1, 1),
        ("orders_customers", 2, 1, 0, 0),
        ("payments_orders", 0, 0, 0, 0),
        ("reviews_orders", 0, 0, 0, 0),
        ("products_categories", 1, 0, 0, 0),
        ("customers_geolocation", 1, 0, 0, 0),
        ("sellers_geolocation", 1, 0, 1, 1),
    ]
    assert_rows(run("source_orphans", exports), expected)


def test_city_overrides_are_accent_sensitive_and_case_insensitive(run):
    exports = {
        GEOLOCATION: [("1", "0", "0", "vále", "AA")],
        CUSTOMERS: [
            ("same", "b", "1", " VÁLE ", "aa"),
            ("plain", "b", "1", "vale", "AA"),
            (None, "b", "01", "serra", "AA"),
            ("blank", "b", "1", None, ""),
        ],
        SELLERS: [("s", "1", "serra", None)],
    }
    expected = [
        ("customer", "AA", 3, 1, 1, 0),
        ("customer", "", 1, 0, 0, 1),
        ("seller", None, 1, 0, 1, 0),
    ]
    assert_rows(run("geolocation_overrides", exports), expected)


def test_arrival_delay_uses_earliest_export_per_key(run):
    exports = {
        ORDERS: [make_order("o", "2023-12-31 23:59:59"), make_order("undated")],
        ITEMS: [
            ("o", "1"),
            ("o", "1", MARCH),
            ("o", "2"),
            ("o", "3", MARCH),
            ("undated", "1"),
        ],
    }
    expected = [
        ("raw_orders", 1, 1, 1.0),
        ("raw_order_items", 1, 2, 2 / 3),
        ("raw_order_items", 3, 1, 1.0),
    ]
    assert_rows(run("export_arrival_delays", exports), expected)


def test_negative_review_increases_use_previous_calendar_month_and_break_ties_by_name(
    run,
):
    sales_by_month = {"2023-12": "aaaB", "2024-01": "aaaaBccdeNNN", "2024-03": "a"}
    exports = {
        PRODUCTS: [*((name, name) for name in "aBcde"), ("N", None)],
        ORDERS: [make_order(month, f"{month}-15") for month in sales_by_month],
        ITEMS: [
            row
            for month in sales_by_month
            for row in items(
                month, *((product_id, "1") for product_id in sales_by_month[month])
            )
        ],
        REVIEWS: [("r", month, "2") for month in sales_by_month],
    }
    january_rows = [(1, "c", 2, 0, 2), (2, "a", 4, 3, 1), (3, "d", 1, 0, 1)]
    expected = [
        *(("2024-01", *row) for row in january_rows),
        ("2024-03", 1, "a", 1, 0, 1),
    ]
    assert_rows(run("sharpest_negative_review_rises", exports), expected)


def test_lateness_is_in_calendar_days_and_each_order_counts_once(run):
    delivery_times = {
        "a": "10 23:59:59",
        "b": "10 00:00:00",
        "c": "09 23:59:59",
        "unscored": "12 08:00:00",
    }
    exports = {
        ORDERS: [
            make_order(order_id, None, f"2024-01-{day_time}", "2024-01-10")
            for order_id, day_time in delivery_times.items()
        ],
        REVIEWS: [
            ("1", "a", "2"),
            ("2", "a", "3"),
            ("1", "b", "2"),
            ("1", "c", "5"),
            ("1", "unscored"),
        ],
    }
    assert_rows(
        run("lateness_review_impact", exports),
        [(0, 2, 2.25, 1, 0.5), (-1, 1, 5.0, 0, 0.0)],
    )


def test_rolling_late_rate_uses_thirty_day_window(run):
    delivery_times = {"a": "2024-01-01 00:00:01", "b": "2024-01-30", "c": "2024-01-31"}
    exports = {
        ORDERS: [
            make_order(order_id, None, delivered_at, delivered_at[:10])
            for order_id, delivered_at in delivery_times.items()
        ],
        ITEMS: [
            *((order_id, "1", "p", "s") for order_id in delivery_times),
            ("a", "2", "p", "s"),
            ("a", "3", "p", "x"),
        ],
    }
    expected = [
        ("s", date(2024, 1, 1), 2, 2, 2, 1.0),
        ("s", date(2024, 1, 30), 1, 3, 2, 2 / 3),
        ("s", date(2024, 1, 31), 1, 2, 0, 0.0),
    ]
    assert_rows(run("seller_rolling_late_rate", DIMENSION_ROWS | exports), expected)


def test_shipping_lane_averages_ignore_nulls_per_metric(run):
    exports = {
        GEOLOCATION: [
            ("1", "0", "0", "x", "AA"),
            ("2", "0", "90", "x", "BB"),
            ("3", "95", "0", "x", "BB"),
        ],
        SELLERS: [("s", "1")],
        CUSTOMERS: [("c", "b", "2"), ("off", "b", "3")],
        ORDERS: [
            make_order(
                "o",
                "2024-01-01 23:00:00",
                "2024-01-06",
                "2024-01-05",
                handoff="2024-01-02",
            ),
            make_order("back", "2024-01-05", customer="off", handoff="2024-01-03"),
        ],
        ITEMS: [
            ("o", "1", "p", "s", "1", "4"),
            ("back", "1", "p", "s", "1", "5"),
            ("o", "2", "p", "x"),
        ],
    }
    expected = [("AA", "BB", 2, 6371 * math.pi / 2, 4.5, -0.5, 4.0, 1.0)]
    assert_rows(run("shipping_lane_performance", exports), expected)


def test_order_is_overdue_from_estimated_delivery_date_until_delivered(run):
    orders = [
        make_order("slow", "2024-01-01", "2024-01-04 08:00:00", "2024-01-03"),
        make_order("same day", "2024-01-01", "2024-01-01 20:00:00", "2023-12-01"),
        make_order("unpromised", "2024-01-04"),
        make_order("called off", "2024-01-09", status="canceled"),
    ]
    daily_counts = [(2, 1, 0), (0, 1, 0), (0, 1, 1), (1, 1, 0)]
    expected = [
        (date(2024, 1, day), *counts)
        for day, counts in enumerate(daily_counts, start=1)
    ]
    assert_rows(run("open_order_backlog", {ORDERS: orders}), expected)


def test_rollup_separates_null_groups_from_subtotals_and_counts_distinct_orders(run):
    exports = {
        PRODUCTS: [("p", "a"), ("none", None)],
        ORDERS: [make_order("o", "2024-01-05"), make_order("undated")],
        ITEMS: items("o", ("p", "1"), ("none", "2"), ("unlisted", "4"))
        + items("undated", ("p", None)),
    }
    expected = [
        ("month", "Unassigned", "a", "2024-01", 1, 1, 1.0, None),
        ("month", "Unassigned", "a", None, 1, 1, None, None),
        ("month", "Unassigned", None, "2024-01", 1, 1, 2.0, None),
        ("category", "Unassigned", "a", None, 2, 2, 1.0, None),
        ("category", "Unassigned", None, None, 1, 1, 2.0, None),
        ("family", "Unassigned", None, None, 3, 2, 3.0, None),
        ("total", None, None, None, 3, 2, 3.0, None),
    ]
    assert_rows(run("category_sales_rollup", exports), expected)


def test_top_products_breaks_ties_by_code_point_and_limits_to_five(run):
    sales = [
        *((product_id, "5") for product_id in "dcbaZ"),
        ("e", "9"),
        ("e", "-3"),
        ("e", None),
    ]
    exports = {
        PRODUCTS: [(product_id,) for product_id in "abcdeZ"],
        ORDERS: [make_order("o", "2024-01-05")],
        ITEMS: items("o", *sales),
    }
    ranked = [
        (1, "e", 6.0, 2),
        *(
            (rank, product_id, 5.0, 1)
            for rank, product_id in enumerate("Zabc", start=2)
        ),
    ]
    assert_rows(
        run("top_products_per_category", exports),
        [(None, "2024-01", *r) for r in ranked],
    )


def test_next_abc_class_starts_at_exactly_80_and_95_percent(run):
    sales = [
        ("a", "79.99"),
        ("a", "0.01"),
        ("b", "15"),
        ("d", "2.5"),
        ("c", "2.5"),
        ("c", "-9"),
        ("z", "0"),
    ]
    expected = [("a", 80.0, 1, 0.8, "A"), ("b", 15.0, 2, 0.95, "B")]
    expected += [("c", 2.5, 3, 0.975, "C"), ("d", 2.5, 4, 1.0, "C")]
    assert_rows(
        run(
            "product_abc_classes",
            {ORDERS: [make_order("o")], ITEMS: items("o", *sales)},
        ),
        expected,
    )


def test_audit_sample_selects_twenty_lowest_hashes_per_stratum(run):
    exports = {
        ORDERS: [make_order("o", "2024-01-05"), make_order("undated")],
        ITEMS: [*items("o", *[("p", None)] * 30), ("undated", None, "unlisted")],
    }
    sampled_ids = sorted(
        range(30), key=lambda item_id: md5(f"o:{item_id}".encode()).hexdigest()
    )[:20]
    expected = [
        ("o", item_id, "2024-01", "Unassigned", None, 30) for item_id in sampled_ids
    ]
    expected.append(("undated", None, None, None, None, 1))
    assert_rows(run("fact_audit_sample", DIMENSION_ROWS | exports), expected)


def test_cohort_retention_uses_calendar_month_boundaries(run):
    exports = {
        CUSTOMERS: [
            ("home", "returns"),
            ("office", "returns"),
            ("c", "leaves"),
            ("anonymous", None),
        ],
        ORDERS: [
            make_order("1", "2023-12-31 23:59:59", customer="home"),
            make_order("2", "2024-01-01", customer="office", status="canceled"),
            make_order("3", "2024-01-20", customer="home"),
            make_order("4", "2023-12-01"),
            make_order("5", "2023-11-01", customer="anonymous"),
            make_order(None, "2023-11-01"),
        ],
    }
    expected = [("2023-12", 0, 2, 2, 2, 1.0), ("2023-12", 1, 2, 1, 2, 0.5)]
    assert_rows(run("buyer_cohort_retention", exports), expected)


def test_reverting_to_earlier_values_creates_new_product_version(run):
    def make_product(category, photo_count, weight, export_date):
        return "p", category, None, None, photo_count, weight, export_date

    rows = [
        make_product("casa", "1", "10", JANUARY),
        make_product(" casa", "2", "10.0", FEBRUARY),
    ]
    rows += [
        make_product("casa", "1", None, MARCH),
        make_product("casa", "2", "10", MARCH),
    ]
    rows += [make_product("casa", "1", "10", APRIL), (None, "casa")]
    periods = [
        (1, 10.0, JANUARY, MARCH),
        (2, None, MARCH, APRIL),
        (3, 10.0, APRIL, None),
    ]
    expected = [
        ("p", version, "casa", weight, None, None, None, *valid_range)
        for version, weight, *valid_range in periods
    ]
    assert_rows(run("product_change_history", {PRODUCTS: rows}), expected)


def test_term_counts_once_per_review_and_requires_six_reviews(run):
    reviews = [("1", "Late, LATE! five")] * 5 + [
        ("3", "late"),
        ("5", "fine"),
        ("1", "42"),
        ("0", "late"),
    ]
    exports = {
        PRODUCTS: [("p", "casa")],
        ORDERS: [make_order("o")],
        ITEMS: items("o", ("p", "1"), ("p", "1")),
        REVIEWS: [
            (str(review_id), "o", *review) for review_id, review in enumerate(reviews)
        ],
    }
    expected = [("casa", "late", 5, 1, (5.5 * 1.5) / (1.5 * 0.5))]
    assert_rows(run("negative_review_terms", exports), expected)
