"""Test reports and audits that track row history across exports, using hand-computed cases."""

from orderloom.datasets import CUSTOMERS, GEOLOCATION, ITEMS, ORDERS, PAYMENTS
from orderloom.quality import queries as audits
from orderloom.reports import queries as reports
from tests.samples import FEBRUARY, JANUARY, MARCH, make_raw_row, write_exports
from tests.support import assert_rows


def make_order(
    order_id,
    on=JANUARY,
    bought=None,
    status=None,
    customer="c",
    delivered=None,
    promise=None,
):
    return order_id, customer, status, bought, None, None, delivered, promise, on


def item(order_id, order_item_id, price, on=JANUARY, seller="s"):
    return make_raw_row(ITEMS, order_id, order_item_id, "p", seller, price, "0", on=on)


def test_late_orders_and_price_or_date_corrections_restate_monthly_totals(
    spark, tmp_path
):
    rows = {
        ORDERS: [
            make_order("moves", JANUARY, "2023-11-30"),
            make_order("moves", MARCH, "2023-12-01"),
            make_order("late", FEBRUARY, "2023-11-05"),
        ],
        ITEMS: [
            item("moves", "1", "10"),
            item("moves", "1", "12", MARCH),
            item("late", "1", "5"),
        ],
    }
    expected = [
        ("2023-11", JANUARY, 1, 10.0, 1, 10.0),
        ("2023-11", FEBRUARY, 1, 5.0, 2, 15.0),
        ("2023-11", MARCH, -1, -10.0, 1, 5.0),
        ("2023-12", MARCH, 1, 12.0, 1, 12.0),
    ]
    assert_rows(
        reports.monthly_restatements(spark, write_exports(tmp_path, rows)), expected
    )


def test_orders_use_point_in_time_customer_address(spark, tmp_path):
    rows = {
        ORDERS: [
            make_order("before the customer", JANUARY),
            make_order("old", FEBRUARY),
            make_order("old", MARCH),
            make_order("new", MARCH),
            make_order("stranger", MARCH, customer="unknown"),
        ],
        CUSTOMERS: [
            make_raw_row(CUSTOMERS, "c", "b", "01037", "serra", "aa", on=FEBRUARY),
            make_raw_row(CUSTOMERS, "c", "b", "20040", "porto", "bb", on=MARCH),
        ],
    }
    actual_df = reports.order_delivery_addresses(spark, write_exports(tmp_path, rows))
    expected = [
        ("before the customer", "AA", True),
        ("old", "AA", True),
        ("new", "BB", False),
        ("stranger", None, None),
    ]
    assert_rows(actual_df.select("order_id", "customer_state", "moved_since"), expected)


def test_open_orders_are_censored_at_last_export_date(spark, tmp_path):
    rows = {
        ORDERS: [
            make_order("quick", bought="2023-12-01", delivered="2023-12-03"),
            make_order("slow", bought="2023-12-01", delivered="2023-12-11"),
            make_order("just bought", bought="2023-12-27"),
            make_order("stuck", bought="2023-11-01"),
            make_order("called off", bought="2023-11-01", status="canceled"),
        ],
        CUSTOMERS: [make_raw_row(CUSTOMERS, "c", "b", None, None, "AA")],
    }
    curve_df = reports.delivery_time_curves(spark, write_exports(tmp_path, rows))
    assert_rows(curve_df, [("AA", 2, 4, 1, 1 / 4), ("AA", 10, 2, 1, 1 - 3 / 4 * 1 / 2)])


def test_seller_lateness_is_adjusted_for_state_baseline(spark, tmp_path):
    def make_delivery(order_id, customer, day):
        return make_order(
            order_id,
            customer=customer,
            delivered=f"2023-12-{day}",
            promise="2023-12-15",
        )

    rows = {
        ORDERS: [
            make_delivery("a", "far", 20),
            make_delivery("b", "near", 20),
            make_delivery("c", "near", 10),
        ],
        ITEMS: [
            item(order_id, item_id, "1", seller=order_id)
            for order_id in "abc"
            for item_id in "12"
        ],
        CUSTOMERS: [
            make_raw_row(CUSTOMERS, name, None, None, None, name)
            for name in ("far", "near")
        ],
    }
    actual_df = reports.seller_excess_lateness(spark, write_exports(tmp_path, rows))
    assert_rows(
        actual_df,
        [("a", 1, 1, 1.0, None), ("b", 1, 1, 0.5, 1.0), ("c", 1, 0, 0.5, -1.0)],
    )


def test_reexported_stale_row_is_flagged_as_status_regression(spark, tmp_path):
    status_history = zip(
        (JANUARY, FEBRUARY, MARCH), ("shipped", "delivered", " Shipped")
    )
    rows = {
        ORDERS: [make_order("o", day, status=status) for day, status in status_history]
    }
    actual_df = audits.order_status_transitions(spark, write_exports(tmp_path, rows))
    expected = [
        ("SHIPPED", "DELIVERED", 1, 0, False),
        ("DELIVERED", "SHIPPED", 1, 1, True),
    ]
    assert_rows(actual_df, expected)


def test_orphan_repair_suggests_only_unambiguous_matches(spark, tmp_path):
    rows = {
        ORDERS: [make_order(order_id) for order_id in ("ab", "cd", "CD")],
        PAYMENTS: [
            make_raw_row(PAYMENTS, order_id) for order_id in ("ab", " AB", "cd ", "ef")
        ],
        CUSTOMERS: [make_raw_row(CUSTOMERS, "c", "b", "1037")],
        GEOLOCATION: [make_raw_row(GEOLOCATION, "01037")],
    }
    actual_df = audits.orphan_repair_suggestions(spark, write_exports(tmp_path, rows))
    expected = [
        ("payments_orders", " AB", "ab", 1),
        ("customers_geolocation", "1037", "01037", 1),
    ]
    assert_rows(actual_df, expected)


def test_reconciliation_counts_each_item_row_exactly_once(spark, tmp_path):
    items = [item("o", "1", "9")] * 3 + [
        item("o", "1", "8", FEBRUARY),
        item("lost", "1", "5"),
    ]
    folder = write_exports(tmp_path, {ORDERS: [make_order("o")], ITEMS: items})
    expected = [(JANUARY, 4, 2, 1, 1, 0, 5.0, 0.0), (FEBRUARY, 1, 0, 0, 0, 1, 0.0, 8.0)]
    assert_rows(audits.item_load_reconciliation(spark, folder), expected)


def test_drift_equals_fraction_of_amounts_in_wrong_unit(spark, tmp_path):
    amounts = {
        JANUARY: ["12", "15"],
        FEBRUARY: ["14"] * 5,
        MARCH: ["13", "1300", "1400", "1500"],
    }
    rows = [
        make_raw_row(PAYMENTS, "o", "1", amount, on=day)
        for day in amounts
        for amount in amounts[day]
    ]
    actual_df = audits.export_amount_drift(
        spark, write_exports(tmp_path, {PAYMENTS: rows})
    )
    expected = [(JANUARY, None), (FEBRUARY, 0.0), (MARCH, 0.75)]
    assert_rows(actual_df.select("export_date", "drift"), expected)
