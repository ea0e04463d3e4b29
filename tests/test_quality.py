"""Test passing and failing cases for each data quality check using synthetic rows."""

import pytest

from orderloom.plans.publish import publish_passing_months
from orderloom.quality.checks import (
    CHECKS,
    CheckThresholds,
    QualityError,
    enforce,
    failed_check_ids,
    run_checks,
)
from orderloom.quality.queries import cast_failure_quarantine
from orderloom.sources.literals import create_literal_df
from tests.support import assert_rows

VALID_ROW = {
    "order_item_id": 1,
    "customer_sk": 1,
    "product_sk": 1,
    "item_price": 10,
    "freight_cost": 1,
    "total_item_value": 11,
    "order_year": 2016,
}


def report(spark, *row_overrides, **options):
    """Run the checks on a fact table with one row per dict of overrides applied to VALID_ROW."""
    rows = [
        {"order_id": i, **VALID_ROW, **overrides}.values()
        for i, overrides in enumerate(row_overrides)
    ]
    fact_df = create_literal_df(
        spark, rows, ", ".join(f"{name} int" for name in ("order_id", *VALID_ROW))
    )
    customers_df = create_literal_df(spark, [(1,), (1,)], "customer_sk int")
    products_df = customers_df.toDF("product_sk")
    return run_checks(fact_df, customers_df, products_df, **options)


CASES = {
    "sound": ([{}], {}),
    "unknown members are allowed": ([{"customer_sk": -1, "product_sk": -1}], {}),
    "null amounts break no rule": (
        [{"item_price": None, "total_item_value": None}],
        {},
    ),
    "a null key is no orphan": (
        [{"customer_sk": None}, {"product_sk": None}],
        {"null_keys": 2},
    ),
    "orphan customers": ([{"customer_sk": 99}] * 2, {"orphan_customers": 2}),
    "orphan products": ([{"product_sk": -2}], {"orphan_products": 1}),
    "negative price": (
        [{"item_price": -1, "freight_cost": None}],
        {"negative_price": 1},
    ),
    "free is not negative": (
        [{"item_price": 0, "freight_cost": 0, "total_item_value": 0}],
        {"non_positive_value": 1},
    ),
    "null positions repeat": (
        [{"order_id": 0, "order_item_id": None}] * 3,
        {"duplicate_grain": 2},
    ),
    "stale": ([{"order_year": 2015}, {"order_year": None}], {"freshness": 2015}),
    "one in a hundred": ([{"freight_cost": 51}] + [{}] * 99, {"excessive_freight": 1}),
    "one in 101": ([{"freight_cost": 51}] + [{"freight_cost": 50}] * 100, {}),
    "empty": ([], {"freshness": None, "excessive_freight": 0}),
}


@pytest.mark.parametrize("case", CASES)
def test_only_expected_checks_fail(spark, case):
    row_overrides, expected_failures = CASES[case]
    rows = sorted(report(spark, *row_overrides).collect())
    assert [(row.check_id, row.check_name) for row in rows] == list(
        enumerate(CHECKS, 1)
    )
    assert {
        row.check_name: row.observed for row in rows if not row.passed
    } == expected_failures


def test_thresholds_and_check_selection_are_configurable(spark):
    strict_thresholds = CheckThresholds(min_year=2020, freight_multiple=1)
    assert failed_check_ids(
        report(spark, {"freight_cost": 11}, limits=strict_thresholds)
    ) == [6, 8]
    assert report(spark, {}, only=["duplicate_grain"]).count() == 1
    with pytest.raises(ValueError, match="no_such_check"):
        report(spark, {}, only=["no_such_check"])


def test_enforce_reports_lowest_failed_check_id(spark):
    enforce(report(spark, {}))
    with pytest.raises(
        QualityError, match=r"Check 2 \(orphan_customers\) failed: observed 1"
    ):
        enforce(report(spark, {"customer_sk": 5, "order_year": 1999}))


def test_strict_mode_raises_only_on_cast_failure(spark, awkward, empty):
    assert cast_failure_quarantine(spark, empty, strict=True).isEmpty()
    with pytest.raises(QualityError, match="unreadable"):
        cast_failure_quarantine(spark, awkward, strict=True)


def test_failing_month_retains_previously_published_rows(spark, warehouse):
    def publish(*rows):
        schema = "order_id string, partition_year_month string, item_price int, freight_cost int"
        candidates_df = create_literal_df(spark, rows, schema)
        with_totals_df = candidates_df.selectExpr(
            "*", "item_price + freight_cost AS total_item_value"
        )
        return publish_passing_months(with_totals_df, warehouse)

    publish(("old jan", "2024-01", 10, 1), ("old feb", "2024-02", 10, 1))
    summary_df = publish(
        ("new jan", "2024-01", 10, 1),
        ("refund", "2024-01", -5, 9),
        ("new feb", "2024-02", 10, 51),
        ("free", "2024-03", 0, 0),
        ("undated", None, 10, 1),
    )
    assert_rows(
        summary_df,
        [
            ("2024-01", 2, 1, 0, True, 0, 1),
            ("2024-02", 1, 0, 1, False, 1, 1),
            ("2024-03", 1, 1, 0, False, 0, 0),
            (None, 1, 0, 0, False, 1, 0),
        ],
    )
    published_df = warehouse.gold("published_sales").read()
    assert_rows(published_df.select("order_id"), [("new jan",), ("old feb",)])
    held_df = warehouse.quality("held_sales").read()
    unpublished_df = warehouse.quality("quarantined_sales").read().union(held_df)
    assert {row.order_id: row.reason for row in unpublished_df.collect()} == {
        "refund": "negative_price",
        "free": "non_positive_value",
        "new feb": "excessive_freight_month",
        "undated": "unknown_month",
    }
