"""Silver, gold and business view tests on small inputs with hand-computed results."""

from datetime import datetime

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
)
from orderloom.functions.measures import money_as_double
from orderloom.operators.keys import assign_keys
from orderloom.plans import queries
from orderloom.plans.star import FACT_KEY, Star, with_dimension_keys
from orderloom.reports import views
from orderloom.sources.exports import Exports
from orderloom.sources.literals import create_literal_df
from orderloom.sql_definitions import build_sql_query
from tests.samples import make_raw_row, write_exports
from tests.support import assert_matches_sql, assert_rows, run_sql


@pytest.fixture
def star_of(spark, tmp_path):
    def build_star(data):
        rows = {
            dataset: [make_raw_row(dataset, *row) for row in data[dataset]]
            for dataset in data
        }
        return Star.of(Exports(spark, write_exports(tmp_path, rows)))

    return build_star


def test_unmatched_category_falls_back_to_source_name_and_unassigned_family(star_of):
    star = star_of(
        {
            PRODUCTS: [("known", " casa"), ("new", "Casa"), ("none", None)],
            CATEGORIES: [("casa ", "home", "Living"), (None, "never", "Matched")],
        }
    )
    assert_rows(
        star.dimension("product").select(
            "product_id", "english_category", "category_family"
        ),
        [
            ("known", "home", "Living"),
            ("new", "Casa", "Unassigned"),
            ("none", None, "Unassigned"),
        ],
    )


def test_most_frequent_location_for_zip_prefix_overrides_customer_location(star_of):
    star = star_of(
        {
            GEOLOCATION: [
                ("01037", "-23", "-46", "vale alto", "aa"),
                ("01037", "-24", "-47", "VALE ALTO", "AA"),
                ("01037", "-10", "-40", "vále alto", "AA"),
            ],
            CUSTOMERS: [
                ("found", "b", "01037", "serra", "bb"),
                ("lost", "b", "1037", "serra", "bb"),
            ],
        }
    )
    expected = [
        ("found", "b", "01037", "VALE ALTO", "AA", -23.5, -46.5),
        ("lost", "b", "1037", "SERRA", "BB", None, None),
    ]
    assert_rows(star.dimension("customer"), expected)


def test_payments_and_reviews_join_to_items_without_fan_out(star_of):
    star = star_of(
        {
            ORDERS: [("full",), ("bare",), ("itemless",), (None,)],
            ITEMS: [
                ("full", "1", "p", "s", "100", "10"),
                ("full", "2", "p", "s", "50", "5"),
                ("bare", "1", "p", "s", "50", None),
                ("orphan", "1"),
                (None, "1"),
            ],
            PAYMENTS: [("full", "1", "100"), ("full", "2", "40"), ("full", "3", "25")],
            REVIEWS: [("r1", "full", "2"), ("r2", "full", "3")],
        }
    )
    columns = ["order_id", "total_item_value", "total_payment_value", "review_score"]
    fact = star.fact_sales.select(columns)
    expected = [
        ("full", 110.0, 165.0, 2.5),
        ("full", 55.0, 165.0, 2.5),
        ("bare", None, None, 0.0),
    ]
    assert_rows(money_as_double(fact), expected)


@pytest.mark.parametrize(
    "column", ["product_id", "item_price", "customer_id", "purchase_date"]
)
def test_column_pruning_does_not_change_sales_values(spark, awkward, column):
    star = Star.of(Exports(spark, awkward))
    assert_rows(star.sales(column), star.sales().select(*FACT_KEY, column))


def test_fact_uses_dimension_surrogate_key_even_if_it_differs_from_hash(spark):
    ids = create_literal_df(
        spark, [("usual",), ("moved",), (None,)], "seller_id string"
    )
    existing_keys = create_literal_df(
        spark, [("moved", 7)], "seller_id string, seller_sk long"
    )
    sellers = assign_keys(ids, "seller_id", "seller_sk", existing_keys)
    sales_rows = [(seller, None) for seller in ("usual", "moved", "unknown", None)]
    sales = create_literal_df(spark, sales_rows, "seller_id string, purchase_date date")
    fact = with_dimension_keys(sales, {"seller": sellers}).select(
        "seller_sk", "seller_id"
    )
    hash_key_row = sellers.filter("seller_id = 'usual'").first()
    assert_rows(fact, [hash_key_row, (7, "moved"), (-1, "unknown"), (-1, None)])


@pytest.fixture
def products(spark):
    rows = [(1, "home"), (2, "toys"), (3, None)]
    return create_literal_df(spark, rows, "product_sk int, english_category string")


def test_late_deliveries_count_one_second_delay_and_require_over_five_items(
    spark, products
):
    due = datetime(2024, 1, 10)
    late = datetime(2024, 1, 10, 0, 0, 1)
    rows = [(1, 3, due, due)] * 5 + [(1, 3, late, due), (1, 3, None, due)]
    rows += [(1, 2, late, due)] * 5 + [(-1, 3, late, due)] * 6
    timestamp_fields = "delivered_at timestamp_ntz, est_delivery_date timestamp_ntz"
    fact = create_literal_df(
        spark, rows, f"seller_sk int, product_sk int, {timestamp_fields}"
    )
    sellers = create_literal_df(spark, [(1, "s")], "seller_sk int, seller_id string")
    dimensions = {"dim_seller": sellers, "dim_product": products}
    assert_rows(
        views.SELLER_LATE_DELIVERIES(fact, **dimensions), [("s", None, 6, 1, 16.67)]
    )
    assert views.SELLER_LATE_DELIVERIES(fact, **dimensions, more_than=4).count() == 2


def test_delivery_lag_uses_calendar_days_and_rounds_half_away_from_zero(spark):
    purchased_at = datetime(2024, 1, 10, 23, 59)
    days = {1: [11, 11, 11, 12], 2: [9, 9, 9, 8]}
    rows = [
        (key, purchased_at, datetime(2024, 1, day, 0, 1))
        for key in days
        for day in days[key]
    ]
    schema = "customer_sk int, purchased_at timestamp_ntz, delivered_at timestamp_ntz"
    fact = create_literal_df(spark, [*rows, (1, purchased_at, None)], schema)
    customers = create_literal_df(
        spark, [(1, "AA"), (2, None)], "customer_sk int, state string"
    )
    lags = views.DELIVERY_LAG_BY_STATE(fact, dim_customer=customers)
    assert_rows(lags, [("AA", 1.3, 4), (None, -1.3, 4)])


def test_month_over_month_change_skips_months_without_negative_reviews(spark, products):
    scores = {
        "2024-01": [2.0] * 3,
        "2024-02": [0.0, 2.5],
        "2024-03": [1.0] * 5,
        "2024-04": [1.5],
        None: [1.0],
    }
    rows = [(1, month, score) for month in scores for score in scores[month]]
    schema = "product_sk int, partition_year_month string, review_score double"
    fact = create_literal_df(spark, rows, schema)
    expected = [
        ("home", "2024-01", 3, None),
        ("home", "2024-03", 5, 2),
        ("home", "2024-04", 1, -4),
    ]
    assert_rows(views.NEGATIVE_REVIEWS_MOM(fact, dim_product=products), expected)


def test_anomalies_strictly_exceed_percentile_of_non_null_category(spark, products):
    counts = {1: 20, 2: 19, 3: 40}
    rows = [
        ("o", i, product, i + 1.0) for product in counts for i in range(counts[product])
    ]
    schema = (
        "order_id string, order_item_id int, product_sk int, total_item_value double"
    )
    fact = create_literal_df(spark, rows, schema)
    for salting_options in ({}, {"items_per_task": 3}):
        anomalies = views.ANOMALOUS_ORDER_VALUES(
            fact, dim_product=products, **salting_options
        )
        assert_rows(anomalies, [("o", "home", 20.0, 19.0)])


def test_registered_views_reflect_changes_to_underlying_tables(spark, awkward):
    assert queries.sql_views(spark, awkward).first().delivered_items > 0
    unmatched_customer = create_literal_df(
        spark, [(-2, "AA")], "customer_sk long, state string"
    )
    unmatched_customer.createOrReplaceTempView("gold_dim_customer")
    assert spark.table("gold_vw_delivery_lag_by_state").isEmpty()


@pytest.mark.parametrize("exports", ["sample", "awkward", "empty"])
def test_keys_are_unique_stable_and_minus_one_only_for_unknown_members(
    spark, request, exports
):
    exports_path = request.getfixturevalue(exports)
    key_rows = queries.surrogate_keys(spark, exports_path).collect()
    key_map = {(row.dimension, row.natural_key): row.surrogate_key for row in key_rows}
    assert len({(row.dimension, row.surrogate_key) for row in key_rows}) == len(
        key_rows
    )
    for row in key_rows:
        assert row.surrogate_key >= 0
        assert row.first_load_key == (row.surrogate_key if row.in_first_load else None)

    fact = queries.fact_order_item(spark, exports_path)
    dimensions = ("customer", "seller", "product")
    items = fact.collect()
    for dim in dimensions:
        _, expected = run_sql(
            f"""SELECT {dim}_id, min(export_date) <= DATE '2024-01-01' FROM raw_{dim}s
            WHERE {dim}_id IS NOT NULL GROUP BY ALL""",
            exports_path,
        )
        dim_rows = [row for row in key_rows if row.dimension == dim]
        assert_rows(
            [(row.natural_key, row.in_first_load) for row in dim_rows], expected
        )
    for item in items:
        expected_keys = [
            key_map.get((dim, item[f"{dim}_id"]), -1) for dim in dimensions
        ]
        assert [item[f"{dim}_sk"] for dim in dimensions] == expected_keys
        assert item.unknown_keys == expected_keys.count(-1)
        purchased_at = item.purchased_at
        assert item.date_sk == (int(f"{purchased_at:%Y%m%d}") if purchased_at else -1)
        assert item.order_year == (purchased_at.year if purchased_at else None)
    common_columns = [
        name for name in fact.columns if not name.endswith(("_sk", "_keys", "_year"))
    ]
    reference_sql = (
        f"SELECT {', '.join(common_columns)} FROM ({build_sql_query('fact_sales')})"
    )
    assert_matches_sql(fact.select(common_columns), reference_sql, exports_path)
