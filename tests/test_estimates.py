"""Test that approximate aggregates stay within their documented error bounds."""

import math

import pytest
from pyspark.sql.functions import hll_sketch_estimate

from orderloom.functions.sketches import distinct_sketch
from orderloom.quality.queries import raw_column_profile
from orderloom.reports.queries import rolling_distinct_buyers
from orderloom.reports.sales import value_percentiles
from orderloom.sources.literals import create_literal_df
from orderloom.sql_definitions import build_sql_query
from tests.support import data_folder, run_sql

APPROXIMATE_COLUMNS = {"distinct_estimate", "month_buyers", "trailing_buyers"}


@pytest.fixture
def large():
    return data_folder("sf0.1")


@pytest.mark.parametrize("exports", ["large", "awkward", "empty"])
@pytest.mark.parametrize(
    ("query", "exact", "key_width"),
    [
        (raw_column_profile, "exact_column_profile", 3),
        (rolling_distinct_buyers, "exact_distinct_buyers", 2),
    ],
)
def test_distinct_counts_are_within_tolerance_and_other_columns_are_exact(
    spark, request, exports, query, exact, key_width
):
    folder = request.getfixturevalue(exports)
    columns, rows = run_sql(build_sql_query(exact), folder)
    actual_df = query(spark, folder)
    actual = actual_df.collect()
    expected = {row[:key_width]: row for row in rows}
    assert actual_df.columns == columns
    assert len(actual) == len(expected)
    for row in actual:
        for name, value, expected_value in zip(columns, row, expected[row[:key_width]]):
            if name in APPROXIMATE_COLUMNS:
                assert abs(value - expected_value) <= 0.05 * expected_value
            else:
                assert value == expected_value


def test_saturated_sketch_is_within_tolerance(spark):
    estimate = (
        spark.range(2_000_000)
        .agg(hll_sketch_estimate(distinct_sketch("id")))
        .first()[0]
    )
    assert estimate == pytest.approx(2_000_000, rel=0.03)


def test_large_group_percentiles_are_within_rank_error_bound(spark):
    count = 1_000_003
    sales_df = spark.range(count, numPartitions=37).selectExpr(
        "'p' AS product_id",
        "'2024-01' AS partition_year_month",
        f"id * 7919 % {count} + 1 AS total_item_value",
    )
    schema = "product_id string, english_category string, category_family string"
    products_df = create_literal_df(spark, [("p", "c", "f")], schema)
    row = value_percentiles(sales_df, products_df).first()
    for percentile in (50, 95, 99):
        expected = math.ceil(count * percentile / 100)
        assert abs(row[f"p{percentile}_value"] - expected) <= count / 10_000 + 1
