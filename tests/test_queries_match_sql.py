"""Test that every query expressible in plain SQL returns the same rows in Spark and DuckDB."""

import pytest

from orderloom.named_jobs import named_queries
from orderloom.sql_definitions import build_sql_query
from tests.support import assert_matches_sql

QUERIES = named_queries()

# Other test modules check these against brute-force results, error bounds or holdout data.
QUERIES_WITHOUT_SQL = {
    "buyer_recommendations",
    "category_demand_forecast",
    "copurchase_product_rank",
    "delivery_days_estimate",
    "delivery_zones",
    "export_withdrawal",
    "fact_order_item",
    "freight_cost_estimate",
    "geolocation_trimmed_centroids",
    "item_anomaly_scores",
    "late_delivery_risk",
    "negative_review_risk",
    "product_family_imputation",
    "raw_column_profile",
    "rolling_distinct_buyers",
    "silver_incremental_merge",
    "surrogate_keys",
    "warehouse_republish",
}

# Reference SQL is named after its job, unless the job returns a summary of the data it wrote.
SQL_NAMES = {
    "cast_failure_quarantine": "unreadable_values",
    "csv_header_drift_ingest": "landing_line_outcomes",
    "gold_build": "gold_totals",
    "gold_gated_publish": "publish_verdicts",
    "late_dimension_repair": "repaired_key_totals",
    "overwrite_refresh": "rolled_back_monthly_totals",
    "partitioned_fact_write": "last_quarter_daily_sales",
    "scd1_first_load": "silver_products",
    "silver_build": "silver_totals",
    "sql_views": "view_totals",
    "warehouse_incremental_refresh": "refreshed_monthly_totals",
}


def assert_query_matches_sql(spark, name, export_dir):
    assert_matches_sql(
        QUERIES[name](spark, export_dir),
        build_sql_query(SQL_NAMES.get(name, name)),
        export_dir,
    )


@pytest.mark.parametrize(
    "name",
    [
        "fact_sales",
        "dim_date",
        "delivery_lag_by_state",
        "delivery_time_curves",
        "order_sanity_violations",
        "open_order_backlog",
    ],
)
def test_session_settings_do_not_change_results(spark, configure, awkward, name):
    configure(
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ansi.enabled": "false",
        }
    )
    assert_query_matches_sql(spark, name, awkward)
