"""Test the models for holdout accuracy, complete and valid output, and no data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit, to_date, when

from orderloom.datasets import CUSTOMERS, ORDERS, PRODUCTS
from orderloom.plans.star import Star
from orderloom.predictions import queries
from orderloom.predictions.anomalies import anomaly_scores
from orderloom.predictions.demand import forecast_demand
from orderloom.predictions.families import PREDICTORS, predict_families
from orderloom.predictions.orders import predict_late_risk
from orderloom.predictions.queries import CUTOFF
from orderloom.predictions.recommendations import recommend
from orderloom.predictions.regression import Regression, TrainingConfig
from orderloom.sources.exports import Exports
from orderloom.sources.literals import create_literal_df
from orderloom.sources.tables import Table
from orderloom.sql_definitions import build_sql_query
from tests.support import assert_rows, run_sql

parametrize_exports = pytest.mark.parametrize("exports", ["sample", "awkward", "empty"])
HOLDOUT_FILTER = f"purchased_at >= '{CUTOFF}'"


def make_double_schema(names):
    return ", ".join(f"{name} double" for name in names)


def select(columns, query_name, export_dir, condition="true"):
    return run_sql(
        f"SELECT {columns} FROM ({build_sql_query(query_name)}) WHERE {condition}",
        export_dir,
    )[1]


def roc_auc(rows):
    labelled = pd.DataFrame(
        [row[1:] for row in rows if row[1] is not None], columns=["hit", "score"]
    )
    n_pos = labelled.hit.sum()
    n_neg = (~labelled.hit).sum()
    return (labelled.score.rank()[labelled.hit].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@parametrize_exports
def test_late_risk_meets_auc_and_calibration_thresholds(spark, request, exports):
    export_dir = request.getfixturevalue(exports)
    rows = queries.late_delivery_risk(spark, export_dir).collect()
    expected = select("order_id, is_late", "fact_orders", export_dir, HOLDOUT_FILTER)
    assert_rows([row[:2] for row in rows], expected)
    assert all(0 <= row.late_probability <= 1 for row in rows)
    if exports == "sample":
        assert roc_auc(rows) >= 0.70
        assert (
            abs(
                np.mean(
                    [risk - is_late for _, is_late, risk in rows if is_late is not None]
                )
            )
            <= 0.05
        )


@parametrize_exports
def test_review_risk_meets_auc_threshold(spark, request, exports):
    export_dir = request.getfixturevalue(exports)
    rows = queries.negative_review_risk(spark, export_dir).collect()
    label_sql = "order_id, if(avg_review_score > 0, avg_review_score <= 2, NULL)"
    assert_rows(
        [row[:2] for row in rows],
        select(label_sql, "fact_orders", export_dir, HOLDOUT_FILTER),
    )
    assert all(0 <= row.negative_probability <= 1 for row in rows)
    if exports == "sample":
        assert roc_auc(rows) >= 0.67


@parametrize_exports
def test_delivery_days_estimate_beats_median_baseline(spark, request, exports):
    export_dir = request.getfixturevalue(exports)
    rows = queries.delivery_days_estimate(spark, export_dir).collect()
    expected = select(
        "order_id, delivery_days", "fact_orders", export_dir, HOLDOUT_FILTER
    )
    assert_rows([row[:2] for row in rows], expected)
    assert all(0 <= row.predicted_days < np.inf for row in rows)
    if exports == "sample":
        train_filter = f"purchased_at < '{CUTOFF}' AND delivered_at < '{CUTOFF}'"
        median_sql = "median(delivered_at::DATE - purchased_at::DATE)"
        [(median,)] = select(median_sql, "silver_orders", export_dir, train_filter)
        actual, predicted = np.array(
            [row[1:] for row in rows if row.actual_days is not None]
        ).T
        assert (
            np.abs(actual - predicted).mean() <= 0.95 * np.abs(actual - median).mean()
        )


@parametrize_exports
def test_freight_estimate_beats_median_baseline(spark, request, exports):
    export_dir = request.getfixturevalue(exports)
    rows = queries.freight_cost_estimate(spark, export_dir).collect()
    expected = select(
        "order_id, order_item_id, freight_cost",
        "fact_sales",
        export_dir,
        HOLDOUT_FILTER,
    )
    assert_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.predicted_freight < np.inf for row in rows)
    if exports == "sample":
        [(median,)] = select(
            "median(freight_cost)", "fact_sales", export_dir, f"NOT {HOLDOUT_FILTER}"
        )
        actual, predicted = np.array(
            [row[2:] for row in rows if row.freight_cost is not None]
        ).T
        assert np.median(np.abs(actual - predicted)) <= 0.75 * np.median(
            np.abs(actual - median)
        )


def test_late_risk_has_no_post_purchase_leakage(spark, awkward, warehouse):
    star = Star.of(Exports(spark, awkward))
    orders_df = star.silver(ORDERS)
    route_features = {
        "distance_km": 1.0,
        "product_weight_g": 1.0,
        "customer_state": "AA",
    }
    sales_df = star.sales().withColumns(
        {name: lit(value) for name, value in route_features.items()}
    )
    known_at_cutoff = (to_date("purchased_at") < CUTOFF) & (
        to_date("delivered_at") < CUTOFF
    )
    masked_cols = {
        "delivered_at": when(known_at_cutoff, col("delivered_at")),
        "order_status": lit(""),
    }
    order_dfs = (orders_df, orders_df.withColumns(masked_cols))
    risk_dfs = [
        predict_late_risk(df, sales_df, TrainingConfig(warehouse.model("late"), CUTOFF))
        for df in order_dfs
    ]
    assert_rows(*(df.drop("is_late") for df in risk_dfs))


def test_persisted_regression_predicts_from_new_instance(spark, tmp_path):
    schema = "id int, x double, constant double, label double"
    train_df = create_literal_df(
        spark, [(i, float(i), 1.0, 2.0 * i) for i in range(50)], schema
    )
    Regression("id", ("x", "constant")).train(Table(spark, tmp_path), train_df)
    test_df = create_literal_df(
        spark, [(1, 10.0, 9.0, None), (2, None, None, None)], schema
    )
    scored_df = Regression("id", ("x", "constant")).predict(
        Table(spark, tmp_path), test_df
    )
    assert [row.prediction for row in scored_df.collect()] == pytest.approx(
        [20, 49], abs=0.1
    )


@parametrize_exports
def test_family_imputation_beats_majority_class_baseline(spark, request, exports):
    export_dir = request.getfixturevalue(exports)
    rows = queries.product_family_imputation(spark, export_dir).collect()
    expected = select(
        "product_id, category_family",
        "dim_product",
        export_dir,
        "product_id IS NOT NULL",
    )
    assert_rows([row[:2] for row in rows], expected)
    family_counts = Counter(
        row.category_family for row in rows if row.category_family != "Unassigned"
    )
    if family_counts.total() < 50:
        assert all(row.predicted_family is None for row in rows)
    else:
        assert {row.predicted_family for row in rows} <= set(family_counts)
        assert sum(row[1] == row[2] for row in rows) >= 1.8 * max(
            family_counts.values()
        )


def test_product_label_does_not_leak_into_own_prediction(spark):
    null_features = [None] * (len(PREDICTORS) - 1)
    rows = [(f"p{i}", "Common", 10.0 + i, *null_features) for i in range(60)]
    rows.append(("odd", "Own", 1e6, *null_features))
    schema = (
        f"product_id string, category_family string, {make_double_schema(PREDICTORS)}"
    )
    predictions = predict_families(create_literal_df(spark, rows, schema)).collect()
    assert {row.predicted_family for row in predictions} == {"Common"}


@parametrize_exports
def test_demand_forecast_beats_naive_baseline(spark, request, exports):
    export_dir = request.getfixturevalue(exports)
    start = date(2024, 9, 2)
    rows = queries.category_demand_forecast(spark, export_dir).collect()
    not_null_filter = "english_category IS NOT NULL AND purchased_at IS NOT NULL"
    category_week_sql = "english_category, date_trunc('week', purchase_date)::DATE"
    items_sold = Counter(
        select(category_week_sql, "categorised_sales", export_dir, not_null_filter)
    )
    categories = {category for category, week in items_sold if week < start}
    weeks = pd.date_range(start, periods=8, freq="7D").date
    expected = [
        (name, week, items_sold[name, week]) for name in categories for week in weeks
    ]
    assert_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.forecast_items < np.inf for row in rows)
    if exports == "sample":
        baseline_error = sum(
            abs(row.actual_items - items_sold[row[0], date(2024, 8, 26)])
            for row in rows
        )
        assert (
            sum(abs(row.actual_items - row.forecast_items) for row in rows)
            <= 0.95 * baseline_error
        )


def test_forecast_trend_uses_history_older_than_one_year(spark):
    products_df = create_literal_df(
        spark,
        [("p", "a", "A")],
        "product_id string, english_category string, category_family string",
    )

    def forecast_first_week(volumes):
        dates = [
            CUTOFF - timedelta(weeks=lag)
            for lag, n in enumerate(volumes, 1)
            for _ in range(n)
        ]
        sales_df = create_literal_df(
            spark, zip(dates), "purchase_date date"
        ).withColumn("product_id", lit("p"))
        return (
            forecast_demand(sales_df, products_df, CUTOFF, weeks=1)
            .first()
            .forecast_items
        )

    last_year = [60] * 52
    assert forecast_first_week(last_year) == pytest.approx(60)
    assert forecast_first_week([*last_year, *range(59, 7, -1)]) > 65


def test_holdout_purchases_do_not_leak_into_forecasts_or_recommendations(
    spark, awkward
):
    star = Star.of(Exports(spark, awkward))
    sales_dfs = (star.sales(), star.sales().where(col("purchase_date") < CUTOFF))
    products_df = star.silver(PRODUCTS)
    assert_rows(
        *(
            forecast_demand(df, products_df, CUTOFF).drop("actual_items")
            for df in sales_dfs
        )
    )
    assert_rows(
        *(
            recommend(df, star.silver(CUSTOMERS), products_df, CUTOFF)
            for df in sales_dfs
        )
    )


@parametrize_exports
def test_delivery_zones_are_compact_and_use_nearest_centroid(spark, request, exports):
    export_dir = request.getfixturevalue(exports)
    rows = queries.delivery_zones(spark, export_dir).collect()
    geocoded_filter = (
        "customer_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    )
    expected = select(
        "customer_id, latitude, longitude", "dim_customer", export_dir, geocoded_filter
    )
    assert_rows([row[:3] for row in rows], expected)
    zones = {row[3:] for row in rows}
    assert len(zones) == len({zone for zone, *_ in zones} & set(range(20)))
    if rows:
        points = np.array([row[1:3] for row in rows])
        centroids = np.array([row[4:] for row in rows])
        min_distances = np.min(
            [np.linalg.norm(points - centroid, axis=1) for _, *centroid in zones],
            axis=0,
        )
        assert np.linalg.norm(points - centroids, axis=1) == pytest.approx(
            min_distances, abs=1e-9
        )
        assert (
            np.square(points - centroids).sum()
            <= 0.08 * np.square(points - points.mean(axis=0)).sum()
        )


@parametrize_exports
def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, request, exports
):
    export_dir = request.getfixturevalue(exports)
    _, purchases = run_sql(
        f"""SELECT customer_unique_id, product_id, purchased_at < '{CUTOFF}'
        FROM ({build_sql_query("sold_items")})
        JOIN ({build_sql_query("silver_customers")}) USING (customer_id)""",
        export_dir,
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(dict)
    for buyer, product, is_train in (row for row in purchases if None not in row):
        (train if is_train else holdout)[buyer].add(product)
    for buyer, rank, product in queries.buyer_recommendations(
        spark, export_dir
    ).collect():
        recommendations[buyer][rank] = product

    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    assert recommendations.keys() <= train.keys()
    for buyer, purchased in train.items():
        eligible = [
            candidate for candidate in popular_products if candidate not in purchased
        ]
        recommended = set(recommendations[buyer].values())
        assert sorted(recommendations[buyer]) == list(range(1, len(recommended) + 1))
        assert len(recommended) == min(10, len(eligible)) and recommended <= set(
            eligible
        )
        hits += bool(recommended & holdout[buyer])
        baseline_hits += bool(set(eligible[:10]) & holdout[buyer])
    if exports == "sample":
        assert hits >= 1.1 * baseline_hits


@parametrize_exports
def test_every_item_has_finite_anomaly_score(spark, request, exports):
    export_dir = request.getfixturevalue(exports)
    rows = queries.item_anomaly_scores(spark, export_dir).collect()
    assert_rows(
        [row[:2] for row in rows],
        select("order_id, order_item_id", "sold_items", export_dir),
    )
    assert all(0 <= row.anomaly_score < np.inf for row in rows)
    if exports == "sample":
        freight_outliers = set(
            select(
                "order_id, order_item_id",
                "sold_items",
                export_dir,
                "freight_cost > 500",
            )
        )
        labelled_scores = [
            (None, row[:2] in freight_outliers, row.anomaly_score) for row in rows
        ]
        assert roc_auc(labelled_scores) > 0.95


def test_multivariate_outliers_score_highest(spark):
    rng = random.Random(0)

    def make_item(order_id, weight_g, freight, paid_ratio=1.0):
        price = rng.uniform(40, 60)
        distance_km = rng.choice([None, rng.uniform(100, 900)])
        total = price + freight
        return (
            order_id,
            1,
            "home",
            price,
            freight,
            total,
            weight_g,
            distance_km,
            total * paid_ratio,
        )

    weights = [100 * 100 ** rng.random() for _ in range(500)]
    rows = [
        make_item(f"o{i}", weight_g, weight_g / 50 * rng.uniform(0.9, 1.1))
        for i, weight_g in enumerate(weights)
    ]
    rows.append(make_item("light but costly", 200.0, 100.0))
    rows.append(make_item("underpaid", 1000.0, 20.0, paid_ratio=0.2))
    rows.append(("blank", *[None] * 8))
    amount_fields = make_double_schema(
        ["item_price", "freight_cost", "total_item_value"]
    )
    context_fields = make_double_schema(
        ["product_weight_g", "distance_km", "total_payment_value"]
    )
    schema = f"order_id string, order_item_id int, english_category string, {amount_fields}, {context_fields}"
    scores_df = anomaly_scores(create_literal_df(spark, rows, schema))
    ranked = scores_df.orderBy(desc("anomaly_score")).collect()
    signals = {row.order_id: row.main_signal for row in ranked[:2]}
    assert signals["underpaid"] == "payment"
    assert signals["light but costly"] in ("freight", "weight")
    assert ranked[-1] == ("blank", None, None, 0.0, None)
