"""Model entry points. Each takes a session and the folder of a warehouse or an export archive.

Models train on purchases before ``cutoff``. Actual outcomes are returned alongside predictions
where known, so every run doubles as a holdout evaluation. A warehouse persists its models, and
``retrain=False`` scores purchases on or after ``cutoff`` with the saved model.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.datasets import CATEGORIES, ORDERS, PRODUCTS, REVIEWS
from orderloom.operators.joins import lookup
from orderloom.plans.layers import Layers, open_layers
from orderloom.plans.silver import clean_to_regroup, with_translation
from orderloom.plans.star import with_review_score
from orderloom.predictions import anomalies, demand, families, freight, orders, zones
from orderloom.predictions.recommendations import recommend
from orderloom.predictions.regression import TrainingConfig
from orderloom.reports.delivery import with_route
from orderloom.sources.scratch import materialize

CUTOFF = date(2024, 7, 1)

_PURCHASE_COLUMNS = ("customer_id", "product_id", "purchased_at", "purchase_date")


def _with_shipping_features(
    layers: Layers, sales: DataFrame, products: DataFrame
) -> DataFrame:
    # Join products first so their long ids need not be carried through the other two joins.
    enriched_sales = lookup(sales, products, "product_id")
    return with_route(
        enriched_sales, layers.dimension("seller"), layers.dimension("customer")
    )


def _load_shipments(layers: Layers, *amount_cols: str) -> DataFrame:
    """Load sold items with their routes, product measurements and the given ``amount_cols``."""
    return _with_shipping_features(
        layers,
        layers.sales(*_PURCHASE_COLUMNS, "seller_id", *amount_cols),
        layers.current(PRODUCTS),
    )


def late_delivery_risk(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF, retrain: bool = True
) -> DataFrame:
    """Predict each holdout order's probability of late delivery, as of purchase time."""
    layers = open_layers(spark, folder, clean_to_regroup)
    config = TrainingConfig(layers.warehouse.model("late_delivery"), cutoff, retrain)
    return orders.predict_late_risk(
        layers.silver(ORDERS), _load_shipments(layers), config
    )


def delivery_days_estimate(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF, retrain: bool = True
) -> DataFrame:
    """Predict each holdout order's delivery time in days, as of purchase time."""
    layers = open_layers(spark, folder, clean_to_regroup)
    config = TrainingConfig(layers.warehouse.model("delivery_days"), cutoff, retrain)
    return orders.delivery_days(layers.silver(ORDERS), _load_shipments(layers), config)


def negative_review_risk(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF, retrain: bool = True
) -> DataFrame:
    """Predict each holdout order's probability of a negative review from its delivery and items."""
    layers = open_layers(spark, folder, clean_to_regroup)
    config = TrainingConfig(layers.warehouse.model("negative_review"), cutoff, retrain)
    orders_with_reviews = with_review_score(
        layers.silver(ORDERS), layers.silver(REVIEWS)
    )
    sales = lookup(
        layers.sales(*_PURCHASE_COLUMNS, "seller_id"),
        layers.current(PRODUCTS),
        "product_id",
    )
    return orders.predict_review_risk(orders_with_reviews, sales, config)


def freight_cost_estimate(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF, retrain: bool = True
) -> DataFrame:
    """Predict the expected freight cost for each holdout item's weight, size and route."""
    layers = open_layers(spark, folder)
    config = TrainingConfig(layers.warehouse.model("freight"), cutoff, retrain)
    return freight.predict_freight(
        _load_shipments(layers, "item_price", "freight_cost"), config
    )


def item_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each item's joint anomaly score over price, freight, weight, distance and payment."""
    layers = open_layers(spark, folder)
    amount_cols = (
        "item_price",
        "freight_cost",
        "total_item_value",
        "total_payment_value",
    )
    sales = layers.sales("customer_id", "product_id", "seller_id", *amount_cols)
    return anomalies.anomaly_scores(
        _with_shipping_features(layers, sales, layers.dimension("product"))
    )


def product_family_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's assigned family and the one predicted from its numeric attributes."""
    layers = open_layers(spark, folder)
    products = with_translation(layers.current(PRODUCTS), layers.silver(CATEGORIES))
    return families.predict_families(products)


def category_demand_forecast(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 9, 2)
) -> DataFrame:
    """Forecast the items sold per category for the eight weeks from ``cutoff``."""
    layers = open_layers(spark, folder)
    return demand.forecast_demand(
        layers.sales(*_PURCHASE_COLUMNS), layers.product_categories(), cutoff
    )


def delivery_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each geolocated customer to the nearest of twenty zone centroids."""
    layers = open_layers(spark, folder)
    customers = materialize(
        zones.get_geolocated_customers(layers.dimension("customer"))
    )
    centroids_table = layers.warehouse.model("zone_centres")
    zones.fit_zones(customers, centroids_table)
    return zones.assign_zones(customers, centroids_table)


def buyer_recommendations(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Save and return ten products for each buyer that they had not bought before ``cutoff``."""
    layers = open_layers(spark, folder)
    table = layers.warehouse.gold("recommendations")
    products = layers.current(PRODUCTS.narrowed_to(["source_category"]))
    table.replace(
        recommend(layers.sales(*_PURCHASE_COLUMNS), layers.buyers(), products, cutoff)
    )
    return table.read()
