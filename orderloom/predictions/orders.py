"""Order-level predictions: delivery time, late delivery risk and negative review risk.

Each function trains on the orders before ``config.cutoff``, saves its model and scores the orders
from that date on with the saved model. ``sales`` holds the items of ``orders`` with their product
measurements and, for the delivery models, their routes.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expm1,
    greatest,
    isnull,
    lit,
    log1p,
    month,
    to_date,
    when,
)

from orderloom.functions.dates import days_between, seconds_between
from orderloom.functions.measures import is_late, is_negative_review
from orderloom.operators.keys import make_id_shortener
from orderloom.predictions.regression import (
    LABEL,
    PREDICTION,
    Regression,
    TrainingConfig,
)
from orderloom.sources.scratch import materialize

_SECONDS_PER_DAY = 86_400

# The delivery models use only features that are known at purchase time.
_PURCHASE_FEATURES = ("promised_days", "longest_km", "log_sellers", "log_heaviest")
_CATEGORICAL_ROUTE_FEATURES = ("seller_id", "customer_state", "month_of_year")

LATE_DELIVERY = Regression(
    "order_id", _PURCHASE_FEATURES, _CATEGORICAL_ROUTE_FEATURES, is_binary=True
)
LOG_DELIVERY_DAYS = Regression(
    "order_id", _PURCHASE_FEATURES, _CATEGORICAL_ROUTE_FEATURES
)
NEGATIVE_REVIEW = Regression(
    "order_id",
    ("was_late", "log_days_late", "never_arrived", "not_closed", "log_sellers"),
    ("seller_id", "product_id"),
    is_binary=True,
)


def build_order_features(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Add numeric features to each dated order. Item features are null for orders without items."""
    item_features = {
        "log_sellers": log1p(count_distinct("seller_id")),
        "log_heaviest": log1p(F.max("product_weight_g")),
    }
    if "distance_km" in sales.columns:
        item_features["longest_km"] = F.max("distance_km")
    agg_exprs = [expr.alias(name) for name, expr in item_features.items()]
    item_stats = sales.groupBy("order_id").agg(*agg_exprs)
    days_late = seconds_between("est_delivery_date", "delivered_at") / _SECONDS_PER_DAY
    order_features = {
        "promised_days": seconds_between("purchased_at", "est_delivery_date")
        / _SECONDS_PER_DAY,
        "was_late": coalesce(is_late().cast("int"), lit(0)),
        "log_days_late": log1p(greatest(days_late, lit(0))),
        "never_arrived": isnull("delivered_at").cast("int"),
        "not_closed": (col("order_status") != "DELIVERED").cast("int"),
    }
    valid_orders = orders.filter(
        col("order_id").isNotNull() & col("purchased_at").isNotNull()
    )
    return valid_orders.withColumns(order_features).join(item_stats, "order_id", "left")


def _is_before_cutoff(timestamp_col: str, cutoff: date) -> Column:
    return to_date(timestamp_col) < cutoff


def _train_and_predict(
    regression: Regression,
    label: Column,
    outcome: Column,
    orders: DataFrame,
    sales: DataFrame,
    config: TrainingConfig,
) -> DataFrame:
    """Return the id, ``outcome`` and predicted ``label`` of each order on or after the cutoff."""
    is_past = _is_before_cutoff("purchased_at", config.cutoff)
    should_train = config.is_due
    if not should_train:
        orders, sales = orders.filter(~is_past), sales.filter(~is_past)
    # Shorten ids: items are shuffled by order repeatedly, and only scored orders need the full id.
    shorten_id = make_id_shortener(orders, "order_id")
    common_cols = {"order_id": shorten_id("order_id"), "is_past": is_past}
    orders = orders.withColumn("full_id", when(~is_past, col("order_id"))).withColumns(
        common_cols
    )
    required_cols = {
        "order_id",
        "is_past",
        "seller_id",
        "product_weight_g",
        "distance_km",
    }
    required_cols.update(regression.tags)
    sales = sales.withColumn("month_of_year", month("purchase_date")).withColumns(
        common_cols
    )
    sales = materialize(
        sales.select(*(name for name in sales.columns if name in required_cols))
    )
    extra_cols = [
        "full_id",
        label.cast("double").alias(LABEL),
        outcome.alias("outcome"),
    ]
    examples = build_order_features(orders, sales).select(
        *common_cols, *extra_cols, *regression.numbers
    )
    examples = materialize(examples)
    if should_train:
        regression.train(
            config.model, examples.filter("is_past"), sales.filter("is_past")
        )
    holdout_dfs = (df.filter("NOT is_past") for df in (examples, sales))
    scored = regression.predict(config.model, *holdout_dfs)
    return scored.select(col("full_id").alias("order_id"), "outcome", PREDICTION)


def predict_late_risk(
    orders: DataFrame, sales: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Predict the probability of late delivery, training on deliveries before the cutoff."""
    label = when(_is_before_cutoff("delivered_at", config.cutoff), is_late())
    scored = _train_and_predict(LATE_DELIVERY, label, is_late(), orders, sales, config)
    return scored.toDF("order_id", "is_late", "late_probability")


def delivery_days(
    orders: DataFrame, sales: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Predict days to delivery. A log-transformed label keeps rare long delays from dominating."""
    days = days_between("purchased_at", "delivered_at")
    label = when(
        _is_before_cutoff("delivered_at", config.cutoff), log1p(greatest(days, lit(0)))
    )
    predicted = greatest(expm1(PREDICTION), lit(0.0))
    scored = _train_and_predict(LOG_DELIVERY_DAYS, label, days, orders, sales, config)
    return scored.select(
        "order_id",
        col("outcome").alias("actual_days"),
        predicted.alias("predicted_days"),
    )


def predict_review_risk(
    orders: DataFrame, sales: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Predict negative review risk from the delivery outcome. ``orders`` needs ``review_score``."""
    is_negative = is_negative_review("review_score")
    scored = _train_and_predict(
        NEGATIVE_REVIEW, is_negative, is_negative, orders, sales, config
    )
    return scored.toDF("order_id", "is_negative", "negative_probability")
