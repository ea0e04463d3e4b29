"""Expected freight cost per item, which gives a tighter threshold than a multiple of its price."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, log, log1p, percentile_approx, sqrt

from orderloom.plans.silver import PRODUCT_SIZE_COLUMNS
from orderloom.plans.star import FACT_KEY
from orderloom.predictions.regression import (
    LABEL,
    PREDICTION,
    Regression,
    TrainingConfig,
)
from orderloom.sources.scratch import materialize

LOG_FREIGHT = Regression(
    "order_id",
    (
        "distance_km",
        "root_km",
        "product_weight_g",
        "log_weight",
        "log_volume",
        "log_price",
    ),
)

_PLAUSIBLE_FACTOR = 10


def predict_freight(sales: DataFrame, config: TrainingConfig) -> DataFrame:
    """Train on items purchased before the cutoff and predict freight for the later ones.

    ``sales`` must include each item's route and product measurements. Free shipping and costs that
    differ from the median by more than a factor of ten do not reflect shipping rates, so they are
    excluded from training. The model is saved, then loaded from storage for scoring.
    """
    freight = col("freight_cost").cast("double")
    examples = materialize(
        sales.filter(col("purchased_at").isNotNull()).select(
            *FACT_KEY,
            freight,
            (col("purchase_date") < config.cutoff).alias("is_past"),
            "distance_km",
            sqrt("distance_km").alias("root_km"),
            "product_weight_g",
            log1p("product_weight_g").alias("log_weight"),
            sum(map(log1p, PRODUCT_SIZE_COLUMNS)).alias("log_volume"),
            log1p("item_price").alias("log_price"),
        )
    )
    charged_items = examples.filter(col("is_past") & (freight > 0))
    median = charged_items.agg(percentile_approx(freight, 0.5)).scalar()
    is_inlier = freight.between(median / _PLAUSIBLE_FACTOR, median * _PLAUSIBLE_FACTOR)
    if config.is_due:
        train_df = charged_items.filter(is_inlier).withColumn(LABEL, log(freight))
        LOG_FREIGHT.train(config.model, train_df)
    return LOG_FREIGHT.predict(config.model, examples.filter(~col("is_past"))).select(
        *FACT_KEY, "freight_cost", exp(PREDICTION).alias("predicted_freight")
    )
