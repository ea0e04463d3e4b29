"""The four business views, each defined once in Spark SQL for both the catalog and Python callers.

The views query the star schema by surrogate key. Their "orders" are fact rows (order items), and
items with no matching dimension row are excluded. Counts are pre-aggregated by key before each
join, so a skewed seller, product or customer contributes only a few rows to the join.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from orderloom.functions.measures import NEGATIVE_REVIEW_MAX_SCORE


@dataclass(frozen=True)
class View:
    """A SQL template over star schema tables, with default parameter values in ``settings``."""

    name: str
    template: str
    settings: Mapping[str, float] = field(default_factory=dict)

    def sql(self, **params: str | float) -> str:
        """Render the SQL with the given table names and setting overrides."""
        return self.template.format(**{**self.settings, **params})

    def __call__(
        self, fact_order_item: DataFrame, **params: DataFrame | float
    ) -> DataFrame:
        """Run the view's query against the given DataFrames."""
        params = {**self.settings, **params, "fact_order_item": fact_order_item}
        return fact_order_item.sparkSession.sql(self.template, **params)


# Late item rate per seller and category, for groups with over ``more_than`` items whose late
# status is known.
SELLER_LATE_DELIVERIES = View(
    "seller_late_deliveries",
    """
    WITH judged AS (
        SELECT seller_sk, product_sk, delivered_at > est_delivery_date AS is_late
        FROM {fact_order_item}
    ), per_product AS (
        SELECT seller_sk, product_sk, count(*) AS items, count_if(is_late) AS late_items
        FROM judged
        WHERE is_late IS NOT NULL
        GROUP BY ALL
    ), per_category AS (
        SELECT seller_sk, english_category,
            sum(items) AS total_orders, sum(late_items) AS late_orders
        FROM per_product JOIN {dim_product} USING (product_sk)
        GROUP BY ALL
    )
    SELECT seller_id, english_category, total_orders, late_orders,
        double(round(100BD * late_orders / total_orders, 2)) AS late_delivery_rate_pct
    FROM per_category JOIN {dim_seller} USING (seller_sk)
    WHERE total_orders > {more_than}
    """,
    {"more_than": 5},
)

# The mean number of calendar days from purchase to delivery, per customer state.
DELIVERY_LAG_BY_STATE = View(
    "delivery_lag_by_state",
    """
    WITH lags AS (
        SELECT customer_sk, datediff(date(delivered_at), date(purchased_at)) AS days
        FROM {fact_order_item}
    ), per_customer AS (
        SELECT customer_sk, count(*) AS items, sum(days) AS days
        FROM lags
        WHERE days IS NOT NULL
        GROUP BY ALL
    )
    SELECT state,
        double(round(1BD * sum(days) / sum(items), 1)) AS avg_delivery_days,
        sum(items) AS delivered_order_count
    FROM per_customer JOIN {dim_customer} USING (customer_sk)
    GROUP BY ALL
    """,
)

# Negatively reviewed items per category and month, compared with the most recent earlier month
# that had negative reviews.
NEGATIVE_REVIEWS_MOM = View(
    "negative_reviews_mom",
    """
    WITH per_product AS (
        SELECT product_sk, partition_year_month AS year_month, count(*) AS items
        FROM {fact_order_item}
        WHERE partition_year_month IS NOT NULL AND 0 < review_score AND review_score <= {max_score}
        GROUP BY ALL
    )
    SELECT english_category, year_month, sum(items) AS negative_review_count,
        sum(items) - lag(sum(items)) OVER timeline AS mom_increase
    FROM per_product JOIN {dim_product} USING (product_sk)
    GROUP BY english_category, year_month
    WINDOW timeline AS (PARTITION BY english_category ORDER BY year_month)
    """,
    {"max_score": NEGATIVE_REVIEW_MAX_SCORE},
)

# Items whose value exceeds their category's approximate percentile. The threshold is joined to
# products rather than items, so the fact table is never shuffled on the skewed, low-cardinality
# category key. This view needs item-level joins, so it salts hot product keys. It also salts each
# category into ``lanes`` buckets.
ANOMALOUS_ORDER_VALUES = View(
    "anomalous_order_values",
    """
    WITH hot AS (
        SELECT product_sk, int(ceil(count(*) / {items_per_task})) AS salts
        FROM {fact_order_item}
        GROUP BY product_sk
        HAVING salts > 1
        ORDER BY salts DESC, product_sk
        LIMIT 10000
    ), items AS (
        SELECT /*+ BROADCAST(hot) */ order_id, product_sk, total_item_value,
            pmod(hash(order_id, order_item_id), coalesce(salts, 1)) AS salt
        FROM {fact_order_item} LEFT JOIN hot USING (product_sk)
    ), products AS (
        SELECT /*+ BROADCAST(hot) */ product_sk, english_category,
            pmod(hash(product_sk), {lanes}) AS lane,
            explode(sequence(0, coalesce(salts, 1) - 1)) AS salt
        FROM {dim_product} LEFT JOIN hot USING (product_sk)
    ), baselines AS (
        SELECT english_category,
            approx_percentile(total_item_value, {percentile}, {accuracy}) AS p95_value
        FROM items JOIN products USING (product_sk, salt)
        GROUP BY ALL
    ), lane_limits AS (
        SELECT *, explode(sequence(0, {lanes} - 1)) AS lane FROM baselines
    ), product_limits AS (
        SELECT product_sk, salt, english_category, p95_value
        FROM products JOIN lane_limits USING (english_category, lane)
    )
    SELECT order_id, english_category, total_item_value, p95_value
    FROM items JOIN product_limits USING (product_sk, salt)
    WHERE total_item_value > p95_value
    """,
    {"percentile": 0.95, "accuracy": 10_000, "items_per_task": 1_000_000, "lanes": 64},
)

BUSINESS_VIEWS = (
    SELLER_LATE_DELIVERIES,
    DELIVERY_LAG_BY_STATE,
    NEGATIVE_REVIEWS_MOM,
    ANOMALOUS_ORDER_VALUES,
)
