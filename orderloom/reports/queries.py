"""Report entry points. Each takes a session and the folder of a warehouse or an export archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.datasets import CUSTOMERS, EXPORT_DATE, ITEMS, ORDERS, REVIEWS, SELLERS
from orderloom.functions.measures import money_as_double
from orderloom.operators.versions import latest_per_key
from orderloom.plans.layers import open_layers
from orderloom.plans.warehouse import MONTH
from orderloom.reports import affinity, buyers, delivery, history, reviews, sales, views

_LATENESS_COLUMNS = ("delivered_at", "est_delivery_date")
_PARTY_KEYS = ("seller_id", "customer_id")


def seller_late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late item percentage per seller and category with more than five deliveries."""
    star = open_layers(spark, folder).keyed_star(
        ["seller", "product"], _LATENESS_COLUMNS
    )
    return views.SELLER_LATE_DELIVERIES(**star)


def delivery_lag_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean days from purchase to delivery for each customer state."""
    star = open_layers(spark, folder).keyed_star(
        ["customer"], ["purchased_at", "delivered_at"]
    )
    return views.DELIVERY_LAG_BY_STATE(**star)


def negative_reviews_mom(spark: SparkSession, folder: str) -> DataFrame:
    """Count negatively reviewed items per category and month, with the month-over-month change.

    The change is relative to the most recent earlier month with negative reviews.
    """
    star = open_layers(spark, folder).keyed_star(["product"], [MONTH, "review_score"])
    return views.NEGATIVE_REVIEWS_MOM(**star)


def anomalous_order_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return items whose value exceeds the approximate 95th percentile of their category."""
    star = open_layers(spark, folder).keyed_star(["product"], ["total_item_value"])
    return money_as_double(views.ANOMALOUS_ORDER_VALUES(**star))


def sharpest_negative_review_rises(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top three categories by increase in negatively reviewed items."""
    return reviews.top_negative_review_increases(negative_reviews_mom(spark, folder))


def negative_review_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Score words by their association with negative review comments in each category."""
    layers = open_layers(spark, folder)
    versions = REVIEWS.typed(layers.raw(REVIEWS), "review_comment")
    sales_df = sales.with_category(
        layers.sales("product_id"), layers.product_categories()
    )
    return reviews.negative_word_odds_ratios(
        latest_per_key(versions, REVIEWS.key, EXPORT_DATE), sales_df
    )


def lateness_review_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate review scores by delivery delay in days."""
    layers = open_layers(spark, folder)
    return reviews.scores_by_lateness(layers.silver(ORDERS), layers.silver(REVIEWS))


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's item, order and buyer counts, revenue, late rate and review score."""
    layers = open_layers(spark, folder)
    sales_df = layers.sales(
        *_PARTY_KEYS, *_LATENESS_COLUMNS, "item_price", "review_score"
    )
    return money_as_double(
        delivery.scorecard(sales_df, layers.silver(SELLERS), layers.buyers())
    )


def seller_rolling_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rolling 30-day late item rate per seller and delivery date."""
    layers = open_layers(spark, folder)
    return delivery.rolling_late_rate(
        layers.sales("seller_id", *_LATENESS_COLUMNS), layers.silver(SELLERS)
    )


def seller_excess_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each seller's late order count with that expected for its destinations and months."""
    layers = open_layers(spark, folder)
    sales_df = layers.sales(*_PARTY_KEYS, *_LATENESS_COLUMNS, MONTH)
    return delivery.excess_lateness(sales_df, layers.dimension("customer"))


def local_seller_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seller count within 100 km and nearest seller distance per customer zip prefix."""
    layers = open_layers(spark, folder)
    return delivery.seller_coverage(
        layers.dimension("customer"), layers.dimension("seller")
    )


def shipping_lane_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate distance, freight, delivery times and late rate by seller and customer state."""
    layers = open_layers(spark, folder)
    sellers = layers.dimension("seller")
    customers = layers.dimension("customer")
    return delivery.lane_performance(layers.sales(), sellers, customers)


def delivery_time_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each state's share of orders delivered within n days, accounting for open orders."""
    layers = open_layers(spark, folder)
    last_export = layers.raw(ORDERS).agg(F.max(EXPORT_DATE)).scalar()
    return delivery.arrival_curves(
        layers.silver(ORDERS), layers.dimension("customer"), last_export
    )


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, undelivered and overdue orders for each day."""
    return delivery.daily_order_backlog(open_layers(spark, folder).silver(ORDERS))


def payment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each order's payment across its items, exact to the cent."""
    sales_df = open_layers(spark, folder).sales(
        "total_item_value", "total_payment_value"
    )
    return money_as_double(sales.allocate_payments(sales_df))


def category_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by family, category and month, with subtotals and a grand total."""
    layers = open_layers(spark, folder)
    sales_df = layers.sales("product_id", MONTH, "item_price", "freight_cost")
    return money_as_double(sales.category_rollup(sales_df, layers.product_categories()))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by revenue for each category and month."""
    layers = open_layers(spark, folder)
    sales_df = layers.sales("product_id", MONTH, "item_price")
    return money_as_double(
        sales.top_products_by_revenue(sales_df, layers.product_categories())
    )


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all sold products by revenue and assign ABC classes by cumulative revenue share."""
    sales_df = open_layers(spark, folder).sales("product_id", "item_price")
    return money_as_double(sales.abc_classes(sales_df))


def category_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of item value per category and month."""
    layers = open_layers(spark, folder)
    sales_df = layers.sales("product_id", MONTH, "total_item_value")
    return sales.value_percentiles(sales_df, layers.product_categories())


def fact_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of up to twenty items per month and category family."""
    layers = open_layers(spark, folder)
    sales_df = layers.sales("product_id", MONTH, "total_item_value")
    return money_as_double(sales.audit_sample(sales_df, layers.product_categories()))


def monthly_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each export's changes to the fact table's item count and value per purchase month."""
    layers = open_layers(spark, folder)
    return money_as_double(
        history.restatements(layers.typed(ORDERS), layers.typed(ITEMS))
    )


def order_delivery_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's customer address as of the order's first export."""
    layers = open_layers(spark, folder)
    return history.addresses_at_order_time(
        layers.typed(ORDERS), layers.typed(CUSTOMERS)
    )


def buyer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly buyer retention for cohorts defined by first purchase month."""
    layers = open_layers(spark, folder)
    return buyers.cohort_retention(layers.purchases(), layers.buyers())


def buyer_value_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    layers = open_layers(spark, folder)
    sales_df = layers.sales(
        "customer_id", "order_status", "purchased_at", "total_item_value"
    )
    return money_as_double(buyers.assign_rfm_segments(sales_df, layers.buyers()))


def rolling_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers of each category family per month and over the trailing year."""
    layers = open_layers(spark, folder)
    sales_df = layers.sales("product_id", "customer_id", "purchased_at", MONTH)
    return buyers.estimate_distinct_buyers(
        sales_df, layers.product_categories(), layers.buyers()
    )


def buyer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign one cluster id to all buyer ids linked by account merges."""
    return buyers.identity_clusters(open_layers(spark, folder).raw(CUSTOMERS))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return affinity.find_copurchase_pairs(
        open_layers(spark, folder).sales("product_id")
    )


def copurchase_product_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return affinity.product_centrality(open_layers(spark, folder).sales("product_id"))
