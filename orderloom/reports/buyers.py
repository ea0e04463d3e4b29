"""Reports on buyers. A customer is a delivery record, and ``customer_unique_id`` is its buyer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    to_date,
    unix_date,
    when,
)

from orderloom.functions.dates import month_label, month_number
from orderloom.functions.measures import is_cancelled
from orderloom.functions.sketches import distinct_sketch
from orderloom.operators.components import clusters_by_shared_value
from orderloom.operators.joins import lookup
from orderloom.operators.ranking import quantile_bands
from orderloom.reports.sales import with_category
from orderloom.sources.scratch import materialize

BUYER_KEY = "customer_unique_id"


def with_buyer(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the buyer key to orders or items, dropping rows with no buyer, order id or purchase time."""
    buyers = customers.select("customer_id", BUYER_KEY).filter(
        col(BUYER_KEY).isNotNull()
    )
    valid_rows = df.filter(
        col("order_id").isNotNull() & col("purchased_at").isNotNull()
    )
    return lookup(valid_rows, buyers, "customer_id", "inner")


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first order month."""
    month = month_number("purchased_at").alias("month")
    buyer_months = with_buyer(orders, customers).groupBy(BUYER_KEY, month)
    # Both windows have one row per month in each partition, regardless of order volume.
    cohorts = (
        buyer_months.count()
        .withColumn("cohort", F.min("month").over(Window.partitionBy(BUYER_KEY)))
        .groupBy("cohort", (col("month") - col("cohort")).alias("months_since"))
        .agg(count("*").alias("active_buyers"), F.sum("count").alias("order_count"))
        .withColumn(
            "cohort_size", F.max("active_buyers").over(Window.partitionBy("cohort"))
        )
    )
    return cohorts.select(
        month_label(col("cohort")).alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_buyers",
        "order_count",
        (col("active_buyers") / col("cohort_size")).alias("retention"),
    )


def assign_rfm_segments(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 for recency, frequency and spend, and assign an RFM segment.

    Scores are exact quintiles, with ties assigned to the lower quintile. Buyers who score 4 or 5
    for frequency or spend are ``best`` if their recency score is at least 3, otherwise ``at_risk``.
    The rest are ``occasional`` or ``lapsed`` by the same cutoff. Cancelled orders are excluded.
    """
    orders = (
        sales.filter(~is_cancelled())
        .groupBy("order_id", "customer_id", "purchased_at")
        .agg(F.sum("total_item_value").alias("value"))
    )
    rfm_metrics = materialize(
        with_buyer(orders, customers)
        .groupBy(BUYER_KEY)
        .agg(
            F.max(to_date("purchased_at")).alias("last_purchase"),
            count("*").alias("order_count"),
            coalesce(F.sum("value"), lit(0)).alias("spend"),
        )
    )
    score_inputs = {
        "recency_score": unix_date("last_purchase"),
        "frequency_score": col("order_count"),
        "spend_score": col("spend") * 100,
    }
    is_active = col("recency_score") >= 3
    is_high_value = greatest("frequency_score", "spend_score") >= 4
    segment = (
        when(is_high_value & is_active, "best")
        .when(is_high_value, "at_risk")
        .when(is_active, "occasional")
        .otherwise("lapsed")
    )
    return quantile_bands(rfm_metrics, score_inputs, bands=5).withColumn(
        "segment", segment
    )


def estimate_distinct_buyers(
    sales: DataFrame, products: DataFrame, customers: DataFrame, months: int = 12
) -> DataFrame:
    """Estimate distinct buyers per category family, for each month and the trailing ``months``.

    Shuffles one HyperLogLog sketch per family and month instead of the buyer ids, then merges
    those sketches for the trailing estimate.
    """
    monthly = (
        with_buyer(with_category(sales, products), customers)
        .groupBy("category_family", "year_month")
        .agg(count("*").alias("item_count"), distinct_sketch(BUYER_KEY).alias("buyers"))
    )
    family_window = Window.partitionBy("category_family").orderBy(
        month_number("year_month")
    )
    trailing_sketch = hll_union_agg("buyers").over(
        family_window.rangeBetween(1 - months, 0)
    )
    return monthly.select(
        "category_family",
        "year_month",
        "item_count",
        hll_sketch_estimate("buyers").alias("month_buyers"),
        hll_sketch_estimate(trailing_sketch).alias("trailing_buyers"),
    )


def identity_clusters(customer_versions: DataFrame) -> DataFrame:
    """Cluster buyer ids linked by account merges, using the smallest as the cluster id.

    Two ids are linked if they were ever exported with the same ``customer_id``. Links are transitive.
    """
    pairs = customer_versions.select("customer_id", BUYER_KEY)
    pairs = pairs.filter(col("customer_id").isNotNull() & col(BUYER_KEY).isNotNull())
    merged = clusters_by_shared_value(pairs, BUYER_KEY, ["customer_id"])
    buyers = pairs.select(BUYER_KEY).distinct().join(merged, BUYER_KEY, "left")
    labelled = buyers.select(
        BUYER_KEY, coalesce("cluster", BUYER_KEY).alias("cluster_id")
    )
    cluster_sizes = merged.groupBy(col("cluster").alias("cluster_id")).agg(
        (count("*") + 1).alias("cluster_size")
    )
    buyer_clusters = lookup(labelled, cluster_sizes, "cluster_id").fillna(
        {"cluster_size": 1}
    )
    return buyer_clusters.select(BUYER_KEY, "cluster_id", "cluster_size")
