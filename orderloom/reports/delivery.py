"""Delivery time and on-time performance reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    product,
    sqrt,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
)

from orderloom.functions.dates import days_between
from orderloom.functions.geo import distance_km, is_valid_coordinate
from orderloom.functions.measures import is_cancelled, is_late, fraction_where
from orderloom.operators.joins import lookup, lookup_null_safe
from orderloom.operators.proximity import compute_proximity_stats
from orderloom.operators.ranking import running_totals
from orderloom.plans.star import NO_REVIEW_SCORE, build_date_spine
from orderloom.plans.warehouse import MONTH
from orderloom.sources.scratch import materialize

_LOCATION_COLUMNS = ("state", "latitude", "longitude")


def with_route(
    sales: DataFrame, sellers: DataFrame, customers: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the seller's and customer's state and coordinates, and ``distance_km``, to each item."""
    for party, dimension in (("seller", sellers), ("customer", customers)):
        location_cols = [
            col(name).alias(f"{party}_{name}") for name in _LOCATION_COLUMNS
        ]
        sales = lookup(
            sales, dimension.select(f"{party}_id", *location_cols), f"{party}_id", how
        )
    endpoints = [
        (f"{party}_latitude", f"{party}_longitude") for party in ("seller", "customer")
    ]
    return sales.withColumn("distance_km", distance_km(*endpoints))


def lane_performance(
    sales: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate distance, freight, delivery times and late rate by seller and customer state."""
    return (
        with_route(sales, sellers, customers, "inner")
        .groupBy("seller_state", "customer_state")
        .agg(
            count("*").alias("item_count"),
            avg("distance_km").alias("avg_distance_km"),
            avg(col("freight_cost").cast("double")).alias("avg_freight"),
            avg(days_between("purchased_at", "carrier_handoff")).alias(
                "avg_handling_days"
            ),
            avg(days_between("carrier_handoff", "delivered_at")).alias(
                "avg_transit_days"
            ),
            fraction_where(is_late()).alias("late_share"),
        )
    )


def seller_coverage(
    customers: DataFrame, sellers: DataFrame, radius_km: float = 100
) -> DataFrame:
    """Return the seller count within ``radius_km`` and nearest seller distance per zip prefix.

    Only customers and sellers with valid coordinates are included.
    """
    geocoded = customers.filter(col("customer_id").isNotNull() & is_valid_coordinate())
    zip_areas = materialize(
        geocoded.groupBy("zip_prefix", "latitude", "longitude").count()
    )
    geocoded_sellers = sellers.filter(
        col("seller_id").isNotNull() & is_valid_coordinate()
    )
    proximity_stats = compute_proximity_stats(
        zip_areas, "zip_prefix", geocoded_sellers, radius_km
    )
    return zip_areas.join(proximity_stats, "zip_prefix", "left").select(
        "zip_prefix",
        col("count").alias("customer_count"),
        coalesce("nearby", lit(0)).alias("nearby_sellers"),
        col("nearest_km").alias("nearest_seller_km"),
    )


def scorecard(sales: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute volume, revenue, buyer count, late rate and review score for each known seller.

    Orders are weighted equally. Aggregating in stages, from items to orders to buyers, distributes
    a skewed seller across all tasks until only partial sums remain.
    """
    score = when(col("review_score") > NO_REVIEW_SCORE, col("review_score"))
    orders = sales.groupBy(
        "seller_id",
        "order_id",
        "customer_id",
        is_late().alias("is_late"),
        score.alias("score"),
    ).agg(count("*").alias("items"), F.sum("item_price").alias("revenue"))
    seller_metrics = (
        lookup(
            orders, customers.select("customer_id", "customer_unique_id"), "customer_id"
        )
        .groupBy("seller_id")
        .agg(
            F.sum("items").alias("item_count"),
            count("*").alias("order_count"),
            count_distinct("customer_unique_id").alias("buyer_count"),
            F.sum("revenue").alias("revenue"),
            fraction_where(col("is_late")).alias("late_order_share"),
            avg("score").alias("avg_review_score"),
        )
    )
    seller_ids = sellers.select("seller_id").filter(col("seller_id").isNotNull())
    zero_fill_cols = ["item_count", "order_count", "buyer_count", "revenue"]
    return seller_ids.join(seller_metrics, "seller_id", "left").fillna(
        0, zero_fill_cols
    )


def rolling_late_rate(
    sales: DataFrame, sellers: DataFrame, days: int = 30
) -> DataFrame:
    """Compute the late item rate over the trailing ``days`` per known seller and delivery date."""
    daily_counts = (
        sales.filter(is_late().isNotNull())
        .groupBy("seller_id", to_date("delivered_at").alias("delivery_date"))
        .agg(count("*").alias("day_items"), count_if(is_late()).alias("day_late"))
        .join(sellers.select("seller_id"), "seller_id")
    )
    # Each window partition has one row per day, regardless of the seller's item volume.
    seller_window = Window.partitionBy("seller_id").orderBy(unix_date("delivery_date"))
    rolling_window = seller_window.rangeBetween(1 - days, 0)
    rolling_counts = daily_counts.select(
        "seller_id",
        "delivery_date",
        "day_items",
        F.sum("day_items").over(rolling_window).alias("window_items"),
        F.sum("day_late").over(rolling_window).alias("window_late"),
    )
    return rolling_counts.withColumn(
        "late_share", col("window_late") / col("window_items")
    )


def excess_lateness(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compare each seller's observed and expected late order counts.

    A raw late rate penalizes sellers for remote customers and peak months. Instead, each order's
    expected late rate is the rate across all sellers for the same customer state and month.
    ``z_score`` is the excess in standard deviations, so values above 3 are unlikely to be due to
    chance. It is null when the variance is zero.
    """
    peer_keys = ["state", MONTH]
    eligible = sales.filter(col("seller_id").isNotNull() & is_late().isNotNull())
    orders = eligible.select(
        "seller_id", "order_id", "customer_id", MONTH, is_late().alias("late")
    )
    counts = materialize(
        lookup(
            orders.distinct(), customers.select("customer_id", "state"), "customer_id"
        )
        .groupBy("seller_id", *peer_keys)
        .agg(count("*").alias("orders"), count_if("late").alias("late"))
    )
    peer_rates = counts.groupBy(*peer_keys).agg(
        (F.sum("late") / F.sum("orders")).alias("rate")
    )
    expected = col("orders") * col("rate")
    stddev = sqrt(F.sum(expected * (1 - col("rate"))))
    return (
        lookup_null_safe(counts, peer_rates, peer_keys)
        .groupBy("seller_id")
        .agg(
            F.sum("orders").alias("judged_orders"),
            F.sum("late").alias("late_orders"),
            F.sum(expected).alias("expected_late"),
            try_divide(F.sum(col("late") - expected), stddev).alias("z_score"),
        )
    )


def arrival_curves(
    orders: DataFrame, customers: DataFrame, cutoff_date: Column
) -> DataFrame:
    """Estimate the cumulative share of orders delivered by days since purchase, per customer state.

    Averaging only delivered orders is biased low while slow orders are still in transit. This uses
    the Kaplan-Meier estimator, with undelivered orders right-censored at ``cutoff_date``.
    Cancelled orders and orders with a delivery date before their purchase date are excluded.
    """
    duration = days_between(
        "purchased_at", coalesce(to_date("delivered_at"), cutoff_date)
    )
    eligible = orders.filter(col("order_id").isNotNull() & ~is_cancelled()).withColumn(
        "days", duration
    )
    daily_counts = (
        lookup(eligible.filter(col("days") >= 0), customers, "customer_id", "inner")
        .groupBy("state", "days")
        .agg(count("*").alias("ended"), count("delivered_at").alias("delivered_orders"))
    )
    # Each state's window partition has one row per distinct duration.
    desc_window = Window.partitionBy("state").orderBy(desc("days"))
    asc_window = Window.partitionBy("state").orderBy("days")
    survival_factor = 1 - col("delivered_orders") / col("waiting_orders")
    return (
        daily_counts.withColumn("waiting_orders", F.sum("ended").over(desc_window))
        .filter(col("delivered_orders") > 0)
        .withColumn("delivered_share", 1 - product(survival_factor).over(asc_window))
        .select(
            "state", "days", "waiting_orders", "delivered_orders", "delivered_share"
        )
    )


def daily_order_backlog(orders: DataFrame) -> DataFrame:
    """Count new, open and overdue orders for each day from the first to the last purchase.

    To avoid exploding an order into one row per open day, it emits +1 when it opens or becomes due
    and -1 on delivery. The backlog is the running total of these daily deltas.
    """
    purchase_date = to_date("purchased_at")
    delivery_date = to_date("delivered_at")
    estimated_date = to_date("est_delivery_date")
    due_date = when(estimated_date.isNotNull(), greatest(purchase_date, estimated_date))
    measures = ("new_orders", "open_orders", "overdue_orders")

    def build_event(event_date: Column, measure: str, delta: int) -> Column:
        delta_cols = (
            lit(delta if name == measure else 0).alias(name) for name in measures
        )
        return struct(event_date.alias("backlog_date"), *delta_cols)

    def build_interval_events(start: Column, measure: str) -> list[Column]:
        end = when(delivery_date >= start, delivery_date).when(
            delivery_date < start, start
        )
        return [build_event(start, measure, 1), build_event(end, measure, -1)]

    events = array(
        build_event(purchase_date, "new_orders", 1),
        *build_interval_events(purchase_date, "open_orders"),
        *build_interval_events(due_date, "overdue_orders"),
    )
    deltas = (
        orders.filter(
            col("order_id").isNotNull() & purchase_date.isNotNull() & ~is_cancelled()
        )
        .select(inline(events))
        .groupBy("backlog_date")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    deltas = materialize(deltas)
    date_spine = build_date_spine(deltas.filter(col("new_orders") > 0), "backlog_date")
    daily_deltas = date_spine.join(deltas, "backlog_date", "left").fillna(0)
    cumulative_measures = {
        name: col(name) for name in ("open_orders", "overdue_orders")
    }
    backlog = running_totals(daily_deltas, [], ["backlog_date"], cumulative_measures)
    return backlog.select("backlog_date", *measures)
