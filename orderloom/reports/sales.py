"""Sales and revenue reports. ``sales`` is any DataFrame with the sales fact table's columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    greatest,
    grouping_id,
    lit,
    md5,
    percentile_approx,
    when,
)

from orderloom.operators.joins import join_null_safe, lookup
from orderloom.operators.ranking import running_totals, top_k
from orderloom.operators.shares import apportion
from orderloom.plans.star import FACT_KEY
from orderloom.plans.warehouse import MONTH

ROLLUP_LEVELS = ("month", "category", "family", "total")


def with_category(
    sales: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the product's category and family, and rename the purchase month to ``year_month``."""
    categories = products.select("product_id", "english_category", "category_family")
    return lookup(sales, categories, "product_id", how).withColumnRenamed(
        MONTH, "year_month"
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate item count, distinct order count and total value by purchase date."""
    return sales.groupBy("purchase_date", MONTH).agg(
        count("*").alias("item_count"),
        count_distinct("order_id").alias("order_count"),
        F.sum("total_item_value").alias("total_value"),
    )


def category_rollup(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up sales by family, category and month, counting distinct orders at each level.

    A null category or month is a valid group; ``rollup_level`` distinguishes it from a subtotal.
    """
    hierarchy = ["category_family", "english_category", "year_month"]
    totals = (
        with_category(sales, products)
        .rollup(*hierarchy)
        .agg(
            lit(list(ROLLUP_LEVELS))[bit_count(grouping_id())].alias("rollup_level"),
            count("*").alias("item_count"),
            count_distinct("order_id").alias("order_count"),
            F.sum("item_price").alias("revenue"),
            F.sum("freight_cost").alias("freight"),
        )
    )
    measures = ["item_count", "order_count", "revenue", "freight"]
    return totals.select("rollup_level", *hierarchy, *measures)


def top_products_by_revenue(
    sales: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by revenue for each category and month."""
    revenues = (
        sales.filter(col(MONTH).isNotNull() & col("item_price").isNotNull())
        .groupBy("product_id", MONTH)
        .agg(F.sum("item_price").alias("revenue"), count("*").alias("item_count"))
    )
    group_keys = ["english_category", "year_month"]
    order_by = [desc("revenue"), "product_id"]
    top_products = top_k(
        with_category(revenues, products), group_keys, order_by, k, "revenue_rank"
    )
    return top_products.select(
        *group_keys, "revenue_rank", "product_id", "revenue", "item_count"
    )


def abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by revenue and assign ABC classes.

    By default, class A covers the first 80% of revenue, B the next 15% and C the rest.
    """
    revenues = (
        sales.filter(col("product_id").isNotNull() & (col("item_price") > 0))
        .groupBy("product_id")
        .agg(F.sum("item_price").alias("revenue"))
    )
    cumulative_measures = {"revenue_rank": lit(1), "through": col("revenue")}
    ranked = running_totals(
        revenues, [], [desc("revenue"), "product_id"], cumulative_measures
    )
    ranked = ranked.withColumn("total", ranked.agg(F.sum("revenue")).scalar())
    scaled_preceding_revenue = (col("through") - col("revenue")) * 100
    abc_class = (
        when(scaled_preceding_revenue < col("total") * a_percent, "A")
        .when(scaled_preceding_revenue < col("total") * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "revenue",
        "revenue_rank",
        (col("through").cast("double") / col("total").cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def value_percentiles(
    sales: DataFrame, products: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of item value per category and month.

    Each estimate is one of the group's ``n`` values, with rank error at most ``n / accuracy + 1``.
    """
    valid_sales = sales.filter(
        col(MONTH).isNotNull() & col("total_item_value").isNotNull()
    )
    percentiles = (50, 95, 99)
    value = col("total_item_value").cast("double")
    estimates = percentile_approx(value, [pct / 100 for pct in percentiles], accuracy)
    return (
        with_category(valid_sales, products)
        .groupBy("english_category", "year_month")
        .agg(
            count("*").alias("item_count"),
            *(estimates[i].alias(f"p{pct}_value") for i, pct in enumerate(percentiles)),
        )
    )


def allocate_payments(sales: DataFrame) -> DataFrame:
    """Allocate each order's payment to its items in proportion to their value, exact to the cent.

    The fact table repeats the payment on every item, so only the allocation can be summed by
    product or seller. Items without a positive value receive nothing, unless no item in the order
    has a positive value.
    """
    payment = col("total_payment_value")
    weighted_items = sales.select(
        *FACT_KEY,
        "total_item_value",
        (payment < 0).alias("is_refund"),
        (F.abs(payment) * 100).cast("decimal(28,0)").alias("cents"),
        (greatest("total_item_value", lit(0)) * 100)
        .cast("decimal(19,0)")
        .alias("weight"),
    )
    item_order = asc_nulls_last("order_item_id")
    allocations = apportion(
        weighted_items, "order_id", "cents", "weight", item_order, "share"
    )
    signed_cents = when(col("is_refund"), -col("share")).otherwise(col("share"))
    amount = (signed_cents / 100).cast("decimal(28,2)")
    return allocations.select(
        *FACT_KEY, "total_item_value", amount.alias("allocated_payment")
    )


def audit_sample(
    sales: DataFrame, products: DataFrame, sample_size: int = 20
) -> DataFrame:
    """Sample up to ``sample_size`` items per month and family, deterministically by key hash."""
    strata = ["year_month", "category_family"]
    items = with_category(sales, products, "left").select(
        *FACT_KEY, *strata, "total_item_value"
    )
    item_id = coalesce(col("order_item_id").cast("string"), lit(""))
    key_hash = md5(concat("order_id", lit(":"), item_id))
    sampled = top_k(items, strata, [key_hash, *FACT_KEY], sample_size, "turn").drop(
        "turn"
    )
    stratum_sizes = items.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    return join_null_safe(sampled, stratum_sizes, strata, "inner")
