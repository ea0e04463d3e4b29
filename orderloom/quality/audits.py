"""Row-level audits of the cleaned data, covering issues that the pass/fail checks miss."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    when,
)

from orderloom.functions.dates import seconds_between
from orderloom.functions.measures import (
    amount_violation_conditions,
    item_value,
    true_condition_names,
    fraction_where,
)
from orderloom.operators.joins import flag_unknown
from orderloom.plans.star import FACT_KEY, NO_REVIEW_SCORE
from orderloom.plans.warehouse import MONTH

VALID_SCORES = (1, 5)

# A rule is violated when its first timestamp is earlier than its second.
TIMELINE_RULES = {
    "approved_before_purchase": ("approved_at", "purchased_at"),
    "handoff_before_approval": ("carrier_handoff", "approved_at"),
    "delivered_before_handoff": ("delivered_at", "carrier_handoff"),
    "delivered_before_purchase": ("delivered_at", "purchased_at"),
}


def _flag_unknown_members(
    sales: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    for name, dimension in dimensions.items():
        sales = flag_unknown(sales, dimension, f"{name}_id", f"unknown_{name}")
    return sales


def find_rule_violations(
    sales: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per order item and violated rule. ``dimensions`` holds each dimension's ids."""
    rules = {
        **amount_violation_conditions(),
        "missing_amount": isnull("total_item_value"),
        **{f"unknown_{name}": col(f"unknown_{name}") for name in dimensions},
        "unknown_date": isnull("purchased_at"),
    }
    return _flag_unknown_members(sales, dimensions).select(
        *FACT_KEY,
        explode(true_condition_names(rules)).alias("rule_name"),
        "item_price",
        "freight_cost",
    )


def monthly_completeness(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Report the items and value per month that inner joins to the dimensions would silently drop."""
    is_unmatched = greatest(*(f"unknown_{name}" for name in dimensions), lit(False))
    unmatched_value = F.sum(when(is_unmatched, col("total_item_value")))
    return (
        _flag_unknown_members(fact, dimensions)
        .groupBy(col(MONTH).alias("year_month"))
        .agg(
            count("*").alias("item_count"),
            *(
                count_if(f"unknown_{name}").alias(f"unknown_{name}s")
                for name in dimensions
            ),
            count_if(isnull("total_payment_value")).alias("unpaid_items"),
            count_if(col("review_score") == NO_REVIEW_SCORE).alias("unreviewed_items"),
            fraction_where(is_unmatched).alias("unmatched_share"),
            coalesce(unmatched_value, lit(0)).alias("unmatched_value"),
        )
    )


def find_invalid_orders(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row per order and violated timeline or score rule, with any time gap in seconds."""
    invalid_score_ids = reviews.filter(
        ~col("review_score").between(*VALID_SCORES)
    ).select("order_id")
    flagged = orders.filter(col("order_id").isNotNull()).join(
        invalid_score_ids.distinct().withColumn("misscored", lit(True)),
        "order_id",
        "left",
    )
    rules = {
        name: col(first) < col(second)
        for name, (first, second) in TIMELINE_RULES.items()
    }
    is_delivered = col("order_status") == "DELIVERED"
    rules["delivered_without_time"] = is_delivered & isnull("delivered_at")
    rules["score_out_of_range"] = col("misscored")
    gaps = [
        when(col("rule_name") == name, seconds_between(first, second))
        for name, (first, second) in TIMELINE_RULES.items()
    ]
    violations = flagged.withColumn("rule_name", explode(true_condition_names(rules)))
    return violations.select(
        "order_id", "rule_name", coalesce(*gaps).alias("gap_seconds")
    )


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each order's item total with its payment total, to the cent."""

    def sum_by_order(df: DataFrame, amount: Column, prefix: str) -> DataFrame:
        return (
            df.filter(col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.sum(amount), bool_or(amount.isNull()))
            .toDF("order_id", f"{prefix}_total", f"{prefix}_gaps")
        )

    item_totals = sum_by_order(items, item_value(), "item")
    payment_totals = sum_by_order(payments, col("payment_value"), "payment")
    difference = col("payment_total") - col("item_total")
    outcome = (
        when(isnull("item_gaps"), "no_items")
        .when(isnull("payment_gaps"), "no_payments")
        .when(col("item_gaps") | col("payment_gaps"), "incomplete")
        .when(difference == 0, "matched")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return item_totals.join(payment_totals, "order_id", "full").select(
        "order_id",
        "item_total",
        "payment_total",
        difference.alias("difference"),
        outcome.alias("outcome"),
    )
