"""Business rules and metric definitions shared across jobs.

Predicates return null when a required input is null, so the row counts as neither true nor false.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, avg, coalesce, col, lit, when
from pyspark.sql.types import DecimalType

# Business thresholds: the highest score that counts as a negative review, the maximum
# freight-to-price ratio, and the percentage of items above that ratio at which the check fails.
NEGATIVE_REVIEW_MAX_SCORE = 2
FREIGHT_PRICE_MULTIPLE = 5
EXCESSIVE_FREIGHT_PERCENT = 1


def item_value() -> Column:
    """Return the item's total cost to the buyer: price plus freight."""
    return col("item_price") + col("freight_cost")


def is_late() -> Column:
    """Check whether delivery was strictly after the estimated delivery date.

    Estimates are midnight timestamps, so a delivery during the estimated day also counts as late.
    """
    return col("delivered_at") > col("est_delivery_date")


def is_cancelled() -> Column:
    """Check whether the order is cancelled or unavailable. False for a null or unknown status."""
    return coalesce(col("order_status").isin("CANCELED", "UNAVAILABLE"), lit(False))


def is_negative_review(score_col: str) -> Column:
    """Check whether a mean score counts as a negative review; null for scores <= 0 (no review)."""
    return when(col(score_col) > 0, col(score_col) <= NEGATIVE_REVIEW_MAX_SCORE)


def has_negative_price() -> Column:
    """Check whether the price is negative. A zero price is valid."""
    return col("item_price") < 0


def has_non_positive_value() -> Column:
    """Check whether price plus freight is zero or negative."""
    return col("total_item_value") <= 0


def has_excessive_freight(max_ratio: int = FREIGHT_PRICE_MULTIPLE) -> Column:
    """Check whether freight exceeds ``max_ratio`` times the price."""
    return col("freight_cost") > col("item_price") * max_ratio


def amount_violation_conditions(
    max_freight_ratio: int = FREIGHT_PRICE_MULTIPLE,
) -> dict[str, Column]:
    """Return the three item amount rules by name, as conditions that are true on violation."""
    return {
        "negative_price": has_negative_price(),
        "non_positive_value": has_non_positive_value(),
        "excessive_freight": has_excessive_freight(max_freight_ratio),
    }


def is_below_percent(
    count: Column, total: Column, percent: float = EXCESSIVE_FREIGHT_PERCENT
) -> Column:
    """Check whether ``count`` is strictly below ``percent`` of ``total``. False if it is 0 of 0."""
    return count * 100 < total * percent


def fraction_where(condition: Column) -> Column:
    """Aggregate to the fraction of rows where ``condition`` is true, ignoring nulls."""
    return avg(condition.cast("int"))


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array with the name of every condition that is true for the row."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def money_as_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply last, after all sums and comparisons."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
