"""The eight pass/fail data quality checks for an item-grain fact table."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    year,
)

from orderloom.functions.measures import (
    EXCESSIVE_FREIGHT_PERCENT,
    FREIGHT_PRICE_MULTIPLE,
    has_excessive_freight,
    has_negative_price,
    has_non_positive_value,
    is_below_percent,
    item_value,
)
from orderloom.operators.joins import lookup, union_by_name
from orderloom.operators.keys import UNKNOWN_KEY
from orderloom.plans.star import FACT_KEY
from orderloom.plans.warehouse import Warehouse, update_if_stale

# A check's id is its 1-based position in this tuple.
CHECKS = (
    "null_keys",
    "orphan_customers",
    "negative_price",
    "duplicate_grain",
    "non_positive_value",
    "freshness",
    "orphan_products",
    "excessive_freight",
)


class QualityError(AssertionError):
    """Raised when data violates an enforced quality rule."""


@dataclass(frozen=True)
class CheckThresholds:
    """Thresholds for the freshness (latest purchase year) and excessive freight checks."""

    min_year: int = 2016
    freight_multiple: int = FREIGHT_PRICE_MULTIPLE
    freight_percent: float = EXCESSIVE_FREIGHT_PERCENT


def run_checks(
    fact: DataFrame,
    customers: DataFrame | None,
    products: DataFrame | None,
    *,
    surrogate_keys: bool = True,
    limits: CheckThresholds = CheckThresholds(),
    only: Collection[str] = CHECKS,
) -> DataFrame:
    """Return ``check_id``, ``check_name``, ``observed``, ``threshold`` and ``passed`` per check.

    With ``surrogate_keys``, the join keys are ``customer_sk`` and ``product_sk``, where -1 marks the
    unknown member; otherwise they are the natural keys. Every check in ``only`` runs even if others
    fail, and a dimension that none of them reads may be None. The five row-level checks share one
    scan, and the others pre-aggregate by key before the shuffle.
    """
    if unknown := set(only) - set(CHECKS):
        raise ValueError(f"Unknown checks: {', '.join(sorted(unknown))}")
    suffix = "sk" if surrogate_keys else "id"
    customer_key = f"customer_{suffix}"
    product_key = f"product_{suffix}"

    def find_orphans(dimension: DataFrame, key: str) -> DataFrame:
        has_reference = (
            col(key) != UNKNOWN_KEY if surrogate_keys else col(key).isNotNull()
        )
        key_counts = fact.filter(has_reference).groupBy(key).count()
        return key_counts.join(dimension.select(key).distinct(), key, "left_anti")

    row_count = count("*")
    latest_year = F.max("order_year")
    excessive_count = count_if(has_excessive_freight(limits.freight_multiple))
    row_checks = {
        "null_keys": _expect_zero(count_if(isnull(customer_key) | isnull(product_key))),
        "negative_price": _expect_zero(count_if(has_negative_price())),
        "non_positive_value": _expect_zero(count_if(has_non_positive_value())),
        "freshness": _CheckMetric(
            latest_year, lit(limits.min_year), latest_year >= limits.min_year
        ),
        "excessive_freight": _CheckMetric(
            excessive_count,
            row_count * limits.freight_percent / 100,
            is_below_percent(excessive_count, row_count, limits.freight_percent),
        ),
    }
    duplicate_check = _expect_zero(F.sum(col("count") - 1))
    orphan_check = _expect_zero(F.sum("count"))
    check_groups = [
        (lambda: fact, row_checks),
        (fact.groupBy(*FACT_KEY).count, {"duplicate_grain": duplicate_check}),
        (
            partial(find_orphans, customers, customer_key),
            {"orphan_customers": orphan_check},
        ),
        (
            partial(find_orphans, products, product_key),
            {"orphan_products": orphan_check},
        ),
    ]
    reports = []
    for get_source, metrics in check_groups:
        if results := [
            metric.result(name) for name, metric in metrics.items() if name in only
        ]:
            reports.append(
                get_source().agg(array(*results).alias("all")).select(inline("all"))
            )
    return union_by_name(reports)


@dataclass(frozen=True)
class _CheckMetric:
    observed: Column
    threshold: Column
    passed: Column

    def result(self, name: str) -> Column:
        return struct(
            lit(CHECKS.index(name) + 1).alias("check_id"),
            lit(name).alias("check_name"),
            self.observed.cast("long").alias("observed"),
            self.threshold.cast("double").alias("threshold"),
            coalesce(self.passed, lit(False)).alias("passed"),
        )


def _expect_zero(violation_count: Column) -> _CheckMetric:
    """Build a check that passes only when there are no violations."""
    observed = coalesce(violation_count, lit(0))
    return _CheckMetric(observed, lit(0), observed == 0)


def landed_items(item_versions: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the fact columns needed by the checks to exported items, keeping duplicates and orphans."""
    purchases = orders.select(
        "order_id", "customer_id", year("purchased_at").alias("order_year")
    )
    return lookup(item_versions, purchases, "order_id").withColumn(
        "total_item_value", item_value()
    )


def store_gold_checks(
    warehouse: Warehouse, limits: CheckThresholds = CheckThresholds()
) -> DataFrame:
    """Check the gold fact table against its dimensions, then write and return the report."""
    inputs = [
        warehouse.gold(name)
        for name in ("fact_order_item", "dim_customer", "dim_product")
    ]
    results = run_checks(*(table.read() for table in inputs), limits=limits)
    report = warehouse.quality("gold_checks")
    update_if_stale(
        report, inputs, partial(report.replace, results), settings=repr(limits)
    )
    return report.read()


def failed_check_ids(report: DataFrame) -> list[int]:
    """Return the ids of the failed checks in ascending order."""
    return sorted(row.check_id for row in report.filter(~col("passed")).collect())


def enforce(report: DataFrame) -> None:
    """Raise :class:`QualityError` for the failed check with the lowest id, if any."""
    failed = report.filter(~col("passed")).orderBy("check_id").first()
    if failed:
        raise QualityError(
            f"Check {failed.check_id} ({failed.check_name}) failed: "
            f"observed {failed.observed}, threshold {failed.threshold}"
        )
