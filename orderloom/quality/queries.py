"""Named audit queries. Each takes a session and the folder of a warehouse or an export archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.datasets import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
)
from orderloom.functions.measures import money_as_double
from orderloom.operators.joins import union_by_name
from orderloom.plans.layers import Layers, open_layers
from orderloom.plans.star import DIMENSION_DATASETS, with_dimension_keys
from orderloom.plans.warehouse import MONTH, Warehouse
from orderloom.quality import arrivals, audits, links, places, raw_audits
from orderloom.quality.checks import CHECKS, landed_items, run_checks, store_gold_checks
from orderloom.session import run_in_parallel
from orderloom.sources.scratch import materialize

_MEMBER_IDS = [f"{dimension}_id" for dimension in DIMENSION_DATASETS]
_AMOUNT_COLUMNS = ("item_price", "freight_cost", "total_item_value")
_CHECKED_COLUMNS = (
    "customer_id",
    "product_id",
    "purchase_date",
    *_AMOUNT_COLUMNS,
    MONTH,
)


def dq_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run all eight checks on the gold fact table, building a temporary one if it does not exist."""
    layers = open_layers(spark, folder)
    if layers.warehouse.gold("fact_order_item").exists():
        return store_gold_checks(layers.warehouse)
    warehouse = Warehouse.temporary(spark)
    dimensions = ("customer", "product")

    def write_dimension_keys(dimension: str) -> DataFrame:
        table = warehouse.gold(f"dim_{dimension}")
        table.replace(layers.keys(dimension))
        return table.read()

    key_jobs = [partial(write_dimension_keys, dimension) for dimension in dimensions]
    sales, *keys = run_in_parallel(
        spark, [partial(materialize, layers.sales(*_CHECKED_COLUMNS)), *key_jobs]
    )
    fact = with_dimension_keys(sales, dict(zip(dimensions, keys)))
    warehouse.gold("fact_order_item").replace(fact)
    return store_gold_checks(warehouse)


def dq_suite_landed(
    spark: SparkSession, folder: str, only: tuple[str, ...] = CHECKS
) -> DataFrame:
    """Run the checks on landed items, which still include duplicates and unknown ids."""
    layers = open_layers(spark, folder)
    items = landed_items(layers.typed(ITEMS), layers.purchases())
    customers = layers.raw(CUSTOMERS)
    products = layers.raw(PRODUCTS)
    return run_checks(items, customers, products, surrogate_keys=False, only=only)


def _run_check_at_both_stages(
    spark: SparkSession, folder: str, check: str, *members: str
) -> DataFrame:
    """Run one check at the ``landed`` and ``gold`` stages to show what cleaning fixes or masks.

    ``members`` are the dimensions whose surrogate keys the check reads.
    """
    layers = open_layers(spark, folder)
    keys = {dimension: layers.keys(dimension) for dimension in members}
    sales = layers.sales(*_CHECKED_COLUMNS)
    fact = with_dimension_keys(materialize(sales) if keys else sales, keys)
    reports = {
        "landed": dq_suite_landed(spark, folder, only=(check,)),
        "gold": run_checks(
            fact, keys.get("customer"), keys.get("product"), only=(check,)
        ),
    }
    return union_by_name(
        [df.select(lit(stage).alias("stage"), "*") for stage, df in reports.items()]
    )


def dq_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check landed and gold items for null customer or product keys."""
    return _run_check_at_both_stages(spark, folder, "null_keys", "customer", "product")


def dq_orphan_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Check landed and gold items for customers missing from the dimension."""
    return _run_check_at_both_stages(spark, folder, "orphan_customers", "customer")


def dq_negative_price(spark: SparkSession, folder: str) -> DataFrame:
    """Check landed and gold items for negative prices."""
    return _run_check_at_both_stages(spark, folder, "negative_price")


def dq_duplicate_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Check landed and gold items for duplicates by order and line number."""
    return _run_check_at_both_stages(spark, folder, "duplicate_grain")


def dq_non_positive_value(spark: SparkSession, folder: str) -> DataFrame:
    """Check landed and gold items for a non-positive total of price and freight."""
    return _run_check_at_both_stages(spark, folder, "non_positive_value")


def dq_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Check the latest purchase year of landed and gold items."""
    return _run_check_at_both_stages(spark, folder, "freshness")


def dq_orphan_products(spark: SparkSession, folder: str) -> DataFrame:
    """Check landed and gold items for products missing from the dimension."""
    return _run_check_at_both_stages(spark, folder, "orphan_products", "product")


def dq_excessive_freight(spark: SparkSession, folder: str) -> DataFrame:
    """Check landed and gold items for freight over five times the price."""
    return _run_check_at_both_stages(spark, folder, "excessive_freight")


def _load_raw_dimensions(layers: Layers) -> dict[str, DataFrame]:
    return {
        dimension: layers.raw(dataset)
        for dimension, dataset in DIMENSION_DATASETS.items()
    }


def dq_violating_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return one row per order item and violated rule."""
    layers = open_layers(spark, folder)
    table = layers.warehouse.quality("violations")
    sales = layers.sales(*_MEMBER_IDS, "purchased_at", *_AMOUNT_COLUMNS)
    table.replace(audits.find_rule_violations(sales, _load_raw_dimensions(layers)))
    return money_as_double(table.read())


def dq_monthly_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the items missing a dimension row, payment or review per purchase month."""
    layers = open_layers(spark, folder)
    sales = layers.sales(
        *_MEMBER_IDS, MONTH, *_AMOUNT_COLUMNS, "total_payment_value", "review_score"
    )
    return money_as_double(
        audits.monthly_completeness(sales, _load_raw_dimensions(layers))
    )


def source_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and orphan values for each of the ten foreign keys between silver datasets."""
    return links.check_referential_integrity(open_layers(spark, folder).silver)


def orphan_repair_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the likely parent key for orphan ids, categories and zip prefixes."""
    return links.suggest_repairs(open_layers(spark, folder).silver)


def order_sanity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders with out-of-sequence timestamps or review scores outside 1 to 5."""
    layers = open_layers(spark, folder)
    return audits.find_invalid_orders(layers.silver(ORDERS), layers.silver(REVIEWS))


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count order status transitions between exports and flag regressions."""
    return arrivals.status_transitions(open_layers(spark, folder).typed(ORDERS))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each order was paid exactly, overpaid, underpaid or unpaid."""
    layers = open_layers(spark, folder)
    return money_as_double(
        audits.reconcile_payments(layers.silver(ITEMS), layers.silver(PAYMENTS))
    )


def item_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the duplicate, superseded, orphan and loaded item rows per export."""
    layers = open_layers(spark, folder)
    return money_as_double(
        arrivals.reconcile_item_rows(layers.typed(ITEMS), layers.raw(ORDERS))
    )


def export_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Report the months from purchase to first export for orders, items, payments and reviews."""
    layers = open_layers(spark, folder)
    return arrivals.arrival_delays(layers.typed, layers.purchases())


def export_amount_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure price, freight and payment drift between each export and all earlier exports."""
    return arrivals.amount_drift(open_layers(spark, folder).typed)


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate, changed and conflicting keys in each keyed dataset."""
    return raw_audits.audit_duplicate_keys(open_layers(spark, folder).raw)


def cast_failure_quarantine(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Quarantine rows that fail numeric or timestamp casts, and count each failing value."""
    layers = open_layers(spark, folder)
    quarantine = layers.warehouse.quality("unreadable_rows")
    return raw_audits.quarantine_cast_failures(layers.raw, quarantine, strict)


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values, string length and cardinality for each raw column and export."""
    return raw_audits.profile_columns(open_layers(spark, folder).raw)


def geolocation_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Count the addresses per state that the zip prefix lookup overrides or fails to match."""
    layers = open_layers(spark, folder)
    parties = {
        party: layers.silver(DIMENSION_DATASETS[party])
        for party in ("customer", "seller")
    }
    return places.address_overrides(parties, layers.silver(GEOLOCATION))


def city_alias_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Map each city spelling to a canonical name."""
    return places.build_city_name_mapping(open_layers(spark, folder).typed(GEOLOCATION))


def geolocation_trimmed_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a centroid for each zip prefix, excluding outliers."""
    return places.compute_trimmed_centroids(
        open_layers(spark, folder).typed(GEOLOCATION)
    )
