"""Referential integrity checks between datasets, with repair suggestions for orphan keys."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    lower,
    lpad,
    trim,
    when,
)

from orderloom.datasets import (
    CATEGORIES,
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Dataset,
)
from orderloom.operators.joins import lookup, union_by_name
from orderloom.plans.silver import RowSource

_ZIP_DIGITS = 5


def _normalise_text(value: Column) -> Column:
    return lower(trim(value))


def _pad_zip(value: Column) -> Column:
    needs_padding = length(value).between(1, _ZIP_DIGITS - 1)
    return when(needs_padding, lpad(value, _ZIP_DIGITS, "0")).otherwise(value)


class ForeignKey(NamedTuple):
    """A column of ``child`` that references a column of ``parent``.

    Values that are equal after applying ``normalise`` are treated as likely matches.
    """

    child: Dataset
    column: str
    parent: Dataset
    parent_column: str | None = None
    normalise: Callable[[Column], Column] = _normalise_text

    def targets(self, silver: RowSource) -> DataFrame:
        """Return the distinct parent keys in a ``value`` column."""
        parent_keys = silver(self.parent).select(self.parent_column or self.column)
        return parent_keys.toDF("value").distinct()

    def pointers(self, silver: RowSource) -> DataFrame:
        """Return each distinct child key ``value`` with its ``child_rows`` and ``is_orphan`` flag."""
        # Read the same columns for all of a child's foreign keys, so Spark deduplicates it only once.
        child = silver(
            self.child.narrowed_to([fk.column for fk in FOREIGN_KEYS.values()])
        )
        key_counts = child.groupBy(self.column).count().toDF("value", "child_rows")
        joined = key_counts.join(
            self.targets(silver).withColumn("found", lit(True)), "value", "left"
        )
        return joined.withColumn(
            "is_orphan", col("value").isNotNull() & isnull("found")
        )


FOREIGN_KEYS = {
    "items_orders": ForeignKey(ITEMS, "order_id", ORDERS),
    "payments_orders": ForeignKey(PAYMENTS, "order_id", ORDERS),
    "reviews_orders": ForeignKey(REVIEWS, "order_id", ORDERS),
    "orders_items": ForeignKey(ORDERS, "order_id", ITEMS),
    "items_products": ForeignKey(ITEMS, "product_id", PRODUCTS),
    "items_sellers": ForeignKey(ITEMS, "seller_id", SELLERS),
    "orders_customers": ForeignKey(ORDERS, "customer_id", CUSTOMERS),
    "products_categories": ForeignKey(PRODUCTS, "source_category", CATEGORIES),
    "customers_geolocation": ForeignKey(
        CUSTOMERS, "customer_zip_prefix", GEOLOCATION, "zip_prefix", _pad_zip
    ),
    "sellers_geolocation": ForeignKey(
        SELLERS, "seller_zip_prefix", GEOLOCATION, "zip_prefix", _pad_zip
    ),
}


def check_referential_integrity(silver: RowSource) -> DataFrame:
    """Count the child rows with a null or orphan key for each of :data:`FOREIGN_KEYS`."""
    child_rows = col("child_rows")
    metrics = [
        F.sum(child_rows).alias("child_rows"),
        F.sum(when(isnull("value"), child_rows)).alias("null_references"),
        F.sum(when(col("is_orphan"), child_rows)).alias("orphan_rows"),
        count_if("is_orphan").alias("orphan_values"),
    ]
    reports = [
        fk.pointers(silver).agg(lit(name).alias("relation"), *metrics)
        for name, fk in FOREIGN_KEYS.items()
    ]
    return union_by_name(reports).fillna(0)


def suggest_repairs(silver: RowSource) -> DataFrame:
    """Match orphans to parent keys that differ only by case, surrounding spaces or leading zeros.

    An orphan that matches several parent keys gets no suggestion. No data is modified: the report
    is for the owners of the source systems.
    """

    def build_suggestions(name: str, fk: ForeignKey) -> DataFrame:
        normalised_key = fk.normalise(col("value")).alias("normal")
        candidates = (
            fk.targets(silver)
            .groupBy(normalised_key)
            .agg(F.min("value").alias("suggested_value"), count("*").alias("parents"))
            .filter(col("parents") == 1)
        )
        orphans = fk.pointers(silver).filter("is_orphan").select("*", normalised_key)
        return lookup(orphans, candidates, "normal", "inner").select(
            lit(name).alias("relation"),
            col("value").alias("orphan_value"),
            "suggested_value",
            "child_rows",
        )

    return union_by_name(
        [build_suggestions(name, fk) for name, fk in FOREIGN_KEYS.items()]
    )
