"""Point-in-time reports reconstructed from the record versions in the bronze layer.

All functions take typed rows from every export. Windows run over one row per key and export, so
their partitions stay small regardless of how many input rows a key has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    isnull,
    lag,
    last,
    lit,
    posexplode,
    struct,
    when,
)

from orderloom.datasets import EXPORT_DATE, ITEMS
from orderloom.functions.dates import year_month
from orderloom.functions.measures import item_value
from orderloom.operators.versions import first_per_key, lookup_as_of, build_scd2_history
from orderloom.plans.silver import latest_orders_per_export

_ADDRESS_COLUMNS = ("customer_zip_prefix", "customer_city", "customer_state")


def restatements(order_versions: DataFrame, item_versions: DataFrame) -> DataFrame:
    """Return each export's changes to a purchase month's item count and value, and the new totals.

    Late-arriving items and corrected prices or purchase times restate months that were already
    reported. To avoid rebuilding the fact table for every export, each export that affects an order
    retracts the order's previous contribution and adds its current one.
    """
    version_key = ["order_id", EXPORT_DATE]
    # The struct distinguishes a null purchase month from an order that has not been exported yet.
    month = struct(year_month("purchased_at").alias("year_month"))
    orders = latest_orders_per_export(order_versions).select(
        *version_key, month.alias("placed")
    )
    order_window = Window.partitionBy("order_id").orderBy(EXPORT_DATE)
    snapshot = struct(
        last("placed", ignorenulls=True).over(order_window).alias("placed"),
        F.sum("items").over(order_window).alias("items"),
        F.sum("value").over(order_window).alias("value"),
    )
    order_snapshots = (
        orders.join(_item_deltas(item_versions), version_key, "full")
        .withColumn("now", snapshot)
        .withColumn("before", lag("now").over(order_window))
    )

    def sum_net_change(measure: str) -> Column:
        amount = col("holding")[measure]
        return F.sum(when(col("is_new") == 1, amount).otherwise(-amount))

    cumulative_window = Window.partitionBy("year_month").orderBy(EXPORT_DATE)
    return (
        order_snapshots.select(
            EXPORT_DATE, posexplode(array("before", "now")).alias("is_new", "holding")
        )
        .filter(col("holding.placed").isNotNull())
        .groupBy(col("holding.placed.year_month").alias("year_month"), EXPORT_DATE)
        .agg(
            sum_net_change("items").alias("item_change"),
            sum_net_change("value").alias("value_change"),
        )
        .filter((col("item_change") != 0) | (col("value_change") != 0))
        .withColumn("item_count", F.sum("item_change").over(cumulative_window))
        .withColumn("total_value", F.sum("value_change").over(cumulative_window))
    )


def _item_deltas(item_versions: DataFrame) -> DataFrame:
    """Compute the ``items`` and ``value`` deltas per order and export. Null values count as 0."""
    valid_items = item_versions.filter(col("order_id").isNotNull())
    item_window = Window.partitionBy(*ITEMS.key).orderBy(EXPORT_DATE)
    return (
        first_per_key(valid_items, [*ITEMS.key, EXPORT_DATE])
        .withColumn("worth", coalesce(item_value(), lit(0)))
        .withColumn("replaced", lag("worth").over(item_window))
        .groupBy("order_id", EXPORT_DATE)
        .agg(
            count_if(isnull("replaced")).alias("items"),
            F.sum(col("worth") - coalesce("replaced", lit(0))).alias("value"),
        )
    )


def addresses_at_order_time(
    order_versions: DataFrame, customer_versions: DataFrame
) -> DataFrame:
    """Join each order to its customer's address as of the order's first export.

    The customer dimension stores only the current address, so after a move it attributes past
    deliveries to the new state. ``moved_since`` flags orders whose address has since changed. Both
    the flag and the address are null for an unknown customer.
    """
    order_window = Window.partitionBy("order_id")
    orders = (
        latest_orders_per_export(order_versions)
        .withColumn("first_export", F.min(EXPORT_DATE).over(order_window))
        .withColumn(
            "is_current", col(EXPORT_DATE) == F.max(EXPORT_DATE).over(order_window)
        )
        .filter("is_current")
        .select("order_id", "customer_id", "first_export")
    )
    deduplicated = first_per_key(customer_versions, ["customer_id", EXPORT_DATE])
    addresses = build_scd2_history(
        deduplicated, ["customer_id"], _ADDRESS_COLUMNS, EXPORT_DATE
    )
    has_moved = when(col("version_no").isNotNull(), col("valid_to").isNotNull())
    return lookup_as_of(orders, addresses, "customer_id", "first_export").select(
        *orders.columns, *_ADDRESS_COLUMNS, has_moved.alias("moved_since")
    )
