"""Audits across successive exports: late-arriving data, status regressions and drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    length,
    lit,
    map_from_arrays,
    signum,
    try_element_at,
    unix_date,
    when,
)

from orderloom.datasets import DATASETS, EXPORT_DATE, ITEMS, ORDER_DATASETS, Dataset
from orderloom.functions.dates import month_number
from orderloom.functions.measures import item_value
from orderloom.functions.parsing import money
from orderloom.operators.joins import flag_unknown, union_by_name
from orderloom.operators.versions import latest_per_key
from orderloom.plans.silver import RowSource, latest_orders_per_export

# Lifecycle stage of each order status. The last three statuses are terminal.
STATUS_STAGES = {
    "CREATED": 1,
    "APPROVED": 2,
    "INVOICED": 3,
    "PROCESSING": 3,
    "SHIPPED": 4,
    "DELIVERED": 5,
    "CANCELED": 5,
    "UNAVAILABLE": 5,
}


def reconcile_item_rows(item_versions: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile exported item row counts with the fact table.

    Per export, ``raw_rows`` is the sum of ``repeated_rows`` (exact duplicates within the export),
    ``superseded_rows`` (another version is current), ``orphan_rows`` (current, but without an
    order) and ``fact_rows``. The total item value is also reported for the last two.
    """
    distinct_versions = item_versions.groupBy(*item_versions.columns).count()
    raw_counts = distinct_versions.groupBy(EXPORT_DATE).agg(
        F.sum("count").alias("raw_rows"), count("*").alias("variants")
    )
    latest_items = latest_per_key(item_versions, ITEMS.key, EXPORT_DATE)
    is_orphan = col("is_orphan")
    latest_totals = (
        latest_items.groupBy("order_id", EXPORT_DATE)
        .agg(count("*").alias("rows"), F.sum(item_value()).alias("value"))
        .transform(flag_unknown, orders, "order_id", "is_orphan")
        .groupBy(EXPORT_DATE)
        .agg(
            *(
                F.sum(when(condition, col(metric))).alias(f"{outcome}_{metric}")
                for metric in ("rows", "value")
                for outcome, condition in (("orphan", is_orphan), ("fact", ~is_orphan))
            )
        )
    )
    superseded = col("variants") - col("orphan_rows") - col("fact_rows")
    return (
        raw_counts.join(latest_totals, EXPORT_DATE, "left")
        .fillna(0)
        .select(
            EXPORT_DATE,
            "raw_rows",
            (col("raw_rows") - col("variants")).alias("repeated_rows"),
            superseded.alias("superseded_rows"),
            *latest_totals.columns[1:],
        )
    )


def arrival_delays(typed: RowSource, orders: DataFrame) -> DataFrame:
    """Count each order dataset's keys by calendar months between purchase and first export.

    ``cumulative_share`` is the fraction received within that delay, which indicates how long to
    wait before closing a month. Keys without a purchase timestamp in ``orders`` are excluded.
    """

    def get_first_exports(dataset: Dataset) -> DataFrame:
        keys = (
            typed(dataset)
            .groupBy(*dataset.key)
            .agg(F.min(EXPORT_DATE).alias(EXPORT_DATE))
        )
        return keys.select(
            lit(dataset.raw_table).alias("dataset"), "order_id", EXPORT_DATE
        )

    delay = month_number(EXPORT_DATE) - month_number("purchased_at")
    dataset_window = Window.partitionBy("dataset")
    cumulative_count = F.sum("key_count").over(
        dataset_window.orderBy("months_after_purchase")
    )
    return (
        union_by_name([get_first_exports(dataset) for dataset in ORDER_DATASETS])
        .groupBy("dataset", "order_id", EXPORT_DATE)
        .count()
        .join(orders.filter(col("purchased_at").isNotNull()), "order_id")
        .groupBy("dataset", delay.alias("months_after_purchase"))
        .agg(F.sum("count").alias("key_count"))
        .withColumn(
            "cumulative_share",
            cumulative_count / F.sum("key_count").over(dataset_window),
        )
    )


def status_transitions(order_versions: DataFrame) -> DataFrame:
    """Count order status transitions between exports.

    ``goes_back`` flags a regression to an earlier stage, which suggests a stale row was re-exported;
    it is null for an unknown status. ``still_current`` counts transitions in an order's latest
    export. For a regression, those are the orders that have a stale status in silver.
    """
    order_window = Window.partitionBy("order_id").orderBy(EXPORT_DATE)
    stages = map_from_arrays(
        lit(list(STATUS_STAGES)), lit(list(STATUS_STAGES.values()))
    )
    transitions = latest_orders_per_export(order_versions).select(
        lag("order_status").over(order_window).alias("from_status"),
        col("order_status").alias("to_status"),
        lag(EXPORT_DATE).over(order_window).isNull().alias("is_first"),
        lead(EXPORT_DATE).over(order_window).isNull().alias("is_last"),
    )
    from_stage, to_stage = (
        try_element_at(stages, col(name)) for name in ("from_status", "to_status")
    )
    return (
        transitions.filter(
            ~col("is_first") & ~col("from_status").eqNullSafe(col("to_status"))
        )
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("transitions"), count_if("is_last").alias("still_current")
        )
        .withColumn("goes_back", to_stage < from_stage)
    )


def amount_drift(typed: RowSource, datasets: Sequence[Dataset] = DATASETS) -> DataFrame:
    """Measure each money column's distribution drift between an export and all earlier exports.

    Amounts are grouped into buckets that double in width. ``drift`` is the total variation distance:
    the fraction of the export's values that would have to change bucket for the distributions to
    match. It detects unit or pricing changes that static rules miss, and is null for the first export.
    """

    def unpivot_amounts(dataset: Dataset, names: list[str]) -> DataFrame:
        unpivoted = typed(dataset).unpivot(EXPORT_DATE, names, "column_name", "amount")
        return unpivoted.withColumn("dataset", lit(dataset.raw_table)).dropna(
            subset="amount"
        )

    money_columns = {
        dataset: [field.name for field in dataset.fields if field.parse is money]
        for dataset in datasets
    }
    group_keys = ["dataset", "column_name"]

    def count_over(*extra_keys: str, earlier: bool) -> Column:
        export_window = Window.partitionBy(*group_keys, *extra_keys).orderBy(
            unix_date(EXPORT_DATE)
        )
        frame = (Window.unboundedPreceding, -1) if earlier else (0, 0)
        return F.sum("count").over(export_window.rangeBetween(*frame))

    # Window partitions stay small: one row per export and bucket, with about 120 possible buckets.
    share = col("count") / count_over(earlier=False)
    baseline_share = coalesce(count_over("band", earlier=True), lit(0)) / count_over(
        earlier=True
    )
    share_diff = col("share") - col("usual")
    return (
        union_by_name(
            [
                unpivot_amounts(dataset, names)
                for dataset, names in money_columns.items()
                if names
            ]
        )
        .groupBy(*group_keys, EXPORT_DATE, _amount_bucket(col("amount")).alias("band"))
        .count()
        .withColumns({"share": share, "usual": baseline_share})
        .groupBy(*group_keys, EXPORT_DATE)
        .agg(
            F.sum("count").alias("value_count"),
            F.sum((share_diff + F.abs(share_diff)) / 2).alias("drift"),
        )
    )


def _amount_bucket(amount: Column) -> Column:
    """Return a log-scale bucket: the bit length of the amount in cents, with the amount's sign."""
    cents = (amount * 100).cast("long")
    return signum(cents).cast("int") * length(F.bin(F.abs(cents)))
