"""Incremental counts. Each batch applies additions and retractions without recomputing history."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    to_date,
    when,
)

from orderloom.datasets import EXPORT_DATE, ITEMS, ORDERS, REVIEWS
from orderloom.functions.dates import year_month
from orderloom.functions.measures import (
    amount_violation_conditions,
    is_late,
    is_negative_review,
    is_below_percent,
    item_value,
)
from orderloom.operators.joins import (
    flag_unknown,
    join_null_safe,
    lookup,
    matching,
    union_by_name,
)
from orderloom.operators.versions import latest_per_key, scd1_upsert
from orderloom.plans.warehouse import MONTH
from orderloom.reports.sales import with_category
from orderloom.sources.scratch import materialized
from orderloom.sources.tables import CommitMetadata, Table, distinct_values
from orderloom.sources.upserts import upsert
from orderloom.streaming.job import FoldingJob, WinnersJob, write_once
from orderloom.streaming.months import months_of, months_so_far


def _amount_or_zero(condition: Column, amount: Column) -> Column:
    return when(condition, amount).otherwise(0)


def _apply_count_deltas(
    table: Table, deltas_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add signed deltas to the stored counts per group, dropping groups with no positive count."""
    count_cols = [name for name in deltas_df.columns if name not in group_cols]
    combined_df = (
        union_by_name([table.read(), deltas_df]) if table.exists() else deltas_df
    )
    totals_df = combined_df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return totals_df.filter(greatest(*count_cols, lit(0)) > 0)


def _signed_changes(before_df: DataFrame | None, after_df: DataFrame) -> DataFrame:
    """Union old and new rows with a ``sign`` of -1 and 1, so that a signed sum gives the delta."""
    inputs = ((before_df, -1), (after_df, 1))
    return union_by_name(
        [df.withColumn("sign", lit(sign)) for df, sign in inputs if df is not None]
    )


def _read_stored_rows(
    table: Table, months: set, order_ids_df: DataFrame
) -> DataFrame | None:
    """Read the existing rows for the given orders, which must all fall within ``months``."""
    return (
        matching(table.read_partitions(months), order_ids_df)
        if table.exists()
        else None
    )


class DailyOrderStatus(WinnersJob):
    """Count orders and late orders by purchase date and status, using each order's latest version.

    The ``counted`` table records each order's current group. It is written after the counts, so a
    batch that fails between the two writes can still find the rows to retract.
    """

    _GROUP = ("purchase_date", "order_status")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.counted = self.table("counted", MONTH)
        self.counts = self.table("counts")

    def winners(self, raw_df: DataFrame) -> DataFrame:
        versions_df = ORDERS.typed(raw_df).filter(col("order_id").isNotNull())
        return latest_per_key(
            versions_df, ORDERS.key, EXPORT_DATE, months=months_so_far()
        )

    def store(self, latest_df: DataFrame, batch_id: int) -> None:
        months = months_of(latest_df)
        orders_df = latest_df.select(
            "order_id",
            to_date("purchased_at").alias("purchase_date"),
            "order_status",
            is_late().alias("is_late"),
            year_month("purchased_at").alias(MONTH),
        )

        def update_counts(notes: CommitMetadata) -> None:
            before_df = _read_stored_rows(
                self.counted, months, orders_df.select("order_id")
            )
            deltas_df = _signed_changes(before_df, orders_df).select(
                *self._GROUP,
                col("sign").alias("order_count"),
                _amount_or_zero(col("is_late"), col("sign")).alias("late_orders"),
            )
            self.counts.replace(
                _apply_count_deltas(self.counts, deltas_df, self._GROUP), notes
            )

        write_once(self.counts, batch_id, update_counts)
        upsert_orders = partial(
            upsert, self.counted, orders_df, ORDERS.key, within=months
        )
        write_once(self.counted, batch_id, upsert_orders)

    def result(self) -> DataFrame:
        return self.counts.read()


class NegativeReviews(WinnersJob):
    """Count reviewed and negatively reviewed items by category and month from a review stream.

    An edited or additional review can change whether an order is negative. ``sales`` and
    ``products`` are static; the first batch aggregates them into item counts per order and
    category. The underlying reviews are stored in ``counted``, which is written after the counts.
    """

    _GROUP = ("english_category", "year_month")

    def __init__(
        self, spark: SparkSession, root: str, sales: DataFrame, products: DataFrame
    ):
        super().__init__(spark, root)
        self.sold = with_category(
            sales.filter(col("purchased_at").isNotNull()), products
        )
        self.contents = self.table("order_contents")
        self.counted = self.table("counted", "year_month")
        self.counts = self.table("counts")

    def winners(self, raw_df: DataFrame) -> DataFrame:
        return latest_per_key(REVIEWS.typed(raw_df), REVIEWS.key, EXPORT_DATE).drop(
            EXPORT_DATE
        )

    def store(self, latest_df: DataFrame, batch_id: int) -> None:
        if not self.contents.exists():
            self.contents.replace(self.sold.groupBy("order_id", *self._GROUP).count())
        order_ids_df = latest_df.select("order_id").distinct()
        with materialized(
            matching(self.contents.read(), order_ids_df)
        ) as item_counts_df:
            months = distinct_values(item_counts_df, "year_month")
            order_months_df = item_counts_df.select("order_id", "year_month").distinct()
            reviews_df = lookup(latest_df, order_months_df, "order_id", "inner")
            before_df = _read_stored_rows(self.counted, months, order_ids_df)
            changes_df = _signed_changes(
                before_df, scd1_upsert(before_df, reviews_df, REVIEWS.key)
            )
            write_once(
                self.counts, batch_id, partial(self._count, changes_df, item_counts_df)
            )
            upsert_reviews = partial(
                upsert, self.counted, reviews_df, REVIEWS.key, within=months
            )
            write_once(self.counted, batch_id, upsert_reviews)

    def _count(
        self, changes_df: DataFrame, item_counts_df: DataFrame, notes: CommitMetadata
    ) -> None:
        is_negative = is_negative_review("score")
        item_delta = col("sign") * col("count")
        deltas_df = (
            changes_df.groupBy("order_id", "sign")
            .agg(avg("review_score").alias("score"))
            .filter(is_negative.isNotNull())
            .join(item_counts_df, "order_id")
            .select(
                *self._GROUP,
                item_delta.alias("reviewed_items"),
                _amount_or_zero(is_negative, item_delta).alias("negative_review_count"),
            )
        )
        self.counts.replace(
            _apply_count_deltas(self.counts, deltas_df, self._GROUP), notes
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class QualityMonitor(FoldingJob):
    """Count item rows per export that have a duplicate key or violate a value or product rule."""

    _KEY = (EXPORT_DATE, *ITEMS.key)

    def __init__(self, spark: SparkSession, root: str, products: DataFrame):
        super().__init__(spark, root)
        self.products = products
        self.seen = self.table("seen_keys", EXPORT_DATE)
        self.report = self.table("report")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        items_df = ITEMS.typed(batch_df).withColumn("total_item_value", item_value())
        is_orphan = col("product_id").isNotNull() & col("unlisted")
        rules = {**amount_violation_conditions(), "orphan_products": is_orphan}
        key_counts_df = (
            flag_unknown(items_df, self.products, "product_id", "unlisted")
            .groupBy(*self._KEY)
            .agg(
                count("*").alias("row_count"),
                (count("*") - 1).alias("duplicate_rows"),
                *(
                    count_if(is_violation).alias(name)
                    for name, is_violation in rules.items()
                ),
            )
        )
        with materialized(key_counts_df) as metrics_df:
            write_once(self.report, batch_id, partial(self._report, metrics_df))
            write_once(
                self.seen,
                batch_id,
                partial(self.seen.append, metrics_df.select(*self._KEY)),
            )

    def _report(self, metrics_df: DataFrame, notes: CommitMetadata) -> None:
        """Add batch metrics to the report. Keys already seen in the same export are duplicates."""
        deltas_df = metrics_df.drop(*ITEMS.key)
        if self.seen.exists():
            seen_keys_df = self.seen.read_partitions(
                distinct_values(metrics_df, EXPORT_DATE)
            )
            matched_df = join_null_safe(
                seen_keys_df, metrics_df.select(*self._KEY), self._KEY, "inner"
            )
            duplicates_df = matched_df.distinct().select(
                EXPORT_DATE, lit(1).alias("duplicate_rows")
            )
            deltas_df = union_by_name([deltas_df, duplicates_df])
        freight_alert = ~is_below_percent(col("excessive_freight"), col("row_count"))
        totals_df = _apply_count_deltas(self.report, deltas_df, [EXPORT_DATE])
        self.report.replace(totals_df.withColumn("freight_alert", freight_alert), notes)

    def result(self) -> DataFrame:
        return self.report.read()
