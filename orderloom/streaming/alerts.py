"""Streaming alerts for overdue orders and unusually expensive items."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    isnull,
    lead,
    lit,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from orderloom.datasets import EXPORT_DATE, ITEMS, ORDERS
from orderloom.functions.measures import is_cancelled, item_value
from orderloom.operators.joins import lookup
from orderloom.operators.ranking import exact_quantile
from orderloom.operators.versions import first_per_key
from orderloom.sources.literals import create_empty_df
from orderloom.sources.scratch import materialized
from orderloom.sources.tables import CommitMetadata, distinct_values
from orderloom.sources.upserts import upsert
from orderloom.streaming.job import FoldingJob, StreamJob, write_once

_ALERT_SCHEMA = """
    order_id string, alerted_on date, est_delivery_date timestamp_ntz, resolved_on date
"""
_LAST_TICK = "last_tick"
_OPEN_EXPORTS = "open_exports"


class OverdueOrders(FoldingJob):
    """Alert once per order undelivered past its estimated date; resolve when no longer overdue.

    Exports must arrive in date order, but may span batches. Event time advances to an export's date
    once it is complete: when a later export starts, or on :meth:`close_export`. Orders awaiting
    delivery stay in the ``watched`` table, so they can trigger an alert without a new record. All
    other orders are evicted, which bounds the state to the size of the backlog.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.watched = self.table("watched")
        self.alerts = self.table("alerts")
        self._is_catching_up = False

    def catch_up(self, stream_df: DataFrame) -> None:
        """Load all pending files before advancing time, as Spark batches by age, not by export."""
        self._is_catching_up = True
        try:
            super().catch_up(stream_df)
        finally:
            self._is_catching_up = False
        self._advance(leaving_open=1)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        write_once(self.watched, batch_id, partial(self._take, batch_df))
        if not self._is_catching_up:
            self._advance(leaving_open=1)

    def close_export(self) -> None:
        """Mark the latest export as complete. Call this only while the stream is stopped."""
        self._advance(leaving_open=0)

    def result(self) -> DataFrame:
        return (
            self.alerts.read()
            if self.alerts.exists()
            else create_empty_df(self.spark, _ALERT_SCHEMA)
        )

    def _take(self, batch_df: DataFrame, notes: CommitMetadata) -> None:
        progress = self.watched.version().notes
        batch_dates = sorted(
            map(date.isoformat, distinct_values(batch_df, EXPORT_DATE))
        )
        if batch_dates and batch_dates[0] <= progress.get(_LAST_TICK, ""):
            raise ValueError(
                f"Rows of the export of {batch_dates[0]} arrived after it was complete"
            )
        open_dates = sorted({*batch_dates, *progress.get(_OPEN_EXPORTS, ())})
        versions_df = ORDERS.typed(batch_df).filter(col("order_id").isNotNull())
        self.watched.append(versions_df, {**notes, _OPEN_EXPORTS: open_dates})

    def _advance(self, leaving_open: int) -> None:
        """Close all open exports except the last ``leaving_open``.

        Alerts are written first because that write is idempotent.
        """
        notes = self.watched.version().notes
        open_dates = notes.get(_OPEN_EXPORTS, [])
        if not (dates_to_close := open_dates[: len(open_dates) - leaving_open]):
            return
        as_of_dates = [date.fromisoformat(day) for day in dates_to_close]
        is_complete = col(EXPORT_DATE) <= as_of_dates[-1]
        order_window = Window.partitionBy("order_id").orderBy(EXPORT_DATE)
        replaced_on = lead(when(is_complete, col(EXPORT_DATE))).over(order_window)
        deduplicated_df = first_per_key(self.watched.read(), ["order_id", EXPORT_DATE])

        with materialized(
            deduplicated_df.withColumn("replaced_on", replaced_on)
        ) as versions_df:
            upsert(
                self.alerts,
                _compute_alerts(
                    versions_df.filter(is_complete), as_of_dates, self.result()
                ),
                ["order_id"],
            )
            is_pending = isnull("replaced_on") & _is_awaiting_delivery()
            retained_df = versions_df.filter(~is_complete | is_pending).drop(
                "replaced_on"
            )
            progress = {
                _LAST_TICK: dates_to_close[-1],
                _OPEN_EXPORTS: open_dates[len(dates_to_close) :],
            }
            self.watched.replace(retained_df, {**notes, **progress})


def _is_awaiting_delivery() -> Column:
    return (
        col("est_delivery_date").isNotNull() & isnull("delivered_at") & ~is_cancelled()
    )


def _compute_alerts(
    versions_df: DataFrame, as_of_dates: Sequence[date], existing_df: DataFrame
) -> DataFrame:
    """Evaluate the orders on each of ``as_of_dates``, merging in their alerts from ``existing_df``.

    An overdue version stays overdue until it is superseded, so an alert can only be resolved on a
    date when a new version arrives.
    """

    def is_overdue(as_of_date: Column) -> Column:
        not_replaced = isnull("replaced_on") | (as_of_date < col("replaced_on"))
        is_effective = (col(EXPORT_DATE) <= as_of_date) & not_replaced
        return (
            is_effective
            & _is_awaiting_delivery()
            & (to_date("est_delivery_date") < as_of_date)
        )

    first_overdue_date = array_min(F.filter(lit(list(as_of_dates)), is_overdue))
    alert = struct("alerted_on", "est_delivery_date")
    clear_on = when(~is_overdue(col(EXPORT_DATE)), col(EXPORT_DATE))
    alerts_df = (
        versions_df.withColumn("alerted_on", first_overdue_date)
        .groupBy("order_id")
        .agg(
            F.min(when(col("alerted_on").isNotNull(), alert)).alias("raised"),
            # The list is bounded: at most one entry per as-of date.
            collect_list(clear_on).alias("clear_on"),
        )
        .join(
            existing_df.select("order_id", alert.alias("known"), "resolved_on"),
            "order_id",
            "left",
        )
        .withColumn("alert", coalesce("known", "raised"))
        .filter(col("alert").isNotNull())
    )
    first_clear_date = array_min(
        F.filter("clear_on", lambda day: day > col("alert.alerted_on"))
    )
    resolved_on = coalesce("resolved_on", first_clear_date).alias("resolved_on")
    return alerts_df.select("order_id", "alert.*", resolved_on)


class AnomalousItems(StreamJob):
    """Flag incoming item rows whose value exceeds their category's stored baseline.

    This is a stateless stream-static join, and Spark's file sink writes each alert exactly once.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.baseline = self.table("baseline")
        self.product_limits = self.table("product_limits")
        self.alerts_path = f"{self.root}/alerts"

    def learn_baseline(
        self, items_df: DataFrame, products_df: DataFrame, quantile: float = 0.95
    ) -> None:
        """Store the exact ``quantile`` of item values per category. Call before the stream starts.

        The threshold is also stored per product to avoid shuffling the stream on skewed categories.
        """
        category_key = ["english_category"]
        categories_df = products_df.select("product_id", *category_key).dropna()
        values_df = items_df.select("product_id", item_value().alias("value"))
        categorized_df = lookup(values_df, categories_df, "product_id", "inner")
        self.baseline.replace(
            exact_quantile(categorized_df, category_key, "value", quantile, "p95_value")
        )
        self.product_limits.replace(
            lookup(categories_df, self.baseline.read(), category_key, "inner")
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._flag(stream_df)
            .writeStream.format("parquet")
            .option("path", self.alerts_path)
        )

    def result(self) -> DataFrame:
        schema = self._flag(create_empty_df(self.spark, ITEMS.raw_schema)).schema
        return self.spark.read.schema(schema).parquet(self.alerts_path)

    def _flag(self, raw_df: DataFrame) -> DataFrame:
        items_df = ITEMS.typed(raw_df).withColumn("total_item_value", item_value())
        return (
            lookup(items_df, self.product_limits.read(), "product_id", "inner")
            .filter(col("total_item_value") > col("p95_value"))
            .select(
                *ITEMS.key,
                EXPORT_DATE,
                "english_category",
                "total_item_value",
                "p95_value",
            )
        )
