"""Incremental refresh: apply new exports, including late rows and corrections, to stored tables.

For each ID in an export, the current rows are recomputed from the full version history and merged
into silver. Only affected orders are rejoined, and only files containing changed rows are
rewritten. The remaining history is scanned but not shuffled or written. Each step derives its
pending work from stored state, so the next run completes an interrupted refresh.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.datasets import (
    CATEGORIES,
    DATASETS,
    ORDER_DATASETS,
    ORDERS,
    PRODUCTS,
    Dataset,
)
from orderloom.functions.dates import year_month
from orderloom.operators.joins import matching, probably_matching, union_by_name
from orderloom.operators.keys import UNKNOWN_KEY
from orderloom.plans.gold import (
    build_sales_fact,
    dimension_tables,
    order_tables,
    with_stored_keys,
)
from orderloom.plans.silver import (
    RowSource,
    clean,
    clean_for_write,
    read_silver,
    silver_inputs,
    silver_key,
)
from orderloom.plans.star import FACT_COLUMNS, FACT_KEY, Star
from orderloom.plans.warehouse import (
    MONTH,
    Warehouse,
    last_processed_version,
    update_if_stale,
)
from orderloom.quality.checks import QualityError
from orderloom.session import run_in_parallel
from orderloom.sources.scratch import materialized
from orderloom.sources.tables import CommitMetadata, distinct_values
from orderloom.sources.upserts import upsert


def apply_export(warehouse: Warehouse, export: RowSource, history: RowSource) -> None:
    """Upsert the orders, items, payments and reviews of ``export`` into silver and ``fact_sales``.

    ``history`` provides the raw rows of all exports so far, including this one.
    """
    jobs = [
        partial(merge_into_silver, warehouse, ds, export, history)
        for ds in ORDER_DATASETS
    ]
    run_in_parallel(warehouse.spark, jobs)
    _upsert_export_sales(warehouse, export, history)


def merge_into_silver(
    warehouse: Warehouse,
    dataset: Dataset,
    export: RowSource,
    history: RowSource,
    notes: CommitMetadata | None = None,
) -> None:
    """Recompute the rows for each ID in ``export`` from ``history`` and merge them into silver.

    Products in an exported category are also recomputed, so they pick up new translations.
    """
    table = warehouse.silver(dataset)
    if not table.exists():
        table.replace(clean_for_write(history, dataset), notes)
        return
    id_col = "order_id" if dataset in ORDER_DATASETS else dataset.fields[0].name
    [typed_id] = (field.value() for field in dataset.fields if field.name == id_col)
    affected_ids = export(dataset).select(typed_id.alias(id_col))
    if dataset is PRODUCTS:
        category_keys = CATEGORIES.typed(export(CATEGORIES)).select(*CATEGORIES.key)
        affected_ids = affected_ids.union(
            matching(table.read(), category_keys).select(id_col)
        )

    with materialized(affected_ids.distinct()) as distinct_ids:
        versions = matching(history(dataset).withColumn(id_col, typed_id), distinct_ids)
        updates_df = clean(
            lambda ds: versions if ds is dataset else history(ds), dataset
        )
        upsert(table, updates_df, silver_key(dataset), notes, complete_for=distinct_ids)


def refresh_silver(
    warehouse: Warehouse, datasets: Sequence[Dataset] = DATASETS
) -> None:
    """Merge unprocessed bronze changes into the silver tables."""

    def refresh_table(dataset: Dataset) -> None:
        silver = warehouse.silver(dataset)

        def read_pending_changes(source: Dataset) -> DataFrame:
            return warehouse.changes(
                source,
                last_processed_version(silver.version(), warehouse.bronze(source)),
            )

        write = partial(
            merge_into_silver, warehouse, dataset, read_pending_changes, warehouse.raw
        )
        update_if_stale(silver, silver_inputs(warehouse, dataset), write)

    run_in_parallel(
        warehouse.spark, [partial(refresh_table, dataset) for dataset in datasets]
    )


def refresh_sales_fact(warehouse: Warehouse) -> None:
    """Update ``fact_sales`` for orders whose bronze rows have changed since its last refresh.

    An early-arriving item is added once its order arrives. A corrected purchase timestamp moves
    the order's rows to the new month partition.
    """
    fact_version = warehouse.gold("fact_sales").version()

    def read_pending_changes(dataset: Dataset) -> DataFrame:
        bronze = warehouse.bronze(dataset)
        silver = warehouse.silver(dataset)
        processed_silver_version = silver.version(
            last_processed_version(fact_version, silver)
        )
        return warehouse.changes(
            dataset, last_processed_version(processed_silver_version, bronze)
        )

    _upsert_export_sales(warehouse, read_pending_changes, warehouse.raw)


def withdraw_export(
    warehouse: Warehouse, datasets: Sequence[Dataset], day: date
) -> None:
    """Remove a faulty export from silver and ``fact_sales`` and exclude it from future runs.

    Affected keys fall back to their remaining versions or are deleted. Bronze retains the export's
    rows. The other gold tables are updated on the next run.
    """
    for dataset in datasets:
        warehouse.withdraw(dataset, day)
    refresh_silver(warehouse, datasets)
    refresh_sales_fact(warehouse)


def refresh_keyed_fact(warehouse: Warehouse) -> None:
    """Rebuild keyed fact months that changed in ``fact_sales`` or have late-arriving members."""
    keyed_table = warehouse.gold("fact_order_item")
    sales_table = warehouse.gold("fact_sales")

    def write(notes: CommitMetadata) -> None:
        months = sales_table.partitions_changed_since(
            last_processed_version(keyed_table.version(), sales_table)
        )
        months |= _months_with_late_members(warehouse)
        keyed_df = with_stored_keys(warehouse, sales_table.read_partitions(months))
        keyed_table.replace_partitions(keyed_df, months, notes, clustered=True)

    if keyed_table.exists():
        update_if_stale(
            keyed_table, [sales_table, *dimension_tables(warehouse).values()], write
        )


def repair_keys(warehouse: Warehouse) -> None:
    """Backfill unknown (-1) keys for late-arriving members, then check referential integrity.

    Reads only the keyed fact and the dimensions, and rewrites only the affected month partitions.
    """
    keyed_table = warehouse.gold("fact_order_item")
    if months := _months_with_late_members(warehouse):
        sales = keyed_table.read_partitions(months).select(*FACT_KEY, *FACT_COLUMNS)
        keyed_table.replace_partitions(
            with_stored_keys(warehouse, sales), months, clustered=True
        )
    for member, dimension in dimension_tables(warehouse).items():
        key = f"{member}_sk"
        referenced_keys = (
            keyed_table.read().select(key).filter(col(key) != UNKNOWN_KEY).distinct()
        )
        if not referenced_keys.join(dimension.read(), key, "left_anti").isEmpty():
            raise QualityError(f"The fact has a {key} that is not in {dimension.name}")


def _months_with_late_members(warehouse: Warehouse) -> set[str | None]:
    fact_df = warehouse.gold("fact_order_item").read()
    month_dfs = []
    for member, dimension in dimension_tables(warehouse).items():
        unmatched_df = fact_df.filter(col(f"{member}_sk") == UNKNOWN_KEY).select(
            f"{member}_id", MONTH
        )
        month_dfs.append(
            unmatched_df.distinct().join(dimension.read(), f"{member}_id").select(MONTH)
        )
    return distinct_values(union_by_name(month_dfs), MONTH)


def _upsert_export_sales(
    warehouse: Warehouse, export: RowSource, history: RowSource
) -> None:
    fact_table = warehouse.gold("fact_sales")
    if not fact_table.exists():
        build_sales_fact(warehouse)
        return

    def write(notes: CommitMetadata) -> None:
        affected_ids = union_by_name(
            [export(ds).select("order_id") for ds in ORDER_DATASETS]
        )
        with materialized(affected_ids.dropna().distinct()) as orders:
            # An order's existing rows are in the purchase month partition of one of its versions.
            versions = union_by_name(
                [export(ORDERS), matching(history(ORDERS), orders)]
            )
            months = distinct_values(ORDERS.typed(versions), year_month("purchased_at"))
            star = Star(partial(_read_silver_for_orders, warehouse, orders))
            upsert(
                fact_table,
                star.fact_sales,
                FACT_KEY,
                notes,
                within=months,
                complete_for=orders,
            )

    update_if_stale(fact_table, order_tables(warehouse), write)


def _read_silver_for_orders(
    warehouse: Warehouse, orders: DataFrame, dataset: Dataset
) -> DataFrame:
    """Read a silver table filtered to the given order IDs.

    Only the orders table needs an exact filter: joining to it drops the others' false positives.
    """
    filter_by_keys = matching if dataset.name == ORDERS.name else probably_matching
    return filter_by_keys(read_silver(warehouse, dataset), orders)
