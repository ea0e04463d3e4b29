"""Silver layer: typed, normalised tables with one current row per business key.

The current row comes from the latest export. Ties within an export are broken by the typed column
values, so deduplication is deterministic regardless of load order.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit

from orderloom.datasets import (
    CATEGORIES,
    CUSTOMERS,
    DATASETS,
    EXPORT_DATE,
    GEOLOCATION,
    ITEMS,
    ORDER_DATASETS,
    PRODUCTS,
    REVIEWS,
    Dataset,
)
from orderloom.operators.joins import hot_keys, lookup
from orderloom.operators.versions import (
    first_per_key,
    deduplicate_mostly_unique,
    latest_per_key,
    build_scd2_history,
)
from orderloom.plans.warehouse import Warehouse, update_if_stale
from orderloom.session import run_in_parallel
from orderloom.sources.tables import CommitMetadata, Table
from orderloom.sources.upserts import upsert

RowSource = Callable[[Dataset], DataFrame]
Cleaner = Callable[[RowSource, Dataset], DataFrame]

# Default family for products whose category has none.
UNASSIGNED_FAMILY = "Unassigned"

PRODUCT_SIZE_COLUMNS = ("product_length_cm", "product_height_cm", "product_width_cm")
PRODUCT_MEASURES = ("product_weight_g", *PRODUCT_SIZE_COLUMNS)
PRODUCT_COLUMNS = (
    "product_id",
    "source_category",
    "english_category",
    "category_family",
    *PRODUCT_MEASURES,
)


def current_rows(raw: RowSource, dataset: Dataset) -> DataFrame:
    """Cast a dataset's raw rows and return the latest row per key."""
    return latest_per_key(dataset.typed(raw(dataset)), dataset.key, EXPORT_DATE).drop(
        EXPORT_DATE
    )


def with_translation(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the English category (falling back to the source name) and the category family."""
    skewed_keys = hot_keys(products, "source_category")
    return lookup(products, categories, "source_category", hot=skewed_keys).select(
        *products.columns,
        coalesce("normalised_english_category", "source_category").alias(
            "english_category"
        ),
        coalesce("category_family", lit(UNASSIGNED_FAMILY)).alias("category_family"),
    )


def locate_zip_prefixes(geolocation: DataFrame) -> DataFrame:
    """Return each zip prefix's most frequent city and state, with that pair's mean coordinates."""
    locations = geolocation.groupBy("zip_prefix", "city", "state").agg(
        *(avg(coord).alias(coord) for coord in ("latitude", "longitude")),
        count("*").alias("samples"),
    )
    return first_per_key(locations, ["zip_prefix"], rank=-col("samples")).drop(
        "samples"
    )


def latest_orders_per_export(versions: DataFrame) -> DataFrame:
    """Deduplicate orders within each export, dropping rows with a null ``order_id``."""
    return first_per_key(
        versions.filter(col("order_id").isNotNull()), ["order_id", EXPORT_DATE]
    )


def product_history(versions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of product categories and measures, which silver overwrites."""
    valid_df = versions.filter(col("product_id").isNotNull())
    deduplicated_df = first_per_key(valid_df, ["product_id", EXPORT_DATE])
    tracked_cols = ["source_category", *PRODUCT_MEASURES]
    return build_scd2_history(
        deduplicated_df, ["product_id"], tracked_cols, EXPORT_DATE
    )


def clean(raw: RowSource, dataset: Dataset) -> DataFrame:
    """Transform a dataset's raw rows into silver rows."""
    if dataset is GEOLOCATION:
        return locate_zip_prefixes(dataset.typed(raw(dataset)))
    if dataset.name == PRODUCTS.name:
        translated_df = with_translation(
            current_rows(raw, dataset), current_rows(raw, CATEGORIES)
        )
        return translated_df.select(
            *(name for name in PRODUCT_COLUMNS if name in translated_df.columns)
        )
    return current_rows(raw, dataset)


def clean_for_write(raw: RowSource, dataset: Dataset) -> DataFrame:
    """Clean rows for a full table write.

    Like :func:`clean`, but large datasets shuffle only duplicate keys.
    """
    if dataset not in (*ORDER_DATASETS, CUSTOMERS):
        return clean(raw, dataset)
    return _current_rows_low_shuffle(raw, dataset)


def clean_to_regroup(raw: RowSource, dataset: Dataset) -> DataFrame:
    """Clean rows ahead of a shuffle by order ID.

    Like :func:`clean`, but items and reviews shuffle only duplicate keys.
    """
    if dataset.name not in (ITEMS.name, REVIEWS.name):
        return clean(raw, dataset)
    return _current_rows_low_shuffle(raw, dataset)


def _current_rows_low_shuffle(raw: RowSource, dataset: Dataset) -> DataFrame:
    versions = dataset.typed(raw(dataset))
    return deduplicate_mostly_unique(versions, dataset.key, EXPORT_DATE).drop(
        EXPORT_DATE
    )


def silver_key(dataset: Dataset) -> tuple[str, ...]:
    """Return the key columns of a silver table."""
    return ("zip_prefix",) if dataset is GEOLOCATION else dataset.key


def silver_inputs(warehouse: Warehouse, dataset: Dataset) -> list[Table]:
    """Return the upstream bronze tables of a silver table."""
    inputs = (PRODUCTS, CATEGORIES) if dataset is PRODUCTS else (dataset,)
    return [warehouse.bronze(ds) for ds in inputs]


def store_silver(
    warehouse: Warehouse,
    raw: RowSource,
    dataset: Dataset,
    notes: CommitMetadata | None = None,
) -> None:
    """Write one silver table. Products are upserted so none are lost; the rest are overwritten."""
    table = warehouse.silver(dataset)
    if dataset is PRODUCTS:
        upsert(table, clean(raw, dataset), dataset.key, notes)
    else:
        table.replace(clean_for_write(raw, dataset), notes)


def read_silver(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Read a dataset's silver table."""
    return warehouse.silver(dataset).read()


def build_silver(warehouse: Warehouse, raw: RowSource | None = None) -> None:
    """Write all nine silver tables from bronze, or from ``raw`` if provided.

    Tables whose bronze inputs have not changed since the last build are skipped.
    """

    def build_table(dataset: Dataset) -> None:
        if raw is not None:
            store_silver(warehouse, raw, dataset)
            return
        write = partial(store_silver, warehouse, warehouse.raw, dataset)
        update_if_stale(
            warehouse.silver(dataset), silver_inputs(warehouse, dataset), write
        )

    run_in_parallel(
        warehouse.spark, [partial(build_table, dataset) for dataset in DATASETS]
    )
