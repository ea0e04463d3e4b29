"""Warehouse jobs that run against an archive of exports.

Each function takes a Spark session and the folder of ``raw_*.parquet`` tables. Jobs that write
tables use a temporary warehouse and return the written data or its control totals.
"""

from datetime import date
from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from orderloom import datasets
from orderloom.datasets import DATASETS, EXPORT_DATE, ORDER_DATASETS, Dataset
from orderloom.functions.measures import money_as_double
from orderloom.operators.joins import join_null_safe, matching, union_by_name
from orderloom.operators.keys import UNKNOWN_KEY, assign_keys
from orderloom.operators.versions import diff_snapshots, latest_per_key
from orderloom.plans import control_totals
from orderloom.plans.bronze import ingest_lines
from orderloom.plans.catalog import STAR_TABLES, publish_views
from orderloom.plans.gold import build_gold, build_marts, with_stored_keys
from orderloom.plans.layers import ComputedLayers
from orderloom.plans.publish import publish_passing_months
from orderloom.plans.refresh import (
    apply_export,
    merge_into_silver,
    refresh_sales_fact,
    refresh_silver,
    repair_keys,
    withdraw_export,
)
from orderloom.plans.silver import (
    build_silver,
    clean,
    product_history,
    read_silver,
    silver_key,
    store_silver,
)
from orderloom.plans.star import (
    FACT_KEY,
    DIMENSION_DATASETS,
    Star,
    build_date_dimension,
    payment_totals,
    mean_review_scores,
    with_dimension_keys,
)
from orderloom.plans.warehouse import MONTH, Warehouse
from orderloom.reports.sales import daily_sales
from orderloom.reports.views import ANOMALOUS_ORDER_VALUES, BUSINESS_VIEWS
from orderloom.session import run_in_parallel
from orderloom.sources.exports import Exports
from orderloom.sources.literals import create_literal_df
from orderloom.sources.scratch import materialize


def _materialise_silver(
    spark: SparkSession, folder: str, dataset: Dataset
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    store_silver(warehouse, Exports(spark, folder).raw, dataset)
    return money_as_double(read_silver(warehouse, dataset))


def _materialise_gold(name: str, rows: DataFrame) -> DataFrame:
    table = Warehouse.temporary(rows.sparkSession).gold(name)
    table.replace(rows)
    return table.read()


def csv_header_drift_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest pending customer files by column name and return the outcome for each line."""
    warehouse = Warehouse.temporary(spark)
    return ingest_lines(
        Exports(spark, folder).landing_lines(),
        [*datasets.CUSTOMERS.csv_columns, "customer_segment"],
        warehouse.table("bronze", "customer_lines"),
        warehouse.quality("malformed_lines"),
    )


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest translation and family for each source category."""
    return _materialise_silver(spark, folder, datasets.CATEGORIES)


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest status and lifecycle timestamps for each order."""
    return _materialise_silver(spark, folder, datasets.ORDERS)


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest product, seller, price and freight for each order item."""
    return _materialise_silver(spark, folder, datasets.ITEMS)


def silver_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments deduplicated across exports."""
    return _materialise_silver(spark, folder, datasets.PAYMENTS)


def silver_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest score for each order review."""
    return _materialise_silver(spark, folder, datasets.REVIEWS)


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest buyer ID and normalised address for each customer."""
    return _materialise_silver(spark, folder, datasets.CUSTOMERS)


def silver_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest normalised address for each seller."""
    return _materialise_silver(spark, folder, datasets.SELLERS)


def silver_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per zip prefix with its city, state and mean coordinates."""
    return _materialise_silver(spark, folder, datasets.GEOLOCATION)


def silver_products_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Return all exported product rows with their columns cast and renamed."""
    return Exports(spark, folder).typed(datasets.PRODUCTS).drop(EXPORT_DATE)


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each product with its English category and family."""
    return clean(Exports(spark, folder).raw, datasets.PRODUCTS)


def dedupe_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each order with its export date."""
    orders = datasets.ORDERS
    return latest_per_key(Exports(spark, folder).typed(orders), orders.key, EXPORT_DATE)


def scd1_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product table created by an upsert when the target does not exist yet."""
    return _materialise_silver(spark, folder, datasets.PRODUCTS)


def silver_products_scd1(
    spark: SparkSession, folder: str, first_load: date = date(2024, 1, 1)
) -> DataFrame:
    """Load products through ``first_load``, upsert later ones and add each row's merge action."""
    exports = Exports(spark, folder)
    warehouse = Warehouse.temporary(spark)
    products = datasets.PRODUCTS
    initial_exports = exports.through(first_load)
    later_exports = exports.after(first_load)
    store_silver(warehouse, initial_exports.raw, products)
    initial_keys = materialize(read_silver(warehouse, products).select(*products.key))
    second_load = {products: later_exports, datasets.CATEGORIES: exports}
    store_silver(warehouse, lambda dataset: second_load[dataset].raw(dataset), products)

    sides = {"kept": initial_keys, "inserted": later_exports.raw(products)}
    tagged_keys = union_by_name(
        [sides[side].select(*products.key, lit(side).alias("side")) for side in sides]
    )
    action = when(F.min("side") == F.max("side"), F.min("side")).otherwise("updated")
    actions_df = tagged_keys.groupBy(*products.key).agg(action.alias("merge_action"))
    return join_null_safe(read_silver(warehouse, products), actions_df, products.key)


def product_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 product history, with validity ranges based on export dates."""
    return product_history(Exports(spark, folder).typed(datasets.PRODUCTS))


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build all silver tables and return control totals for every stored column."""
    warehouse = Warehouse.temporary(spark)
    build_silver(warehouse, Exports(spark, folder).raw)
    return control_totals.silver_totals(warehouse)


def silver_incremental_merge(
    spark: SparkSession, folder: str, first_load: date = date(2024, 10, 1)
) -> DataFrame:
    """Merge each export after ``first_load`` into silver and return its merge metrics per table."""
    exports = Exports(spark, folder)
    warehouse = Warehouse.temporary(spark)
    build_silver(warehouse, exports.through(first_load).raw)

    def merge_export(dataset: Dataset, day: date) -> tuple:
        table = warehouse.silver(dataset)
        key = silver_key(dataset)
        source_keys = exports.on(day).typed(dataset).select(*key).distinct()
        matched_count = matching(table.read(), source_keys).count()
        merge_into_silver(
            warehouse, dataset, exports.on(day).raw, exports.through(day).raw
        )
        table_totals = control_totals.cell_totals(
            spark.read.parquet(table.path)
        ).first()
        return (
            table.name,
            day,
            matched_count,
            source_keys.count() - matched_count,
            *table_totals,
        )

    metrics = []
    for day in exports.after(first_load).dates(DATASETS):
        metrics += run_in_parallel(
            spark, [partial(merge_export, dataset, day) for dataset in DATASETS]
        )
    return create_literal_df(
        spark,
        metrics,
        """table_name string, export_date date, matched_keys long, inserted_keys long,
        stored_rows long, null_values long, text_chars long""",
    )


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension, with geolocation by zip prefix where available."""
    return _materialise_gold(
        "dim_customer", Star.of(Exports(spark, folder)).dimension("customer")
    )


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Build the seller dimension, with geolocation by zip prefix where available."""
    return _materialise_gold(
        "dim_seller", Star.of(Exports(spark, folder)).dimension("seller")
    )


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension with English category, family, weight and size."""
    return _materialise_gold(
        "dim_product", Star.of(Exports(spark, folder)).dimension("product")
    )


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension, covering every day from the first to the last item purchase."""
    purchases = Star.of(Exports(spark, folder)).sales("purchase_date")
    return _materialise_gold("dim_date", build_date_dimension(purchases))


def surrogate_keys(
    spark: SparkSession, folder: str, first_load: date = date(2024, 1, 1)
) -> DataFrame:
    """Compare each member's surrogate key after ``first_load`` and after loading all exports."""
    exports = Exports(spark, folder)

    def compare_keys(member: str) -> DataFrame:
        natural_key = f"{member}_id"
        surrogate_key = f"{member}_sk"
        initial_keys = ComputedLayers(exports.through(first_load)).keys(member)
        current_keys = ComputedLayers(exports).keys(member, earlier=initial_keys)
        first_load_keys = initial_keys.withColumnRenamed(
            surrogate_key, "first_load_key"
        )
        return current_keys.join(first_load_keys, natural_key, "left").select(
            lit(member).alias("dimension"),
            col(natural_key).alias("natural_key"),
            col(surrogate_key).alias("surrogate_key"),
            "first_load_key",
            col("first_load_key").isNotNull().alias("in_first_load"),
        )

    return union_by_name(
        run_in_parallel(
            spark, [partial(compare_keys, member) for member in DIMENSION_DATASETS]
        )
    )


def payments_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payment total and payment count for each order."""
    return money_as_double(
        payment_totals(clean(Exports(spark, folder).raw, datasets.PAYMENTS))
    )


def reviews_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean review score and review count for each order."""
    return mean_review_scores(clean(Exports(spark, folder).raw, datasets.REVIEWS))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build the item-grain sales fact, partitioned by purchase month."""
    return money_as_double(
        _materialise_gold("fact_sales", Star.of(Exports(spark, folder)).fact_sales)
    )


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order-grain fact, counting each order, payment and review once."""
    return money_as_double(
        _materialise_gold("fact_orders", Star.of(Exports(spark, folder)).fact_orders)
    )


def fact_order_item(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales fact with surrogate keys and a count of failed dimension lookups per row."""
    layers = ComputedLayers(Exports(spark, folder))
    key_jobs = [partial(layers.keys, member) for member in DIMENSION_DATASETS]
    sales, *dimension_keys = run_in_parallel(
        spark, [partial(materialize, layers.fact_sales), *key_jobs]
    )
    fact_df = with_dimension_keys(sales, dict(zip(DIMENSION_DATASETS, dimension_keys)))
    unknown_key_flags = [
        (col(f"{member}_sk") == UNKNOWN_KEY).cast("int")
        for member in DIMENSION_DATASETS
    ]
    return money_as_double(_materialise_gold("fact_order_item", fact_df)).select(
        "order_id",
        "order_item_id",
        *(f"{member}_id" for member in DIMENSION_DATASETS),
        *(f"{member}_sk" for member in DIMENSION_DATASETS),
        reduce(add, unknown_key_flags).alias("unknown_keys"),
        "date_sk",
        "order_year",
        "purchased_at",
        "delivered_at",
        "est_delivery_date",
        "item_price",
        "freight_cost",
        "total_item_value",
        "review_score",
        "total_payment_value",
    )


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver and gold and return the fact's control totals by month, states and family."""
    warehouse = Warehouse.temporary(spark)
    build_silver(warehouse, Exports(spark, folder).raw)
    build_gold(warehouse)
    return control_totals.gold_totals(warehouse)


def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Write the keyed star schema, register it and the business views, and return view totals."""
    star = Star.of(Exports(spark, folder))
    warehouse = Warehouse.temporary(spark)

    def write_gold(name: str, rows: DataFrame) -> DataFrame:
        warehouse.gold(name).replace(rows)
        return warehouse.gold(name).read()

    def build_dimension(member: str) -> DataFrame:
        keyed_df = assign_keys(star.dimension(member), f"{member}_id", f"{member}_sk")
        return write_gold(f"dim_{member}", keyed_df)

    jobs = [partial(build_dimension, member) for member in DIMENSION_DATASETS]
    sales, *dimensions = run_in_parallel(
        spark, [partial(materialize, star.fact_sales), *jobs]
    )
    keyed_sales = with_dimension_keys(sales, dict(zip(DIMENSION_DATASETS, dimensions)))
    write_gold(
        "dim_date", build_date_dimension(write_gold("fact_order_item", keyed_sales))
    )
    publish_views(warehouse)
    return control_totals.view_totals(spark)


def warehouse_republish(
    spark: SparkSession, folder: str, first_load: date = date(2024, 6, 1)
) -> DataFrame:
    """Publish silver and gold twice and return row counts read via paths and views each time."""
    exports = Exports(spark, folder)
    warehouse = Warehouse.temporary(spark)
    tables = [
        *map(warehouse.silver, DATASETS),
        *map(warehouse.gold, (*STAR_TABLES, "fact_sales")),
    ]
    exact_views = [
        view for view in BUSINESS_VIEWS if view is not ANOMALOUS_ORDER_VALUES
    ]
    view_names = [
        f"gold_{name}"
        for name in (*STAR_TABLES, *(f"vw_{view.name}" for view in exact_views))
    ]

    def publish(source: Exports) -> None:
        build_silver(warehouse, source.raw)
        build_gold(warehouse)
        build_marts(warehouse)

    def snapshot_row_counts(count_col: str) -> DataFrame:
        counts_df = control_totals.external_row_counts(spark, tables, view_names)
        return materialize(counts_df.withColumnRenamed("row_count", count_col))

    publish(exports.through(first_load))
    publish_views(warehouse)
    counts_before = snapshot_row_counts("rows_before")
    publish(exports)
    return counts_before.join(
        snapshot_row_counts("rows_after"), ["access", "object_name"]
    )


def late_dimension_repair(
    spark: SparkSession, folder: str, dimensions_as_of: date = date(2024, 1, 1)
) -> DataFrame:
    """Build the fact on stale dimensions, load late-arriving members and report key repairs."""
    exports = Exports(spark, folder)
    warehouse = Warehouse.temporary(spark)
    stale_exports = exports.through(dimensions_as_of)
    fact_table = warehouse.gold("fact_order_item")
    build_silver(
        warehouse,
        lambda ds: (exports if ds in ORDER_DATASETS else stale_exports).raw(ds),
    )
    build_gold(warehouse)
    fact_table.replace(
        with_stored_keys(warehouse, warehouse.gold("fact_sales").read()), clustered=True
    )
    totals_before = materialize(control_totals.unknown_key_totals(fact_table.read()))

    stale_datasets = [dataset for dataset in DATASETS if dataset not in ORDER_DATASETS]
    run_in_parallel(
        spark,
        [partial(store_silver, warehouse, exports.raw, ds) for ds in stale_datasets],
    )
    build_gold(warehouse)
    repair_keys(warehouse)
    join_keys = ["dimension", MONTH]
    totals_after = control_totals.unknown_key_totals(fact_table.read()).drop(
        "item_count"
    )
    return join_null_safe(
        totals_before,
        totals_after.toDF(*join_keys, "unknown_after", "ids_after"),
        join_keys,
    ).select(
        *join_keys,
        "item_count",
        col("unknown_items").alias("unknown_before"),
        "unknown_after",
        (col("unknown_ids") - col("ids_after")).alias("repaired_ids"),
    )


def export_withdrawal(
    spark: SparkSession, folder: str, day: date = date(2024, 4, 1)
) -> DataFrame:
    """Build the sales fact, withdraw the export for ``day`` and return the losses per month."""
    exports = Exports(spark, folder)
    warehouse = Warehouse.temporary(spark)
    load_jobs = [
        partial(warehouse.bronze(ds).append, exports.raw(ds)) for ds in ORDER_DATASETS
    ]
    run_in_parallel(spark, load_jobs)
    refresh_silver(warehouse, ORDER_DATASETS)
    refresh_sales_fact(warehouse)
    sales_before = materialize(warehouse.gold("fact_sales").read())
    withdraw_export(warehouse, ORDER_DATASETS, day)
    return control_totals.monthly_losses(
        sales_before, warehouse.gold("fact_sales").read()
    )


def overwrite_refresh(
    spark: SparkSession, folder: str, as_of: date = date(2024, 6, 1)
) -> DataFrame:
    """Write the full fact, overwrite it with the ``as_of`` snapshot and return monthly totals."""
    exports = Exports(spark, folder)
    table = Warehouse.temporary(spark).gold("fact_sales")
    table.replace(Star.of(exports).fact_sales)
    table.replace(Star.of(exports.through(as_of)).fact_sales)
    return control_totals.monthly_totals(table.read())


def partitioned_fact_write(
    spark: SparkSession,
    folder: str,
    first_month: str = "2024-10",
    last_month: str = "2024-12",
) -> DataFrame:
    """Write the fact by month and report daily sales, pruning partitions to the given range."""
    fact_df = _materialise_gold(
        "fact_sales", Star.of(Exports(spark, folder)).fact_sales
    )
    return money_as_double(
        daily_sales(fact_df.filter(col(MONTH).between(first_month, last_month)))
    )


def warehouse_incremental_refresh(
    spark: SparkSession, folder: str, first_load: date = date(2024, 10, 1)
) -> DataFrame:
    """Load exports through ``first_load``, apply each later one and compare monthly fact totals."""
    exports = Exports(spark, folder)
    warehouse = Warehouse.temporary(spark)
    fact_table = warehouse.gold("fact_sales")
    initial_exports = exports.through(first_load).raw
    apply_export(warehouse, initial_exports, history=initial_exports)
    counts_before = materialize(
        fact_table.read().groupBy(MONTH).agg(count("*").alias("items_before"))
    )
    for day in exports.after(first_load).dates(ORDER_DATASETS):
        apply_export(warehouse, exports.on(day).raw, exports.through(day).raw)
    return control_totals.monthly_change(counts_before, fact_table.read())


def fact_change_feed(
    spark: SparkSession, folder: str, since: date = date(2024, 10, 1)
) -> DataFrame:
    """Return fact rows inserted or updated by exports after ``since``, with the changed columns."""
    exports = Exports(spark, folder)
    star_before = Star.of(exports.through(since))
    star_after = Star.of(exports)
    return diff_snapshots(star_before.fact_sales, star_after.fact_sales, FACT_KEY)


def gold_gated_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the sales fact months that pass quality checks and return each month's result."""
    candidate_df = Star.of(Exports(spark, folder)).fact_sales
    return publish_passing_months(candidate_df, Warehouse.temporary(spark))
