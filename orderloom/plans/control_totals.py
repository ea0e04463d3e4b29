"""Control totals: small summaries of stored tables, used to reconcile a load with its source."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from orderloom.datasets import DATASETS, EXPORT_DATE, Dataset
from orderloom.operators.joins import join_null_safe, lookup, union_by_name
from orderloom.operators.keys import UNKNOWN_KEY
from orderloom.operators.versions import row_digest
from orderloom.plans.gold import dimension_tables
from orderloom.plans.silver import read_silver
from orderloom.plans.star import FACT_KEY, DIMENSION_DATASETS, NO_REVIEW_SCORE
from orderloom.plans.warehouse import MONTH, Warehouse
from orderloom.sources.csv_files import LOADED_AT
from orderloom.sources.csv_records import SOURCE_FILE
from orderloom.sources.tables import Table, quoted


def bronze_totals(warehouse: Warehouse) -> DataFrame:
    """Compute bronze control totals per dataset and export date.

    Counts rows, non-empty values, characters and rows with missing audit columns.
    """

    def compute_row_metrics(dataset: Dataset) -> DataFrame:
        lengths = [coalesce(F.length(name), lit(0)) for name in dataset.csv_columns]
        return (
            warehouse.bronze(dataset)
            .read()
            .select(
                lit(dataset.raw_table).alias("dataset"),
                EXPORT_DATE,
                reduce(add, ((length > 0).cast("int") for length in lengths)).alias(
                    "filled"
                ),
                reduce(add, lengths).alias("chars"),
                (isnull(LOADED_AT) | isnull(SOURCE_FILE)).alias("unstamped"),
            )
        )

    return (
        union_by_name([compute_row_metrics(dataset) for dataset in DATASETS])
        .groupBy("dataset", EXPORT_DATE)
        .agg(
            count("*").alias("row_count"),
            F.sum("filled").alias("filled_values"),
            F.sum("chars").alias("total_chars"),
            count_if("unstamped").alias("unstamped_rows"),
        )
    )


def silver_totals(warehouse: Warehouse) -> DataFrame:
    """Compute the row count, null count and checksum of every silver column.

    The checksum sums absolute values for numeric columns and lengths for string columns.
    """

    def profile_columns(dataset: Dataset) -> DataFrame:
        df = read_silver(warehouse, dataset)
        summaries = [
            struct(
                lit(dataset.silver_table).alias("table_name"),
                lit(field.name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(isnull(field.name)).alias("null_count"),
                coalesce(_absolute_total(field), _length_total(field)).alias(
                    "value_total"
                ),
            )
            for field in df.schema
        ]
        return _aggregate_to_rows(df, summaries)

    return union_by_name([profile_columns(dataset) for dataset in DATASETS])


def inferred_totals(df: DataFrame) -> DataFrame:
    """Return each column's inferred type, non-null count and sum of absolute values."""
    summaries = [
        struct(
            lit(field.name).alias("column_name"),
            lit(_type_category(field.dataType)).alias("inferred_type"),
            count(quoted(field.name)).alias("filled_count"),
            _absolute_total(field).alias("value_total"),
        )
        for field in df.schema
    ]
    return _aggregate_to_rows(df, summaries)


def _aggregate_to_rows(df: DataFrame, summaries: list[Column]) -> DataFrame:
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def _type_category(data_type: DataType) -> str:
    match data_type:
        case IntegralType() | DecimalType(scale=0):
            return "integer"
        case NumericType():
            return "double"
        case TimestampType() | TimestampNTZType() | DateType():
            return "timestamp"
        case _:
            return "string"


def _absolute_total(field: StructField) -> Column:
    if not isinstance(field.dataType, NumericType):
        return lit(None).cast("double")
    value = col(quoted(field.name))
    if isinstance(field.dataType, IntegralType):
        value = value.cast("double")
    return F.sum(F.abs(value)).cast("double")


def _length_total(field: StructField) -> Column:
    is_string = isinstance(field.dataType, StringType)
    return (F.sum(F.length(field.name)) if is_string else lit(None)).cast("double")


def _fact_totals() -> dict[str, Column]:
    totals = {
        "item_count": count("*"),
        "delivered_items": count("delivered_at"),
        "reviewed_items": count_if(col("review_score") > NO_REVIEW_SCORE),
        "paid_items": count("total_payment_value"),
        "total_value": F.sum("total_item_value").cast("double"),
    }
    return {name: total.alias(name) for name, total in totals.items()}


def monthly_totals(fact_df: DataFrame) -> DataFrame:
    """Return item counts (all, delivered, reviewed, paid) and total value per purchase month."""
    return fact_df.groupBy(MONTH).agg(*_fact_totals().values())


def monthly_change(previous_totals: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return the :func:`monthly_totals` of ``fact_df`` alongside ``previous_totals``, by month."""
    combined_df = union_by_name([previous_totals, monthly_totals(fact_df)])
    metric_cols = combined_df.columns[1:]
    merged_df = combined_df.groupBy(MONTH).agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )
    return merged_df.fillna(0, [name for name in metric_cols if name != "total_value"])


def monthly_losses(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two fact snapshots by month: item counts, deletes, updates and resulting value."""
    digest = row_digest([name for name in after_df.columns if name not in FACT_KEY])
    joined_df = join_null_safe(
        before_df.select(*FACT_KEY, MONTH, digest.alias("old")),
        after_df.select(*FACT_KEY, digest.alias("new")),
        FACT_KEY,
    )
    change = when(isnull("new"), "deleted").when(col("old") != col("new"), "updated")
    changes_df = joined_df.select(MONTH, change.otherwise("none").alias("change"))
    return (
        union_by_name([changes_df, after_df.select(MONTH, "total_item_value")])
        .groupBy(MONTH)
        .agg(
            count("change").alias("items_before"),
            count_if(isnull("change")).alias("items_after"),
            count_if(col("change") == "deleted").alias("removed_items"),
            count_if(col("change") == "updated").alias("changed_items"),
            coalesce(F.sum("total_item_value"), lit(0))
            .cast("double")
            .alias("value_after"),
        )
    )


def unknown_key_totals(fact_df: DataFrame) -> DataFrame:
    """Count items, unknown surrogate keys (-1) and distinct unknown ids per dimension and month."""
    key_structs = [
        struct(
            lit(member).alias("dimension"),
            col(f"{member}_id").alias("id"),
            (col(f"{member}_sk") == UNKNOWN_KEY).alias("is_unknown"),
        )
        for member in DIMENSION_DATASETS
    ]
    return (
        fact_df.select(MONTH, inline(array(*key_structs)))
        .groupBy("dimension", MONTH)
        .agg(
            count("*").alias("item_count"),
            count_if("is_unknown").alias("unknown_items"),
            count_distinct(when(col("is_unknown"), col("id"))).alias("unknown_ids"),
        )
    )


def cell_totals(df: DataFrame) -> DataFrame:
    """Return one row with the row count, null count and total string length across all columns."""
    null_flags = [isnull(name).cast("int") for name in df.columns]
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.agg(
        count("*").alias("stored_rows"),
        F.sum(reduce(add, null_flags)).alias("null_values"),
        F.sum(F.length(concat_ws("", *string_cols))).alias("text_chars"),
    ).fillna(0)


def external_row_counts(
    spark: SparkSession, tables: Sequence[Table], names: Sequence[str]
) -> DataFrame:
    """Count rows as an external Spark job would: ``tables`` by path, ``names`` via the catalog."""
    sources = [("path", table.name, spark.read.parquet(table.path)) for table in tables]
    sources += [("catalog", name, spark.table(name)) for name in names]
    counts = [
        df.agg(lit(access), lit(name), count("*")) for access, name, df in sources
    ]
    return reduce(DataFrame.union, counts).toDF("access", "object_name", "row_count")


def gold_totals(warehouse: Warehouse) -> DataFrame:
    """Aggregate ``fact_sales`` by month, customer state, seller state and category family."""
    attributes = {
        "customer": col("state").alias("customer_state"),
        "seller": col("state").alias("seller_state"),
        "product": col("category_family"),
    }
    df = warehouse.gold("fact_sales").read()
    for member, table in dimension_tables(warehouse).items():
        df = lookup(
            df, table.read().select(f"{member}_id", attributes[member]), f"{member}_id"
        )
    totals = _fact_totals()
    return df.groupBy(MONTH, "customer_state", "seller_state", "category_family").agg(
        *(
            totals[name]
            for name in ("item_count", "total_value", "reviewed_items", "paid_items")
        )
    )


def row_counts(warehouse: Warehouse) -> DataFrame:
    """Count the rows in every bronze and silver table, the dimensions and the sales fact."""
    gold_tables = [*dimension_tables(warehouse).values(), warehouse.gold("fact_sales")]
    tables = [
        *(
            ("bronze", dataset.raw_table, warehouse.bronze(dataset).read())
            for dataset in DATASETS
        ),
        *(
            ("silver", dataset.silver_table, read_silver(warehouse, dataset))
            for dataset in DATASETS
        ),
        *(("gold", table.name, table.read()) for table in gold_tables),
    ]
    counts = [df.agg(lit(layer), lit(name), count("*")) for layer, name, df in tables]
    return reduce(DataFrame.union, counts).toDF("layer", "table_name", "row_count")


def view_totals(spark: SparkSession) -> DataFrame:
    """Return one row with the row count and item count of each registered business view."""
    totals = {
        "seller_late_deliveries": (
            "count(*) AS late_groups",
            "sum(late_orders) AS late_items",
        ),
        "delivery_lag_by_state": (
            "count(*) AS lag_states",
            "sum(delivered_order_count) AS delivered_items",
        ),
        "negative_reviews_mom": (
            "count(*) AS negative_months",
            "sum(negative_review_count) AS negative_items",
        ),
        "anomalous_order_values": ("count(*) AS anomalous_items",),
    }
    dfs = [
        spark.table(f"gold_vw_{view}").selectExpr(*exprs)
        for view, exprs in totals.items()
    ]
    df = union_by_name(dfs)
    return df.agg(*(coalesce(F.max(name), lit(0)).alias(name) for name in df.columns))
