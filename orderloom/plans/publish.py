"""A data quality gate between the sales fact and the published table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from orderloom.functions.measures import (
    has_excessive_freight,
    has_negative_price,
    has_non_positive_value,
    is_below_percent,
)
from orderloom.operators.joins import join_null_safe
from orderloom.plans.warehouse import MONTH, Warehouse
from orderloom.session import run_in_parallel
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import null_safe_isin


def publish_passing_months(candidates_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish valid rows of passing months to ``published_sales``; return monthly audit results.

    Rows with a negative price or non-positive value go to ``quarantined_sales``. A month passes if
    under 1% of its valid rows have excessive freight; otherwise they go to ``held_sales`` and the
    month's published partition is left unchanged. Both quality tables record each row's ``reason``.
    The candidates are materialized first, so the rows published are the ones that were validated.
    """
    quarantine_reason = when(has_negative_price(), "negative_price").when(
        has_non_positive_value(), "non_positive_value"
    )
    staged_df = materialize(candidates_df.withColumn("reason", quarantine_reason))
    is_valid = col("reason").isNull()
    valid_count = col("candidate_rows") - col("quarantined_rows")
    passes = col(MONTH).isNotNull() & is_below_percent(
        col("excessive_freight_rows"), valid_count
    )
    audit_df = (
        staged_df.groupBy(MONTH)
        .agg(
            count("*").alias("candidate_rows"),
            count("reason").alias("quarantined_rows"),
            count_if(is_valid & has_excessive_freight()).alias(
                "excessive_freight_rows"
            ),
        )
        .withColumns(
            {"published": passes, "held_rows": when(passes, 0).otherwise(valid_count)}
        )
    )
    months = [row[MONTH] for row in audit_df.filter("published").collect()]

    in_passing_month = null_safe_isin(MONTH, months)
    is_month_null = col(MONTH).isNull()
    hold_reason = when(is_month_null, "unknown_month").otherwise(
        "excessive_freight_month"
    )
    held_df = staged_df.filter(is_valid & ~in_passing_month).withColumn(
        "reason", hold_reason
    )
    run_in_parallel(
        warehouse.spark,
        [
            partial(
                warehouse.quality("quarantined_sales").replace,
                staged_df.filter(~is_valid),
            ),
            partial(warehouse.quality("held_sales").replace, held_df),
        ],
    )
    target = warehouse.gold("published_sales")
    target.replace_partitions(
        staged_df.filter(is_valid & in_passing_month).drop("reason"), months
    )

    published_counts = (
        target.read().groupBy(MONTH).agg(count("*").alias("published_rows"))
    )
    return join_null_safe(audit_df, published_counts, [MONTH]).fillna(
        {"published_rows": 0}
    )
