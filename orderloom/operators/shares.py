"""Proportional allocation of integer amounts, such as cents, with no rounding loss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, when

from orderloom.operators.joins import lookup_null_safe
from orderloom.operators.ranking import running_totals
from orderloom.operators.skew import ROWS_PER_TASK, split_large_groups

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def apportion(
    df: DataFrame,
    group_col: str,
    amount_col: str,
    weight_col: str,
    tiebreaker: Column,
    output_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Allocate each group's amount across its rows using the largest remainder method.

    ``amount_col`` repeats the group's amount on every row. Amounts and weights are non-negative
    integers; a group with zero total weight is split evenly. The allocations in ``output_col`` sum
    exactly to the amount. Groups of more than ``rows_per_task`` rows use a distributed ranking that
    gives the same result.
    """
    small_groups, large_groups = split_large_groups(df, group_col, rows_per_task)
    order_by = [desc("_remainder"), tiebreaker]
    aggregates = {"_weight": F.sum(weight_col), "_rows": count("*")}

    def with_quota(totals_df: DataFrame) -> DataFrame:
        has_weight = col("_weight") > 0
        row_weight = (
            when(has_weight, col(weight_col)).otherwise(1).cast(_INTEGER_DECIMAL_TYPE)
        )
        divisor = (
            when(has_weight, col("_weight"))
            .otherwise(col("_rows"))
            .cast(_INTEGER_DECIMAL_TYPE)
        )
        dividend = col(amount_col).cast(_INTEGER_DECIMAL_TYPE) * row_weight
        floor = ((dividend - col("_remainder")) / divisor).cast(_INTEGER_DECIMAL_TYPE)
        return totals_df.withColumn("_remainder", dividend % divisor).withColumn(
            "_floor", floor
        )

    def rank_small_groups(groups_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(group_col)
        totals_df = groups_df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
        rank = row_number().over(window.orderBy(*order_by))
        allocated = F.sum("_floor").over(window)
        return with_quota(totals_df).withColumns({"_turn": rank, "_given": allocated})

    def rank_large_groups(groups_df: DataFrame) -> DataFrame:
        totals_df = groups_df.groupBy(group_col).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        quotas = with_quota(lookup_null_safe(groups_df, totals_df, group_col))
        ranked_quotas = running_totals(quotas, [group_col], order_by, {"_turn": lit(1)})
        allocated_df = ranked_quotas.groupBy(group_col).agg(
            F.sum("_floor").alias("_given")
        )
        return lookup_null_safe(ranked_quotas, allocated_df, group_col)

    ranked_df = rank_small_groups(small_groups)
    if large_groups is not None:
        ranked_df = ranked_df.unionByName(rank_large_groups(large_groups))
    gets_extra_unit = col("_turn") <= col(amount_col) - col("_given")
    allocation = col("_floor") + gets_extra_unit.cast("int")
    return ranked_df.select(*df.columns, allocation.alias(output_col))
