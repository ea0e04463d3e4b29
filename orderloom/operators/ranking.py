"""Ranks, running totals and exact quantiles over groups too large for one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    collect_list,
    count,
    floor,
    lit,
    spark_partition_id,
    struct,
)

from orderloom.operators.joins import join_null_safe, lookup_null_safe
from orderloom.sources.scratch import materialize

_SLICE = "_slice"


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the new column ``rank_col``.

    Spark applies the limit in every map task, so each shuffles at most ``k`` rows per hot key. This
    holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum of each of ``amounts`` per group, or globally if ``group_by`` is empty.

    ``order_by`` must have no ties and the amounts must not be null; summing 1 gives row numbers. A
    plain window would process a whole group in one task. Instead, rows are range-partitioned, each
    partition is summed locally, and a group that spans partitions is offset by its total in the
    preceding ones. The partitioned rows are materialized so both steps see the same boundaries.
    """
    ranged_df = df.repartitionByRange(*group_by, *order_by)
    partitioned_df = materialize(ranged_df.withColumn(_SLICE, spark_partition_id()))
    keys = [_SLICE, *group_by]
    offset_cols = {name: f"_carried_{name}" for name in amounts}

    partition_totals = partitioned_df.groupBy(*keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    preceding = (
        Window.partitionBy(*group_by)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partition_totals.select(
        *keys,
        *(F.sum(name).over(preceding).alias(offset_cols[name]) for name in amounts),
    ).dropna(subset=list(offset_cols.values()))

    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned_df.withColumns(
        {name: F.sum(col).over(window) for name, col in amounts.items()}
    )
    # Safe to broadcast: only a partition's first group can have an offset, so there is at most one
    # row per partition.
    joined_df = join_null_safe(local_sums, broadcast(offsets), keys)
    totals = {
        name: F.col(name) + coalesce(offset_cols[name], lit(0)) for name in amounts
    }
    return joined_df.withColumns(totals).drop(_SLICE, *offset_cols.values())


def exact_quantile(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantile: float,
    output_col: str,
) -> DataFrame:
    """Return the ``ceil(quantile * n)``-th smallest of each group's ``n`` non-null values."""
    ratio = Fraction(str(quantile))
    value_counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    )
    ranked_df = running_totals(
        value_counts, group_by, [value_col], {"_reached": F.col("count")}
    )
    group_sizes = ranked_df.groupBy(*group_by).agg(F.sum("count").alias("_size"))
    reaches_quantile = (
        F.col("_reached") * ratio.denominator >= F.col("_size") * ratio.numerator
    )
    upper_tail = lookup_null_safe(ranked_df, group_sizes, group_by).filter(
        reaches_quantile
    )
    return upper_tail.groupBy(*group_by).agg(F.min(value_col).alias(output_col))


def quantile_bands(
    df: DataFrame, measures: Mapping[str, Column], bands: int
) -> DataFrame:
    """Add a quantile band, from 1 to ``bands``, for each of the integer ``measures``.

    Unlike ``ntile``, this avoids a single-partition sort, and tied values all get the band of their
    lowest rank. ``df`` is read several times, so it should be materialized.
    """
    values = {name: measure.cast("decimal(38,0)") for name, measure in measures.items()}
    unpivoted_df = df.withColumns(values).unpivot(
        [], list(values), "_measure", "_value"
    )
    value_counts = unpivoted_df.groupBy("_measure", "_value").count()
    ranked_df = running_totals(
        value_counts, ["_measure"], ["_value"], {"_reached": F.col("count")}
    )
    row_count = df.agg(count("*")).scalar()
    band = floor((F.col("_reached") - F.col("count")) * bands / row_count) + 1
    # Collect the lower bound of every band of every measure into a single row.
    lower_bounds = (
        ranked_df.withColumn("band", band.cast("int"))
        .groupBy("_measure", "band")
        .agg(F.min("_value").alias("lowest"))
        .agg(collect_list(struct("_measure", "band", "lowest")))
    )

    def find_band(name: str) -> Column:
        def meets_lower_bound(bound: Column) -> Column:
            return (bound["_measure"] == name) & (bound["lowest"] <= values[name])

        return array_max(F.filter("_starts", meets_lower_bound)["band"])

    with_bounds = df.withColumn("_starts", lower_bounds.scalar())
    return with_bounds.withColumns({name: find_band(name) for name in measures}).drop(
        "_starts"
    )
