"""Skew handling: isolate the groups that are too large for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.operators.joins import lookup_null_safe
from orderloom.sources.scratch import materialize, materialize_and_count

ROWS_PER_TASK = 250_000


def split_large_groups(
    rows: DataFrame, group: str, rows_per_task: int = ROWS_PER_TASK
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups of at most ``rows_per_task`` rows and larger groups, if any.

    The first DataFrame is safe for a window or a grouped function, which costs one shuffle. Only
    the second needs a slower method that distributes each group across tasks. It is materialized
    because such methods take several passes, and is ``None`` if there are no large groups.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("_rows"))
    hot_keys, count = materialize_and_count(
        sizes.filter(col("_rows") > rows_per_task).select(group)
    )
    if count == 0:
        return rows, None
    small_groups = lookup_null_safe(rows, hot_keys, group, "left_anti")
    return small_groups, materialize(
        lookup_null_safe(rows, hot_keys, group, "left_semi")
    )
